"""Prepare text for training language models: filter, deduplicate, search, tokenize and pack.

Nothing else in the library depends on this subpackage.
"""
