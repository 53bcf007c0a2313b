"""Column expressions for archive names, text, timestamps, character sets and page XML."""
