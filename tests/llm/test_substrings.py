import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from pagemill.llm import jobs, substrings
from pagemill.llm.batches import Words
from tests.llm import corpus
from tests.support import assert_rows, select_fields, records, table_rows


def reference_removal(rows, width=13):
    """Return each row's id, word count, removed word count and remaining text."""

    def iter_ngrams(words):
        return enumerate(zip(*(words[start:] for start in range(width))))

    rows, first_doc_by_ngram, result = (
        [(doc_id, corpus.split_words(text)) for doc_id, text in rows],
        {},
        [],
    )
    for doc_id, words in sorted(row for row in rows if row[0] is not None):
        for _, ngram in iter_ngrams(words):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, words in rows:
        removed_positions = set()
        for start, ngram in iter_ngrams(words):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + width))
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), remaining_text))
    return result


def assert_removal_matches_reference(spark, rows, width, **options):
    documents_df = corpus.make_documents_df(spark, rows).repartition(5)
    result_df = substrings.remove_repeats(documents_df, width, **options)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(corpus.split_words(row.text)))
        for row in records(result_df)
    ]
    assert sorted(actual, key=repr) == sorted(reference_removal(rows, width), key=repr)


def test_job_matches_reference_implementation(spark, sample_dir):
    reference_rows = reference_removal(
        select_fields(table_rows(sample_dir, "documents"), "doc_id text")
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    ]
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_edge_case_documents_match_reference(spark, cluster_plans):
    assert_removal_matches_reference(spark, corpus.EDGE_CASE_DOCUMENTS, 13)


@pytest.mark.parametrize("width", [1, 6, 13])
def test_handles_skewed_minimisers_and_full_buckets(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(300)]
    assert_removal_matches_reference(spark, rows, width, bucket_bytes=2_000)


def test_ngrams_match_across_compressed_and_uncompressed_payloads(spark):
    # The long text produces compressed shuffle payloads. Its excerpts, in separate batches, do not.
    words = corpus.generate_text(1, 20_000).split()
    excerpts = [
        (n, " ".join(words[n * 500 : n * 500 + 10 + n])) for n in range(30) if n != 15
    ]
    assert_removal_matches_reference(
        spark, [(15, " ".join(words)), *excerpts], 13, bucket_bytes=10_000
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    def constant_hashes(words):
        return np.zeros(len(words.offsets) - 1, np.uint64)

    monkeypatch.setattr(substrings, "_word_hashes", constant_hashes)
    rows = [(n, f"startsalike{n % 2}andendsalike " * 13) for n in range(4)]
    assert_removal_matches_reference(spark, rows, 13)


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(substrings._word_hashes(Words.split(pa.array(words))))) == len(words)


def test_similar_urls_are_distributed_across_many_minimisers():
    text = " ".join(
        f"https://example.org/item/{n:07d}/index.html" for n in range(5_000)
    )
    *_, keys = substrings._extract_super_kmers(
        Words.split(pa.array([text])), 13, np.empty(0)
    )
    assert len(set(keys)) > 500


def test_preserves_whitespace_and_other_columns(spark):
    passage = corpus.generate_text(1, 15)
    rows = [(1, passage), (2, f" Before.\n\n{passage}\nAfter  it."), (3, None)]
    result_df = substrings.remove_repeats(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    assert corpus.preserves_conflicting_columns(result_df)
    assert_rows(
        result_df.select("doc_id", "text"),
        [rows[0], (2, " Before.\n\nAfter  it."), rows[2]],
    )


def test_super_kmers_limit_shuffle_amplification():
    words = Words.split(pa.array([corpus.generate_text(1, 20_000)]))
    _, _, n_words, _ = substrings._extract_super_kmers(
        words, 13, np.empty(0, np.uint64)
    )
    assert n_words.sum() < 3.5 * 20_000
