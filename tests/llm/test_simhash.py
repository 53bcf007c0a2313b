import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pagemill.llm import jobs, simhash
from tests.llm import corpus
from tests.support import assert_rows, frame, select_fields, table_rows


def reference_fingerprint(text):
    words = corpus.split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_groups(rows):
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {fingerprint: {fingerprint} for _, fingerprint in hashed_rows}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (n for n, other in rows_with_id if other in groups[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    groups = reference_groups(
        select_fields(table_rows(sample_dir, "documents"), "doc_id text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in groups
    ]
    assert_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_groups_edge_case_documents_and_transitive_near_duplicates(
    spark, cluster_plans
):
    chain = [(100 + n, corpus.generate_text(20, 900 + 3 * n)) for n in range(40)]
    rows = corpus.EDGE_CASE_DOCUMENTS + chain
    expected = reference_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    result_df = simhash.near_duplicate_groups(corpus.make_documents_df(spark, rows))
    assert_rows(
        result_df,
        [
            (doc_id, to_signed_int64(fingerprint), group)
            for doc_id, fingerprint, group in expected
        ],
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_close_pairs_in_oversized_buckets(spark, distance):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    bits = [63, *range(0, 60, 5), 1, 2]
    flipped_bits = (rng.sample(bits, rng.randint(0, 4)) for _ in range(150))
    masks = (sum(1 << bit for bit in positions) for positions in flipped_bits)
    fingerprints = sorted({to_signed_int64(base_fingerprint ^ mask) for mask in masks})
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs = combinations(fingerprints, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert_rows(simhash.close_pairs(fingerprints_df, distance, max_bucket=16), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert (
        deduplicated_df.columns == documents_df.columns
        and corpus.preserves_conflicting_columns(deduplicated_df)
    )
    representatives = {
        row for row in reference_groups(corpus.EDGE_CASE_DOCUMENTS) if row[0] == row[2]
    }
    assert_rows(deduplicated_df.select("doc_id"), [row[:1] for row in representatives])
