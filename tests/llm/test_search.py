import math

import numpy as np
import pytest

from pagemill.llm import exact_search, hnsw, jobs
from tests.support import (
    assert_rows,
    frame,
    group_by,
    select_fields,
    records,
    table_rows,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<double>"
EDGE_CASE_VECTORS = [
    (1, None),
    (2, []),
    (3, [1.0, None]),
    (4, [math.nan, 1.0]),
    (5, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
    (6, [0.0, -0.0]),
    (7, [1.0, 2.0]),
    (7, [1.0, 2.0]),
    (8, [0.0, 1.0]),
    (8, [3.0, -1.0]),
    (9, [1.0, 2.0, 3.0]),
    (-1, [-5.0, -5.0]),
    *((n, [1.0, 2.0]) for n in range(10, 70)),
]


def filter_valid_vectors(rows):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return list(dict(sorted(valid_rows)).items())


def reference_top_k(rows, query_stride, k):
    rows, results = [(vec_id, np.array(vector)) for vec_id, vector in rows], []
    for query_id, query in rows:
        if query_id % query_stride == 0:
            candidates = [
                row for row in rows if row[0] != query_id and len(row[1]) == len(query)
            ]
            top_k = sorted(
                (-(query @ vector).item(), vec_id) for vec_id, vector in candidates
            )[:k]
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]
    return results


def assert_recall(result_df, rows, query_stride, k):
    actual = records(result_df)
    vectors = dict(rows)
    expected = reference_top_k(rows, query_stride, k)
    assert len(actual) == len(expected)
    for hits in group_by(actual, lambda row: row.query_id).values():
        hits.sort(key=lambda row: (-row.score, row.vec_id))
        assert [row.rank for row in hits] == list(range(1, k + 1))
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    true_positives = set(select_fields(actual, "query_id vec_id")) & {
        (row[0], row[2]) for row in expected
    }
    assert len(true_positives) >= 0.95 * len(expected)


def test_exact_job_matches_brute_force(spark, sample_dir):
    embeddings = table_rows(sample_dir, "embeddings")
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in embeddings
    ]
    assert_rows(jobs.highest_products(spark, sample_dir), reference_top_k(rows, 50, 5))


def test_tie_breaking_across_tiles_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "TILE_QUERIES", 7)
    monkeypatch.setattr(exact_search, "TILE_CANDIDATES", 9)
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (500, 3)).tolist()))
    vectors_df = frame(spark, rows, "vec_id bigint, vector array<bigint>")
    result_df = exact_search.exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, 70, 50
    )
    assert_rows(result_df, reference_top_k(rows, 10, 5))


def test_integer_scores_are_exact_and_saturate_at_int64_max(spark):
    rows = [
        (0, [2**30 + 1, 1]),
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**60, 0]),
    ]
    vectors_df = frame(spark, rows, "vec_id bigint, vector array<bigint>")
    square = (2**30 + 1) ** 2
    expected = [(0, 1, 3, 2**63 - 1), (0, 2, 2, square + 2), (0, 3, 1, square + 1)]
    assert_rows(
        exact_search.exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 5),
        expected,
    )


@pytest.mark.parametrize("k", [3, 100])
def test_edge_case_vectors_match_brute_force(spark, cluster_plans, k):
    vectors_df = frame(spark, EDGE_CASE_VECTORS, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'x' AS score"
    )
    rows = filter_valid_vectors(EDGE_CASE_VECTORS)
    assert_rows(
        exact_search.exact_top_k(vectors_df, vectors_df, k), reference_top_k(rows, 1, k)
    )
    neighbours_df = hnsw.search_index(
        hnsw.build_index(vectors_df), vectors_df, k, block_values=60
    )
    assert_rows(
        neighbours_df, reference_top_k([row for row in rows if any(row[1])], 1, k)
    )


def test_approximate_job_has_high_recall(spark, large_dir):
    rows = select_fields(table_rows(large_dir, "embeddings"), "vec_id embedding")
    assert_recall(jobs.nearest_neighbours(spark, large_dir), rows, 20, 20)


def test_recall_with_shards_much_larger_than_beam_width_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(9_000, 24)) * rng.uniform(0.2, 3, (9_000, 1))
    points[::3] = points[0] + rng.normal(size=(3_000, 24)) / 100
    rows = list(enumerate(points.tolist()))
    vectors_df = frame(spark, rows, VECTOR_SCHEMA)
    index_df = hnsw.build_index(vectors_df)
    assert index_df.selectExpr("sum(size(vec_ids))", "max(level) > 1").first() == (
        9_000,
        True,
    )
    assert_recall(
        hnsw.search_index(index_df, vectors_df.filter("vec_id % 200 = 0"), 10),
        rows,
        200,
        10,
    )
