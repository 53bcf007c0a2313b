"""Exact top-k search by inner product: tiled matrix products, partial selection, tree merging."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagemill.llm.vectors import (
    BLOCK_VALUES,
    SHARD_VALUES,
    TopLists,
    as_matrix,
    select_finite_vectors,
    search_shards,
    materialize_vectors,
)

# Each tile of the score matrix uses 8 MB.
TILE_QUERIES, TILE_CANDIDATES = 256, 4096

_MAX_SCORE = np.iinfo(np.int64).max


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize finite vectors by mapping each component x to the integer floor(``scale`` * x)."""
    scaled = f"greatest(least({scale} * double(x), 9.2e18), -9.2e18)"
    return vectors.selectExpr(
        "vec_id", f"transform(vector, x -> floor({scaled})) AS vector"
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    if queries.dtype.kind == "f":
        # Unlike BLAS, einsum sums in the same order for every pair, so equal vectors tie exactly.
        return np.einsum("qd,cd->qc", queries, candidates)
    float_operands = queries.astype(float), candidates.astype(float).T
    if (
        np.abs(float_operands[0]).sum(axis=1).max() * np.abs(float_operands[1]).max()
        < 2.0**52
    ):
        # Below this bound doubles represent all partial sums exactly, and float matmul is much
        # faster than integer matmul.
        return np.matmul(*float_operands).astype(np.int64)
    exact_scores = queries.astype(object) @ candidates.astype(object).T
    return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, unsorted. Lower indices win ties."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    selected = scores > kth_score
    tied = scores == kth_score
    selected |= tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - selected.sum(axis=1, keepdims=True)
    )
    return np.nonzero(selected)[1].reshape(-1, k)


def _scan_shard(
    k: int, shard: pa.Table, query_ids: np.ndarray, queries: np.ndarray
) -> TopLists:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    candidates = as_matrix(shard["vector"])
    results = []
    for row_start in range(0, len(queries), TILE_QUERIES):
        query_slice = slice(row_start, row_start + TILE_QUERIES)
        tile_results = []
        for col_start in range(0, len(ids), TILE_CANDIDATES):
            scores = _inner_products(
                queries[query_slice],
                candidates[col_start : col_start + TILE_CANDIDATES],
            )
            # Take one extra candidate, since the query may match itself.
            top_indices = _top_k_indices(scores, k + 1)
            top_ids = ids[col_start + top_indices]
            scores = np.take_along_axis(scores, top_indices, 1)
            tile_results.append(
                TopLists(top_ids, scores, top_ids != query_ids[query_slice, None])
            )
        results.append(TopLists.merged(tile_results, k))
    return TopLists(*map(np.concatenate, zip(*results)))


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, breaking ties by lowest id.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``. Scores are exact integers clamped to the 64-bit range if both
    inputs have integer vectors, and doubles otherwise. A query never matches its own id or a vector
    of a different dimension. Rows with a null id, or a null, empty or non-finite vector, are
    skipped. Duplicate ids are resolved by keeping the greatest vector.
    """
    input_dfs = [select_finite_vectors(df) for df in (candidates, queries)]
    is_integer = all("int" in dict(df.dtypes)["vector"] for df in input_dfs)
    vector_expr = (
        f"cast(vector AS array<{'bigint' if is_integer else 'double'}>) AS vector"
    )
    candidate_vectors, query_vectors = (
        materialize_vectors(df.selectExpr("vec_id", vector_expr)) for df in input_dfs
    )
    n_shards = candidate_vectors.n_shards(shard_values)
    shards = candidate_vectors.dealt(n_shards, "shard")
    return search_shards(
        shards, n_shards, query_vectors, partial(_scan_shard, k), k, block_values
    )
