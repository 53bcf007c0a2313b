"""Shared vector search utilities: candidate shards, query blocks and top-k merging.

Each task processes one shard and one block of bounded size, so neither side has to fit on one node.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import lengths_to_offsets
from pagemill.scratch import materialize_and_measure

MIN_SHARDS = 8
# Target number of vector components per candidate shard and per query block.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 21
# Number of top-k lists combined per query at each level of the tree merge.
MERGE_FAN_IN = 4


class StoredVectors(NamedTuple):
    """Materialized ``rows`` of ``vec_id`` and ``vector``, with their total component count."""

    rows: DataFrame
    n_values: int

    def dealt(self, n_partitions: int, partition_col: str) -> DataFrame:
        """Add ``dims`` and a partition column, hashing by id so duplicate vectors spread out."""
        partition_expr = (
            f"int(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}"
        )
        return self.rows.selectExpr(partition_expr, "size(vector) AS dims", "*")

    def n_shards(self, shard_values: int) -> int:
        return max(MIN_SHARDS, ceil(self.n_values / shard_values))


def select_finite_vectors(df: DataFrame, column: str = "vector") -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with an id and a non-empty, finite vector."""
    is_finite = f"forall({column}, x -> abs(double(x)) < double('inf'))"
    valid_df = df.filter(f"vec_id IS NOT NULL AND size({column}) > 0 AND {is_finite}")
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", f"{column} AS vector")


def materialize_vectors(df: DataFrame) -> StoredVectors:
    """Deduplicate by id, keeping the greatest vector, then materialize and count the components."""
    deduped_df = df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    materialized_df, metrics = materialize_and_measure(
        deduped_df, "vectors", values=F.sum(F.size("vector"))
    )
    return StoredVectors(materialized_df, metrics["values"] or 0)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


class TopLists(NamedTuple):
    """Top-k ``ids`` and ``scores``, one row per query, with a ``valid`` mask of usable entries."""

    ids: np.ndarray
    scores: np.ndarray
    valid: np.ndarray

    @classmethod
    def merged(cls, parts: list["TopLists"], k: int) -> "TopLists":
        """Merge ``parts`` into the top ``k`` per query, by descending score, then ascending id."""
        ids, scores, valid = (np.concatenate(values, axis=1) for values in zip(*parts))
        top_k_idx = np.lexsort((ids, -scores, ~valid))[:, :k]
        return cls(
            *(
                np.take_along_axis(values, top_k_idx, 1)
                for values in (ids, scores, valid)
            )
        )


def search_shards(
    shards: DataFrame,
    n_shards: int,
    queries: StoredVectors,
    search_fn: Callable[[pa.Table, np.ndarray, np.ndarray], TopLists],
    k: int,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Run ``search_fn(shard, query_ids, query_vectors)`` per shard-block pair and merge the hits.

    ``shards`` must have ``shard`` and ``dims`` columns; only vectors of the same dimension are
    compared. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which has the same
    type as the vector components.
    """
    n_blocks = max(ceil(queries.n_values / block_values), 1)
    score_type = queries.rows.schema["vector"].dataType.elementType.simpleString()

    def search_tile(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({})
        query_ids = block["vec_id"].to_numpy()
        ids, scores, valid = search_fn(shard, query_ids, as_matrix(block["vector"]))
        hits = pa.StructArray.from_arrays(
            [-scores[valid], ids[valid]], ["cost", "vec_id"]
        )
        hit_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(valid.sum(axis=1)), hits
        )
        return pa.table(
            [query_ids, pa.repeat(key[0], len(block)), hit_lists],
            ["id", "branch", "hits"],
        )

    def replicate_and_group(df: DataFrame, replica_col: str, n_replicas: int):
        replicated_df = df.selectExpr(
            "*", f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
        )
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            "shard", "block", "dims"
        )

    tiles = replicate_and_group(shards, "block", n_blocks).cogroup(
        replicate_and_group(queries.dealt(n_blocks, "block"), "shard", n_shards)
    )
    schema = (
        f"id bigint, branch int, hits array<struct<cost: {score_type}, vec_id: bigint>>"
    )
    hits_df = tiles.applyInArrow(search_tile, schema)
    n_branches = n_shards
    while n_branches > 1:
        top_k_hits = F.expr(
            f"slice(sort_array(flatten(collect_list(hits))), 1, {k}) AS hits"
        )
        hits_df = hits_df.groupBy(
            "id", F.expr(f"branch div {MERGE_FAN_IN} AS branch")
        ).agg(top_k_hits)
        n_branches = ceil(n_branches / MERGE_FAN_IN)
    return hits_df.selectExpr("id", "posexplode(hits) AS (place, hit)").selectExpr(
        "id AS query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score"
    )
