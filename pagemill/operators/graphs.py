"""Graph algorithms implemented as iterative joins and aggregations.

Every iteration is checkpointed to shared storage, so query plans stay short and a lost executor
costs one iteration. Skew from high-degree nodes is handled by partial aggregation and salted joins;
adjacency lists are never collected into a single row.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators.skew import skew_join
from pagemill.scratch import IterationState, materialize

DAMPING = 0.85
RANK_TOLERANCE = 1e-9
RANK_CHECKPOINT_INTERVAL = 6
# Number of edges a task buffers before pruning the redundant ones.
MAX_LOCAL_EDGES = 2_000_000


def _map_edge_chunks(
    edges: DataFrame,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    local_edges: int,
) -> DataFrame:
    """Apply ``func`` to each partition's edges in chunks of roughly ``local_edges`` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for offset in range(0, len(batch), local_edges):
                buffer.append(batch.slice(offset, local_edges))
                n_buffered += len(buffer[-1])
                if n_buffered >= local_edges:
                    yield func(pa.Table.from_batches(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            yield func(pa.Table.from_batches(buffer))

    return edges.mapInArrow(process_partition, schema)


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow each ``id`` along ``next_id`` to the end of its chain using pointer doubling.

    ``ended`` marks rows whose ``next_id`` is not itself an ``id``. In the result, ``next_id`` is
    the terminal node and ``hops`` is the chain length; rows not marked ``ended`` lead into a cycle.
    Each iteration doubles the distance covered and resolves at least one chain if any resolvable
    ones remain, so the loop stops once the unresolved count is zero or unchanged.
    """
    state = IterationState("chains")
    unresolved_count = F.expr("count_if(NOT ended)")
    chains, metrics = state.save(
        pointers.withColumn("hops", F.lit(1).cast("long")), open=unresolved_count
    )
    prev_unresolved = None
    while metrics["open"] not in (0, prev_unresolved):
        prev_unresolved = metrics["open"]
        successors = chains.selectExpr(
            "id AS next_id", "struct(next_id, ended, hops) AS onward"
        )
        advanced = skew_join(
            chains.filter("NOT ended"), successors, ["next_id"]
        ).selectExpr(
            "id", "onward.next_id", "onward.ended", "hops + onward.hops AS hops"
        )
        chains, metrics = state.save(
            chains.filter("ended").unionByName(advanced), open=unresolved_count
        )
    return chains


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute PageRank for each ``id``, given distinct ``src``, ``dst`` edges without self-loops.

    Dangling nodes distribute their score evenly over all nodes. That only scales the solution of
    ``mass = 1 + damping * inflow``, so this simpler system is iterated and normalised at the end.
    Iteration stops when no node's relative change in mass exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr("stack(2, src, 0, 1, dst, 1, 0) AS (id, n_in, n_out)")
    degrees = materialize(
        endpoints.union(nodes.selectExpr("id", "0", "0"))
        .groupBy("id")
        .agg(F.expr("sum(n_in) AS in_degree"), F.expr("sum(n_out) AS out_degree")),
        "degrees",
    )
    weighted_edges = skew_join(
        edges, degrees.selectExpr("id AS src", "out_degree"), ["src"]
    ).selectExpr("src AS id", "dst", f"{damping}D / out_degree AS share")
    # Zero-weight self-loops keep every node in the result and carry over its previous mass.
    transitions = materialize(
        weighted_edges.union(degrees.selectExpr("id", "id", "0D")), "flows"
    )

    masses = degrees.selectExpr("id", "1D AS mass")
    update_aggs = (
        F.expr("1 + sum(mass * share) AS mass"),
        F.expr("max(if(id = dst, mass, 0)) AS previous_mass"),
    )
    state = IterationState("rank")
    while True:
        for _ in range(RANK_CHECKPOINT_INTERVAL):
            masses = (
                transitions.join(masses.hint("shuffle_hash"), "id")
                .groupBy("dst")
                .agg(*update_aggs)
            )
            masses = masses.withColumnRenamed("dst", "id")
        masses, metrics = state.save(
            masses,
            total=F.sum("mass"),
            change=F.expr("max(abs(mass - previous_mass) / mass)"),
        )
        if (metrics["change"] or 0) <= tolerance:
            scores = masses.select(
                "id", (F.col("mass") / metrics["total"]).alias("score")
            )
            return degrees.join(scores, "id")


def _build_spanning_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace ``edges`` with one edge from each node to its component's lowest-ranked node."""
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    ids, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    ids = ids[rank_order]
    left, right = np.split(np.argsort(rank_order)[inverse_indices], 2)
    roots = np.arange(len(ids))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    is_leaf = ids != ids[roots]
    return pa.record_batch({"src": ids[is_leaf], "dst": ids[roots][is_leaf]})


def _prune_redundant_edges(edges: DataFrame, seed: int, local_edges: int) -> DataFrame:
    """Remove duplicate and redundant edges within each partition, preserving connectivity."""
    ranked = edges.filter("src != dst").selectExpr(
        "src",
        "dst",
        f"xxhash64(src, {seed}) AS src_rank",
        f"xxhash64(dst, {seed}) AS dst_rank",
    )
    return _map_edge_chunks(
        ranked, _build_spanning_stars, "src bigint, dst bigint", local_edges
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with the node it was merged into, if any."""
    joined = skew_join(df, merges.toDF(column, "merged_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``id`` with the minimum id and the size of its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020) on the ``src``, ``dst`` edges:
    each node merges into the lowest-ranked of itself and its neighbours, with a new pseudo-random
    ranking per iteration. The graph shrinks geometrically regardless of its diameter, and the
    merges are then composed in reverse order.
    """
    state = IterationState("contraction")
    merge_history = []
    for seed in count():
        edges, metrics = state.save(
            _prune_redundant_edges(edges, seed, local_edges), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        # After pruning, every edge points to its lower-ranked endpoint.
        min_neighbour = F.expr(f"min_by(dst, xxhash64(dst, {seed})) AS label")
        merges = materialize(
            edges.groupBy(F.col("src").alias("id")).agg(min_neighbour), "merges"
        )
        merge_history.append(merges)
        edges = _relabel(_relabel(edges, "dst", merges), "src", merges)

    labels = (
        merge_history.pop()
        if merge_history
        else nodes.selectExpr("id", "id AS label").limit(0)
    )
    for merges in reversed(merge_history):
        unmerged = labels.join(merges, "id", "left_anti")
        labels = materialize(
            _relabel(merges, "label", labels).union(unmerged), "labels"
        )

    members = nodes.join(labels, "id", "left").selectExpr(
        "id", "coalesce(label, id) AS label"
    )
    members = materialize(members, "members")
    components = members.groupBy("label").agg(
        F.expr("min(id) AS component_id"), F.expr("count(*) AS component_size")
    )
    return skew_join(members, components, ["label"]).drop("label")


def shortest_paths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``depth`` and ``branch_id`` of each ``id`` reachable from ``roots``.

    ``branch_id`` is the smallest node id at depth 1 on any shortest path. Uses breadth-first
    search: each iteration joins the current frontier with its outgoing ``src``, ``dst`` edges.
    """
    edges = materialize(edges, "edges")
    state = IterationState("paths")
    initial_frontier = roots.selectExpr("id", "0 AS depth", "bigint(NULL) AS branch_id")
    visited, _ = state.save(initial_frontier)
    for depth in count():
        frontier = visited.filter(F.col("depth") == depth).selectExpr(
            "id AS src", "branch_id"
        )
        neighbours = skew_join(edges, frontier, ["src"]).selectExpr(
            "dst", f"{depth + 1}", "coalesce(branch_id, dst)"
        )
        best_paths = (
            visited.union(neighbours)
            .groupBy("id")
            .agg(F.expr("min(struct(depth, branch_id)) path"))
        )
        new_node_count = F.count_if(F.col("depth") > depth)
        visited, metrics = state.save(
            best_paths.select("id", "path.*"), found=new_node_count
        )
        if not metrics["found"]:
            return visited
