"""Shard linked documents by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start in balanced, pseudo-random shards. Each iteration joins every document to
its neighbours' shards and proposes a move that would cut fewer links. Proposals are aggregated
into a bounded number of move groups, which are accepted as far as shard capacities allow.
Unlinked documents do not affect the edge cut, so they are assigned last to balance the shards.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.operators.running import (
    bucket_by_hash,
    add_running_aggregates,
    sum_preceding,
)
from pagemill.operators.skew import ROWS_PER_SALT, skew_join
from pagemill.scratch import (
    IterationState,
    frees_scratch,
    materialize,
    materialize_and_measure,
)

N_SHARDS = 24
# Allowed relative deviation from the mean when too few documents are unlinked to balance shards.
BALANCE_TOLERANCE = 0.02
MAX_ITERATIONS = 20
# Propagation stops when an iteration reduces the edge cut by less than this fraction of the links.
# Links of oversized groups, which fit in no shard, are evaluated separately from the rest.
MIN_GAIN = 0.002
# Maximum number of move groups collected to the driver, or one per pair of shards if that is more.
# Oversized groups have a separate limit of the same size.
MAX_MOVE_GROUPS = 1 << 16


class MoveGroup(NamedTuple):
    """Proposed moves from ``shard`` to ``target`` that are accepted or rejected together."""

    lot: int
    shard: int
    target: int
    size: int
    gain: int
    oversized: bool = False


def select_balanced_moves(
    moves: Sequence[MoveGroup], loads: Sequence[int], min_load: float, max_load: float
) -> list[MoveGroup]:
    """Select moves so that no shard's load leaves ``[min_load, max_load]`` or gets further from it.

    All moves are accepted initially, so swaps and longer cycles need no spare capacity. Each
    out-of-bounds shard then rejects the moves with the lowest gain per byte, until none is out of
    bounds. Moves of oversized groups are rejected first, since those groups stay split regardless.
    """
    new_loads, rejected = list(loads), set()
    incoming = defaultdict(list)
    outgoing = defaultdict(list)

    def transfer_load(move: MoveGroup, size: int) -> None:
        new_loads[move.shard] -= size
        new_loads[move.target] += size

    for move in sorted(
        moves, key=lambda move: (move.oversized, move.size / move.gain, move.lot)
    ):
        incoming[move.target].append(move)
        outgoing[move.shard].append(move)
        transfer_load(move, move.size)
    unchecked = list(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        is_overloaded = new_loads[shard] > max(max_load, loads[shard])
        if is_overloaded or new_loads[shard] < min(min_load, loads[shard]):
            move = (incoming if is_overloaded else outgoing)[shard].pop()
            if move not in rejected:
                rejected.add(move)
                transfer_load(move, -move.size)
            unchecked += [move.shard, move.target]
    return [move for move in moves if move not in rejected]


def _find_interval_index(
    position: Column, ends: Sequence[float], first_index: int = 0
) -> Column:
    """Return the index of the interval containing ``position``, by binary search over ``ends``."""
    if len(ends) == 1:
        return F.lit(first_index)
    mid = len(ends) // 2
    lower = _find_interval_index(position, ends[:mid], first_index)
    upper = _find_interval_index(position, ends[mid:], first_index + mid)
    return F.when(position < ends[mid - 1], lower).otherwise(upper)


def _assign_balanced_shards(
    nodes: DataFrame, n_nodes: int, total: int, loads: Sequence[int]
) -> DataFrame:
    """Assign nodes in pseudo-random order, filling the least loaded shards to an equal load."""
    target_load = min(
        (total + cumulative) / n
        for n, cumulative in enumerate(accumulate(sorted(loads)), 1)
    )
    ends = list(accumulate(max(target_load - load, 0) for load in loads))
    hashed = nodes.withColumn("draw", F.xxhash64("id"))
    with_offsets = add_running_aggregates(
        hashed,
        [],
        ["draw"],
        bucket_by_hash("draw", n_nodes),
        before=sum_preceding("size"),
    )
    shard = _find_interval_index(F.expr("before + size / 2"), ends)
    return with_offsets.select(*nodes.columns, shard.alias("shard"))


def _propose_moves(
    placed: DataFrame, salted_edges: DataFrame, iteration: int
) -> DataFrame:
    """Add each node's proposed ``target`` shard and its ``gain``, if a move would reduce the cut.

    To stop neighbours from swapping shards indefinitely, a node only moves towards a neighbour of
    higher rank. Even iterations rank by degree, which pulls a star to its hub in one step. Odd
    iterations rank pseudo-randomly, so that hubs can move too.
    """
    weight = 0 if iteration % 2 else "degree"
    rank = f"struct({weight} AS weight, xxhash64(id, {iteration}) AS draw)"
    ranked = placed.selectExpr("*", f"{rank} AS rank")
    salts = f"explode(sequence(0L, degree div {ROWS_PER_SALT})) AS salt"
    messages = ranked.selectExpr("id AS speaker", salts, "shard", "rank")
    neighbour_shards = salted_edges.join(messages, ["speaker", "salt"]).select(
        "id", "shard", "rank"
    )
    node_state = ranked.selectExpr(
        "id", "shard", "struct(size, degree, oversized, shard, rank) AS own"
    )
    vote_counts = (
        neighbour_shards.unionByName(node_state, allowMissingColumns=True)
        .groupBy("id", "shard")
        .agg(
            *map(
                F.expr, ["count(rank) AS votes", "max(rank) AS rank", "max(own) AS own"]
            )
        )
    )
    agg_exprs = [
        "max(own) AS own",
        "max(if(own IS NULL, NULL, votes)) AS votes_at_home",
        "max(if(own IS NULL, struct(votes, rank, shard), NULL)) AS best",
    ]
    return (
        vote_counts.groupBy("id")
        .agg(*map(F.expr, agg_exprs))
        .filter("own IS NOT NULL")
        .selectExpr(
            "id",
            *(f"own.{name}" for name in ("size", "degree", "oversized", "shard")),
            "greatest(best.votes - votes_at_home, 0) AS gain",
            "if(gain > 0 AND best.rank > own.rank, best.shard, NULL) AS target",
        )
    )


def _propagate_labels(
    placed: DataFrame,
    salted_edges: DataFrame,
    n_shards: int,
    bounds: tuple[float, float],
    min_gains: tuple[float, float],
    max_iterations: int,
) -> tuple[DataFrame, list[int]]:
    """Iteratively refine the ``shard`` of linked nodes. Return the nodes and each shard's load."""
    min_gain, min_oversized_gain = min_gains
    groups_per_pair = max(MAX_MOVE_GROUPS // n_shards**2, 1)
    loads = [0] * n_shards
    state = IterationState("shards")
    placed, _ = state.save(placed)
    for shard, load in placed.groupBy("shard").sum("size").collect():
        loads[shard] = load
    was_stalled = False
    for iteration in range(max_iterations):
        base_id = f"((bigint(shard) * {n_shards} + target) * 2 + int(oversized)) * {groups_per_pair}"
        move_group_id = (
            f"{base_id} + pmod(hash(id, {iteration}), {groups_per_pair}) AS lot"
        )
        proposals, metrics = state.save(
            _propose_moves(placed, salted_edges, iteration).selectExpr(
                "*", move_group_id
            ),
            waiting=F.expr("sum(if(target IS NULL AND NOT oversized, gain, 0))"),
        )
        move_groups = proposals.filter("lot IS NOT NULL").groupBy(
            "lot", "shard", "target"
        )
        move_groups = move_groups.agg(F.sum("size"), F.sum("gain"), F.max("oversized"))
        accepted = select_balanced_moves(
            [MoveGroup(*row) for row in move_groups.collect()], loads, *bounds
        )
        for move in accepted:
            loads[move.shard] -= move.size
            loads[move.target] += move.size
        accepted_ids = ", ".join(
            str(group_id) for group_id in [-1, *(move.lot for move in accepted)]
        )
        shard = f"if(lot IN ({accepted_ids}), target, shard) AS shard"
        placed = proposals.selectExpr("id", "size", "degree", "oversized", shard)
        gain = sum(move.gain for move in accepted if not move.oversized)
        oversized_gain = sum(move.gain for move in accepted if move.oversized)
        is_stalled = gain <= min_gain and oversized_gain <= min_oversized_gain
        if is_stalled and (was_stalled or metrics["waiting"] <= min_gain):
            break
        was_stalled = is_stalled
    return placed, loads


@frees_scratch
def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    slack: float = BALANCE_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    oversized: str = "false",
) -> DataFrame:
    """Assign a ``shard`` to each of ``nodes`` (unique ``id``, ``size``), cutting few ``links``.

    Links (``src``, ``dst``) are undirected, and duplicates count each time. Self-loops and links
    to unknown nodes have no effect. If unlinked nodes make up at least ``slack`` of the total size,
    every shard is within the largest node's size of the mean. Otherwise it may deviate by an
    additional ``slack`` of the mean.

    ``oversized`` is a SQL predicate matching the nodes of groups known not to fit in any shard.
    They only get the capacity left over by other linked nodes.
    """
    links = materialize(links.select("src", "dst").filter("src != dst"), "links")
    edges = links.selectExpr("stack(2, src, dst, dst, src) AS (id, speaker)")
    degrees = edges.groupBy("id").agg(F.count("*").alias("degree"))
    nodes = nodes.selectExpr(
        "id", "coalesce(bigint(size), 0) AS size", f"({oversized}) IS TRUE AS oversized"
    )
    nodes, metrics = materialize_and_measure(
        nodes.join(degrees, "id", "left"),
        "nodes",
        n_nodes=F.count("*"),
        n_links=F.expr("coalesce(sum(degree), 0) / 2"),
        n_oversized_links=F.expr("coalesce(sum(if(oversized, degree, 0)), 0) / 2"),
        size=F.expr("coalesce(sum(size), 0)"),
        linked_size=F.expr("coalesce(sum(if(degree > 0, size, 0)), 0)"),
    )
    loads = [0] * n_shards
    linked = nodes.filter("degree > 0")
    placed = _assign_balanced_shards(
        linked, metrics["n_nodes"], metrics["linked_size"], loads
    )
    if metrics["n_links"]:
        # Salt the edges of high-degree nodes once, so that no iteration sends them all to one task.
        salted_edges = skew_join(
            edges, linked.selectExpr("id AS speaker", "degree"), ["speaker"]
        )
        salt = f"pmod(xxhash64(id), degree div {ROWS_PER_SALT} + 1) AS salt"
        salted_edges = materialize(
            salted_edges.selectExpr("id", "speaker", salt), "listeners"
        )
        mean = metrics["size"] / n_shards
        linked_mean = metrics["linked_size"] / n_shards
        bounds = linked_mean * (1 - slack), linked_mean * (1 + slack)
        bounds = (0, mean) if bounds[1] <= mean else bounds
        n_oversized = metrics["n_oversized_links"]
        min_gains = (
            MIN_GAIN * (metrics["n_links"] - n_oversized),
            MIN_GAIN * n_oversized,
        )
        placed, loads = _propagate_labels(
            placed, salted_edges, n_shards, bounds, min_gains, max_iterations
        )
    unlinked_size = metrics["size"] - metrics["linked_size"]
    unlinked = _assign_balanced_shards(
        nodes.filter("degree IS NULL"), metrics["n_nodes"], unlinked_size, loads
    )
    return materialize(placed.unionByName(unlinked).select("id", "shard"), "shards")


def build_star_edges(members: DataFrame) -> DataFrame:
    """Link each ``id`` to the smallest id in its ``group``, forming a star instead of all pairs."""
    hubs = members.groupBy("group").agg(
        F.min("id").alias("dst"), F.count("*").alias("n_members")
    )
    hubs = materialize(hubs.filter("n_members > 1").drop("n_members"), "hubs")
    return skew_join(members.selectExpr("id AS src", "group"), hubs, ["group"]).drop(
        "group"
    )


@frees_scratch
def shard_documents(documents: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``doc_id``, ``size`` and ``group``.

    Rows in the same group are linked and co-located unless that would overfill a shard. A null
    group creates no links and a null size counts as 0. Slots number each shard's rows from 0, in a
    pseudo-random order independent of the input order. Every row is assigned, including duplicates
    and rows with a null id. Other columns are preserved; pass only narrow ones, not the text.
    """
    rows = documents.drop("shard", "slot").selectExpr(
        "xxhash64(doc_id, `group`) AS draw",
        "monotonically_increasing_id() AS twin",
        "struct(*) AS row",
    )
    rows, metrics = materialize_and_measure(
        rows,
        "documents",
        n_rows=F.count("*"),
        size=F.expr("coalesce(sum(row.size), 0)"),
    )
    buckets = bucket_by_hash("draw", metrics["n_rows"])
    rows = materialize(
        add_running_aggregates(
            rows, [], ["draw", "twin"], buckets, id=sum_preceding("1")
        ),
        "numbered",
    )
    links = build_star_edges(rows.select("id", "row.group"))
    nodes = rows.select("id", "row.size", "row.group")
    group_sizes = (
        nodes.filter("`group` IS NOT NULL")
        .groupBy("group")
        .agg(F.sum("size").alias("total"))
    )
    # Safe to broadcast: there are fewer oversized groups than shards.
    oversized = F.broadcast(
        group_sizes.filter(F.col("total") > metrics["size"] / n_shards)
    )
    nodes = nodes.join(oversized, "group", "left")
    shards = assign_shards(nodes, links, n_shards, oversized="total IS NOT NULL")
    placed = materialize(rows.join(shards, "id"), "placed")
    with_slots = add_running_aggregates(
        placed, ["shard"], ["id"], buckets, slot=sum_preceding("1")
    )
    return with_slots.select("row.*", "shard", "slot")


@frees_scratch
def with_shards(
    documents: DataFrame, links: DataFrame, n_shards: int = N_SHARDS
) -> DataFrame:
    """Add or replace ``shard`` on full documents, based on ``text`` size in bytes and ``links``.

    All rows and other columns are preserved. Rows with the same ``doc_id``, including null, are
    assigned to the same shard.
    """
    size = F.expr("sum(coalesce(octet_length(text), 0) + 8) AS size")
    nodes = documents.groupBy(F.col("doc_id").alias("id")).agg(size)
    rows = documents.drop("shard").selectExpr("doc_id", "struct(*) AS row")
    placed = rows.join(assign_shards(nodes, links, n_shards), F.expr("doc_id <=> id"))
    return placed.select("row.*", "shard")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write rows to ``<folder>/shard=<n>``. AQE splits large shards across multiple tasks."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
