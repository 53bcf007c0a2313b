"""Partition a list of archives across a fixed number of work slots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators.running import numbered

# Default number of slots that a load is split into.
N_SLOTS = 4


def assign_contiguous_slots(
    df: DataFrame, order_by: Sequence[str], n_slots: int = N_SLOTS
) -> DataFrame:
    """Split rows, sorted by ``order_by``, into contiguous slots of nearly equal size.

    Adds the row number ``work_no`` and the ``slot``. Ten rows in four slots split 2, 3, 2, 3.
    """
    df, n_rows = numbered(df, order_by, "work_no")
    return df.selectExpr(
        "*", f"int(((work_no + 1) * {n_slots} - 1) div {n_rows or 1}) AS slot"
    )


def members(assignments: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """List each slot's archives from ``assign_contiguous_slots`` in order, keeping empty slots."""
    archives_by_slot = assignments.groupBy("slot").agg(
        F.expr("sort_array(collect_list(struct(work_no, archive))).archive AS archives")
    )
    all_slots = assignments.sparkSession.range(n_slots, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return all_slots.join(archives_by_slot.hint("merge"), "slot", "left").selectExpr(
        "slot",
        "bigint(size(coalesce(archives, array()))) AS n_archives",
        "coalesce(archives, array()) AS archives",
    )


def assign_balanced_slots(manifest: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Assign each archive a ``slot`` so that total bytes are nearly equal across slots.

    Archives are sorted by descending size and assigned round-robin, reversing direction each round
    (snake order). Any two slot totals then differ by a signed sum of disjoint gaps in the sorted
    sizes, and so by at most the size of the largest archive. Unlike greedy bin packing, this only
    needs each archive's rank.
    """
    weights = manifest.selectExpr(
        "archive",
        "coalesce(size_bytes, 0) AS weight",
        "-coalesce(size_bytes, 0) AS lightness",
    )
    ranked, _ = numbered(weights, ["lightness", "archive"], "place")
    cycle_pos = f"place % {2 * n_slots}"
    slot = f"int(least({cycle_pos}, {2 * n_slots - 1} - {cycle_pos})) AS slot"
    return ranked.selectExpr("archive", "weight", slot)
