"""Running totals, maxima and last values that stay parallel under key skew.

A regular window sorts all rows of a key in a single task. This module splits the rows into
consecutive buckets instead. Each bucket is aggregated independently, and a second window, over one
summary row per bucket, adds the contribution of the other buckets.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.scratch import materialize_and_count

BUCKET_ROWS = 1 << 15
MIN_HASH_BITS = 8

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowAggregate(NamedTuple):
    """SQL templates for aggregating the expression ``value`` per bucket and merging the results.

    In the templates, ``{near}`` is the within-bucket result, ``{far}`` is the cross-bucket result
    and ``{place}`` is the row's sort key.
    """

    value: str
    over_rows: str
    of_bucket: str
    combine: str
    frame: str = _PRECEDING_ROWS_FRAME


def sum_preceding(value: str) -> WindowAggregate:
    """Sum ``value`` over the preceding rows, or 0 if there are none."""
    return WindowAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({near}, 0) + coalesce({far}, 0)",
    )


def sum_over_partition(value: str) -> WindowAggregate:
    """Sum ``value`` over all rows with the same key."""
    return WindowAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({far}, {near})",
        _ALL_ROWS_FRAME,
    )


def max_preceding(value: str) -> WindowAggregate:
    """Take the maximum ``value`` over the preceding rows, or null if there are none."""
    return WindowAggregate(
        value, "max({value})", "max({value})", "greatest({near}, {far})"
    )


def last_preceding(value: str) -> WindowAggregate:
    """Take the last non-null ``value`` in the preceding rows, or null if there is none."""
    last_in_bucket = "max_by({value}, if(({value}) IS NULL, NULL, {place}))"
    return WindowAggregate(
        value, "last({value}, true)", last_in_bucket, "coalesce({near}, {far})"
    )


def bucket_by_number(number: str) -> str:
    """Return a bucket expression for rows ordered by a ``number`` with few duplicates per key."""
    return f"{number} div {BUCKET_ROWS}"


def bucket_by_hash(hash_expr: str, n_rows: int) -> str:
    """Return a bucket expression for up to ``n_rows`` per key, ordered by a uniform 64-bit hash."""
    return f"shiftright({hash_expr}, {64 - max(MIN_HASH_BITS, (n_rows // BUCKET_ROWS).bit_length())})"


def _build_window_expr(
    agg: WindowAggregate, value: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"{partition} ORDER BY {', '.join(order_by)} {agg.frame}"
    return f"{agg.over_rows.format(value=value)} OVER ({window})"


def _assign_range_buckets(
    rows: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Assign evenly sized buckets by range partitioning, then materialize and count the rows.

    Row IDs are consecutive within a sorted partition and increase across partitions.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    bucket = bucket_by_number("monotonically_increasing_id()")
    return materialize_and_count(
        sorted_rows.selectExpr("*", f"{bucket} AS _bucket"), "buckets"
    )


def _aggregate_buckets(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, WindowAggregate],
) -> DataFrame:
    bucket_keys = ["_bucket", *keys]
    sort_key = f"struct({', '.join(order_by)})"
    summary_exprs = []
    carry_exprs = []
    local_exprs = []
    combine_exprs = []
    for name, agg in aggs.items():
        local_col = f"_near_{name}"
        carry_col = f"_far_{name}"
        summary_exprs.append(
            f"{agg.of_bucket.format(value=agg.value, place=sort_key)} AS {name}"
        )
        carry_exprs.append(
            f"{_build_window_expr(agg, name, keys, ['_bucket'])} AS {carry_col}"
        )
        local_exprs.append(
            f"{_build_window_expr(agg, agg.value, bucket_keys, order_by)} AS {local_col}"
        )
        combine_exprs.append(
            f"{agg.combine.format(near=local_col, far=carry_col)} AS {name}"
        )

    bucket_summaries = bucketed.groupBy(*bucket_keys).agg(*map(F.expr, summary_exprs))
    return (
        bucketed.selectExpr("*", *local_exprs)
        .join(bucket_summaries.selectExpr(*bucket_keys, *carry_exprs), bucket_keys)
        .selectExpr(*bucketed.columns[:-1], *combine_exprs)
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str | None = None,
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    Keys must not be null, and ``order_by`` must have no ties that affect an aggregate. The input
    is read twice, so materialize it first if it is expensive to compute. Pass a ``bucket``
    expression that is non-decreasing in ``order_by`` if one is known to keep buckets small, such
    as ``bucket_by_number`` or ``bucket_by_hash``. Otherwise buckets are assigned by range
    partitioning, which costs a shuffle.
    """
    if bucket is None:
        return _aggregate_buckets(
            _assign_range_buckets(rows, [*keys, *order_by])[0], keys, order_by, aggs
        )
    return _aggregate_buckets(
        rows.selectExpr("*", f"{bucket} AS _bucket"), keys, order_by, aggs
    )


def numbered(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number by ``order_by``. Returns the rows and their count."""
    bucketed, n_rows = _assign_range_buckets(rows, order_by)
    return (
        _aggregate_buckets(bucketed, [], order_by, {name: sum_preceding("1")}),
        n_rows,
    )
