"""Joins and per-key deduplication that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.scratch import materialize_and_measure
from pagemill.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    can_multiply_rows,
    get_shuffle_partitions,
)

ROWS_PER_SALT = 100_000
# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# More salts than this would replicate dimension rows without improving parallelism.
SALTS_PER_PARTITION = 8

_FIELD_BYTES = 8


def _measure_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` and its size in bytes, materializing it if Spark's estimate is unreliable.

    Spark's estimate assumes that generators and Python functions emit one row per input row.
    """
    if not can_multiply_rows(df):
        return df, estimate_size_bytes(df)
    widths = (
        F.zeroifnull(F.octet_length(df[name].cast("string"))) for name in df.columns
    )
    n_bytes = F.sum(sum(width + _FIELD_BYTES for width in widths))
    materialized, metrics = materialize_and_measure(df, "join-side", bytes=n_bytes)
    return materialized, metrics["bytes"] or 0


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join distinct ``facts``, whose join keys may be skewed, with ``dimension``.

    A small dimension is broadcast. Otherwise each hot key is salted in proportion to its expected
    output row count, and only the dimension rows of hot keys are replicated. ``how`` can be any
    join type that drops unmatched dimension rows.
    """
    on, spark = list(on), facts.sparkSession
    dimension, n_bytes = _measure_size(dimension)
    if n_bytes <= get_broadcast_threshold(spark):
        return facts.join(F.broadcast(dimension), on, how)

    # Counting by key hash handles null keys and bounds the broadcast size for any key length.
    key_hash = F.xxhash64(*on).alias("_key_hash")
    n_facts = "count_if(is_fact)"
    n_matches = "greatest(count_if(NOT is_fact), 1)"
    required_salts = f"ceil({n_facts} / {rows_per_salt} * {n_matches})"
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    hot_keys = (
        facts.select(key_hash, F.lit(True).alias("is_fact"))
        .union(dimension.select(key_hash, F.lit(False)))
        .groupBy("_key_hash")
        .agg(F.expr(f"int(least({required_salts}, {n_facts}, {max_salts})) AS _salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys, metrics = materialize_and_measure(hot_keys, "hot-keys", keys=F.count("*"))
    # The merge hints prevent Spark from broadcasting a side whose size it underestimates.
    if not metrics["keys"]:
        return facts.join(dimension.hint("merge"), on, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_counts.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = add_salt(facts, F.pmod(F.hash(*facts.columns), n_salts))
    salted_dimension = add_salt(dimension, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(salted_dimension.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest.

    Uses an aggregate rather than a ranking window, so each task shuffles at most one row per key.
    ``count_as`` adds a column with the number of input rows for the key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    count_cols = [F.count("*").alias(count_as)] if count_as else []
    deduplicated = df.groupBy(*keys).agg(max_row, *count_cols)
    return deduplicated.select(*keys, "_winner.*", *([count_as] if count_as else []))
