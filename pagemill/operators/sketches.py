"""Mergeable sketches for quantiles, distinct counts, frequent items and set membership."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.stored_table import StoredTable

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A HyperLogLog sketch has 2 ** 14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Estimate percentiles of ``value_col``.

    Returns one row per group and ``percent``, with the group's exact row count in ``count_as``.
    """
    fractions = [percent / 100 for percent in percents]
    groups = df.groupBy(*keys).agg(
        F.count("*").alias(count_as),
        F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percents)), "estimates")).alias(
        "percent", value_col
    )
    return groups.select("*", pairs).select(*keys, "percent", count_as, value_col)


def build_hll_sketch(value_col: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value_col, HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)), F.lit(0))


def _summarize_misra_gries(
    n_counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of one partition, using at most ``n_counters`` counters.

    A final row with a null ``item`` holds the partition's total item count.
    """
    counters = pa.table({"item": pa.array([], "string"), "n": pa.array([], "int64")})
    n_items = 0
    for batch in batches:
        n_items += len(batch)
        batch_counts = pa.table(
            pc.value_counts(batch["item"]).flatten(), schema=counters.schema
        )
        merged = pa.concat_tables([counters, batch_counts]).group_by(
            "item", use_threads=False
        )
        counters = merged.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        if len(counters) > n_counters:
            decrement = counters["n"].sort("descending")[n_counters]
            counters = counters.set_column(
                1, "n", pc.subtract(counters["n"], decrement)
            )
            counters = counters.filter(pc.greater(counters["n"], 0))
    yield from counters.to_batches()
    yield pa.record_batch([[None], [n_items]], schema=counters.schema)


def find_frequent_items(
    df: DataFrame, item_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Find strings that make up at least ``min_share`` of the rows, each with a count ``estimate``.

    Each task emits one Misra-Gries summary, so the long tail is never shuffled. Estimates never
    overcount, and undercount by at most ``max_error`` of the rows. Items within ``max_error`` of
    the threshold may be returned as false positives.
    """
    n_counters = math.ceil(1 / max_error)
    items = df.select(F.col(item_col).alias("item")).dropna()
    summaries, metrics = materialize_and_measure(
        items.mapInArrow(
            partial(_summarize_misra_gries, n_counters), "item string, n bigint"
        ),
        "frequent-items",
        rows=F.expr("sum(if(item IS NULL, n, 0))"),
    )
    return (
        summaries.dropna()
        .groupBy(F.col("item").alias(item_col))
        .agg(F.sum("n").alias("estimate"))
        .filter(F.col("estimate") >= (min_share - max_error) * (metrics["rows"] or 0))
    )


class BloomFilterTable:
    """A blocked Bloom filter stored as a table, so no single process has to hold it in memory.

    Each string sets two bits in each of the four 64-bit words of one block. At 16 strings per
    block, the filter uses at most 2.5 bytes per string, with a false positive rate of about 0.15%.
    """

    TEXTS_PER_BLOCK = 16
    _WORDS = [f"word_{index}" for index in range(4)]

    def __init__(self, spark: SparkSession, folder: str):
        columns = ["n_blocks", "block", *self._WORDS]
        self._blocks = StoredTable(
            spark, folder, ", ".join(f"{name} bigint" for name in columns)
        )

    def build(self, df: DataFrame, text_col: str) -> None:
        """Build the filter from ``text_col``, overwriting any existing filter."""
        n_blocks = max(1, math.ceil(df.count() / self.TEXTS_PER_BLOCK))
        words = [F.bit_or(f"mask_{word}").alias(word) for word in self._WORDS]
        blocks = (
            self._masks(df.select(text_col), text_col, n_blocks)
            .groupBy("block")
            .agg(*words)
        )
        self._blocks.overwrite(blocks.withColumn("n_blocks", F.lit(n_blocks)))

    def probe(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Replace ``text_col`` with the membership flag ``output_col`` (no false negatives)."""
        blocks = self._blocks.read()
        first_row = blocks.select("n_blocks").first()
        masks = materialize(
            self._masks(df, text_col, first_row.n_blocks if first_row else 1), "probes"
        )
        all_set = " AND ".join(
            f"({word} & mask_{word}) <=> mask_{word}" for word in self._WORDS
        )
        other_cols = [name for name in df.columns if name != text_col]
        probed = skew_join(masks, blocks, ["block"], "left")
        return probed.selectExpr(*other_cols, f"{all_set} AS {output_col}")

    def _masks(self, df: DataFrame, text_col: str, n_blocks: int) -> DataFrame:
        def bit_expr(index: int) -> str:
            return (
                f"shiftleft(1L, int(shiftright(xxhash64(text_hash), {6 * index}) & 63))"
            )

        masks = [
            f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)} AS mask_{w}"
            for i, w in enumerate(self._WORDS)
        ]
        hashed = df.withColumn("text_hash", F.xxhash64(text_col)).drop(text_col)
        return hashed.selectExpr("*", f"pmod(text_hash, {n_blocks}) AS block", *masks)
