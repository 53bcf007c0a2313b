"""Partitioning and mapping helpers for workloads where row size does not reflect compute cost."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.session import estimate_size_bytes

MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 128 << 20
TASKS_PER_CORE = 4
RANGES_PER_TASK = 4
MAX_TASKS = 100_000
# Spark's default minimum file split size.
MIN_SCAN_BYTES = 4 << 20


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Apply ``func`` to each row on the executors and flatten the results into a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(
            func(row) for batch in batches for row in batch.to_pylist()
        )
        for output_rows in batched(results, batch_rows):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core, as Spark would otherwise pack tiny rows together."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, task_bytes: int) -> DataFrame:
    """Repartition to one task per ``task_bytes`` if Spark would scan ``df`` on only a few cores.

    Intended for highly compressed rows that are expensive to process. Large inputs are not
    shuffled.
    """
    n_bytes = 0 if df.isStreaming else estimate_size_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // task_bytes
    )
    n_scan_tasks = n_bytes // MIN_SCAN_BYTES + 1
    return df.repartition(n_tasks) if n_tasks >= 2 * n_scan_tasks else df


class ByteRanges(NamedTuple):
    """Byte ranges (``name``, ``path``, ``start``, ``stop``) and the task count for reading them."""

    rows: DataFrame
    n_tasks: int

    def dealt(self) -> DataFrame:
        """Return the ranges hash-partitioned by ``name`` and ``start``."""
        return self.rows.repartition(self.n_tasks, "name", "start")


def split_into_byte_ranges(
    files_df: DataFrame, range_bytes: int | None = None
) -> ByteRanges:
    """Split files into ``[start, stop)`` byte ranges to balance tasks regardless of file size.

    An empty file produces a single range.
    """
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    total_bytes = files_df.agg(F.sum("n_bytes")).first()[0] or 0
    task_bytes = min(
        MAX_TASK_BYTES, max(MIN_TASK_BYTES, total_bytes // (TASKS_PER_CORE * n_cores))
    )
    range_bytes = range_bytes or task_bytes // RANGES_PER_TASK
    start_sql = (
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {range_bytes}L)) AS start"
    )
    ranges_df = files_df.selectExpr("name", "path", "n_bytes", start_sql).selectExpr(
        "name", "path", "start", f"least(start + {range_bytes}, n_bytes) AS stop"
    )
    return ByteRanges(
        ranges_df, min(MAX_TASKS, max(n_cores, math.ceil(total_bytes / task_bytes)))
    )
