"""Materialize intermediate results on shared storage.

Jobs truncate lineage by writing Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, these
tables survive executor loss. They also give the optimizer accurate sizes and allow column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagemill.session import (
    applied,
    get_input_bytes,
    is_partition_coalescing_enabled,
    get_shuffle_partitions,
)
from pagemill.sources.filesystem import exists, resolve_filesystem, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MIN_FILE_BYTES = 4 << 20

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Without concurrent writers, a task sorts its rows by bucket even if it writes only one bucket.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Paths of the intermediate tables written by the innermost running ``frees_scratch`` job.
_temp_folders: ContextVar[list[str]] = ContextVar("written")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage without creating the folder."""
    return qualify_path(
        spark, f"{_get_scratch_root(spark)}/pagemill-{label}-{uuid.uuid4().hex}"
    )


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, registered for cleanup by the running ``frees_scratch`` job."""
    folder = new_scratch_path(spark, label)
    _temp_folders.get([]).append(folder)
    return folder


def _coalesce_small_output(rows: DataFrame) -> DataFrame:
    """Repartition a small table to avoid writing one tiny file per shuffle partition.

    This is only needed when adaptive query execution (AQE) is not coalescing partitions.
    """
    spark = rows.sparkSession
    if is_partition_coalescing_enabled(spark):
        return rows
    n_files = max(
        spark.sparkContext.defaultParallelism, get_input_bytes(rows) // MIN_FILE_BYTES
    )
    return (
        rows.repartition(n_files)
        if 2 * n_files < get_shuffle_partitions(spark)
        else rows
    )


def _write_and_read_back(
    rows: DataFrame, folder: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    rows = _coalesce_small_output(rows)
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    with applied(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return materialized_df, observation.get if metrics else {}


def _delete_folder(folder: str) -> None:
    if exists(folder):
        filesystem, path = resolve_filesystem(folder)
        filesystem.delete_dir(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that scans the result."""
    return materialize_and_measure(rows, label)[0]


def materialize_and_measure(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the aggregate expressions ``metrics`` in the same pass."""
    return _write_and_read_back(rows, new_temp_path(rows.sparkSession, label), metrics)


def materialize_bucketed(
    rows: DataFrame, label: str, n_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so a join on them shuffles only the other side.

    ``rows`` should already be hash-partitioned to match, so that each bucket is one file. Spark
    reads bucketing metadata only from its catalog, so the table is registered there until the
    returned DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"pagemill_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, *keys).option(
        "path", new_temp_path(spark, label)
    )
    with applied(spark, _SHUFFLE_CLEANUP_SETTINGS | _CONCURRENT_WRITER_SETTINGS):
        writer.saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_and_measure(
        rows, label, rows=F.expr("count(*)")
    )
    return materialized_df, metrics["rows"]


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``job`` to delete its intermediate tables on return, except those its result reads.

    The enclosing job, if any, takes ownership of the remaining tables. If ``job`` fails, all of its
    intermediate tables are deleted.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        token = _temp_folders.set(job_folders := [])
        try:
            result = job(*args, **kwargs)
        except Exception:
            for folder in job_folders:
                # Tasks may still be writing, and a cleanup error must not mask the job's error.
                with suppress(OSError):
                    _delete_folder(folder)
            raise
        finally:
            _temp_folders.reset(token)
        input_files = result.inputFiles() if isinstance(result, DataFrame) else []
        referenced_folders = {path.split("/")[-2] for path in input_files}
        for folder in job_folders:
            if folder.split("/")[-1] in referenced_folders:
                _temp_folders.get([]).append(folder)
            else:
                _delete_folder(folder)
        return result

    return wrapper


class IterationState:
    """Checkpointed state of an iterative job. Each save deletes this instance's last checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._previous: str | None = None

    def save(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next state and evaluate ``metrics`` in the same pass."""
        folder = new_temp_path(rows.sparkSession, self._label)
        result = _write_and_read_back(rows, folder, metrics)
        if self._previous:
            _delete_folder(self._previous)
        self._previous = folder
        return result
