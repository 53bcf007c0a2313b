"""Write rows to files with caller-specified names.

Each writer runs eagerly and returns a materialized report, so later actions do not repeat the
write.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.scratch import materialize
from pagemill.sources.filesystem import AtomicFileWriter, join_path, outbox

WRITE_REPORT_SCHEMA = """
    name string, path string, origin string, n_records bigint, n_bytes bigint, crc_sum bigint,
    md5 string, written_at timestamp, error_text string"""


class _MixedOriginsError(Exception):
    """Raised when records with different origins map to the same output file."""


def _split_batches_by_name(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(name, slice)`` for each run of consecutive rows with the same name in a batch."""
    for batch in batches:
        name_runs = pc.run_end_encode(batch["name"])
        start = 0
        for name, stop in zip(
            name_runs.values.to_pylist(), name_runs.run_ends.to_pylist()
        ):
            yield name, batch[start:stop]
            start = stop


def _get_data_buffer(records: pa.Array) -> pa.Buffer:
    """Return the concatenated record bytes as a slice of Arrow's contiguous data buffer."""
    records = records.cast(pa.large_binary())
    _, offsets, data = records.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [records.offset, records.offset + len(records)]
    ]
    return data[start:stop] if stop > start else pa.py_buffer(b"")


def _write_file(
    target: AtomicFileWriter, name: str, batches: Iterator[pa.RecordBatch], origin: str
) -> dict:
    metrics = Counter()
    digest = hashlib.md5(usedforsecurity=False)
    with target.create(name) as stream:
        for batch in batches:
            if other_origins := set(batch["origin"].unique().to_pylist()) - {origin}:
                raise _MixedOriginsError(
                    f"{[origin, *other_origins]} would all be written to {name!r}"
                )
            digest.update(data := _get_data_buffer(batch["record"]))
            crc_sum = pc.sum(batch["crc"], min_count=0).as_py()
            metrics.update(
                n_records=len(batch), n_bytes=stream.write(data), crc_sum=crc_sum
            )
    return {
        **metrics,
        "path": join_path(target.folder, name),
        "md5": digest.hexdigest(),
    }


def _write_sorted_partition(
    target: AtomicFileWriter,
    report_errors: bool,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    reports = []
    for name, named_batches in groupby(
        _split_batches_by_name(batches), key=itemgetter(0)
    ):
        file_batches = map(itemgetter(1), named_batches)
        first_batch = next(file_batches)
        origin = first_batch["origin"][0].as_py()
        try:
            report = _write_file(
                target, name, chain([first_batch], file_batches), origin
            )
        except (OSError, ValueError) as error:
            if not report_errors:
                raise
            report = {"error_text": f"{type(error).__name__}: {error}"}
        reports.append(
            report | {"name": name, "origin": origin, "written_at": datetime.now(UTC)}
        )
    yield pa.RecordBatch.from_pylist(reports, schema)


def _write(
    records_df: DataFrame, folder: str, terminator: bytes, report_errors: bool = False
) -> DataFrame:
    schema = StructType.fromDDL(WRITE_REPORT_SCHEMA)
    record_col = F.col("record").cast("binary")
    records_df = records_df.select(
        "name",
        F.col("origin" if "origin" in records_df.columns else "name").alias("origin"),
        F.concat(record_col, F.lit(terminator)).alias("record"),
        F.crc32(record_col).alias("crc"),
    )
    with outbox(records_df.sparkSession, folder) as target:
        write_partition = partial(
            _write_sorted_partition, target, report_errors, to_arrow_schema(schema)
        )
        return materialize(records_df.mapInArrow(write_partition, schema), "written")


def write_lines(
    records_df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    report_errors: bool = False,
) -> DataFrame:
    """Write each ``record`` as an LF-terminated line to the file ``name``, sorted by ``order_by``.

    Files are written atomically and overwrite existing files of the same name. Spark sorts the
    records and tasks stream them out, so no file is held in memory. The optional ``origin`` column
    identifies a file's source; multiple origins for one name raise an error.

    Returns one report row per file. With ``report_errors``, a write failure is recorded in
    ``error_text`` instead of failing the job.
    """
    sorted_df = records_df.repartition("name").sortWithinPartitions(
        F.xxhash64("name"), "name", *order_by
    )
    return _write(sorted_df, folder, b"\n", report_errors)


def write_blobs(blobs_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to a separate file given by ``name``, which must be unique."""
    return _write(blobs_df.selectExpr("name", "content AS record"), folder, b"")
