"""Read compressed dump archives into DataFrames of numbered lines or pages.

Archives are read in byte ranges, so even a single large archive is processed in parallel across
the cluster. Per-range summaries are then used to number the records within each archive and to
validate it: a valid archive is one or more complete bzip2 streams with correct checksums. The text
is stored bucketed by range, so only the summaries are shuffled.

A record belongs to the range in which it starts, and that range's task reads ahead a limited
amount to complete it. If the limit is exceeded, the summaries of later ranges show whether the
record is ever terminated. Only then is the range re-read without a limit. An unclosed page
therefore triggers no extra read, while closed pages of any length are returned in full.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.markers import PAGE_END, PAGE_START, flatten_page, page_bodies
from pagemill.functions.text import split_lines
from pagemill.scratch import materialize, materialize_and_measure, materialize_bucketed
from pagemill.sources.bzip2 import (
    HEADER,
    HEADER_BITS,
    SIGNATURE,
    RangeIntegrityCheck,
    iter_segments,
)
from pagemill.sources.filesystem import open_file
from pagemill.sources.tasks import ByteRanges, split_into_byte_ranges, flat_map_rows

# First-pass read-ahead limit, in decompressed bytes past the range per compressed byte in it.
READ_AHEAD_FACTOR = 8

_RANGE_KEYS = ["archive", "start"]
_RANGE_SCHEMA = """
    archive string, start bigint, text string,
    summary struct<
        n_bytes: bigint, has_signature: boolean, verified_bits: bigint, n_blocks: bigint,
        fold: bigint, expected_fold: bigint, has_boundary: boolean, gave_up: boolean,
        checked_at: timestamp>"""

# Must be longer than any delimiter, so that a delimiter spanning two blocks is still matched.
_OVERLAP_BYTES = 16


@dataclass(frozen=True)
class _Delimiters:
    """Record delimiters: ``boundary`` matches between records; each record contains ``opening``."""

    boundary: bytes
    opening: bytes = b""


_LINE_DELIMITERS = _Delimiters(rb"\n|\r(?=[^\n])")
_PAGE_DELIMITERS = _Delimiters(
    rb"[\r\n]" + PAGE_END.encode() + rb"[\r\n]", PAGE_START.encode()
)


@dataclass
class _RangeSummary(RangeIntegrityCheck):
    """Integrity check for a range, extended with record boundary flags.

    ``has_boundary`` is set if a record from an earlier range can end in this one. ``gave_up`` is
    set if the read-ahead limit was exceeded before the range's last record ended.
    """

    has_boundary: bool = False
    gave_up: bool = False


class ArchiveScan(NamedTuple):
    """Scan result: the ``records`` of valid archives, and one row per file in ``archives``.

    ``archives`` has ``archive``, ``n_bytes``, ``n_records``, ``checked_at`` and ``fault``, which
    is 'empty', 'not_bzip2', 'corrupt' or null for a valid archive.
    """

    records: DataFrame
    archives: DataFrame

    @property
    def sound(self) -> DataFrame:
        """The valid archives, including those without records."""
        return self.archives.filter("fault IS NULL").drop("fault")

    @property
    def unsound(self) -> DataFrame:
        """The archives that failed validation, with the failure reason."""
        return self.archives.filter("fault IS NOT NULL").select(
            "archive", "n_bytes", "fault"
        )


def _iter_range_data(
    file: NativeFile, piece: dict, summary: _RangeSummary, boundary: re.Pattern
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(data, in_range)`` for the range, then read ahead to the next record boundary."""
    overlap = b""
    remaining_bytes = piece["max_bytes_ahead"] or math.inf
    for segment in iter_segments(file, piece["start"], piece["stop"]):
        data = segment.data or b""
        if segment.start_bit < 8 * piece["stop"]:
            summary.add(segment)
            yield data, True
        elif match := boundary.search(overlap + data):
            yield data[: match.end() - len(overlap)], False
            return
        elif (remaining_bytes := remaining_bytes - len(data)) < 0:
            summary.gave_up = True
            yield data, False
            return
        else:
            overlap = (overlap + data)[-_OVERLAP_BYTES:]
            yield data, False


def _iter_record_chunks(
    file: NativeFile, piece: dict, summary: _RangeSummary, delimiters: _Delimiters
) -> Iterator[bytearray]:
    """Yield chunks of complete records.

    Text before a range's first boundary is skipped because it belongs to the previous range.
    """
    boundary = re.compile(delimiters.boundary)
    last_boundary = re.compile(b".*(?:" + delimiters.boundary + b")", re.DOTALL)
    buffer = bytearray()
    started = piece["start"] == 0
    bytes_ahead = 0
    for data, in_range in _iter_range_data(file, piece, summary, boundary):
        search_start = max(0, len(buffer) - _OVERLAP_BYTES)
        buffer += data
        bytes_ahead += 0 if in_range else len(data)
        if not started and (match := boundary.search(buffer)):
            del buffer[: match.end()]
            started = summary.has_boundary = True
        if not started and bytes_ahead > _OVERLAP_BYTES:
            return
        if started and (match := last_boundary.match(buffer, search_start)):
            yield buffer[: match.end()]
            del buffer[: match.end()]
        if not started or delimiters.opening not in buffer:
            del buffer[:-_OVERLAP_BYTES]
    if (
        buffer
        and not summary.gave_up
        and boundary.search(buffer[-_OVERLAP_BYTES:] + b"\n")
    ):
        summary.has_boundary = True
        if started:
            yield buffer


def _decode_text(data: bytearray) -> str:
    """Decode UTF-8, replacing invalid bytes and normalizing line endings to LF."""
    if b"\r" in data:
        data = data.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    return data.decode("utf-8", "replace")


def _read_range(delimiters: _Delimiters | None, piece: dict) -> Iterator[dict]:
    """Yield a range's text rows, then its summary row. Without delimiters, yield only the summary."""
    key = {"archive": piece["name"], "start": piece["start"]}
    range_summary = _RangeSummary()
    with open_file(piece["path"]) as file:
        header = file.read_at(4, 0)
        if HEADER.match(header) and delimiters:
            for chunk in _iter_record_chunks(file, piece, range_summary, delimiters):
                yield key | {"text": _decode_text(chunk)}
        elif HEADER.match(header):
            for segment in iter_segments(file, piece["start"], piece["stop"]):
                if segment.start_bit >= 8 * piece["stop"]:
                    break
                range_summary.add(segment)
    summary = asdict(range_summary) | {
        "n_bytes": piece["stop"] - piece["start"],
        "has_signature": header.startswith(SIGNATURE),
        "checked_at": datetime.now(UTC),
    }
    yield key | {"summary": summary}


def _read_ranges(
    ranges: ByteRanges, delimiters: _Delimiters | None, to_the_end: bool
) -> DataFrame:
    limit = (
        "NULL"
        if to_the_end
        else f"{READ_AHEAD_FACTOR} * (stop - start) + {_OVERLAP_BYTES}"
    )
    ranges_df = ranges.dealt().selectExpr("*", f"bigint({limit}) AS max_bytes_ahead")
    return flat_map_rows(
        ranges_df, partial(_read_range, delimiters), _RANGE_SCHEMA, batch_rows=16
    )


def _rotate_right_sql(checksum: str, n_bits: str) -> str:
    doubled = f"{checksum} | shiftleft({checksum}, 32)"
    return f"(shiftright({doubled}, int(({n_bits}) % 32)) & {0xFFFFFFFF})"


def _validate_ranges(ranges: DataFrame) -> DataFrame:
    """Add each archive's ``fault`` and record counts to its range summaries.

    The input is small, with one row per multi-megabyte range.
    """
    archive_window = "OVER (PARTITION BY archive)"
    running_window = (
        "OVER (PARTITION BY archive ORDER BY start ROWS UNBOUNDED PRECEDING)"
    )
    # Rotate each range's checksum back to the start of the file so they can be combined with XOR.
    range_crc = _rotate_right_sql("fold", "blocks_before + n_blocks")
    expected_crc = _rotate_right_sql("expected_fold", "blocks_before")
    fault = f"""CASE
        WHEN n_bytes = 0 THEN 'empty'
        WHEN NOT has_signature THEN 'not_bzip2'
        WHEN count(expected_fold) {archive_window} = 0
            OR sum(8 * n_bytes - verified_bits) {archive_window} != {HEADER_BITS}
            OR count_if({expected_crc} != fold_before) {archive_window} > 0 THEN 'corrupt' END"""
    return (
        ranges.selectExpr(
            "*",
            f"sum(n_blocks) {running_window} - n_blocks AS blocks_before",
            f"sum(n_records) {running_window} - n_records AS records_before",
        )
        .selectExpr(
            "*", f"bit_xor({range_crc}) {running_window} ^ {range_crc} AS fold_before"
        )
        .selectExpr(
            "*",
            f"{fault} AS fault",
            f"sum(n_records) {archive_window} AS archive_records",
        )
    )


def _aggregate_by_archive(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy("archive", "fault").agg(
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("sum(if(fault IS NULL, n_records, 0)) AS n_records"),
        F.expr("max(checked_at) AS checked_at"),
    )


def _materialize_records(
    text_df: DataFrame,
    split: Callable[[str], Column],
    transform: Callable[[str], Column],
    n_tasks: int,
) -> DataFrame:
    """Split text into records without a shuffle, and materialize them with the range summaries.

    Each range is read sequentially by one task, so its row IDs are consecutive and its summary
    row has the highest. Materializing the rows keeps these IDs stable.
    """
    rows = (
        text_df.select(
            "archive",
            "start",
            "summary",
            F.explode_outer(split("text")).alias("record"),
        )
        .filter("record IS NOT NULL OR summary IS NOT NULL")
        .withColumns(
            {"record": transform("record"), "row_id": F.monotonically_increasing_id()}
        )
    )
    return materialize_bucketed(rows, "decompressed", n_tasks, _RANGE_KEYS)


def _summarize_ranges(rows: DataFrame, pass_no: int) -> DataFrame:
    return rows.groupBy(*_RANGE_KEYS).agg(
        F.lit(pass_no).alias("reading"),
        F.expr("count(*) - 1 AS n_records"),
        F.expr("min(row_id) AS first_row_id"),
        *(
            F.max(f"summary.{name}").alias(name)
            for name in rows.schema["summary"].dataType.names
        ),
    )


def _number_records(
    rows: DataFrame, pass_no: int, validated_df: DataFrame
) -> DataFrame:
    offsets_df = validated_df.filter(
        f"fault IS NULL AND reading = {pass_no}"
    ).selectExpr(
        *_RANGE_KEYS, "records_before - first_row_id AS shift", "archive_records"
    )
    return (
        rows.filter("record IS NOT NULL")
        .join(offsets_df.hint("shuffle_hash"), _RANGE_KEYS)
        .selectExpr(
            "archive", "row_id + shift AS record_no", "archive_records", "record"
        )
    )


def _scan(
    ranges: ByteRanges,
    delimiters: _Delimiters,
    split: Callable[[str], Column],
    transform: Callable[[str], Column],
) -> ArchiveScan:
    """Read the records of all ranges and number them without sorting."""

    def read(target_ranges: ByteRanges, to_the_end: bool) -> DataFrame:
        text_df = _read_ranges(target_ranges, delimiters, to_the_end)
        return _materialize_records(text_df, split, transform, target_ranges.n_tasks)

    passes = [read(ranges, to_the_end=False)]
    summaries_df = _summarize_ranges(passes[0], 0)
    last_boundary_range = "max(if(has_boundary, start, 0)) OVER (PARTITION BY archive)"
    is_truncated = (
        f"gave_up AND fault IS NULL AND start < {last_boundary_range} AS is_short"
    )
    validated_df, metrics = materialize_and_measure(
        _validate_ranges(summaries_df).selectExpr("*", is_truncated),
        "ranges",
        short=F.count_if("is_short"),
    )
    if metrics["short"]:
        truncated_df = validated_df.filter("is_short").selectExpr(
            "archive AS name", "start"
        )
        retry_ranges = ranges._replace(
            rows=ranges.rows.join(truncated_df, ["name", "start"], "left_semi")
        )
        passes.append(read(retry_ranges, to_the_end=True))
        complete_df = validated_df.filter("NOT is_short").select(*summaries_df.columns)
        validated_df = materialize(
            _validate_ranges(complete_df.union(_summarize_ranges(passes[1], 1))),
            "ranges",
        )
    record_dfs = (
        _number_records(rows, pass_no, validated_df)
        for pass_no, rows in enumerate(passes)
    )
    return ArchiveScan(
        reduce(DataFrame.union, record_dfs), _aggregate_by_archive(validated_df)
    )


def scan_lines(files_df: DataFrame, range_bytes: int | None = None) -> ArchiveScan:
    """Read archives as ``archive``, ``line_no``, ``n_lines`` (per archive) and ``line``.

    Lines end at LF, CRLF or CR. Invalid UTF-8 is replaced with U+FFFD.
    """
    scan = _scan(
        split_into_byte_ranges(files_df, range_bytes),
        _LINE_DELIMITERS,
        split_lines,
        F.col,
    )
    return scan._replace(
        records=scan.records.toDF("archive", "line_no", "n_lines", "line")
    )


def scan_pages(files_df: DataFrame, range_bytes: int | None = None) -> ArchiveScan:
    """Read archives as ``archive``, ``page_no``, ``n_pages`` (per archive) and ``page``.

    Each closed page is flattened to a single line; text outside pages is dropped.
    """
    scan = _scan(
        split_into_byte_ranges(files_df, range_bytes),
        _PAGE_DELIMITERS,
        page_bodies,
        flatten_page,
    )
    return scan._replace(
        records=scan.records.toDF("archive", "page_no", "n_pages", "page")
    )


def count_pages(files_df: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Return each valid archive's ``n_bytes`` and page count (``n_records``) without storing text."""

    def flag_page(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), True)

    return _scan(
        split_into_byte_ranges(files_df, range_bytes),
        _PAGE_DELIMITERS,
        page_bodies,
        flag_page,
    ).sound


def check_archives(files_df: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Validate archives without storing their text; return ``archive``, ``n_bytes`` and ``fault``."""
    summaries_df = _read_ranges(
        split_into_byte_ranges(files_df, range_bytes), None, to_the_end=False
    )
    ranges_df = summaries_df.selectExpr(
        "archive", "start", "summary.*", "0L AS n_records"
    )
    return _aggregate_by_archive(_validate_ranges(ranges_df)).select(
        "archive", "n_bytes", "fault"
    )
