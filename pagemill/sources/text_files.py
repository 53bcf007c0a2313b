"""Read published text files in parallel by byte range. LF is the only line terminator.

Unlike Spark's text source, these readers accept any file name and track line numbers.
"""

import io
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.scratch import materialize
from pagemill.sources.filesystem import BUFFER_BYTES, open_file
from pagemill.sources.tasks import split_into_byte_ranges, flat_map_rows

_LINE_COUNT_SCHEMA = (
    "name string, path string, start bigint, stop bigint, n_lines bigint"
)


def _iter_line_chunks(piece: dict) -> Iterator[bytes]:
    """Yield chunks of whole lines that start within a byte range, without the trailing LF."""
    with open_file(piece["path"]) as file:
        position = file.seek(max(piece["start"] - 1, 0))
        reader = io.BufferedReader(file)
        if piece["start"]:
            position += len(reader.readline(piece["stop"] - position))
        while chunk := reader.read(max(0, min(BUFFER_BYTES, piece["stop"] - position))):
            if not chunk.endswith(b"\n"):
                chunk += reader.readline()
            position += len(chunk)
            yield chunk.removesuffix(b"\n")


def _checksum_range(piece: dict) -> Iterator[dict]:
    n_lines = crc_sum = 0
    for chunk in _iter_line_chunks(piece):
        lines = chunk.split(b"\n")
        n_lines += len(lines)
        crc_sum += sum(map(zlib.crc32, lines))
    yield {"name": piece["name"], "n_lines": n_lines, "crc_sum": crc_sum}


def compute_line_checksums(
    files_df: DataFrame, range_bytes: int | None = None
) -> DataFrame:
    """Return the line count and the sum of per-line CRC-32 values for each file ``name``."""
    ranges_df = split_into_byte_ranges(files_df, range_bytes).dealt()
    checksums_df = flat_map_rows(
        ranges_df, _checksum_range, "name string, n_lines bigint, crc_sum bigint"
    )
    return checksums_df.groupBy("name").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("crc_sum").alias("crc_sum")
    )


def _count_lines(piece: dict) -> Iterator[dict]:
    yield piece | {
        "n_lines": sum(chunk.count(b"\n") + 1 for chunk in _iter_line_chunks(piece))
    }


def _iter_numbered_chunks(piece: dict) -> Iterator[dict]:
    first_line_no = piece["first_no"]
    for chunk in _iter_line_chunks(piece):
        yield {
            "name": piece["name"],
            "first_no": first_line_no,
            "text": chunk.decode("utf-8", "replace"),
        }
        first_line_no += chunk.count(b"\n") + 1


def read_lines(files_df: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Read UTF-8 files into rows of ``name``, ``line_no`` and ``line``.

    A first pass counts the lines in each range, so lines are numbered without shuffling the text.
    """
    ranges = split_into_byte_ranges(files_df, range_bytes)
    counts_df = flat_map_rows(ranges.dealt(), _count_lines, _LINE_COUNT_SCHEMA)
    offset_sql = (
        "sum(n_lines) OVER (PARTITION BY name ORDER BY start) - n_lines AS first_no"
    )
    ranges = ranges._replace(
        rows=materialize(counts_df.selectExpr("*", offset_sql), "ranges")
    ).dealt()
    chunks_df = flat_map_rows(
        ranges, _iter_numbered_chunks, "name string, first_no bigint, text string", 16
    )
    lines_df = chunks_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    return lines_df.selectExpr("name", "first_no + place AS line_no", "line")
