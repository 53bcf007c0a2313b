"""Build the input tables for the other jobs from the files written by ingestion runs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.sources.archives import scan_lines
from pagemill.sources.files import list_files, walk
from pagemill.sources.filesystem import qualify_path
from pagemill.sources.text_files import read_lines


def stored_pages(spark: SparkSession, store: str) -> DataFrame:
    """Read all lines of the files published in ``store``, with file names and line numbers."""
    return read_lines(list_files(spark, store)).toDF("file_name", "line_no", "page")


def dump_lines(spark: SparkSession, staging: str) -> DataFrame:
    """Read all lines of the valid archives in ``staging``."""
    return scan_lines(list_files(spark, staging)).records.select(
        "archive", "line_no", "line"
    )


def store_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List ``folders`` recursively, replacing each folder's path prefix with its mapping key."""

    def list_entries(display_prefix: str, folder: str) -> DataFrame:
        relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder)) + 1))
        path = F.concat(F.lit(display_prefix.rstrip("/")), relative_path).alias("path")
        length = F.col("n_bytes").alias("length")
        return walk(spark, folder).select(path, "is_dir", length, "modified_at")

    return reduce(DataFrame.union, (list_entries(*item) for item in folders.items()))
