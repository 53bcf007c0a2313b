"""File-based Structured Streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pagemill.functions.names import base_name
from pagemill.session import with_settings
from pagemill.sources.filesystem import make_folder, qualify_path
from pagemill.sources.tables import SCHEMAS

# By default, the file source ignores files over a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _create_stream_reader(
    spark: SparkSession, folder: str, conf: dict[str, int]
) -> DataStreamReader:
    make_folder(qualify_path(spark, folder))
    # Cap listing parallelism: by default Spark launches a task per new file just to get its size.
    n_cores = spark.sparkContext.defaultParallelism
    listing_conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    return with_settings(spark, listing_conf | conf).readStream.option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )


def stream_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream rows from the Parquet files in ``folder`` and its subdirectories."""
    return (
        _create_stream_reader(spark, folder, {})
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the input table ``table_name`` from ``folder`` using its declared schema."""
    return stream_rows(spark, folder, SCHEMAS[table_name])


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metadata (``name``, ``path``, ``n_bytes``) of files arriving in ``folder``.

    File contents are not read. Spark skips empty and hidden files.
    """
    reader = _create_stream_reader(
        spark, folder, {"spark.sql.files.openCostInBytes": 1}
    )
    files_df = reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA)
    return files_df.select(
        base_name("path").alias("name"), "path", F.col("length").alias("n_bytes")
    )
