"""The loader's raw input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per response to a directory index request.
    "index_pages": """
        listing_id bigint, mirror string, base_url string, fetched_at timestamp,
        content_type string, body binary""",
    # One row per compressed archive, with its raw bytes.
    "archive_files": "archive string, modified_at timestamp, content binary",
    # The server response to each download attempt for an archive.
    "server_replies": "archive string, attempt int, content_type string, raises boolean",
    # The server response to each range request that resumes an archive download.
    "range_replies": """
        archive string, attempt bigint, content_type string, honours_range boolean,
        break_at bigint""",
    # One row per partial download.
    "partial_files": "archive string, modified_at timestamp, content binary",
    # Manually specified archive names.
    "work_list": "pos bigint, archive string",
    # One row per line of a decompressed archive. Rows may be duplicated or missing.
    "dump_lines": "archive string, line_no bigint, line string",
    # One row per line of a published file.
    "stored_pages": "file_name string, line_no bigint, page string",
    # One row per download attempt. May contain duplicates.
    "transfers": """
        transfer_id bigint, run_id bigint, slot int, worker string, mirror string,
        base_url string, archive string, attempt int, started_at timestamp,
        finished_at timestamp, content_type string, n_bytes bigint, error_text string,
        logged_at timestamp""",
    # One row per file or directory in the filesystem inventory.
    "store_files": "path string, is_dir boolean, length bigint, modified_at timestamp",
    # One row per standalone local file.
    "local_files": "path string, content binary",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
