"""Streaming jobs that ingest pages from archives and upsert published lines into the page table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.page_table import (
    FIELDS_SCHEMA,
    REVISION_ORDER,
    QUARANTINE_SCHEMA,
    get_latest_revisions,
    split_by_validity,
)
from pagemill.operators.parsing import PAGE_FIELDS
from pagemill.scratch import frees_scratch, materialize, materialize_and_count
from pagemill.sources.archives import scan_pages
from pagemill.sources.files import list_files
from pagemill.sources.filesystem import make_folder, qualify_path
from pagemill.sources.stored_table import KeyedTable, StoredTable
from pagemill.sources.streams import stream_files, stream_rows
from pagemill.streaming.job import StreamJob

_FILE_EVENT_SCHEMA = "name string, path string, n_bytes bigint"


class ArchiveIngest(StreamJob):
    """Ingest each archive that arrives in ``staging`` into the ``pages`` table exactly once.

    Files must appear atomically, for example through a rename. Invalid archives are quarantined:
    they are recorded in the ``archives`` table with their ``fault`` and never read again.
    """

    def __init__(self, spark: SparkSession, folder: str, staging: str):
        super().__init__(spark, folder)
        self.staging = qualify_path(spark, staging)
        self._notices = qualify_path(spark, f"{folder}/overlooked")
        pages_schema = "archive string, page_no bigint, page string"
        archives_schema = "archive string, n_bytes bigint, fault string"
        self.pages = StoredTable(spark, f"{folder}/pages", pages_schema)
        self.archives = StoredTable(spark, f"{folder}/archives", archives_schema)

    def transform(self) -> DataFrame:
        file_events_df = stream_rows(self.spark, self._notices, _FILE_EVENT_SCHEMA)
        return stream_files(self.spark, self.staging).union(file_events_df)

    @frees_scratch
    def sweep(self) -> None:
        """Write a file event for each new empty or hidden file, as the file source skips these."""
        make_folder(self._notices)
        recorded_df = self.spark.read.schema(_FILE_EVENT_SCHEMA).parquet(self._notices)
        skipped_df = list_files(self.spark, self.staging).filter(
            "n_bytes = 0 OR name RLIKE '^[._]'"
        )
        new_files_df = skipped_df.join(recorded_df, "name", "left_anti").select(
            *recorded_df.columns
        )
        new_files_df, n_new_files = materialize_and_count(new_files_df, "overlooked")
        if n_new_files:
            new_files_df.write.mode("append").parquet(self._notices)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        archives_table = self.archives.for_batch(batch_id)
        files_df = batch_df.dropDuplicates(["name"])
        new_files_df = files_df.join(
            archives_table.read().selectExpr("archive AS name"), "name", "left_anti"
        )
        scan = scan_pages(materialize(new_files_df, "landed"))
        self.pages.for_batch(batch_id).append(scan.records)
        archives_table.append(scan.archives)

    def result(self) -> DataFrame:
        """Return each archive's ``status`` with the count and CRC-32 sum of its stored pages."""
        pages_by_archive = self.pages.read().groupBy("archive")
        totals_df = pages_by_archive.agg(
            F.expr("count(*) AS n_pages"), F.expr("sum(crc32(page)) AS crc_sum")
        )
        statuses_df = self.archives.read().selectExpr(
            "archive", "if(fault IS NULL, 'loaded', 'quarantined') AS status"
        )
        return statuses_df.join(totals_df, "archive", "left").fillna(0)


class PageUpsert(StreamJob):
    """Upsert the latest revision of each page from a stream of ``stored_pages`` rows.

    The table ranks each page's rows by revision on read, so a micro-batch needs no lookup against
    earlier ones, and a late-arriving older revision never replaces a newer one.
    """

    inputs = ("stored_pages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{FIELDS_SCHEMA}, file_name string, line_no bigint"
        self.pages = KeyedTable.at(
            spark, f"{folder}/pages", schema, ["page_id"], REVISION_ORDER
        )
        self.quarantine = KeyedTable.at(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["file_name", "line_no"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_by_validity(batch_df)
        self.quarantine.for_batch(batch_id).upsert(invalid_df)
        self.pages.for_batch(batch_id).upsert(
            get_latest_revisions(valid_df, [*PAGE_FIELDS, *REVISION_ORDER])
        )

    def result(self) -> DataFrame:
        return self.pages.read()
