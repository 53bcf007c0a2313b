"""Ingestion pipeline: discover archives, download them, and publish their pages one per line.

Each phase is one Spark job over all archives and persists a report. An archive is recorded in the
ledger only after all of its files are published, so a load can be interrupted and safely rerun.
"""

import time
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.units import elapsed_ms, bytes_to_mib
from pagemill.operators import discovery, slots
from pagemill.operators.publishing import Layout, republish_archives
from pagemill.operators.running import numbered
from pagemill.operators.skew import get_max_row_per_key, skew_join
from pagemill.operators.store_checks import find_unstored_archives
from pagemill.scratch import frees_scratch, materialize, materialize_and_count
from pagemill.sources.archives import ArchiveScan, scan_pages
from pagemill.sources.downloads import (
    RetryPolicy,
    Transport,
    downloads_to_transfers,
    download_archives,
    download_indexes,
)
from pagemill.sources.files import list_files, with_md5
from pagemill.sources.stored_table import StoredTable, save_table
from pagemill.sources.tables import SCHEMAS
from pagemill.sources.text_files import compute_line_checksums

_LEDGER_SCHEMA = """
    archive string, run_id bigint, n_pages bigint, n_parts bigint, crc_sum bigint,
    finished_at timestamp, modified_at timestamp, parts array<struct<name: string, md5: string>>,
    max_pages bigint, always_numbered boolean"""


@frees_scratch
def refresh_indexes(
    sites: DataFrame, folder: str, transport: Transport = Transport()
) -> DataFrame:
    """Fetch the index for each ``mirror`` and ``base_url`` and append it to the ``folder`` table.

    Returns all responses fetched so far, in the format of the ``index_pages`` table.
    """
    table = StoredTable(
        sites.sparkSession, folder, f"{SCHEMAS['index_pages']}, error_text string"
    )
    next_id = table.read().selectExpr("coalesce(max(listing_id) + 1, 0)").first()[0]
    responses, _ = numbered(
        download_indexes(sites, transport), ["fetched_at", "base_url"], "place"
    )
    table.append(responses.withColumn("listing_id", F.col("place") + next_id))
    return table.read()


def _assign_slots(manifest: DataFrame, n_slots: int) -> DataFrame:
    work_items = manifest.selectExpr(
        "archive", "url", "listed_at AS modified_at", "listing_id", "pos", "size_bytes"
    )
    return slots.assign_contiguous_slots(work_items, ["listing_id", "pos"], n_slots)


def plan_load(missing: DataFrame, n_slots: int = slots.N_SLOTS) -> DataFrame:
    """Return the size and assigned work slot for each manifest row in ``missing``."""
    return _assign_slots(missing, n_slots).select(
        "archive",
        "work_no",
        "slot",
        F.concat_ws(" ", "slot", "archive").alias("label"),
        bytes_to_mib("size_bytes").alias("size_mib"),
    )


@frees_scratch
def download_as_planned(
    missing: DataFrame,
    folder: str,
    n_slots: int = slots.N_SLOTS,
    retry: RetryPolicy = RetryPolicy(),
    transport: Transport = Transport(),
) -> DataFrame:
    """Download the archives in the ``missing`` manifest to ``<folder>/staging`` in plan order.

    The plan is first saved to ``<folder>/plan``. Each slot finishes all attempts for one archive
    before starting the next. Returns the ``<folder>/attempts`` table, which records the actual
    slot and timing of each attempt.
    """
    plan = save_table(_assign_slots(missing, n_slots), f"{folder}/plan")
    sequential_retry = replace(retry, one_by_one=True)
    downloads = download_archives(
        plan, f"{folder}/staging", sequential_retry, transport, n_slots
    )
    attempts = downloads.selectExpr("archive", "slot", "url", "inline(log)").selectExpr(
        *(
            "archive",
            "attempt",
            "slot",
            "turn",
            "url",
            "accepted",
            "staged_bytes AS n_bytes",
        ),
        *("started_at", "finished_at"),
    )
    return save_table(attempts, f"{folder}/attempts")


class Ledger:
    """Persistent log of published archives, including those with zero or multiple output files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return the full history, with one row for each time an archive was published."""
        return self._table.read()

    def latest(self) -> DataFrame:
        """Return the latest entry for each archive."""
        return get_max_row_per_key(self.read(), ["archive"], ["finished_at"])

    def unfinished(
        self, work_items: DataFrame, archive_col: str = "archive"
    ) -> DataFrame:
        """Return the rows of ``work_items`` whose ``archive_col`` value is not in the ledger."""
        return work_items.join(
            self.read().select(F.col("archive").alias(archive_col)),
            archive_col,
            "left_anti",
        )

    def record(self, published: DataFrame, run_id: int) -> None:
        """Append entries for archives whose files have all been published to the store."""
        self._table.append(published.withColumn("run_id", F.lit(run_id)))

    def amend(self, changes: DataFrame) -> None:
        """Append updated entries after lines were intentionally deleted from published files.

        Each change has the file's ``name``, its ``old_md5``, its new ``md5`` (null if the file was
        deleted), and the removed totals ``lost_pages`` and ``lost_crc_sum``. A change applies only
        if ``old_md5`` matches the ledger, so earlier corruption remains detectable.
        """
        latest_entries = self.latest()
        part_expr = """CASE WHEN lost_pages IS NULL THEN struct(name, old_md5 AS md5)
                       WHEN md5 IS NOT NULL THEN struct(name, md5) END"""
        deletions = (
            latest_entries.selectExpr("archive", "inline(parts) AS (name, old_md5)")
            .join(changes, ["name", "old_md5"], "left")
            .groupBy("archive")
            .agg(
                F.expr(f"sort_array(collect_list({part_expr})) AS parts"),
                F.expr("sum(lost_pages) AS lost_pages"),
                F.expr("sum(lost_crc_sum) AS lost_crc_sum"),
            )
            .filter("lost_pages IS NOT NULL")
        )
        updates = {
            "n_pages": F.expr("n_pages - lost_pages"),
            "n_parts": F.size("parts"),
            "crc_sum": F.expr("crc_sum - lost_crc_sum"),
            # Guard against clock skew: the previous timestamp came from another machine.
            "finished_at": F.expr(
                "greatest(now(), finished_at + INTERVAL 1 MICROSECOND)"
            ),
        }
        self._table.append(
            latest_entries.drop("parts").join(deletions, "archive").withColumns(updates)
        )


@dataclass(frozen=True)
class Loader:
    """Loads archives into the ``store`` directory via the ``staging`` directory.

    Each load returns one row per processed archive. ``status`` is 'failed' if no download was
    accepted or the output files could not be given their final names, 'damaged' if the data is not
    valid bzip2, and 'published' otherwise; ``reason`` gives details. ``files``, ``n_parts``,
    ``n_pages`` and ``crc_sum`` describe the output, and ``elapsed_ms`` is the archive's end-to-end
    processing time.

    Downloads run in ``connections`` slots, assigned as in ``plan_load``. If ``attempt_log`` is set,
    every attempt is appended to the table at that path. Outdated files are moved under
    ``superseded``.
    """

    spark: SparkSession
    store: str
    staging: str
    ledger: Ledger
    layout: Layout = Layout()
    retry: RetryPolicy = RetryPolicy()
    transport: Transport = Transport()
    connections: int = slots.N_SLOTS
    attempt_log: str | None = None
    superseded: str | None = None
    run_id: int = field(default_factory=lambda: int(time.time()))

    def missing(
        self,
        index_pages: DataFrame,
        store_files: DataFrame | None = None,
        link_pattern: str = discovery.ARCHIVE_LINK_PATTERN,
    ) -> DataFrame:
        """Return the manifest of available archives that are in neither the ledger nor the store.

        Pass an existing file inventory as ``store_files`` to avoid listing the store.
        """
        if store_files is None:
            store_files = list_files(self.spark, self.store)
        manifest = discovery.build_manifest(index_pages, link_pattern)
        return self.ledger.unfinished(find_unstored_archives(manifest, store_files))

    @frees_scratch
    def load_new(
        self,
        index_pages: DataFrame,
        store_files: DataFrame | None = None,
        link_pattern: str = discovery.ARCHIVE_LINK_PATTERN,
    ) -> DataFrame:
        """Download and publish the archives returned by ``missing``."""
        missing = self.missing(index_pages, store_files, link_pattern)
        return self._download_and_publish(_assign_slots(missing, self.connections))

    @frees_scratch
    def load_list(self, work_list: DataFrame, base_url: str) -> DataFrame:
        """Load the archives in ``work_list`` (``pos``, ``archive``), even if already stored.

        The report also includes the ``slot`` assigned to each archive.
        """
        archives = (
            work_list.dropna(subset="archive")
            .groupBy("archive")
            .agg(F.min("pos").alias("pos"))
        )
        url = F.concat(F.lit(base_url), "archive")
        work_items = slots.assign_contiguous_slots(
            archives.withColumn("url", url), ["pos"], self.connections
        )
        return self._download_and_publish(work_items)

    @frees_scratch
    def load_staged(self) -> DataFrame:
        """Load the staged files that are not yet in the ledger, without downloading anything."""
        return self.load_files(
            self.ledger.unfinished(list_files(self.spark, self.staging), "name")
        )

    @frees_scratch
    def load_files(self, files: DataFrame) -> DataFrame:
        """Load archives from a file listing (``name``, ``path``, ``n_bytes``, ``modified_at``)."""
        downloads = files.selectExpr(
            "name AS archive",
            "int(NULL) AS slot",
            "true AS ok",
            "path",
            "n_bytes",
            "modified_at",
            "string(NULL) AS error_text",
            "current_timestamp() AS started_at",
            "current_timestamp() AS finished_at",
        )
        return self._publish(materialize(downloads, "arrivals"))

    def examine(self, available_archives: DataFrame) -> DataFrame:
        """Reconcile each archive in the ledger against the store and ``available_archives``.

        ``available_archives`` has ``archive``, ``url`` and ``modified_at``. The ``finding`` is the
        first that applies: 'absent' if a file is missing, 'altered' if a file's checksum changed,
        'stale' if the available version is newer than the loaded one, otherwise 'intact'.
        """
        latest_entries = self.ledger.latest().withColumnRenamed(
            "modified_at", "loaded_version"
        )
        parts = latest_entries.selectExpr(
            "archive", "inline(parts) AS (name, recorded_md5)"
        )
        files = with_md5(parts.join(list_files(self.spark, self.store), "name", "left"))
        integrity_flags = files.groupBy("archive").agg(
            F.expr("bool_or(path IS NULL) AS is_absent"),
            F.expr("bool_or(md5 != recorded_md5) AS is_altered"),
        )
        finding_expr = """CASE WHEN is_absent THEN 'absent'
                          WHEN is_altered THEN 'altered'
                          WHEN modified_at > loaded_version THEN 'stale'
                          ELSE 'intact' END AS finding"""
        return (
            latest_entries.join(integrity_flags, "archive", "left")
            .join(
                available_archives.select("archive", "url", "modified_at"),
                "archive",
                "left",
            )
            .selectExpr(
                "archive",
                finding_expr,
                "url",
                "modified_at",
                "max_pages",
                "always_numbered",
            )
        )

    @frees_scratch
    def repair(self, available_archives: DataFrame) -> DataFrame:
        """Reload archives that ``examine`` does not report as intact, using their original layout.

        Returns each ledger archive's ``finding``, whether it was ``repaired``, and the ``reason``
        if the repair failed. A failed download leaves the store and the ledger unchanged.
        """
        findings = materialize(self.examine(available_archives), "findings")
        to_reload = findings.filter("finding != 'intact' AND url IS NOT NULL").fillna(
            asdict(self.layout)
        )
        reports = [
            findings.filter("finding != 'intact' AND url IS NULL").selectExpr(
                "archive", "'failed' AS status", "'no longer on offer' AS reason"
            )
        ]
        for layout in (
            to_reload.select("max_pages", "always_numbered").distinct().collect()
        ):
            layout_group = to_reload.filter(
                "max_pages = {} AND always_numbered = {}".format(*layout)
            )
            work_items = slots.assign_contiguous_slots(
                layout_group, ["archive"], self.connections
            )
            report = replace(self, layout=Layout(*layout))._download_and_publish(
                work_items
            )
            reports.append(report.select("archive", "status", "reason"))
        return findings.join(
            reduce(DataFrame.union, reports), "archive", "left"
        ).selectExpr(
            "archive", "finding", "status <=> 'published' AS repaired", "reason"
        )

    def verify(self) -> DataFrame:
        """Recompute each ledger archive's line count, file count and checksum from the store.

        ``intact`` is true if they match the latest ledger entry, identified by ``run_id``.
        """
        latest_entries = self.ledger.latest()
        files = compute_line_checksums(list_files(self.spark, self.store))
        totals = "struct(sum(n_lines) AS n_pages, count(*) AS n_parts, sum(crc_sum) AS crc_sum)"
        zero_totals = "struct(0L AS n_pages, 0L AS n_parts, 0L AS crc_sum)"
        intact_expr = "found = struct(n_pages, n_parts, crc_sum) AS intact"
        by_archive = self.layout.match_files(files, latest_entries).groupBy("archive")
        return (
            latest_entries.join(
                by_archive.agg(F.expr(f"{totals} AS found")), "archive", "left"
            )
            .withColumn("found", F.expr(f"coalesce(found, {zero_totals})"))
            .selectExpr("archive", "run_id", "found.*", intact_expr)
        )

    def _download_and_publish(self, work_items: DataFrame) -> DataFrame:
        downloads = download_archives(
            work_items,
            self.staging,
            self.retry,
            self.transport,
            self.connections,
            self.superseded,
        )
        if self.attempt_log:
            log = StoredTable(self.spark, self.attempt_log, SCHEMAS["transfers"])
            log.append(downloads_to_transfers(downloads, self.run_id))
        return self._publish(downloads)

    def _write(self, scan: ArchiveScan) -> DataFrame:
        """Publish valid archives, skipping any whose file names collide with another archive's."""
        pages, valid_archives = scan.records, scan.sound.selectExpr(
            "archive", "n_records AS n_pages"
        )
        known_archives = valid_archives.union(
            self.ledger.read().select("archive", "n_pages")
        )
        collisions, n_collisions = materialize_and_count(
            self.layout.clashes(known_archives), "clashes"
        )
        if n_collisions:
            pages, valid_archives = (
                skew_join(df, collisions, ["archive"], "anti")
                for df in (pages, valid_archives)
            )
        written = republish_archives(
            pages, valid_archives, self.store, self.layout, self.superseded
        )
        error_expr = (
            "'another archive is also published as ' || file_name AS error_text"
        )
        return written.unionByName(
            collisions.selectExpr("archive", error_expr), allowMissingColumns=True
        )

    def _publish(self, downloads: DataFrame) -> DataFrame:
        scan = scan_pages(downloads.filter("ok").withColumnRenamed("archive", "name"))
        part_expr = "if(md5 IS NULL, NULL, struct(file_name AS name, md5))"
        agg_exprs = (
            f"sort_array(collect_list({part_expr})) AS parts",
            "count(md5) AS n_parts",
            "sum(n_pages) AS n_pages",
            "sum(crc_sum) AS crc_sum",
            "max(written_at) AS written_at",
            "min(error_text) AS write_error",
        )
        completed_at = F.greatest(
            "finished_at", "checked_at", "written_at", "started_at"
        )
        report = (
            downloads.join(scan.archives, "archive", "left")
            .join(
                self._write(scan).groupBy("archive").agg(*map(F.expr, agg_exprs)),
                "archive",
                "left",
            )
            .withColumn("finished_at", completed_at)
            .withColumn("elapsed_ms", elapsed_ms("started_at", "finished_at"))
            .selectExpr(
                "archive",
                "slot",
                """CASE WHEN NOT ok OR write_error IS NOT NULL THEN 'failed'
                        WHEN fault IS NOT NULL THEN 'damaged'
                        ELSE 'published' END AS status""",
                "coalesce(error_text, fault, write_error) AS reason",
                "coalesce(parts.name, array()) AS files",
                "coalesce(n_pages, 0) AS n_pages",
                "coalesce(n_parts, 0) AS n_parts",
                "coalesce(crc_sum, 0) AS crc_sum",
                "finished_at",
                "elapsed_ms",
                "coalesce(modified_at, started_at) AS modified_at",
                "parts",
            )
        )
        report = materialize(report, "load-report")
        layout_cols = {
            name: F.lit(value) for name, value in asdict(self.layout).items()
        }
        self.ledger.record(
            report.filter("status = 'published'").withColumns(layout_cols), self.run_id
        )
        return report.drop("modified_at", "parts")
