"""Reclaim space in a store by removing lines that are not the latest revision of a page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.page_table import get_latest_revisions, parse_valid_pages
from pagemill.operators.publishing import move_superseded_files
from pagemill.plans.ingest import Ledger
from pagemill.scratch import frees_scratch, materialize
from pagemill.sources.files import list_files, with_md5
from pagemill.sources.text_files import compute_line_checksums, read_lines
from pagemill.sources.writers import write_lines

MIN_LIVE_PERCENT = 90


def _compute_file_digests(files: DataFrame) -> DataFrame:
    """Materialize each file's current ``name``, ``md5``, ``n_lines`` and ``crc_sum``."""
    digests = (
        with_md5(files)
        .select("name", "md5")
        .join(compute_line_checksums(files), "name")
    )
    return materialize(digests, "digests")


def _compute_ledger_changes(old_digests: DataFrame, files: DataFrame) -> DataFrame:
    """Diff ``old_digests`` against the current files, in the schema for ``Ledger.amend``."""
    new_digests = _compute_file_digests(files.join(old_digests, "name", "left_semi"))
    old_digests = old_digests.toDF("name", "old_md5", "old_n_lines", "old_crc_sum")
    return old_digests.join(new_digests, "name", "left").selectExpr(
        "name",
        "old_md5",
        "md5",
        "old_n_lines - coalesce(n_lines, 0) AS lost_pages",
        "old_crc_sum - coalesce(crc_sum, 0) AS lost_crc_sum",
    )


@frees_scratch
def vacuum(
    spark: SparkSession,
    store: str,
    min_live_percent: float = MIN_LIVE_PERCENT,
    superseded: str | None = None,
    ledger: Ledger | None = None,
) -> DataFrame:
    """Retire files with no live lines and rewrite files below ``min_live_percent`` live bytes.

    A line is live if it holds the latest valid revision of a page, as in the page table. Returns
    each file's ``name``, ``action`` ('retired', 'rewritten' or 'kept') and ``freed_bytes``. Files
    are replaced atomically and never lose a live line, so the job is safe to interrupt at any
    point. Retired files are moved under ``superseded``.

    The store's ``ledger`` is updated last. If it is omitted, or the job stops before updating it,
    a loader's ``repair`` treats the changed files as corrupt and reloads them.
    """
    files = list_files(spark, store)
    lines = read_lines(files).toDF("file_name", "line_no", "page")
    valid_pages = parse_valid_pages(
        lines.withColumn("line_bytes", F.octet_length("page") + 1)
    )
    live_lines = get_latest_revisions(
        valid_pages, ["file_name", "line_no", "line_bytes"]
    )
    live_lines = materialize(
        live_lines.selectExpr("file_name AS name", "line_no", "line_bytes"),
        "live-lines",
    )
    live_bytes = live_lines.groupBy("name").agg(F.sum("line_bytes").alias("live_bytes"))
    action_expr = f"""CASE WHEN live_bytes IS NULL THEN 'retired'
                      WHEN 100 * live_bytes < {min_live_percent} * n_bytes THEN 'rewritten'
                      ELSE 'kept' END AS action"""
    files = materialize(
        files.join(live_bytes, "name", "left").selectExpr("*", action_expr), "actions"
    )
    old_digests = (
        _compute_file_digests(files.filter("action != 'kept'")) if ledger else None
    )

    # Materialize the lines first so that a retried task never reads an already rewritten file.
    retained_lines = read_lines(files.filter("action = 'rewritten'")).join(
        live_lines, ["name", "line_no"], "semi"
    )
    write_lines(
        materialize(retained_lines.withColumnRenamed("line", "record"), "kept"),
        store,
        ["line_no"],
    )
    move_superseded_files(files.filter("action = 'retired'"), store, superseded)
    if ledger:
        ledger.amend(_compute_ledger_changes(old_digests, list_files(spark, store)))
    freed_bytes_expr = (
        "if(action = 'kept', 0, n_bytes - coalesce(live_bytes, 0)) AS freed_bytes"
    )
    return files.selectExpr("name", "action", freed_bytes_expr)
