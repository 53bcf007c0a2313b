"""Reconcile the store with the manifest, and validate its part files and their contents.

File listings have the columns ``name``, ``n_bytes`` and ``modified_at``. They come from
``filter_files_in_folder`` for an inventory table, or from ``sources.files.list_files`` for the
folder itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.markers import END_TAG, START_TAG
from pagemill.functions.names import file_stem, part_number


def filter_files_in_folder(inventory: DataFrame, folder: str) -> DataFrame:
    """Return the inventory's files directly under ``folder``; empty if the folder is missing."""
    prefix = folder.rstrip("/") + "/"
    return (
        inventory.filter(F.col("path").startswith(prefix))
        .filter("NOT is_dir")
        .selectExpr(
            f"substr(path, {len(prefix) + 1}) AS name",
            "length AS n_bytes",
            "modified_at",
        )
        .filter("NOT contains(name, '/')")
    )


def find_unstored_archives(manifest: DataFrame, store_files: DataFrame) -> DataFrame:
    """Return manifest archives whose stem does not exactly match a file name in the store."""
    return manifest.join(store_files.selectExpr("name AS stem"), "stem", "left_anti")


def find_unstaged_archives(manifest: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Return manifest archives with no file of the same name in the staging folder."""
    return manifest.join(
        staged_files.selectExpr("name AS archive"), "archive", "left_anti"
    )


def _aggregate_by_stem(store_files: DataFrame) -> DataFrame:
    return store_files.groupBy(file_stem("name").alias("stem")).agg(
        F.expr("count(*) AS n_files"),
        F.expr("sum(n_bytes) AS stored_bytes"),
        F.expr("min(modified_at) AS stored_at"),
    )


def reconcile_manifest(manifest: DataFrame, store_files: DataFrame) -> DataFrame:
    """Classify each stem as 'loaded', 'pending' or 'unlisted', counting its part files too."""
    return manifest.join(_aggregate_by_stem(store_files), "stem", "full").selectExpr(
        "stem",
        """CASE WHEN archive IS NULL THEN 'unlisted'
                WHEN n_files IS NULL THEN 'pending'
                ELSE 'loaded' END AS state""",
        "size_bytes AS listed_bytes",
        "coalesce(n_files, 0) AS n_files",
        "coalesce(stored_bytes, 0) AS stored_bytes",
    )


def find_stale_archives(manifest: DataFrame, store_files: DataFrame) -> DataFrame:
    """Return archives whose index timestamp is later than their oldest published file."""
    matched = manifest.join(_aggregate_by_stem(store_files), "stem")
    return matched.filter("listed_at > stored_at").select(
        "archive", "url", "listed_at", "stored_at"
    )


def audit_parts(store_files: DataFrame, stem_prefix: str = "") -> DataFrame:
    """Check from file names and sizes whether each stem's files form a single complete load."""
    parts = (
        store_files.filter(F.col("name").startswith(stem_prefix))
        .groupBy(file_stem("name").alias("stem"), part_number("name").alias("part_no"))
        .agg(F.expr("count_if(n_bytes = 0) AS n_empty"))
        .filter(F.col("stem").startswith(stem_prefix))
    )
    stem_stats = parts.groupBy("stem").agg(
        F.expr("bool_or(part_no IS NULL) AS has_bare"),
        F.expr("count(part_no) AS n_parts"),
        F.expr("coalesce(max(part_no) + 1, 0) - count(part_no) AS n_missing"),
        F.expr("sum(n_empty) AS n_empty"),
    )
    return stem_stats.selectExpr(
        "*",
        """CASE WHEN has_bare AND n_parts > 0 THEN 'mixed'
                WHEN n_missing > 0 THEN 'gap'
                WHEN n_parts = 1 THEN 'lone_part'
                WHEN n_empty > 0 THEN 'empty_file'
                ELSE 'ok' END AS verdict""",
    )


def verify_lines(stored_lines: DataFrame, store_files: DataFrame) -> DataFrame:
    """Check that each file's size matches its lines and that every line is a complete page."""
    is_complete = f"startswith(page, '{START_TAG}') AND endswith(page, '{END_TAG}')"
    file_stats = stored_lines.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("sum(octet_length(page) + 1) AS n_bytes"),
        F.expr(f"count_if(NOT ({is_complete})) AS n_broken"),
    )
    inventory = store_files.selectExpr(
        "name AS file_name", "n_bytes AS inventory_bytes", "true AS is_listed"
    )
    return file_stats.join(inventory, "file_name", "left").selectExpr(
        *file_stats.columns,
        "inventory_bytes",
        """CASE WHEN is_listed IS NULL THEN 'absent'
                WHEN inventory_bytes IS NULL THEN 'unknown_length'
                WHEN inventory_bytes != n_bytes THEN 'wrong_length'
                WHEN n_broken > 0 THEN 'broken_lines'
                ELSE 'ok' END AS verdict""",
    )
