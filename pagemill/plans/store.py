"""Jobs over the store and its file inventory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import (
    discovery,
    inventory,
    page_stats,
    publishing,
    store_checks,
)
from pagemill.scratch import new_scratch_path
from pagemill.sources.files import with_md5
from pagemill.sources.tables import read_table

# Default inventory paths for published files and downloads.
STORE = "/store"
STAGING = "/staging"

WIKI_PREFIX = "enwiki-"
BUNDLE_BYTES = 262_144


def _load_published_files(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    return store_checks.filter_files_in_folder(
        read_table(spark, data_dir, "store_files"), store
    )


def store_summary(
    spark: SparkSession, data_dir: str, roots: Sequence[str] = ("/", STORE, STAGING)
) -> DataFrame:
    """Count the files, directories and bytes under the root, the store and the staging folder."""
    return inventory.summarize_usage(read_table(spark, data_dir, "store_files"), roots)


def store_usage(spark: SparkSession, data_dir: str, root: str = "/") -> DataFrame:
    """Count the files and bytes under each direct child of ``root``."""
    return inventory.usage_by_child(read_table(spark, data_dir, "store_files"), root)


def store_tree_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and sizes per directory to show disk usage and small-file buildup."""
    return inventory.usage_by_directory(read_table(spark, data_dir, "store_files"))


def store_part_audit(
    spark: SparkSession,
    data_dir: str,
    store: str = STORE,
    stem_prefix: str = WIKI_PREFIX,
) -> DataFrame:
    """Audit each archive for incomplete or inconsistent part files left by earlier loads."""
    return store_checks.audit_parts(
        _load_published_files(spark, data_dir, store), stem_prefix
    )


def reconcile_store(
    spark: SparkSession, data_dir: str, store: str = STORE
) -> DataFrame:
    """Reconcile the manifest with the store to find loaded, pending and delisted archives."""
    manifest = discovery.build_manifest(read_table(spark, data_dir, "index_pages"))
    return store_checks.reconcile_manifest(
        manifest, _load_published_files(spark, data_dir, store)
    )


def stale_archives(spark: SparkSession, data_dir: str, store: str = STORE) -> DataFrame:
    """Find stored archives that the server has since replaced under the same name."""
    manifest = discovery.build_manifest(read_table(spark, data_dir, "index_pages"))
    return store_checks.find_stale_archives(
        manifest, _load_published_files(spark, data_dir, store)
    )


def verify_store_files(
    spark: SparkSession, data_dir: str, store: str = STORE
) -> DataFrame:
    """Validate published files against the inventory and check for malformed lines."""
    lines = read_table(spark, data_dir, "stored_pages")
    return store_checks.verify_lines(
        lines, _load_published_files(spark, data_dir, store)
    )


def live_page_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of live data in each published file to find files that can be retired."""
    return page_stats.compute_live_ratios(read_table(spark, data_dir, "stored_pages"))


def compact_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Compact published files into larger bundles and compute the MD5 of each bundled file."""
    lines = read_table(spark, data_dir, "stored_pages")
    bundle_index = publishing.compact_files(
        lines, output or new_scratch_path(spark, "bundles"), target_bytes
    )
    return with_md5(bundle_index).drop("path")
