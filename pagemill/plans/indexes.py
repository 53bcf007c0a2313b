"""Jobs over directory indexes: discover archives, track listing changes and plan pending loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import discovery, id_ranges, listing_changes, slots
from pagemill.operators.history import OfferHistory
from pagemill.operators.page_table import parse_valid_pages
from pagemill.operators.store_checks import (
    filter_files_in_folder,
    find_unstaged_archives,
    find_unstored_archives,
)
from pagemill.plans.ingest import plan_load
from pagemill.plans.store import STAGING, STORE
from pagemill.scratch import new_scratch_path
from pagemill.sources.stored_table import save_table
from pagemill.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.parse_listings(read_table(spark, data_dir, "index_pages"))


def _load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.build_manifest(read_table(spark, data_dir, "index_pages"))


def read_index_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode index responses using their declared charset and split them into numbered lines.

    Responses that cannot be decoded are recorded in the ``<output>/undecodable`` table.
    """
    output = output or new_scratch_path(spark, "index-lines")
    decoded = discovery.decode_responses(read_table(spark, data_dir, "index_pages"))
    save_table(discovery.find_undecodable_responses(decoded), f"{output}/undecodable")
    return discovery.split_response_lines(decoded)


def extract_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article archive links and sizes from index lines that fully match the link pattern."""
    links = discovery.explode_links(_listings(spark, data_dir))
    return links.select("listing_id", "pos", "base_url", "archive", "size_bytes")


def search_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive links anywhere in a line, keeping the last link per listing and archive."""
    listings = discovery.parse_listings(
        read_table(spark, data_dir, "index_pages"), whole_line=False
    )
    return discovery.deduplicate_links(discovery.explode_links(listings))


def current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per currently available archive, with its URL, size and name in the store."""
    return _load_manifest(spark, data_dir).drop("listed_at")


def index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives added, removed or resized between consecutive fetches of each index."""
    return listing_changes.diff_consecutive_listings(
        discovery.links_to_offers(_listings(spark, data_dir))
    )


def merge_manifest_history(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Merge all index responses into the manifest history table in ``output`` and return it.

    Responses are merged in arrival order in ``n_batches`` batches, each committed separately.
    """
    history = OfferHistory(spark, output or new_scratch_path(spark, "history"))
    index_pages = read_table(spark, data_dir, "index_pages")
    quantiles = [(batch + 1) / n_batches for batch in range(n_batches)]
    upper_bounds = (
        index_pages.agg(F.percentile_approx("listing_id", quantiles)).first()[0] or []
    )
    for upper_bound in upper_bounds:
        batch = index_pages.filter(F.col("listing_id") <= upper_bound)
        history.merge(discovery.links_to_offers(discovery.parse_listings(batch)))
        index_pages = index_pages.filter(F.col("listing_id") > upper_bound)
    return history.read()


def mirror_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that are missing from some mirrors of a directory or differ in listed size."""
    latest_listings = discovery.get_latest_listings(
        discovery.links_to_offers(_listings(spark, data_dir))
    )
    return listing_changes.find_mirror_mismatches(latest_listings)


def plan_ingest(spark: SparkSession, data_dir: str, store: str = STORE) -> DataFrame:
    """Dry-run a load: list the archives missing from the store, with their sizes and work slots."""
    store_files = filter_files_in_folder(
        read_table(spark, data_dir, "store_files"), store
    )
    return plan_load(
        find_unstored_archives(_load_manifest(spark, data_dir), store_files)
    )


def pending_downloads(
    spark: SparkSession, data_dir: str, staging: str = STAGING
) -> DataFrame:
    """List the available archives that are not yet in the staging directory."""
    staged = filter_files_in_folder(read_table(spark, data_dir, "store_files"), staging)
    return find_unstaged_archives(_load_manifest(spark, data_dir), staged).select(
        "archive", "url", "size_bytes"
    )


def slot_members(
    spark: SparkSession, data_dir: str, n_slots: int = slots.N_SLOTS
) -> DataFrame:
    """Split the user-supplied work list into contiguous work slots and list their members."""
    work_list = read_table(spark, data_dir, "work_list").dropna(subset="archive")
    return slots.members(
        slots.assign_contiguous_slots(work_list, ["pos"], n_slots), n_slots
    )


def balanced_slots(
    spark: SparkSession, data_dir: str, n_slots: int = slots.N_SLOTS
) -> DataFrame:
    """Balance the available archives across work slots by size to avoid stragglers."""
    return slots.assign_balanced_slots(_load_manifest(spark, data_dir), n_slots)


def id_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find available archives with overlapping page id ranges, which would load duplicate pages."""
    return id_ranges.find_overlaps(_load_manifest(spark, data_dir))


def id_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page id ranges that no available archive covers."""
    return id_ranges.find_gaps(_load_manifest(spark, data_dir))


def locate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored page to the smallest available archive that would refresh it."""
    page_ids = (
        parse_valid_pages(read_table(spark, data_dir, "stored_pages"))
        .select("page_id")
        .distinct()
    )
    return id_ranges.locate_page_ids(page_ids, _load_manifest(spark, data_dir))
