"""Persistent history of each archive's availability and size (an SCD Type 2 table).

Each URL's listings are numbered chronologically. A period covers the consecutive listings
``[first_no, stop_no)`` in which an archive appears with the same size. A merge replays listings
only from the earliest one in the batch onwards, so in-order listings just extend or close open
periods, while a late-arriving listing corrects the periods after it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.discovery import LISTING_ORDER
from pagemill.operators.running import (
    bucket_by_number,
    last_preceding,
    add_running_aggregates,
    sum_preceding,
)
from pagemill.operators.skew import skew_join
from pagemill.scratch import frees_scratch, materialize
from pagemill.sources.stored_table import StoredTable

_LISTINGS_SCHEMA = """
    listing_id bigint, base_url string, fetched_at timestamp, merge_no bigint,
    offers array<struct<archive: string, size_bytes: bigint>>"""
_PERIODS_SCHEMA = """
    base_url string, archive string, size_bytes bigint, first_no bigint, stop_no bigint,
    first_listing_id bigint, valid_from timestamp, valid_to timestamp"""


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods with the same archive size by dropping their shared boundaries."""
    boundaries = periods.selectExpr(
        "base_url",
        "archive",
        "size_bytes",
        "stack(2, first_no, struct(first_no, first_listing_id, valid_from), stop_no, NULL)"
        " AS (listing_no, start)",
    )
    outer_boundaries = (
        boundaries.groupBy("base_url", "archive", "size_bytes", "listing_no")
        .agg(F.expr("max(start) AS start"), F.expr("count(*) AS n_ends"))
        .filter("n_ends = 1")
        .withColumn("is_start", F.col("start").isNotNull())
    )
    paired = add_running_aggregates(
        outer_boundaries,
        ["base_url", "archive"],
        ["listing_no", "is_start"],
        bucket=bucket_by_number("listing_no"),
        opened=last_preceding("start"),
    )
    return paired.filter("NOT is_start").selectExpr(
        "base_url", "archive", "size_bytes", "opened.*", "listing_no AS stop_no"
    )


class OfferHistory:
    """Offer history stored under ``base_path``. The first merge creates it."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._listings = StoredTable(spark, f"{base_path}/listings", _LISTINGS_SCHEMA)
        self._periods = StoredTable(spark, f"{base_path}/periods", _PERIODS_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per period. ``valid_to`` is null for offers that are still current."""
        return self._periods.read().selectExpr(
            "first_listing_id",
            "archive",
            "base_url",
            "size_bytes",
            "valid_from",
            "valid_to",
            "stop_no - first_no AS n_listings",
        )

    @frees_scratch
    def merge(self, offers: DataFrame) -> None:
        """Merge a batch of listing offers into the history. Idempotent, even after a crash.

        Listings are tagged with the version of the periods table that will include them, so those
        left by an interrupted merge are picked up by the next one.
        """
        merge_no = self._periods.version() + 1
        new_listings = offers.join(self._listings.read(), "listing_id", "left_anti")
        self._listings.append(new_listings.withColumn("merge_no", F.lit(merge_no)))

        replayed = materialize(self._listings_from(merge_no), "replayed")
        cutoffs = replayed.filter("is_earliest").selectExpr(
            "base_url", "listing_no AS cut_no"
        )
        existing = skew_join(self._periods.read(), cutoffs, ["base_url"], "left")
        unchanged = existing.filter("cut_no IS NULL OR stop_no < cut_no")
        reopened = existing.filter("first_no < cut_no AND stop_no >= cut_no")
        new_periods = replayed.selectExpr(
            "base_url",
            "inline(offers)",
            "listing_no AS first_no",
            "listing_no + 1 AS stop_no",
            "listing_id AS first_listing_id",
            "fetched_at AS valid_from",
        )
        segments = (
            reopened.withColumn("stop_no", F.col("cut_no"))
            .select(*new_periods.columns)
            .union(new_periods)
        )
        stop_times = replayed.selectExpr(
            "base_url", "listing_no AS stop_no", "fetched_at AS valid_to"
        )
        rebuilt = skew_join(
            _merge_adjacent_periods(segments),
            stop_times,
            ["base_url", "stop_no"],
            "left",
        )
        self._periods.overwrite(unchanged.drop("cut_no").unionByName(rebuilt))

    def _listings_from(self, merge_no: int) -> DataFrame:
        """Return each URL's listings from its earliest in ``merge_no`` on, with ``listing_no``."""
        listings = self._listings.read()
        timeline = add_running_aggregates(
            listings.selectExpr(
                "base_url", *LISTING_ORDER, f"int(merge_no = {merge_no}) AS n_new"
            ),
            ["base_url"],
            LISTING_ORDER,
            listing_no=sum_preceding("1"),
            new_before=sum_preceding("n_new"),
        )
        listing_numbers = timeline.filter("new_before + n_new > 0").selectExpr(
            "listing_id", "listing_no", "new_before = 0 AS is_earliest"
        )
        return listings.join(listing_numbers, "listing_id")
