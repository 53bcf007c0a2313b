"""Detect changes between consecutive listings and mismatches between a directory's mirrors.

All functions take listing ``offers`` as returned by ``discovery.links_to_offers``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators.discovery import LISTING_ORDER
from pagemill.operators.running import last_preceding, add_running_aggregates
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*//[^/]*"


def diff_consecutive_listings(offers: DataFrame) -> DataFrame:
    """Return the archives added, removed or resized between consecutive listings of a URL."""
    previous = last_preceding("struct(listing_id, offers)")
    pairs = add_running_aggregates(
        materialize(offers, "offers"), ["base_url"], LISTING_ORDER, previous=previous
    )
    exploded_offers = pairs.filter("offers != previous.offers").selectExpr(
        "listing_id",
        "base_url",
        "previous.listing_id AS previous_id",
        "size(previous.offers) AS n_old",
        "posexplode(concat(previous.offers, offers)) AS (place, offer)",
    )
    return (
        exploded_offers.groupBy(
            "listing_id", "offer.archive", "base_url", "previous_id"
        )
        .agg(
            F.expr("""CASE WHEN min(place) >= max(n_old) THEN 'added'
                        WHEN max(place) < max(n_old) THEN 'removed'
                        ELSE 'resized' END AS change"""),
            F.expr("max(offer.size_bytes) FILTER (WHERE place < n_old) AS old_bytes"),
            F.expr("max(offer.size_bytes) FILTER (WHERE place >= n_old) AS new_bytes"),
        )
        .filter("change != 'resized' OR old_bytes IS DISTINCT FROM new_bytes")
    )


def find_mirror_mismatches(current_offers: DataFrame) -> DataFrame:
    """Find archives that are missing from some of a directory's mirrors or differ in size.

    Mismatches are detected by aggregation first, and only those archives are joined with the sites.
    Each archive-site pair is either an input row or part of the result, which bounds the join size.
    """
    directory = F.regexp_replace("base_url", _SCHEME_AND_HOST_PATTERN, "").alias(
        "directory"
    )
    sites = materialize(current_offers.select(directory, "base_url", "offers"), "sites")
    site_offers = sites.select("directory", "base_url", F.inline("offers"))
    key_columns = ["directory", "archive"]

    per_archive = site_offers.groupBy(*key_columns).agg(
        F.expr("count(*) AS n_offering"),
        F.expr("min(size_bytes) AS min_bytes"),
        F.expr("max(size_bytes) AS max_bytes"),
    )
    site_counts = sites.groupBy("directory").agg(F.expr("count(*) AS n_sites"))
    archive_stats = skew_join(per_archive, site_counts, ["directory"])
    mismatches = materialize(
        archive_stats.filter("n_offering < n_sites OR min_bytes != max_bytes"),
        "disputed",
    )

    incomplete = mismatches.filter("n_offering < n_sites").select(*key_columns)
    missing = (
        skew_join(incomplete, sites.select("directory", "base_url"), ["directory"])
        .join(site_offers, [*key_columns, "base_url"], "left_anti")
        .groupBy(*key_columns)
        .agg(F.expr("sort_array(collect_list(base_url)) AS missing_urls"))
    )
    return mismatches.join(missing, key_columns, "left").selectExpr(
        *key_columns,
        "n_sites",
        "n_offering",
        "min_bytes",
        "max_bytes",
        "coalesce(missing_urls, array()) AS missing_urls",
    )
