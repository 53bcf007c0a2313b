"""Profiling statistics for a loaded dump: namespaces, contributors, page sizes and page ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.names import first_page_id, last_page_id
from pagemill.functions.units import utc_day
from pagemill.operators.page_table import (
    parse_latest_pages,
    get_latest_revisions,
    parse_valid_pages,
)
from pagemill.operators.parsing import parse_pages
from pagemill.operators.running import (
    bucket_by_number,
    last_preceding,
    add_running_aggregates,
)
from pagemill.scratch import materialize

N_LARGEST = 10


def _compute_median_sizes(pages: DataFrame) -> DataFrame:
    """Compute the exact lower median of ``n_bytes`` per ``scope``.

    The window runs over a size histogram rather than individual pages. Texts of k distinct sizes
    take at least k * k / 2 bytes, so even 100 TB of text yields only millions of distinct sizes.
    """
    scope_window = Window.partitionBy("scope")
    reaches_half = 2 * F.sum("count").over(scope_window.orderBy("n_bytes")) >= F.sum(
        "count"
    ).over(scope_window)
    return (
        pages.groupBy("scope", "n_bytes")
        .count()
        .withColumn("reaches_half", reaches_half)
        .groupBy("scope")
        .agg(F.expr("min(n_bytes) FILTER (WHERE reaches_half) AS median_bytes"))
    )


def profile_namespaces(lines: DataFrame) -> DataFrame:
    """Summarise pages, redirects, text size, editors and freshness per namespace and for 'all'."""
    fields = ["ns", "user_id", "revised_at"]
    revisions = parse_valid_pages(lines, *fields, "redirect_to", "text").selectExpr(
        "*",
        "redirect_to IS NOT NULL AS is_redirect",
        "coalesce(octet_length(text), 0L) AS n_bytes",
    )
    pages = materialize(
        get_latest_revisions(revisions, [*fields, "is_redirect", "n_bytes"]), "profile"
    )
    pages = pages.selectExpr(
        "*", "explode(array(coalesce(string(ns), 'unknown'), 'all')) AS scope"
    )
    totals = pages.groupBy("scope").agg(
        F.expr("count(*) AS n_pages"),
        F.expr("count_if(is_redirect) AS n_redirects"),
        F.expr("count_if(n_bytes = 0) AS n_no_text"),
        F.expr("sum(n_bytes) AS text_bytes"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("max(revised_at) AS newest_at"),
    )
    return totals.join(_compute_median_sizes(pages), "scope").select(
        "scope",
        "n_pages",
        "n_redirects",
        "n_no_text",
        "text_bytes",
        "median_bytes",
        "n_users",
        "newest_at",
    )


def aggregate_contributions_by_year(lines: DataFrame) -> DataFrame:
    """Aggregate latest revisions by contributor and year, with their share of the year's total."""
    contributor = F.expr(
        "coalesce('user:' || user_id, 'ip:' || user_ip, 'unknown') AS contributor"
    )
    activity = materialize(
        parse_latest_pages(lines, "ns", "revised_at", "is_minor", "user_id", "user_ip")
        .filter("revised_at IS NOT NULL")
        .groupBy(contributor, F.year(utc_day("revised_at")).alias("year"))
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr("count_if(is_minor) AS n_minor"),
            F.expr("count(DISTINCT ns) AS n_namespaces"),
            F.expr("min(revised_at) AS first_at"),
            F.expr("max(revised_at) AS last_at"),
        ),
        "activity",
    )
    # Safe to broadcast: years have four digits, which bounds the row count.
    yearly_totals = F.broadcast(
        activity.groupBy("year").agg(F.expr("sum(n_pages) AS year_pages"))
    )
    return activity.join(yearly_totals, "year").selectExpr(
        *activity.columns, "n_pages / year_pages AS share"
    )


def compute_live_ratios(lines: DataFrame) -> DataFrame:
    """Count each file's lines and bytes, and how many of them hold a page's latest revision."""
    sized_lines = lines.selectExpr("*", "octet_length(page) + 1 AS n_bytes")
    latest = get_latest_revisions(
        parse_valid_pages(sized_lines), ["file_name", "n_bytes"]
    )
    return (
        sized_lines.selectExpr("file_name", "n_bytes", "false AS is_current")
        .union(latest.selectExpr("file_name", "n_bytes", "true"))
        .groupBy("file_name")
        .agg(
            F.expr("count_if(NOT is_current) AS n_lines"),
            F.expr("sum(if(is_current, 0, n_bytes)) AS n_bytes"),
            F.expr("count_if(is_current) AS n_current"),
            F.expr("sum(if(is_current, n_bytes, 0)) AS current_bytes"),
        )
    )


def get_largest_pages_per_archive(
    page_sizes: DataFrame, n_largest: int = N_LARGEST
) -> DataFrame:
    """Return each archive's ``n_largest`` pages by size, with their share of its total bytes.

    Spark pushes the rank limit below the shuffle, so each task sends only its local top N.
    """
    sizes = materialize(page_sizes.select("archive", "page_no", "n_bytes"), "sizes")
    size_window = Window.partitionBy("archive").orderBy(F.desc("n_bytes"), "page_no")
    ranked = sizes.withColumn("size_rank", F.row_number().over(size_window))
    totals = sizes.groupBy("archive").agg(F.expr("sum(n_bytes) AS total_bytes"))
    return (
        ranked.filter(F.col("size_rank") <= n_largest)
        .join(totals, "archive")
        .selectExpr(
            "archive",
            "size_rank",
            "page_no",
            "n_bytes",
            "n_bytes / total_bytes AS share",
        )
    )


def audit_page_ids(pages: DataFrame, archives: DataFrame) -> DataFrame:
    """Check that each archive's page ids are unique, ascending and within the range in its name."""
    ids = parse_pages(pages, ["page_id"]).select("archive", "page_no", "page_id")
    ids = materialize(ids, "page-ids")
    with_previous_id = add_running_aggregates(
        ids,
        ["archive"],
        ["page_no"],
        bucket_by_number("page_no"),
        previous_id=last_preceding("page_id"),
    )
    is_in_range = F.col("page_id").between(
        first_page_id("archive"), last_page_id("archive")
    )
    archive_stats = with_previous_id.groupBy("archive").agg(
        F.expr("count(page_id) AS n_valid"),
        F.expr("count_if(page_id IS NULL) AS n_invalid"),
        F.expr("min(page_id) AS min_id"),
        F.expr("max(page_id) AS max_id"),
        F.expr("count(page_id) - count(DISTINCT page_id) AS n_repeats"),
        F.expr("count_if(page_id < previous_id) AS n_descents"),
        F.count_if(~is_in_range).alias("n_out_of_range"),
    )
    count_columns = [
        "n_valid",
        "n_invalid",
        "n_repeats",
        "n_descents",
        "n_out_of_range",
    ]
    has_range = first_page_id("archive").isNotNull()
    return (
        archives.select("archive")
        .join(archive_stats, "archive", "left")
        .fillna(0, count_columns)
        .withColumn("n_out_of_range", F.when(has_range, F.col("n_out_of_range")))
    )
