"""Jobs over the ``dump_lines`` table: frame, flatten, profile and publish its pages."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import framing, page_stats, publishing, sketches
from pagemill.operators.publishing import MAX_PAGES, Layout
from pagemill.scratch import frees_scratch, materialize, new_scratch_path
from pagemill.sources.files import with_md5
from pagemill.sources.tables import read_table

# A per-file page cap low enough that even small archives roll over into multiple files.
SMALL_FILE_PAGES = 45
PAGE_CAPS = (MAX_PAGES, SMALL_FILE_PAGES)
SIZE_PERCENTILES = (50, 90, 99)


def frame_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every dump line to its page, and drop the lines outside pages."""
    return framing.frame_lines(read_table(spark, data_dir, "dump_lines"))


def flatten_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten dump lines, in any row order, into one single-line record per page."""
    return framing.flatten_lines(read_table(spark, data_dir, "dump_lines")).drop(
        "n_pages"
    )


def framing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched/nested markers, truncated pages and missing/duplicate lines per archive."""
    return framing.audit_framing(read_table(spark, data_dir, "dump_lines"))


@frees_scratch
def write_page_parts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_pages: int = SMALL_FILE_PAGES,
) -> DataFrame:
    """Write each archive to part files of at most ``max_pages`` pages and compute their MD5s."""
    pages = framing.flatten_lines(read_table(spark, data_dir, "dump_lines"))
    written = publishing.publish_pages(
        pages, output or new_scratch_path(spark, "parts"), Layout(max_pages)
    )
    return with_md5(written).select(
        "archive", "part_no", "file_name", "n_pages", "n_bytes", "md5"
    )


def assign_page_parts(
    spark: SparkSession, data_dir: str, page_caps: Sequence[int] = PAGE_CAPS
) -> DataFrame:
    """Build an index of each page's output file, line number and byte offset for each page cap."""
    sizes = materialize(
        framing.page_sizes(read_table(spark, data_dir, "dump_lines")), "sizes"
    )
    indexes = [
        publishing.build_page_index(sizes, Layout(cap)).selectExpr(
            f"{cap}L AS max_pages", "*"
        )
        for cap in page_caps
    ]
    return reduce(DataFrame.union, indexes)


def archive_part_counts(
    spark: SparkSession, data_dir: str, page_caps: Sequence[int] = PAGE_CAPS
) -> DataFrame:
    """Count the output pages, files and bytes per archive and page cap."""
    totals = framing.compute_archive_totals(read_table(spark, data_dir, "dump_lines"))
    caps = F.explode(F.lit(list(page_caps)).cast("array<bigint>"))
    return totals.withColumn("max_pages", caps).selectExpr(
        "archive",
        "max_pages",
        "n_pages",
        "(n_pages + max_pages - 1) div max_pages AS n_parts",
        "n_bytes",
    )


def largest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each archive's ten largest page records, which determine reader memory requirements."""
    sizes = framing.page_sizes(read_table(spark, data_dir, "dump_lines"))
    return page_stats.get_largest_pages_per_archive(sizes)


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of page record size per archive and overall."""
    sizes = framing.page_sizes(read_table(spark, data_dir, "dump_lines"))
    rollup_expr = "stack(2, false, archive, true, '') AS (is_total, archive)"
    stacked_sizes = sizes.selectExpr(rollup_expr, "n_bytes")
    return sketches.estimate_quantiles(
        stacked_sizes, ["is_total", "archive"], "n_bytes", SIZE_PERCENTILES, "n_pages"
    )


@frees_scratch
def approx_known_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify definitely new pages using a Bloom filter of stored pages, saved in ``output``."""
    bloom_filter = sketches.BloomFilterTable(
        spark, output or new_scratch_path(spark, "known-pages")
    )
    bloom_filter.build(read_table(spark, data_dir, "stored_pages"), "page")
    return bloom_filter.probe(
        flatten_dump_lines(spark, data_dir), "page", "maybe_known"
    )
