"""Jobs that build, update and profile the typed page table from published pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.names import file_stem
from pagemill.operators import (
    framing,
    page_stats,
    page_table,
    sketches,
    templates,
    topics,
    words,
)
from pagemill.operators.page_table import PageTable
from pagemill.operators.parsing import parse_pages
from pagemill.scratch import frees_scratch, new_scratch_path
from pagemill.sources.stored_table import save_table
from pagemill.sources.tables import read_table

DEFAULT_SEARCH_TERMS = ("velmora", "tuskel")


def _load_newer_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_table.pages_to_lines(
        framing.flatten_lines(read_table(spark, data_dir, "dump_lines"))
    )


def parse_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published single-line pages into typed columns, flagging invalid lines."""
    return parse_pages(read_table(spark, data_dir, "stored_pages")).drop("page")


def load_page_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each page's latest revision into the table at ``output``, quarantining invalid lines."""
    table = PageTable(spark, output or new_scratch_path(spark, "page-table"))
    table.load(read_table(spark, data_dir, "stored_pages"))
    return table.pages.read()


@frees_scratch
def upsert_page_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newer dump into the page table at ``output`` and report the action per page.

    If the table does not exist yet, it is first built from the published pages.
    """
    table = PageTable(spark, output or new_scratch_path(spark, "page-table"))
    if not table.pages.n_parts():
        table.load(read_table(spark, data_dir, "stored_pages"))
    changes = table.merge(_load_newer_dump(spark, data_dir))
    return (
        table.pages.read()
        .selectExpr("page_id", "title", "revision_id", "md5(text) AS text_md5")
        .join(changes, "page_id", "left")
        .fillna({"action": "kept"})
    )


def dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages added, removed, renamed or edited between the stored dump and a newer one."""
    stored_pages = read_table(spark, data_dir, "stored_pages")
    return page_table.diff_dumps(stored_pages, _load_newer_dump(spark, data_dir))


def namespace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the loaded dump by namespace and in total."""
    return page_stats.profile_namespaces(read_table(spark, data_dir, "stored_pages"))


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest revisions of the loaded pages by contributor and year."""
    return page_stats.aggregate_contributions_by_year(
        read_table(spark, data_dir, "stored_pages")
    )


def search_pages(
    spark: SparkSession, data_dir: str, needles: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Search the raw published lines for multiple strings at once, without parsing the pages."""
    return words.search(read_table(spark, data_dir, "stored_pages"), needles)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each term in the loaded articles."""
    return words.count_terms(
        words.tokenize_articles(read_table(spark, data_dir, "stored_pages"))
    )


def template_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract key-value fields from the infoboxes and other templates in the loaded pages."""
    return templates.extract_template_fields(
        read_table(spark, data_dir, "stored_pages")
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct page and registered editor counts per stored archive and overall.

    Per-archive HLL sketches are saved to the table at ``output``. The overall counts come from
    merging those sketches, without rescanning the pages.
    """
    stem_sketches = (
        page_table.parse_valid_pages(
            read_table(spark, data_dir, "stored_pages"), "user_id"
        )
        .groupBy(file_stem("file_name").alias("stem"))
        .agg(
            F.count("*").alias("n_lines"),
            sketches.build_hll_sketch("page_id").alias("pages"),
            sketches.build_hll_sketch("user_id").alias("users"),
        )
    )
    saved_sketches = save_table(
        stem_sketches, output or new_scratch_path(spark, "sketches")
    )
    agg_exprs = (
        F.expr("coalesce(sum(n_lines), 0) AS n_lines"),
        sketches.estimate_distinct_count("pages").alias("approx_pages"),
        sketches.estimate_distinct_count("users").alias("approx_users"),
    )
    stem_counts = (
        saved_sketches.groupBy("stem")
        .agg(*agg_exprs)
        .selectExpr("false AS is_total", "*")
    )
    return stem_counts.union(
        saved_sketches.agg(*agg_exprs).selectExpr("true", "''", "*")
    )


@frees_scratch
def page_topic_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_topics: int = topics.N_TOPICS,
) -> DataFrame:
    """Cluster the loaded articles into topics based on their terms.

    Each topic's size and top-weighted terms are saved to the table at ``output``.
    """
    articles = words.tokenize_articles(read_table(spark, data_dir, "stored_pages"))
    clusters = topics.find_topics(articles, n_topics)
    save_table(clusters.summary, output or new_scratch_path(spark, "topics"))
    return clusters.pages
