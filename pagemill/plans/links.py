"""Link graph jobs over published pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import links, sketches
from pagemill.operators.links import ROOT_CATEGORY, LinkGraph
from pagemill.scratch import frees_scratch
from pagemill.sources.tables import read_table

TOP_TARGET_SHARE = 0.002


def _load_link_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return LinkGraph(read_table(spark, data_dir, "stored_pages"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from the loaded pages and join each link to its target page."""
    return _load_link_graph(spark, data_dir).links()


@frees_scratch
def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing link targets with how often they are linked, to detect incomplete loads."""
    return _load_link_graph(spark, data_dir).wanted()


@frees_scratch
def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging broken and circular redirects."""
    return links.resolve_redirect_targets(read_table(spark, data_dir, "stored_pages"))


@frees_scratch
def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the loaded articles, following redirects."""
    return _load_link_graph(spark, data_dir).page_rank()


@frees_scratch
def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph to detect isolated groups of articles."""
    return _load_link_graph(spark, data_dir).components()


@frees_scratch
def category_depths(
    spark: SparkSession, data_dir: str, root: str = ROOT_CATEGORY
) -> DataFrame:
    """Compute each category's depth under ``root``, flagging unreachable categories."""
    return _load_link_graph(spark, data_dir).category_depths(root)


def approx_top_link_targets(
    spark: SparkSession, data_dir: str, min_share: float = TOP_TARGET_SHARE
) -> DataFrame:
    """Find the titles that receive at least ``min_share`` of all links, with approximate counts."""
    pages = links.get_latest_link_targets(read_table(spark, data_dir, "stored_pages"))
    targets = pages.select(F.explode("targets").alias("target"))
    top_targets = sketches.find_frequent_items(
        targets, "target", min_share, max_error=min_share / 4
    )
    return top_targets.withColumnRenamed("estimate", "approx_links")
