"""Link, redirect and category analysis for the pages of a loaded dump."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.text import quote_sql_string
from pagemill.operators import graphs
from pagemill.operators.arrays import count_elements
from pagemill.operators.page_table import (
    parse_latest_pages,
    get_latest_revisions,
    parse_valid_pages,
)
from pagemill.operators.skew import skew_join
from pagemill.operators.words import ARTICLE_NS
from pagemill.scratch import materialize

CATEGORY_NS = 14
ROOT_CATEGORY = "Category:Root"

# Matches an innermost [[link]]; group 1 captures the target, without its label or section.
_LINK_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"


def extract_link_targets(text_column: str) -> Column:
    """Extract the link targets from a text, normalised as page titles. Duplicates are kept."""
    raw_targets = (
        f"regexp_extract_all({text_column}, {quote_sql_string(_LINK_PATTERN)}, 1)"
    )
    normalized = f"""transform({raw_targets}, title -> trim(if(
        contains(title, '_') OR contains(title, '  '), regexp_replace(title, '[ _]+', ' '), title
    )))"""
    capitalized = """if(
        left(title, 1) BETWEEN 'a' AND 'z', upper(left(title, 1)) || substr(title, 2), title)"""
    return F.expr(f"transform(array_remove({normalized}, ''), title -> {capitalized})")


def get_latest_link_targets(lines: DataFrame, *fields: str) -> DataFrame:
    """Return each page's latest ``fields`` and link ``targets``, dropping text before shuffling."""
    parsed = parse_valid_pages(lines, *fields, "text").withColumn(
        "targets", extract_link_targets("text")
    )
    return get_latest_revisions(parsed, [*fields, "targets"])


def _titles(pages: DataFrame) -> DataFrame:
    """Map each title to its page. For duplicate titles, use the page with the highest id."""
    return pages.groupBy(F.col("title").alias("target")).agg(
        F.expr("max(page_id) AS target_id"),
        F.expr("max_by(ns, page_id) AS target_ns"),
        F.expr("max_by(redirect_to IS NOT NULL, page_id) AS target_redirects"),
    )


def _resolve_redirect_chains(pages: DataFrame, titles: DataFrame) -> DataFrame:
    redirects = pages.selectExpr("page_id", "redirect_to AS target").filter(
        "target IS NOT NULL"
    )
    pointers = skew_join(redirects, titles, ["target"], "left").selectExpr(
        "page_id AS id", "target_id AS next_id", "target_redirects IS NOT TRUE AS ended"
    )
    is_resolved = "ended AND next_id IS NOT NULL"
    return graphs.resolve_chains(pointers).selectExpr(
        "id AS page_id",
        f"CASE WHEN {is_resolved} THEN 'resolved' WHEN ended THEN 'broken' ELSE 'loop' END AS status",
        f"if({is_resolved}, next_id, NULL) AS final_id",
        f"if({is_resolved}, int(hops), NULL) AS hops",
    )


def resolve_redirect_targets(lines: DataFrame) -> DataFrame:
    """Resolve every redirect to its final page, or classify it as 'broken' or 'loop'."""
    pages = materialize(
        parse_latest_pages(lines, "title", "ns", "redirect_to"), "pages"
    )
    return _resolve_redirect_chains(pages, _titles(pages))


class LinkGraph:
    """Link graph of the latest page revisions in ``lines``, parsed once for all analyses."""

    def __init__(self, lines: DataFrame):
        self._pages = materialize(
            get_latest_link_targets(lines, "title", "ns", "redirect_to"), "pages"
        )
        self._titles = _titles(self._pages)

    def links(self) -> DataFrame:
        """Return one row per page and linked title, with the target page's id if it exists."""
        matched = skew_join(self._counted_links(), self._titles, ["target"], "left")
        return matched.select("page_id", "target", "n_links", "target_id")

    def wanted(self) -> DataFrame:
        """Return linked titles that have no page, ranked by the number of pages linking to them.

        Ranks are computed from a histogram of these counts. It is small enough to broadcast,
        because k distinct counts require at least k * k / 2 links.
        """
        missing_titles = materialize(
            self._counted_links()
            .groupBy("target")
            .agg(
                F.expr("count(*) AS n_pages"),
                F.expr("sum(n_links) AS n_links"),
                F.expr("min(page_id) AS example_id"),
            )
            .join(self._titles, "target", "left_anti"),
            "wanted",
        )
        cumulative_window = Window.orderBy(F.desc("n_pages"))
        rank = F.sum("count").over(cumulative_window) - F.col("count") + 1
        ranks = (
            missing_titles.groupBy("n_pages")
            .count()
            .select("n_pages", rank.alias("demand_rank"))
        )
        return skew_join(missing_titles, ranks, ["n_pages"]).select(
            *missing_titles.columns, "demand_rank"
        )

    def page_rank(self) -> DataFrame:
        """Compute PageRank for articles. A link to a redirect counts towards its final page."""
        articles = self._pages.filter(f"ns = {ARTICLE_NS} AND redirect_to IS NULL")
        nodes = articles.selectExpr("page_id AS id")
        redirects = _resolve_redirect_chains(self._pages, self._titles).selectExpr(
            "page_id AS target_id", "final_id"
        )
        resolved_titles = self._titles.join(redirects, "target_id", "left").selectExpr(
            "target", "coalesce(final_id, target_id) AS id"
        )
        destinations = materialize(
            skew_join(resolved_titles, nodes, ["id"], "left_semi"), "destinations"
        )
        edges = self._edges(
            articles, destinations.selectExpr("target", "id AS dst")
        ).distinct()
        return graphs.page_rank(nodes, edges).withColumnRenamed("id", "page_id")

    def components(self) -> DataFrame:
        """Group articles and their redirects into weakly connected components."""
        pages = self._pages.filter(f"ns = {ARTICLE_NS}")
        edges = self._edges(pages, self._titles_in(ARTICLE_NS))
        components = graphs.connected_components(
            pages.selectExpr("page_id AS id"), edges
        )
        return components.withColumnRenamed("id", "page_id")

    def category_depths(self, root_title: str = ROOT_CATEGORY) -> DataFrame:
        """Return each category's depth from the root, top-level branch and member count."""
        categories = self._pages.filter(f"ns = {CATEGORY_NS}")
        memberships = materialize(
            self._edges(self._pages, self._titles_in(CATEGORY_NS)), "members"
        )
        member_counts = memberships.groupBy(F.col("dst").alias("id")).agg(
            F.expr("count(*) AS n_members")
        )
        nodes = categories.selectExpr("page_id AS id")
        subcategory_edges = memberships.join(
            nodes.toDF("src"), "src", "left_semi"
        ).selectExpr("dst AS src", "src AS dst")
        root = categories.filter(F.col("title") == root_title).selectExpr(
            "max(page_id) AS id"
        )
        depths = graphs.shortest_paths(
            materialize(root.dropna(), "root"), subcategory_edges
        )
        return (
            nodes.join(depths, "id", "left")
            .join(member_counts, "id", "left")
            .selectExpr("id AS page_id", "depth", "branch_id", "n_members")
            .fillna({"n_members": 0})
        )

    def _titles_in(self, ns: int) -> DataFrame:
        return self._titles.filter(f"target_ns = {ns}").selectExpr(
            "target", "target_id AS dst"
        )

    @staticmethod
    def _edges(pages: DataFrame, destinations: DataFrame) -> DataFrame:
        """Build ``src``, ``dst`` edges from ``pages`` to ``destinations``, excluding self-loops."""
        links = pages.selectExpr(
            "page_id AS src", "explode(array_distinct(targets)) AS target"
        )
        return (
            skew_join(links, destinations, ["target"])
            .filter("src != dst")
            .select("src", "dst")
        )

    def _counted_links(self) -> DataFrame:
        page_targets = self._pages.select("page_id", "targets")
        return count_elements(page_targets, "targets", "target", "n_links")
