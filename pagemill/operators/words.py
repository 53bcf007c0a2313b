"""Substring search over single-line page records, and article tokenization and term counts."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.operators.page_table import get_latest_revisions, parse_valid_pages

ARTICLE_NS = 0

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def search(lines: DataFrame, needles: Sequence[str]) -> DataFrame:
    """Search raw lines for the substrings in ``needles``, ignoring ASCII case.

    Returns one row per line and matching needle, with the number of non-overlapping matches and
    the offset of the first match in code points. Lines are neither parsed nor shuffled.
    """
    if not needles or not all(needles):
        raise ValueError("Give at least one needle, and no empty one.")
    needles = list(dict.fromkeys(needle.translate(_ASCII_LOWER) for needle in needles))

    def split_on_needle(needle: str) -> Column:
        pieces = F.split("page", f"(?i){re.escape(needle)}")
        return F.struct(F.lit(needle).alias("needle"), pieces.alias("pieces"))

    combined_pattern = "(?i)" + "|".join(map(re.escape, needles))
    return (
        lines.filter(F.col("page").rlike(combined_pattern))
        .select(
            "file_name", "line_no", F.inline(F.array(*map(split_on_needle, needles)))
        )
        .filter("size(pieces) > 1")
        .selectExpr(
            "file_name",
            "line_no",
            "needle",
            "size(pieces) - 1L AS n_matches",
            "bigint(length(pieces[0])) AS first_offset",
        )
    )


def tokenize_articles(lines: DataFrame) -> DataFrame:
    """Tokenize each article's latest revision into ordered, lowercase alphanumeric ``terms``.

    Redirects and pages in other namespaces are still considered when selecting the latest
    revision, but with their text set to null.
    """
    article_text = F.expr(f"if(ns = {ARTICLE_NS} AND redirect_to IS NULL, text, NULL)")
    pages = parse_valid_pages(lines, "ns", "redirect_to", "text").withColumn(
        "text", article_text
    )
    terms = F.transform(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0), F.lower)
    return (
        get_latest_revisions(pages, ["text"])
        .filter("text IS NOT NULL")
        .select("page_id", terms.alias("terms"))
    )


def count_terms(articles: DataFrame) -> DataFrame:
    """Compute each term's total count and document frequency from ``tokenize_articles`` output.

    Terms are deduplicated within each page's row, so only partial counts per term are shuffled.
    """
    return (
        articles.selectExpr(
            "posexplode(array(terms, array_distinct(terms))) AS (tally, terms)"
        )
        .selectExpr("tally", "explode(terms) AS term")
        .groupBy("term")
        .agg(
            F.expr("count_if(tally = 0) AS n_uses"),
            F.expr("count_if(tally = 1) AS n_pages"),
        )
    )
