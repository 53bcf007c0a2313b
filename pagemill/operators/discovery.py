"""Discover the available archives by parsing raw index responses.

A listing is one response. Its links stay nested in one row for as long as possible: they are no
larger than the response itself, and whole listings can then be compared without regrouping links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.charsets import SUPPORTED_CHARSETS, extract_charset, try_decode
from pagemill.functions.names import archive_stem
from pagemill.functions.text import prevent_inlining, split_lines
from pagemill.functions.units import bytes_to_mib
from pagemill.operators.skew import get_max_row_per_key
from pagemill.sources.tasks import repartition_if_small

# Matches an index line linking to a numbered article archive. Group 1 is its name, group 2 its size.
ARCHIVE_LINK_PATTERN = (
    r'<a href="(enwiki-latest-pages-articles[0-9]+\.xml-[0-9p]+\.bz2)".*</a>.* ([0-9]+)'
)

LISTING_ORDER = ("fetched_at", "listing_id")

_TASK_BYTES = 64 << 10
_LISTING_COLUMNS = ("listing_id", "base_url", "fetched_at")
_MODIFIED_TIME_PATTERN = (
    r"\A +([0-9]{2}-[A-Z][a-z]{2}-(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2})(?![0-9])"
)


def decode_responses(index_pages: DataFrame) -> DataFrame:
    """Add each response's ``charset`` and its ``text``, which is null if it cannot be decoded."""
    text = try_decode(F.col("body"), F.col("charset"))
    responses = repartition_if_small(index_pages, _TASK_BYTES)
    with_charset = responses.withColumn("charset", extract_charset("content_type"))
    return with_charset.withColumn("text", prevent_inlining(text))


def find_undecodable_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses that ``decode_responses`` could not decode, with the ``reason``."""
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(~F.col("charset").isin(*SUPPORTED_CHARSETS), "unsupported_charset")
        .otherwise("invalid_bytes")
    )
    return decoded.filter("text IS NULL").select(
        *_LISTING_COLUMNS, "charset", reason.alias("reason")
    )


def split_response_lines(decoded: DataFrame) -> DataFrame:
    """Split the output of ``decode_responses`` into lines, numbered by ``pos``."""
    lines = F.posexplode(split_lines("text")).alias("pos", "line")
    return decoded.select("listing_id", "charset", lines).selectExpr(
        "listing_id", "bigint(pos) AS pos", "charset", "line"
    )


def parse_modified_time(line: Column | str) -> Column:
    """Parse the modification time after an index line's link as UTC; null if missing or invalid."""
    time_text = F.regexp_extract(
        F.substring_index(line, "</a>", -1), _MODIFIED_TIME_PATTERN, 1
    )
    return F.try_to_timestamp(
        F.concat(time_text, F.lit("Z")), F.lit("dd-MMM-yyyy HH:mmX")
    )


def parse_listings(
    index_pages: DataFrame,
    link_pattern: str = ARCHIVE_LINK_PATTERN,
    whole_line: bool = True,
) -> DataFrame:
    """Return one row per response with links, as ``links`` of ``archive, pos, size_bytes, line``.

    By default the pattern must match the whole line, so that a size like '44K' is not misread as 44.
    A size that overflows 64 bits is null.
    """
    pattern = rf"(?s)\A(?:{link_pattern})\z" if whole_line else f"(?s){link_pattern}"

    def parse_link(line: Column, pos: Column) -> Column:
        fields = F.struct(
            F.regexp_extract(line, pattern, 1).alias("archive"),
            pos.cast("bigint").alias("pos"),
            F.regexp_extract(line, pattern, 2).try_cast("bigint").alias("size_bytes"),
            line.alias("line"),
        )
        return F.when(line.rlike(pattern), fields)

    links = F.array_compact(F.transform(split_lines("text"), parse_link))
    listings = decode_responses(index_pages).select(
        *_LISTING_COLUMNS, prevent_inlining(links).alias("links")
    )
    return listings.filter("size(links) > 0")


def explode_links(listings: DataFrame) -> DataFrame:
    """Explode the output of ``parse_listings`` into one row per link, including duplicates."""
    return listings.select(*_LISTING_COLUMNS, F.inline("links"))


def links_to_offers(listings: DataFrame) -> DataFrame:
    """Reduce each listing to ``offers`` of ``archive, size_bytes``, using each archive's last link."""
    last_links = (
        "filter(by_name, (link, i) -> NOT get(by_name, i + 1).archive <=> link.archive)"
    )
    offer = "named_struct('archive', link.archive, 'size_bytes', link.size_bytes)"
    with_sorted_links = listings.select(
        *_LISTING_COLUMNS, prevent_inlining(F.sort_array("links")).alias("by_name")
    )
    return with_sorted_links.selectExpr(
        *_LISTING_COLUMNS, f"transform({last_links}, link -> {offer}) AS offers"
    )


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Keep the last link per listing and archive, adding its size in MiB and the link count."""
    candidates = links.select("listing_id", "archive", "pos", "size_bytes")
    last_links = get_max_row_per_key(
        candidates, ["listing_id", "archive"], ["pos"], count_as="n_lines"
    )
    return last_links.select(
        *candidates.columns, bytes_to_mib("size_bytes").alias("size_mib"), "n_lines"
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing per URL. Failed and busy responses never supersede a listing."""
    return get_max_row_per_key(listings, ["base_url"], LISTING_ORDER)


def build_manifest(
    index_pages: DataFrame, link_pattern: str = ARCHIVE_LINK_PATTERN
) -> DataFrame:
    """Return one row per currently available archive, taken from its most recent link."""
    links = explode_links(
        get_latest_listings(parse_listings(index_pages, link_pattern))
    )
    with_listed_at = links.withColumn("listed_at", parse_modified_time("line")).drop(
        "line"
    )
    return get_max_row_per_key(
        with_listed_at, ["archive"], [*LISTING_ORDER, "pos"]
    ).select(
        "archive",
        "listing_id",
        "pos",
        "size_bytes",
        F.concat("base_url", "archive").alias("url"),
        archive_stem("archive").alias("stem"),
        "listed_at",
    )
