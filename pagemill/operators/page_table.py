"""Build the typed page table from single-line pages, and upsert or diff newer dumps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.parsing import PAGE_FIELDS, parse_pages
from pagemill.operators.skew import get_max_row_per_key
from pagemill.scratch import frees_scratch, materialize, materialize_and_measure
from pagemill.sources.stored_table import StoredTable

FIELDS_SCHEMA = """
    page_id bigint, title string, ns int, redirect_to string, revision_id bigint,
    revised_at timestamp, is_minor boolean, user_id bigint, user_name string, user_ip string,
    text string"""
QUARANTINE_SCHEMA = "file_name string, line_no bigint, page string"

# Deduplication order: for each page id, the line that sorts last is the latest revision.
REVISION_ORDER = ("revision_id", "file_name", "line_no")


def pages_to_lines(pages: DataFrame) -> DataFrame:
    """Convert archive pages to the ``file_name``, ``line_no``, ``page`` schema used here."""
    return pages.selectExpr("archive AS file_name", "page_no AS line_no", "page")


def parse_valid_pages(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse lines and keep the valid ones, with ``page_id``, ``revision_id`` and ``fields``."""
    fields = list(dict.fromkeys(["page_id", "revision_id", *fields]))
    return parse_pages(lines, fields).filter("valid").drop("valid", "page")


def get_latest_revisions(
    revisions: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Deduplicate by ``page_id``, keeping only the ``columns`` of each page's latest revision."""
    candidates = revisions.select(
        *dict.fromkeys(["page_id", *columns, *REVISION_ORDER])
    )
    latest = get_max_row_per_key(candidates, ["page_id"], REVISION_ORDER, count_as)
    return latest.drop(*(name for name in REVISION_ORDER if name not in columns))


def parse_latest_pages(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse lines into one row per ``page_id``, with the ``fields`` of its latest revision."""
    return get_latest_revisions(parse_valid_pages(lines, *fields), fields)


def split_by_validity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and return the valid rows with all fields and the raw invalid lines."""
    parsed = parse_pages(lines).withColumn("page", F.expr("if(valid, NULL, page)"))
    parsed = materialize(parsed, "parsed")
    invalid = parsed.filter("NOT valid").select(*lines.columns)
    return parsed.filter("valid").drop("valid", "page"), invalid


class PageTable:
    """Table of each page's latest revision under ``base_path``, plus its quarantine table."""

    def __init__(self, spark: SparkSession, base_path: str):
        schema = f"{FIELDS_SCHEMA}, file_name string, n_copies bigint"
        self.pages = StoredTable(spark, f"{base_path}/pages", schema)
        self.quarantine = StoredTable(
            spark, f"{base_path}/quarantine", QUARANTINE_SCHEMA
        )

    @frees_scratch
    def load(self, lines: DataFrame) -> None:
        """Overwrite the table with the pages in ``lines``. Invalid lines are quarantined."""
        pages, invalid = self._parse(lines)
        self.quarantine.overwrite(invalid)
        self.pages.overwrite(pages)

    @frees_scratch
    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert ``lines``: insert new pages and update those with a later revision.

        Returns the ``page_id`` and ``action`` of each change. Repeating a merge is a no-op.
        """
        incoming, invalid = self._parse(lines)
        self.quarantine.append(
            invalid.join(self.quarantine.read(), invalid.columns, "left_anti")
        )

        existing = self.pages.read()
        existing_revisions = existing.selectExpr(
            "page_id", "struct(revision_id) AS stored"
        )
        changes, metrics = materialize_and_measure(
            incoming.join(existing_revisions, "page_id", "left")
            .filter("stored IS NULL OR struct(revision_id) > stored")
            .selectExpr(
                *existing.columns, "if(stored IS NULL, 'inserted', 'updated') AS action"
            ),
            "changes",
            changes=F.count("*"),
        )
        if metrics["changes"]:
            unchanged = existing.join(changes.select("page_id"), "page_id", "left_anti")
            self.pages.overwrite(unchanged.unionByName(changes.drop("action")))
        return changes.select("page_id", "action")

    @staticmethod
    def _parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid, invalid = split_by_validity(lines)
        return (
            get_latest_revisions(
                valid, [*PAGE_FIELDS, "file_name"], count_as="n_copies"
            ),
            invalid,
        )


def diff_dumps(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the pages added, removed, moved, edited or touched between two dumps.

    Page text is reduced to its length and SHA-256 digest at parse time.
    """

    def build_snapshot(lines: DataFrame, alias: str) -> DataFrame:
        state_expr = f"""struct(
            title, revision_id, unhex(sha2(text, 256)) AS digest, octet_length(text) AS n_bytes
        ) AS {alias}"""
        return get_latest_revisions(
            parse_valid_pages(lines, "title", "text").selectExpr("*", state_expr),
            [alias],
        )

    return (
        build_snapshot(old_lines, "old")
        .join(build_snapshot(new_lines, "new"), "page_id", "full")
        .selectExpr(
            "page_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN old.title != new.title THEN 'moved'
                    WHEN old.digest IS DISTINCT FROM new.digest THEN 'edited'
                    WHEN old.revision_id IS DISTINCT FROM new.revision_id THEN 'touched'
               END AS change""",
            "old.title AS old_title",
            "new.title AS new_title",
            "coalesce(new.n_bytes, 0L) - coalesce(old.n_bytes, 0L) AS byte_delta",
        )
        .filter("change IS NOT NULL")
    )
