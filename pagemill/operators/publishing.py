"""Partition pages into line-delimited files, and write, replace and compact those files.

Input pages have the columns ``archive``, ``page_no``, ``n_pages`` (the archive's page count) and
``page``. The count lets each row derive its own file name, so the text is shuffled only once, by
file. The per-file page limit spreads a large archive across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.names import ANY_PART_SUFFIX_PATTERN, archive_stem, part_name
from pagemill.operators.running import add_running_aggregates, sum_preceding
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_count
from pagemill.sources.files import list_files, move_files
from pagemill.sources.filesystem import qualify_path, new_superseded_path
from pagemill.sources.stored_table import StoredTable
from pagemill.sources.writers import write_lines

# Maximum number of pages per published file.
MAX_PAGES = 1_000_000

_BUNDLE_INDEX_SCHEMA = """
    file_name string, bundle_no bigint, path string, byte_offset bigint, n_bytes bigint"""


@dataclass(frozen=True)
class Layout:
    """Rules for splitting an archive's pages into files and naming those files.

    Files are named ``<stem>-part-00000`` and so on, or just ``<stem>`` if there is only one. With
    ``always_numbered`` they are named ``<archive>-part-00000``, even if there is only one.
    """

    max_pages: int = MAX_PAGES
    always_numbered: bool = False

    def __post_init__(self):
        if self.max_pages < 1:
            raise ValueError(f"max_pages must be positive, not {self.max_pages}")

    def prefix(self) -> Column:
        """Return the file name prefix shared by all files of an ``archive``."""
        return F.col("archive") if self.always_numbered else archive_stem("archive")

    def place(self, pages: DataFrame) -> DataFrame:
        """Add each page's ``part_no``, ``file_name`` and ``line_in_file``."""
        part_no = F.expr(f"page_no div {self.max_pages}")
        is_numbered = F.expr(f"{self.always_numbered} OR n_pages > {self.max_pages}")
        prefix = self.prefix()
        return pages.withColumns(
            {
                "part_no": part_no,
                "file_name": F.when(is_numbered, part_name(prefix, part_no)).otherwise(
                    prefix
                ),
                "line_in_file": F.expr(f"page_no % {self.max_pages}"),
            }
        )

    def clashes(self, archives: DataFrame) -> DataFrame:
        """Find archives whose prefix or file names would collide with another archive's.

        Takes ``archive`` and ``n_pages``. Returns each colliding ``archive`` with one conflicting
        ``file_name``.
        """
        first_pages = f"explode(sequence(0L, greatest(n_pages - 1, 0), {self.max_pages}L)) page_no"
        files = self.place(archives.selectExpr("archive", "n_pages", first_pages))
        name_col = F.explode(F.array("file_name", self.prefix())).alias("file_name")
        names = files.select("archive", name_col).distinct()
        counts = names.withColumn(
            "n", F.count("*").over(Window.partitionBy("file_name"))
        )
        return (
            counts.filter("n > 1")
            .groupBy("archive")
            .agg(F.min("file_name").alias("file_name"))
        )

    def match_files(self, files: DataFrame, archives: DataFrame) -> DataFrame:
        """Match ``files`` to ``archives`` by ``name``, adding ``archive`` and dropping the rest."""
        prefixes = F.array_distinct(
            F.array("name", F.regexp_replace("name", ANY_PART_SUFFIX_PATTERN, ""))
        )
        lookup = archives.select("archive", self.prefix().alias("prefix"))
        return skew_join(
            files.withColumn("prefix", F.explode(prefixes)), lookup, ["prefix"]
        )


def build_page_index(page_sizes: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Compute each page's output file, line and byte offset from page sizes (``n_bytes``) alone."""
    file_window = Window.partitionBy("archive", "part_no").orderBy("page_no")
    end_offset = F.sum("n_bytes").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = layout.place(page_sizes).withColumn("n_bytes", F.expr("n_bytes + 1"))
    return lines.select(
        "archive",
        "page_no",
        "part_no",
        "file_name",
        "line_in_file",
        (end_offset - F.col("n_bytes")).alias("byte_offset"),
        "n_bytes",
    )


def publish_pages(
    pages: DataFrame, store: str, layout: Layout = Layout(), report_errors: bool = False
) -> DataFrame:
    """Write pages to ``store``, overwriting files of the same name. Returns one row per file."""
    records = layout.place(pages).selectExpr(
        "file_name AS name", "archive AS origin", "page_no", "page AS record"
    )
    written = write_lines(
        records, store, ["page_no"], report_errors
    ).withColumnsRenamed(
        {"origin": "archive", "name": "file_name", "n_records": "n_pages"}
    )
    suffix = F.substr("file_name", F.length(layout.prefix()) + 1)
    part_no = F.regexp_extract(suffix, "[0-9]+", 0).try_cast("bigint")
    return written.withColumn("part_no", F.coalesce(part_no, F.lit(0)))


def move_superseded_files(
    files: DataFrame, store: str, superseded_dir: str | None = None
) -> None:
    """Move ``files`` from ``store`` to the superseded folder, where they await manual cleanup."""
    files, n_files = materialize_and_count(
        files.select("name", "path").distinct(), "surplus"
    )
    if n_files:
        move_files(
            files, new_superseded_path(files.sparkSession, store, superseded_dir)
        )


def republish_archives(
    pages: DataFrame,
    archives: DataFrame,
    store: str,
    layout: Layout = Layout(),
    superseded_dir: str | None = None,
) -> DataFrame:
    """Replace all content of ``archives`` in ``store`` with ``pages``.

    Existing files of these archives that are not overwritten are stale, even if an archive now has
    no pages. They are moved to the superseded folder after the new files are written. Other
    archives' files are not touched. A failed write is reported in ``error_text``, and that archive
    keeps its stale files.
    """
    existing = list_files(pages.sparkSession, store)
    written = publish_pages(pages, store, layout, report_errors=True)
    if not existing.isEmpty():
        succeeded = archives.join(
            written.filter("error_text IS NOT NULL"), "archive", "anti"
        )
        unchanged = existing.join(
            written.selectExpr("file_name AS name"), "name", "anti"
        )
        move_superseded_files(
            layout.match_files(unchanged, succeeded), store, superseded_dir
        )
    return written


def compact_files(stored_lines: DataFrame, folder: str, target_bytes: int) -> DataFrame:
    """Concatenate files, given as ``file_name``, ``line_no`` and ``page``, into larger bundles.

    Files are ordered by name and never split. Each is assigned to the bundle whose range of
    ``target_bytes`` contains its start offset. Bundles are written to ``<folder>/bundles``.
    Returns the index, stored in ``<folder>/index``, which maps each original file to its bundle
    ``path``, ``byte_offset`` and ``n_bytes``.
    """
    spark = stored_lines.sparkSession
    bundle_dir = qualify_path(spark, f"{folder}/bundles")
    sizes = stored_lines.groupBy("file_name").agg(
        F.expr("sum(octet_length(page) + 1) AS n_bytes")
    )
    bundle_name = F.format_string("bundle-%08d", "bundle_no")
    # Files are never empty, so each window partition has at most target_bytes rows.
    bundle_start = F.min("bytes_before").over(Window.partitionBy("bundle_no"))
    locations = materialize(
        add_running_aggregates(
            sizes, [], ["file_name"], bytes_before=sum_preceding("n_bytes")
        )
        .withColumn("bundle_no", F.expr(f"bytes_before div {target_bytes}"))
        .withColumns(
            {"name": bundle_name, "byte_offset": F.col("bytes_before") - bundle_start}
        ),
        "bundle-places",
    )
    records = skew_join(
        stored_lines, locations.select("file_name", "name"), ["file_name"]
    )
    write_lines(
        records.withColumnRenamed("page", "record"),
        bundle_dir,
        ["file_name", "line_no"],
    )

    index = StoredTable(spark, f"{folder}/index", _BUNDLE_INDEX_SCHEMA)
    index.overwrite(
        locations.withColumn("path", F.concat(F.lit(f"{bundle_dir}/"), "name"))
    )
    return index.read()
