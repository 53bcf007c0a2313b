"""Jobs over compressed archives.

A file can be split across tasks but a row cannot, so these jobs first stage the archives from the
``archive_files`` table in ``<output>/staging``. ``output`` defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import discovery, forecasts, page_stats
from pagemill.operators.page_table import FIELDS_SCHEMA, split_by_validity
from pagemill.scratch import frees_scratch, new_scratch_path
from pagemill.sources.archives import (
    check_archives,
    count_pages,
    scan_lines,
    scan_pages,
)
from pagemill.sources.files import list_files, move_files
from pagemill.sources.stored_table import StoredTable, save_table
from pagemill.sources.tables import read_table
from pagemill.sources.writers import write_blobs


def stage_archives(archive_files: DataFrame, staging: str) -> DataFrame:
    """Write (``archive``, ``content``) rows as files in ``staging`` and return its file listing."""
    write_blobs(archive_files.withColumnRenamed("archive", "name"), staging)
    return list_files(archive_files.sparkSession, staging)


def screen_archives(files: DataFrame, manifest: DataFrame, output: str) -> DataFrame:
    """Validate staged files and move those whose verdict is not 'ok' to ``<output>/quarantine``.

    The validation results are saved to the ``<output>/verdicts`` table.
    """
    expected_sizes = manifest.selectExpr("archive", "size_bytes AS listed_bytes")
    checked = check_archives(files).join(expected_sizes, "archive", "left")
    verdicts = checked.selectExpr(
        "archive",
        "n_bytes",
        "listed_bytes",
        """CASE WHEN fault IN ('empty', 'not_bzip2') THEN fault
                WHEN listed_bytes != n_bytes THEN 'wrong_size'
                ELSE coalesce(fault, 'ok') END AS verdict""",
    )
    verdicts = save_table(verdicts, f"{output}/verdicts")
    rejected = verdicts.filter("verdict != 'ok'").selectExpr("archive AS name")
    move_files(files.join(rejected, "name", "left_semi"), f"{output}/quarantine")
    return verdicts


@frees_scratch
def load_typed_pages(files: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``<output>/pages`` table with the pages in ``files``, partitioned by namespace.

    Invalid archives and pages are recorded in the ``unsound_archives`` and ``invalid_pages``
    tables under ``output``.
    """
    scan = scan_pages(files)
    valid, invalid = split_by_validity(scan.records.drop("n_pages"))
    save_table(scan.unsound, f"{output}/unsound_archives")
    save_table(invalid, f"{output}/invalid_pages")
    schema = f"archive string, page_no bigint, {FIELDS_SCHEMA}"
    table = StoredTable(files.sparkSession, f"{output}/pages", schema)
    table.overwrite(valid, partition_by=["ns"])
    return table.read()


def _stage_input_archives(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, str]:
    output = output or new_scratch_path(spark, "archives")
    return (
        stage_archives(
            read_table(spark, data_dir, "archive_files"), f"{output}/staging"
        ),
        output,
    )


@frees_scratch
def flatten_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten compressed archives into one single-line record per page.

    Invalid archives produce no rows and are recorded in ``<output>/unsound_archives``.
    """
    files, output = _stage_input_archives(spark, data_dir, output)
    scan = scan_pages(files)
    save_table(scan.unsound, f"{output}/unsound_archives")
    return scan.records.select("archive", "page_no", "page")


@frees_scratch
def read_archive_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read compressed archives as a table of numbered lines.

    Invalid archives produce no rows and are recorded in ``<output>/unsound_archives``.
    """
    files, output = _stage_input_archives(spark, data_dir, output)
    scan = scan_lines(files)
    save_table(scan.unsound, f"{output}/unsound_archives")
    return scan.records.select("archive", "line_no", "line")


@frees_scratch
def validate_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate archives before loading, and quarantine error pages, truncated and corrupt files."""
    files, output = _stage_input_archives(spark, data_dir, output)
    manifest = discovery.build_manifest(read_table(spark, data_dir, "index_pages"))
    return screen_archives(files, manifest, output)


@frees_scratch
def archives_to_page_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load archives directly into a typed table with each page's source archive and position."""
    table = load_typed_pages(*_stage_input_archives(spark, data_dir, output))
    return table.select(
        "archive",
        "page_no",
        "page_id",
        "title",
        "ns",
        "redirect_to",
        "revision_id",
        "revised_at",
        "user_id",
        "text",
    )


@frees_scratch
def archive_id_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each valid archive's page ids are unique, ascending and in its name's id range."""
    scan = scan_pages(_stage_input_archives(spark, data_dir, output)[0])
    return page_stats.audit_page_ids(scan.records, scan.sound)


@frees_scratch
def archive_page_count_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit pages per compressed byte on valid archives and predict page counts for the manifest."""
    page_counts = count_pages(_stage_input_archives(spark, data_dir, output)[0])
    manifest = discovery.build_manifest(read_table(spark, data_dir, "index_pages"))
    return forecasts.predict_page_counts(page_counts, manifest)
