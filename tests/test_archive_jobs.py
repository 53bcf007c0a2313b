import statistics
from itertools import pairwise

from pagemill.plans import archives as jobs
from pagemill.sources.stored_table import load_table
from tests.plain import dumps, indexes
from tests.support import assert_rows, read_folder_contents, select_fields, table_rows


def get_invalid_archive_names(data_dir):
    archives = table_rows(data_dir, "archive_files")
    valid_archives = dumps.archive_lines(data_dir)
    return [(row.archive,) for row in archives if row.archive not in valid_archives]


def test_flatten_archives_extracts_pages_and_records_invalid_archives(
    spark, data_dir, tmp_path
):
    pages_df = jobs.flatten_archives(spark, data_dir, str(tmp_path))
    assert_rows(pages_df, dumps.numbered(dumps.get_pages_by_archive(data_dir)))
    invalid_df = load_table(spark, f"{tmp_path}/unsound_archives")
    assert_rows(invalid_df.select("archive"), get_invalid_archive_names(data_dir))


def test_read_archive_lines_matches_reference(spark, data_dir):
    lines_df = jobs.read_archive_lines(spark, data_dir)
    assert_rows(lines_df, dumps.numbered(dumps.archive_lines(data_dir)))


def test_validation_quarantines_invalid_archives(spark, data_dir, tmp_path):
    manifest_sizes = {
        entry.archive: entry.size_bytes for entry in indexes.build_manifest(data_dir)
    }
    expected, staging, quarantine = [], {}, {}
    for row in table_rows(data_dir, "archive_files"):
        checks = {
            "empty": not row.content,
            "not_bzip2": not row.content.startswith(b"BZh"),
            "wrong_size": manifest_sizes.get(row.archive)
            not in (None, len(row.content)),
            "corrupt": dumps.decompress(row.content) is None,
            "ok": True,
        }
        status = next(status for status, applies in checks.items() if applies)
        expected.append(
            (row.archive, len(row.content), manifest_sizes.get(row.archive), status)
        )
        (staging if status == "ok" else quarantine)[row.archive] = row.content

    assert_rows(jobs.validate_archives(spark, data_dir, str(tmp_path)), expected)
    assert read_folder_contents(tmp_path / "staging") == staging
    assert read_folder_contents(tmp_path / "quarantine") == quarantine


def test_page_table_is_partitioned_by_namespace_and_excludes_invalid_pages(
    spark, data_dir, tmp_path
):
    pages = dumps.numbered(dumps.get_pages_by_archive(data_dir))
    columns = "file_name line_no page_id title ns redirect_to revision_id revised_at user_id text"
    pages_df = jobs.archives_to_page_table(spark, data_dir, str(tmp_path))
    assert_rows(pages_df, select_fields(dumps.parse_valid_pages(pages), columns))
    assert all("/ns=" in path for path in pages_df.inputFiles())
    invalid_pages = [row for row in pages if not dumps.parse(row[2])]
    assert_rows(load_table(spark, f"{tmp_path}/invalid_pages"), invalid_pages)


def test_page_id_audit_matches_reference(spark, data_dir):
    expected = []
    for name, pages in dumps.get_pages_by_archive(data_dir).items():
        ids = [page.page_id for page in map(dumps.parse, pages) if page]
        id_range = indexes.parse_id_range(name)
        expected.append(
            (
                name,
                len(ids),
                len(pages) - len(ids),
                min(ids, default=None),
                max(ids, default=None),
                len(ids) - len(set(ids)),
                sum(next_id < prev_id for prev_id, next_id in pairwise(ids)),
                id_range
                and sum(not id_range[0] <= page_id <= id_range[1] for page_id in ids),
            )
        )
    assert_rows(jobs.archive_id_audit(spark, data_dir), expected)


def test_page_count_model_matches_linear_regression(spark, data_dir):
    sizes = {
        row.archive: len(row.content) for row in table_rows(data_dir, "archive_files")
    }
    points = [
        (sizes[name], len(pages))
        for name, pages in dumps.get_pages_by_archive(data_dir).items()
    ]
    slope, intercept = statistics.linear_regression(*zip(*points))
    expected = [
        (
            name,
            size,
            slope,
            intercept,
            None if size is None else max(0.0, intercept + slope * size),
        )
        for name, size in select_fields(
            indexes.build_manifest(data_dir), "archive size_bytes"
        )
    ]
    assert_rows(
        jobs.archive_page_count_model(spark, data_dir), expected, tolerance=1e-9
    )
