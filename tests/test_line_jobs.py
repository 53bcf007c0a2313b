from pathlib import Path

import pytest

from pagemill.plans import lines as jobs
from pagemill.plans import lines_sql
from tests.plain import dumps
from tests.support import (
    assert_matches_sql,
    assert_percentiles,
    group_by,
    records,
    table_rows,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.frame_page_lines, lines_sql.PAGE_LINES),
        (jobs.flatten_dump_lines, lines_sql.FLATTENED_PAGES),
        (jobs.framing_audit, lines_sql.FRAMING_FAULTS),
        (jobs.write_page_parts, lines_sql.PART_FILES),
        (jobs.assign_page_parts, lines_sql.PAGE_INDEX),
        (jobs.archive_part_counts, lines_sql.PART_COUNTS),
        (jobs.largest_pages, lines_sql.LARGEST_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_approx_page_size_quantiles(spark, data_dir):
    pages = dumps.numbered(dumps.dump_pages(data_dir))
    groups = group_by(pages, lambda row: (False, row[0])) | group_by(
        pages, lambda row: (True, "")
    )
    sizes = {
        key: [len(page.encode()) for _, _, page in rows] for key, rows in groups.items()
    }
    assert_percentiles(
        jobs.approx_page_size_quantiles(spark, data_dir), sizes, [50, 90, 99]
    )


def test_known_pages_filter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    stored = [row.page for row in table_rows(data_dir, "stored_pages")]
    pages = {
        (name, page_no): page
        for name, page_no, page in dumps.numbered(dumps.dump_pages(data_dir))
    }
    results = records(jobs.approx_known_pages(spark, data_dir, str(tmp_path)))

    assert sorted((row.archive, row.page_no) for row in results) == sorted(pages)
    maybe_known = {
        pages[row.archive, row.page_no] for row in results if row.maybe_known
    }
    reported_new = {
        pages[row.archive, row.page_no] for row in results if row.maybe_known is False
    }
    actual_new = set(pages.values()) - set(stored)
    assert maybe_known == set(pages.values()) - reported_new
    assert reported_new <= actual_new
    assert len(maybe_known & actual_new) <= 5 + 0.02 * len(actual_new)
    filter_bytes = sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*") if file.is_file()
    )
    assert filter_bytes <= 4 * len(stored) + 65536
