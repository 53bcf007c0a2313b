import pytest

from pagemill.plans import store as jobs
from pagemill.plans import store_sql
from tests.plain import dumps
from tests.support import assert_matches_sql, assert_rows, group_by, select_fields


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.store_summary, store_sql.ROOT_TOTALS),
        (jobs.store_usage, store_sql.USAGE_BY_CHILD),
        (jobs.store_tree_usage, store_sql.USAGE_BY_DIRECTORY),
        (jobs.store_part_audit, store_sql.PART_VERDICTS),
        (jobs.verify_store_files, store_sql.FILE_VERDICTS),
        (jobs.compact_store, store_sql.BUNDLE_INDEX),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_store_usage_with_custom_root(spark, odd_dir):
    assert_rows(jobs.store_usage(spark, odd_dir, root="/a/b/"), [("é c", 1, 3)])


def test_live_page_shares_per_file(spark, data_dir):
    live_keys = set(
        select_fields(dumps.page_table(data_dir).values(), "file_name line_no")
    )
    expected = []
    for file_name, rows in group_by(
        dumps.read_stored_lines(data_dir), lambda row: row[0]
    ).items():
        line_sizes = {line_no: len(line.encode()) + 1 for _, line_no, line in rows}
        live_sizes = [
            size
            for line_no, size in line_sizes.items()
            if (file_name, line_no) in live_keys
        ]
        expected.append(
            (
                file_name,
                len(line_sizes),
                sum(line_sizes.values()),
                len(live_sizes),
                sum(live_sizes),
            )
        )
    assert_rows(jobs.live_page_shares(spark, data_dir), expected)
