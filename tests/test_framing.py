"""Tests for page framing, with block sizes small enough that every kind of page spans a block boundary."""

from itertools import product

import pytest

from pagemill.operators import framing
from pagemill.plans import lines_sql
from pagemill.sources.tables import SCHEMAS, read_table
from pagemill.streaming.lines import PageAssembler
from tests.odd_tables import END, START
from tests.plain import dumps, streams
from tests.support import assert_matches_sql, assert_rows, write_table


@pytest.fixture(scope="module")
def every_archive_dir(spark, tmp_path_factory):
    """Write one archive for every six-line sequence of start markers, end markers, text and missing lines."""
    tables_dir = tmp_path_factory.mktemp("every")
    rows = [
        (str(archive), line_no, line)
        for archive, lines in enumerate(product([START, END, " text ", None], repeat=6))
        for line_no, line in enumerate(lines)
        if line
    ]
    for name in SCHEMAS:
        write_table(
            rows if name == "dump_lines" else [], name, tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("block_lines", [2, 3])
def test_batch_framing_matches_reference_for_all_short_archives(
    spark, every_archive_dir, block_lines
):
    lines_df = read_table(spark, every_archive_dir, "dump_lines")
    pages = dumps.dump_pages(every_archive_dir)
    expected_pages = [
        (name, page_no, len(pages[name]), page)
        for name, page_no, page in dumps.numbered(pages)
    ]
    expected_sizes = [(*row[:-1], len(row[-1])) for row in expected_pages]
    expected_totals = [
        (name, len(texts), sum(len(p) + 1 for p in texts))
        for name, texts in pages.items()
    ]

    assert_rows(framing.flatten_lines(lines_df, block_lines), expected_pages)
    assert_rows(framing.page_sizes(lines_df, block_lines), expected_sizes)
    assert_rows(framing.compute_archive_totals(lines_df, block_lines), expected_totals)
    for operator, sql in [
        (framing.frame_lines, lines_sql.PAGE_LINES),
        (framing.audit_framing, lines_sql.FRAMING_FAULTS),
    ]:
        assert_matches_sql(operator(lines_df, block_lines), sql, every_archive_dir)


def test_streaming_framing_matches_reference_for_all_short_archives(
    spark, every_archive_dir, tmp_path
):
    lines_df = read_table(spark, every_archive_dir, "dump_lines")
    job = PageAssembler(spark, str(tmp_path), block_lines=3)
    for batch_id in range(2):
        job.store(
            lines_df.filter(f"pmod(hash(archive, line_no), 4) != {batch_id}"), batch_id
        )
    assert_rows(job.result(), streams.get_contiguous_pages(every_archive_dir))


def test_duplicate_lines_do_not_accumulate_within_block(spark):
    line_expr = f"CASE id WHEN 0 THEN '{START}' WHEN 2 THEN '{END}' ELSE repeat('x', 20000) END AS line"
    lines_df = spark.range(150_000).selectExpr(
        "'a' AS archive", "if(id > 2, 1, id) AS line_no", line_expr
    )
    assert_rows(
        framing.flatten_lines(lines_df), [("a", 0, 1, f"<page> {'x' * 20_000} </page>")]
    )
