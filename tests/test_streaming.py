"""Streaming job tests with out-of-order rows, a restart per batch and one injected failure."""

import bz2
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from pagemill.sources.streams import stream_table
from pagemill.streaming.indexes import ArchiveRegister, DownloadLag
from pagemill.streaming.lines import PageAssembler
from pagemill.streaming.pages import ArchiveIngest, PageUpsert
from pagemill.streaming.transfers import (
    ExhaustedDownloads,
    FailureBursts,
    HourlyFigures,
)
from tests import odd_tables
from tests.plain import dumps, streams
from tests.support import assert_rows, frame, select_fields, write_table

N_BATCHES = 3


def catch_up(job, inputs, fail_first):
    """Run the job on available input. With ``fail_first``, fail once after writing a batch."""
    if fail_first:

        def store_and_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise ConnectionError("made-up failure")

        with pytest.raises(StreamingQueryException, match="made-up failure"):
            writer = job.writer(*inputs).foreachBatch(store_and_fail)
            writer.trigger(availableNow=True).start().awaitTermination()
    job.catch_up(*inputs)


def feed_stream_inputs(job, tmp_path, *tables):
    rng = random.Random(5)
    rows_by_table = {name: odd_tables.TABLES[name] for name in tables}
    rows_by_table = {
        name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()
    }
    for batch_id in range(N_BATCHES):
        for name in tables:
            batch_rows = (
                rows_by_table[name][batch_id::N_BATCHES] + rows_by_table[name][:2]
            )
            write_table(batch_rows, name, tmp_path / name / f"{batch_id}.parquet")
        inputs = [
            stream_table(job.spark, f"{tmp_path}/{name}", name) for name in tables
        ]
        catch_up(job, inputs, fail_first=batch_id == 1)
    return job


@pytest.mark.parametrize(
    ("job_type", "tables", "expected"),
    [
        (HourlyFigures, ["transfers"], streams.hourly_figures),
        (FailureBursts, ["transfers"], streams.failure_bursts),
        (ArchiveRegister, ["index_pages"], streams.archive_register),
        (DownloadLag, ["index_pages", "transfers"], streams.download_lags),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, odd_dir, tmp_path, job_type, tables, expected
):
    job = feed_stream_inputs(job_type(spark, f"{tmp_path}/job"), tmp_path, *tables)
    assert_rows(job.result(), expected(odd_dir))


def test_each_exhausted_download_triggers_one_alert(spark, odd_dir, tmp_path):
    job = feed_stream_inputs(
        ExhaustedDownloads(spark, f"{tmp_path}/job"), tmp_path, "transfers"
    )
    expected = list(streams.find_exhausted_downloads(odd_dir))
    assert_rows(job.result(), expected)
    assert_rows(job.alerts.read().drop("batch_id"), [row[:2] for row in expected])


def test_pages_are_assembled_across_batches(spark, odd_dir, tmp_path):
    job = feed_stream_inputs(
        PageAssembler(spark, f"{tmp_path}/job", block_lines=5), tmp_path, "dump_lines"
    )
    assert_rows(job.result(), streams.get_contiguous_pages(odd_dir))


def test_assembler_evicts_completed_pages_from_state_and_ignores_duplicates(
    spark, tmp_path
):
    lines = odd_tables.make_dump(range(20)).decode().split("\n")
    lines_df = frame(
        spark,
        [("a", line_no, line) for line_no, line in enumerate(lines)],
        "dump_lines",
    )
    job = PageAssembler(spark, str(tmp_path), block_lines=5)
    for batch_id, batch_df in enumerate(
        [lines_df.filter("line_no > 50"), lines_df, lines_df]
    ):
        job.store(batch_df, batch_id)
    assert_rows(job.result().select("page"), [(page,) for page in dumps.flatten(lines)])
    assert job.carried.read().count() == 3


def test_late_arriving_listing_matches_earlier_download(spark, tmp_path):
    at = odd_tables.at
    job = DownloadLag(spark, str(tmp_path))
    schema = (
        "archive string, seen_at timestamp, started_at timestamp, finished_at timestamp"
    )
    first_batch = [
        ("a", at(50), None, None),
        ("a", None, at(20), at(21)),
        ("a", None, at(60), at(61)),
    ]
    job.store(frame(spark, first_batch, schema), 0)
    assert_rows(job.result(), [("a", at(50), at(61), 11_000)])
    job.store(frame(spark, [("a", at(20), None, None)], schema), 1)
    assert_rows(job.result(), [("a", at(20), at(21), 1_000)])


def test_page_upsert_keeps_latest_revisions(spark, odd_dir, tmp_path):
    job = feed_stream_inputs(
        PageUpsert(spark, f"{tmp_path}/job"), tmp_path, "stored_pages"
    )
    columns = " ".join([*dumps.PAGE_FIELDS, "file_name line_no"])
    assert_rows(
        job.result(), select_fields(dumps.page_table(odd_dir).values(), columns)
    )
    invalid_rows = [
        row for row in dumps.read_stored_lines(odd_dir) if not dumps.parse(row[2])
    ]
    assert_rows(job.quarantine.read(), invalid_rows)


def test_each_staged_archive_is_loaded_exactly_once(spark, odd_dir, tmp_path):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    job = ArchiveIngest(spark, f"{tmp_path}/job", str(staging_dir))
    files = sorted(
        odd_tables.TABLES["archive_files"], key=lambda row: row[1], reverse=True
    )
    non_empty = [row for row in files if row[2]]
    empty = [row for row in files if not row[2]]
    for batch_id, batch_files in enumerate([non_empty[:3], non_empty[3:], empty]):
        for name, modified_at, content in batch_files:
            (staging_dir / name).write_bytes(content)
            os.utime(staging_dir / name, (modified_at.timestamp(),) * 2)
        catch_up(job, [], fail_first=batch_id == 1)
    assert_rows(job.result(), streams.get_archive_load_results(odd_dir))


def test_single_hidden_file_is_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging/_c0.bz2").write_bytes(
        bz2.compress(odd_tables.make_dump([1, 2]))
    )
    for _ in range(2):
        job = ArchiveIngest(spark, f"{tmp_path}/job", f"{tmp_path}/staging")
        job.catch_up()
        assert_rows(job.result().drop("crc_sum"), [("_c0.bz2", "loaded", 2)])
