"""End-to-end loader tests against a fake mirror in a local directory and a simulated flaky server."""

import bz2
import io
import os
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from urllib.response import addinfourl

import pytest

from pagemill import cli
from pagemill.operators.publishing import Layout
from pagemill.plans.ingest import Ledger, Loader, refresh_indexes
from pagemill.plans.vacuum import vacuum
from pagemill.sources.downloads import (
    Response,
    RetryPolicy,
    Transport,
    download_archives,
    open_url,
    resume_archives,
)
from pagemill.streaming.transfers import HourlyFigures
from tests.odd_tables import (
    VALID_CONTENT_TYPE,
    TABLES,
    archive,
    at,
    make_dump,
    make_index_link,
)
from tests.plain import dumps, streams
from tests.support import assert_rows, read_folder_contents, frame, records, write_table

SMALL, LARGE, EMPTY, DAMAGED, ABSENT, STORED = (archive(n, n, n) for n in range(6))
ARCHIVE_CONTENTS = {
    SMALL: bz2.compress(make_dump([1])),
    LARGE: bz2.compress(make_dump([2, 3, 4], "\r\n")),
    EMPTY: bz2.compress(make_dump([])),
    DAMAGED: bz2.compress(make_dump([5]))[:-5],
    STORED: bz2.compress(make_dump([6])),
}


def make_published_content(*page_ids):
    pages = dumps.flatten(make_dump(page_ids).decode().split("\n"))
    return "".join(f"{page}\n" for page in pages).encode()


EXPECTED_STORE = {
    SMALL[:-4]: make_published_content(1),
    f"{LARGE[:-4]}-part-00000": make_published_content(2, 3),
    f"{LARGE[:-4]}-part-00001": make_published_content(4),
}


@pytest.fixture
def mirror(tmp_path):
    mirror_dir = tmp_path / "mirror"
    mirror_dir.mkdir()
    for name, content in ARCHIVE_CONTENTS.items():
        (mirror_dir / name).write_bytes(content)
    (mirror_dir / "index.html").write_text(
        "\n".join(make_index_link(name, 1) for name in [*ARCHIVE_CONTENTS, ABSENT])
    )
    return f"{mirror_dir.as_uri()}/"


@pytest.fixture
def loader(spark, tmp_path):
    directories = f"{tmp_path}/store", f"{tmp_path}/staging"
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    return Loader(
        spark, *directories, ledger, Layout(max_pages=2), RetryPolicy(wait_seconds=0)
    )


def get_inodes_and_mtimes(directory):
    return {
        entry.name: (entry.inode(), entry.stat().st_mtime_ns)
        for entry in os.scandir(directory)
    }


def test_new_archives_are_loaded_once(spark, tmp_path, mirror, loader):
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / STORED[:-4]).write_bytes(b"stored before")
    sites_df = frame(
        spark,
        [("m", mirror), ("m", f"{mirror}gone/")],
        "mirror string, base_url string",
    )
    index_pages_df = refresh_indexes(sites_df, f"{tmp_path}/indexes")

    report_df = loader.load_new(index_pages_df)
    failed_rows = [(DAMAGED, "damaged", 0, 0), (ABSENT, "failed", 0, 0)]
    loaded_rows = [
        (SMALL, "published", 1, 1),
        (LARGE, "published", 3, 2),
        (EMPTY, "published", 0, 0),
    ]
    assert_rows(
        report_df.select("archive", "status", "n_pages", "n_parts"),
        loaded_rows + failed_rows,
    )
    assert all(row.elapsed_ms >= 0 for row in records(report_df))
    assert read_folder_contents(loader.store) == EXPECTED_STORE | {
        STORED[:-4]: b"stored before"
    }

    stats_before = get_inodes_and_mtimes(loader.store)
    index_pages_df = refresh_indexes(sites_df, f"{tmp_path}/indexes")
    assert_rows(index_pages_df.select("listing_id"), [(0,), (1,), (2,), (3,)])
    report_df = loader.load_new(index_pages_df)
    assert_rows(
        report_df.select("archive", "status", "n_pages", "n_parts"), failed_rows
    )
    assert get_inodes_and_mtimes(loader.store) == stats_before


def test_interrupted_load_is_completed_by_next_run(spark, tmp_path, loader):
    class FailingLedger(Ledger):
        def record(self, published, run_id):
            raise ConnectionError

    (tmp_path / "staging").mkdir()
    (tmp_path / "staging" / SMALL).write_bytes(ARCHIVE_CONTENTS[SMALL])
    replace(loader, run_id=1).load_staged()
    first_run_stats = get_inodes_and_mtimes(loader.store)
    for name in (LARGE, EMPTY, DAMAGED):
        (tmp_path / "staging" / name).write_bytes(ARCHIVE_CONTENTS[name])

    failing_loader = replace(
        loader, ledger=FailingLedger(spark, f"{tmp_path}/ledger"), layout=Layout(1)
    )
    with pytest.raises(ConnectionError):
        failing_loader.load_staged()
    assert f"{LARGE[:-4]}-part-00002" in read_folder_contents(loader.store)
    replace(loader, run_id=3).load_staged()

    assert read_folder_contents(loader.store) == EXPECTED_STORE
    assert first_run_stats.items() <= get_inodes_and_mtimes(loader.store).items()
    (tmp_path / "store" / SMALL[:-4]).write_bytes(b"altered\n")
    expected = [(SMALL, 1, 1, 1, False), (LARGE, 3, 3, 2, True), (EMPTY, 3, 0, 0, True)]
    assert_rows(loader.verify().drop("crc_sum"), expected)


def test_load_list_isolates_failures_and_assigns_slots(spark, tmp_path, mirror, loader):
    colliding_names = ["a", "a.bz2"]
    directory_conflict = "folder.bz2"
    too_long = "x" * 300
    for name in [*colliding_names, directory_conflict]:
        (tmp_path / "mirror" / name).write_bytes(ARCHIVE_CONTENTS[SMALL])
    (tmp_path / "store/folder").mkdir(parents=True)
    work_list_df = frame(
        spark,
        enumerate([*colliding_names, directory_conflict, too_long, SMALL]),
        "work_list",
    )

    report = {
        row.archive: row for row in records(loader.load_list(work_list_df, mirror))
    }
    reasons = dict.fromkeys(colliding_names, "also published") | {
        directory_conflict: "directory",
        too_long: "long",
    }
    for name, reason in reasons.items():
        assert report[name].status == "failed" and reason in report[name].reason
    assert [report[name].slot for name in [*reasons, SMALL]] == [0, 1, 2, 3, 3]
    assert read_folder_contents(loader.store) == {SMALL[:-4]: make_published_content(1)}
    assert_rows(loader.ledger.read().select("archive"), [(SMALL,)])


def test_repair_reloads_only_invalid_archives_with_original_layout(
    spark, tmp_path, mirror, loader
):
    replace(loader, staging=f"{tmp_path}/mirror").load_staged()
    (tmp_path / "store" / f"{LARGE[:-4]}-part-00001").unlink()
    (tmp_path / "store" / SMALL[:-4]).write_bytes(b"#" + make_published_content(1)[1:])
    stats_before = get_inodes_and_mtimes(loader.store)
    future_time = at(10**10)
    manifest = [(SMALL, f"{mirror}gone", None), (LARGE, mirror + LARGE, future_time)]
    manifest += [(EMPTY, mirror + EMPTY, future_time), (STORED, mirror + STORED, at(0))]
    manifest = frame(
        spark, manifest, "archive string, url string, modified_at timestamp"
    )

    report_df = replace(loader, layout=Layout(always_numbered=True)).repair(manifest)
    invalid_rows = [
        (SMALL, "altered", False),
        (LARGE, "absent", True),
        (EMPTY, "stale", True),
    ]
    assert_rows(report_df.drop("reason"), [*invalid_rows, (STORED, "intact", False)])
    stats_after = get_inodes_and_mtimes(loader.store)
    assert {
        name for name in stats_before if stats_after[name] == stats_before[name]
    } == {SMALL[:-4], STORED[:-4]}
    unrepaired_df = (
        loader.examine(manifest)
        .filter("finding != 'intact'")
        .select("archive", "finding")
    )
    assert_rows(unrepaired_df, [(SMALL, "altered")])


def test_vacuum_preserves_integrity_status_of_intact_and_corrupt_files(
    spark, tmp_path, loader
):
    (tmp_path / "staging").mkdir()
    for name, page_ids in {
        "thinned.bz2": [1, 1, 1, 1, 2, 3],
        "harmed.bz2": [4, 5],
    }.items():
        (tmp_path / "staging" / name).write_bytes(bz2.compress(make_dump(page_ids)))
    loader.load_staged()
    (tmp_path / "store/harmed").write_bytes(b"#" + make_published_content(4, 5)[1:])

    report_df = vacuum(spark, loader.store, ledger=loader.ledger)
    assert_rows(
        report_df.groupBy("action").count(),
        [("kept", 1), ("retired", 1), ("rewritten", 2)],
    )
    verification_df = loader.verify().select("archive", "n_pages", "n_parts", "intact")
    assert_rows(
        verification_df, [("thinned.bz2", 3, 2, True), ("harmed.bz2", 1, 1, False)]
    )
    manifest_df = frame(spark, [], "archive string, url string, modified_at timestamp")
    findings_df = loader.examine(manifest_df).select("archive", "finding")
    assert_rows(findings_df, [("thinned.bz2", "intact"), ("harmed.bz2", "altered")])


def test_partial_download_is_resumed_by_next_run(spark, tmp_path):
    def truncating_urlopen(request, timeout):
        offset = int(request.headers.get("Range", "bytes=0-")[6:-1])
        headers = {
            "Content-Type": VALID_CONTENT_TYPE,
            "Content-Length": str(10 - offset),
        }
        headers["Content-Range"] = f"bytes {offset}-9/10"
        body = io.BytesIO(b"0123456789"[offset : offset + 3])
        return addinfourl(body, headers, request.full_url, 206 if offset else 200)

    schema = "archive string, url string, modified_at timestamp, size_bytes bigint"
    requests_df = frame(spark, [("a", "http://example.org/a", at(0), 10)], schema)
    transport = Transport(partial(open_url, urlopen=truncating_urlopen))
    for expected_row, expected_files in [
        ((3, False, 9), {}),
        ((1, True, 1), {"a": b"0123456789"}),
    ]:
        report_df = resume_archives(
            requests_df, f"{tmp_path}/staging", RetryPolicy(3, 0), transport
        )
        assert_rows(
            report_df.select("attempts", "ok", "received_bytes"), [expected_row]
        )
        assert read_folder_contents(tmp_path / "staging") == expected_files


def test_downloads_are_retried_and_leave_no_partial_files(spark, tmp_path):
    class ConnectionResetBody(io.BytesIO):
        def read(self, size=-1):
            if self.tell():
                raise ConnectionResetError
            return super().read(2)

    @contextmanager
    def fake_fetch(request, attempt):
        assert not (tmp_path / request["archive"]).exists()
        yield {
            "good": Response(VALID_CONTENT_TYPE, io.BytesIO(b"bytes"), 5),
            "html": Response("text/html", io.BytesIO(b"Busy")),
            "nearly": Response(f"{VALID_CONTENT_TYPE}; x=1", io.BytesIO(b"bytes")),
            "short": Response(VALID_CONTENT_TYPE, io.BytesIO(b"byt"), 5),
            "breaks": Response(VALID_CONTENT_TYPE, ConnectionResetBody(b"bytes")),
        }[request["archive"].split()[attempt - 1]]

    names = ["good", "html good", "breaks short good", "nearly short breaks good"]
    for name in names:
        (tmp_path / name).write_bytes(b"from an earlier run")
    requests_df = frame(spark, [(name,) for name in names], "archive string")
    retry_policy = RetryPolicy(wait_seconds=0.2)
    report_df = download_archives(
        requests_df, str(tmp_path), retry_policy, Transport(fake_fetch), connections=1
    )

    expected = zip(names, [1, 2, 3, 3], [True, True, True, False])
    assert_rows(report_df.select("archive", "attempts", "ok"), expected)
    assert read_folder_contents(tmp_path) == dict.fromkeys(names[:3], b"bytes")
    for row in records(report_df):
        assert (row.finished_at - row.started_at).total_seconds() >= 0.2 * (
            row.attempts - 1
        )


def test_download_validates_response_content_type(spark, tmp_path):
    rows = [
        ("good", f"data:{VALID_CONTENT_TYPE},bytes"),
        ("busy", "data:text/html,Busy"),
    ]
    requests_df = frame(spark, rows, "archive string, url string")
    report_df = download_archives(
        requests_df, str(tmp_path), RetryPolicy(wait_seconds=0)
    )
    expected = [("good", 5, None), ("busy", None, "content type is text/html")]
    assert_rows(report_df.select("archive", "n_bytes", "error_text"), expected)
    assert read_folder_contents(tmp_path) == {"good": b"bytes"}


def test_cli_load_list_loads_archives_and_reports_failures(spark, tmp_path, mirror):
    dir_args = ["--store", f"{tmp_path}/store", "--work-dir", f"{tmp_path}/work"]
    args = ["load-list", *dir_args, "--retry-wait", "0", "--base-url", mirror]
    assert cli.main([*args, SMALL, ABSENT, SMALL]) == 1
    assert read_folder_contents(tmp_path / "store") == {
        f"{SMALL}-part-00000": make_published_content(1)
    }


def test_cli_dry_run_downloads_nothing(spark, tmp_path, mirror, capsys):
    dir_args = ["--store", f"{tmp_path}/store", "--work-dir", f"{tmp_path}/work"]
    assert cli.main(["load-new", *dir_args, "--dry-run", "--index", mirror]) == 0
    assert f"3 {ABSENT}" in capsys.readouterr().out
    assert (
        os.listdir(tmp_path / "store") == []
        and not (tmp_path / "work/staging").exists()
    )


def test_cli_runs_job_with_arguments(spark, tmp_path, odd_dir):
    args = [
        "--tables",
        odd_dir,
        "--arguments",
        '{"root": "/a"}',
        "--save",
        f"{tmp_path}/out",
    ]
    assert cli.main(["run", "store_usage", *args]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("b", 1, 3)])


def test_cli_load_verify_snapshot_and_repair_end_to_end(spark, tmp_path, mirror):
    dir_args = ["--store", f"{tmp_path}/store", "--work-dir", f"{tmp_path}/work"]
    options = [
        "--retry-wait",
        "0",
        "--max-pages",
        "2",
        "--run-id",
        "7",
        "--index",
        mirror,
    ]
    assert cli.main(["load-new", *dir_args, *options]) == 1
    assert cli.main(["verify", *dir_args]) == 0
    tables_dir = f"{tmp_path}/tables"
    assert (
        cli.main(["snapshot", *dir_args, "--tables", tables_dir, "--dump-lines"]) == 0
    )

    def run_job(job_name, *columns):
        return cli.get_table_jobs()[job_name](spark, tables_dir).select(*columns)

    outcomes = [(7, name, 1, "ok") for name in ARCHIVE_CONTENTS] + [
        (7, ABSENT, 3, "exhausted")
    ]
    assert_rows(
        run_job("download_outcomes", "run_id", "archive", "n_attempts", "outcome"),
        outcomes,
    )
    assert_rows(run_job("pending_downloads", "url"), [(mirror + ABSENT,)])
    assert_rows(run_job("verify_store_files", "verdict"), [("ok",)] * 4)
    assert_rows(run_job("load_page_table", "page_id"), [(1,), (2,), (3,), (4,), (6,)])
    assert_rows(run_job("dump_diff", "page_id"), [])

    (tmp_path / "store" / SMALL[:-4]).write_bytes(b"altered\n")
    assert cli.main(["verify", *dir_args]) == 1
    assert cli.main(["repair", *dir_args, "--index", mirror]) == 0
    assert cli.main(["sync", *dir_args[:2], "--to", f"{tmp_path}/copy"]) == 0
    assert cli.main(["vacuum", "--store", f"{tmp_path}/copy"]) == 0
    assert read_folder_contents(tmp_path / "copy") == EXPECTED_STORE | {
        STORED[:-4]: make_published_content(6)
    }


def test_cli_download_stages_missing_archives(spark, tmp_path, mirror):
    dir_args = ["--store", f"{tmp_path}/store", "--work-dir", f"{tmp_path}/work"]
    assert (
        cli.main(["download", *dir_args, "--retry-wait", "0", "--index", mirror]) == 1
    )
    assert read_folder_contents(tmp_path / "work/staging") == ARCHIVE_CONTENTS


def test_cli_watch_processes_available_stream_input(spark, tmp_path, odd_dir):
    write_table(TABLES["transfers"], "transfers", tmp_path / "log/first.parquet")
    dir_args = ["--input", f"{tmp_path}/log", "--output", f"{tmp_path}/job"]
    assert cli.main(["watch", "stream_transfer_windows", *dir_args]) == 0
    assert_rows(
        HourlyFigures(spark, f"{tmp_path}/job").result(),
        streams.hourly_figures(odd_dir),
    )
    with pytest.raises(SystemExit, match="index_pages, transfers"):
        cli.main(["watch", "stream_download_lag", *dir_args])
