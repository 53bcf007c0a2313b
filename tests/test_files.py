import io
import os
from contextlib import nullcontext

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from pagemill.operators.framing import flatten_lines
from pagemill.operators.publishing import Layout, publish_pages, republish_archives
from pagemill.plans.vacuum import vacuum
from pagemill.session import with_settings
from pagemill.sources.downloads import Response, Transport, download_archives
from pagemill.sources.files import copy_files, list_files, sync_folder, walk, with_md5
from pagemill.sources.filesystem import (
    AtomicFileWriter,
    exists,
    make_folder,
    move_into,
    open_file,
    outbox,
)
from pagemill.sources.text_files import compute_line_checksums, read_lines
from pagemill.sources.writers import write_blobs
from tests.odd_tables import VALID_CONTENT_TYPE, page
from tests.plain.dumps import crc_sum, numbered
from tests.support import assert_rows, read_folder_contents, frame, md5_hex

EDGE_CASE_FILE_NAMES = ["_hidden", ".dot", "50% [é] a+b", "with:colon", "x.bz2"]


def make_pages_df(spark, page_counts):
    rows = [
        (name, page_no, n, f"{name} {page_no}")
        for name, n in page_counts.items()
        for page_no in range(n)
    ]
    return frame(
        spark, rows[::-1], "archive string, page_no bigint, n_pages bigint, page string"
    )


def test_list_files_includes_empty_and_hidden_files_and_creates_missing_directory(
    spark, tmp_path
):
    (tmp_path / "store/sub").mkdir(parents=True)
    (tmp_path / "store/sub/nested").write_text("x")
    for size, name in enumerate(EDGE_CASE_FILE_NAMES):
        (tmp_path / "store" / name).write_bytes(b"x" * size)

    files_df = list_files(spark, f"{tmp_path}/store", f"{tmp_path}/missing")
    assert_rows(files_df.select("n_bytes", "name"), enumerate(EDGE_CASE_FILE_NAMES))
    assert (tmp_path / "missing").is_dir()


def test_copy_files_flattens_directory_tree_and_overwrites(spark, tmp_path):
    sources = {"a/same": b"loses", "b/c/same": b"wins", "b/empty": b""}
    sources |= {f"a/{name}": os.urandom(9) for name in EDGE_CASE_FILE_NAMES}
    for path, content in sources.items():
        (tmp_path / "from" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "from" / path).write_bytes(content)
    expected = {path.rpartition("/")[2]: content for path, content in sources.items()}
    files_df = walk(spark, f"{tmp_path}/from").filter("NOT is_dir")

    copy_files(files_df, f"{tmp_path}/to")
    (tmp_path / "to/same").write_bytes(b"changed in between")
    copied_df = with_md5(copy_files(files_df, f"{tmp_path}/to"))

    assert read_folder_contents(tmp_path / "to") == expected
    expected_rows = [
        (name, 1 + (name == "same"), md5_hex(content))
        for name, content in expected.items()
    ]
    assert_rows(copied_df.select("name", "n_sources", "md5"), expected_rows)
    assert all((tmp_path / "from" / path).exists() for path in sources)


def test_failed_write_keeps_existing_file_and_leaves_no_temp_file(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"old")
    with pytest.raises(ConnectionError), outbox(spark, str(tmp_path)) as writer:
        with writer.create("file") as stream:
            stream.write(b"partial")
            stream.flush()
            assert read_folder_contents(tmp_path) == {"file": b"old"}
            raise ConnectionError
    assert os.listdir(tmp_path) == ["file"]
    assert read_folder_contents(tmp_path) == {"file": b"old"}


def test_task_retry_after_mid_write_crash_leaves_no_partial_files(spark, tmp_path):
    class CrashingBody(io.BytesIO):
        def read(self, size=-1):
            if self.tell() and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().read(2)

    def fake_fetch(request, attempt):
        return nullcontext(
            Response(VALID_CONTENT_TYPE, CrashingBody(request["archive"].encode()))
        )

    requests_df = frame(
        spark, [(name,) for name in EDGE_CASE_FILE_NAMES], "archive string"
    )
    report_df = download_archives(
        requests_df, str(tmp_path), transport=Transport(fake_fetch)
    )
    assert_rows(
        report_df.select("archive", "attempts", "ok"),
        [(n, 1, True) for n in EDGE_CASE_FILE_NAMES],
    )
    assert sorted(os.listdir(tmp_path)) == sorted(EDGE_CASE_FILE_NAMES)
    assert read_folder_contents(tmp_path) == {
        name: name.encode() for name in EDGE_CASE_FILE_NAMES
    }


def test_write_blobs_rejects_path_traversal(spark, tmp_path):
    blobs_df = frame(spark, [("../outside", b"x")], "name string, content binary")
    with pytest.raises(PythonException, match="Not a plain file name"):
        write_blobs(blobs_df, f"{tmp_path}/store")
    assert os.listdir(tmp_path) == ["store"]


@pytest.mark.parametrize("range_bytes", [1, 7])
def test_lines_and_checksums_are_independent_of_range_size(
    spark, tmp_path, range_bytes
):
    lines = ["", "a\rb", "", "é" * 20, "last"]
    (tmp_path / "ended").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "open").write_bytes("\n".join(lines).encode())
    (tmp_path / "empty").touch()
    expected = [
        ("ended", 5, crc_sum(lines)),
        ("open", 5, crc_sum(lines)),
        ("empty", 0, 0),
    ]
    files_df = list_files(spark, str(tmp_path))
    assert_rows(compute_line_checksums(files_df, range_bytes), expected)
    assert_rows(
        read_lines(files_df, range_bytes), numbered({"ended": lines, "open": lines})
    )


def test_files_roll_over_at_max_pages(spark, tmp_path):
    publish_pages(
        make_pages_df(spark, {"a.bz2": 2, "b.bz2": 3, "c.bz2": 4}),
        str(tmp_path),
        Layout(2),
    )
    assert read_folder_contents(tmp_path) == {
        "a": b"a.bz2 0\na.bz2 1\n",
        "b-part-00000": b"b.bz2 0\nb.bz2 1\n",
        "b-part-00001": b"b.bz2 2\n",
        "c-part-00000": b"c.bz2 0\nc.bz2 1\n",
        "c-part-00001": b"c.bz2 2\nc.bz2 3\n",
    }


def test_publish_preserves_page_order_across_batches(spark, tmp_path):
    publish_pages(make_pages_df(spark, {"a": 25_000}), str(tmp_path))
    assert (tmp_path / "a").read_text().splitlines() == [
        f"a {page_no}" for page_no in range(25_000)
    ]


def test_publish_rejects_output_file_name_collisions(spark, tmp_path):
    with pytest.raises(PythonException, match="would all be written to"):
        publish_pages(make_pages_df(spark, {"a": 1, "a.bz2": 1}), str(tmp_path))
    assert read_folder_contents(tmp_path) == {}


def test_republish_moves_superseded_files_and_keeps_unrelated_files(spark, tmp_path):
    store = tmp_path / "store"
    store.mkdir()
    superseded_files = ["a-part-00000", "a-part-0000000001", "now empty"]
    unrelated_files = ["a-part-0001", "ab", "other-part-00000"]
    for name in ["a", *superseded_files, *unrelated_files]:
        (store / name).write_bytes(b"old\n")
    rows = [
        ("a.bz2", 0, "  <page>"),
        ("a.bz2", 1, "  </page>"),
        ("now empty.bz2", 0, "header"),
    ]
    lines_df = frame(spark, rows, "dump_lines")

    for _ in range(2):
        republish_archives(
            flatten_lines(lines_df), lines_df.select("archive").distinct(), str(store)
        )
        expected = dict.fromkeys(unrelated_files, b"old\n") | {"a": b"<page> </page>\n"}
        assert read_folder_contents(store) == expected
    assert_rows(walk(spark, str(store)).select("name"), [(name,) for name in expected])
    (superseded_dir,) = (tmp_path / "store-superseded").iterdir()
    assert read_folder_contents(superseded_dir) == dict.fromkeys(
        superseded_files, b"old\n"
    )


def test_sync_resolves_viewfs_mounts_and_copies_only_changed_files(spark, tmp_path):
    source = tmp_path / "source"
    remote = tmp_path / "remote"
    for directory in (source, remote):
        directory.mkdir()
    for name in ("same", "cut", "spoilt", "lost"):
        (source / name).write_bytes(b"line\n")
    viewfs_spark = with_settings(
        spark, {"fs.viewfs.mounttable.wiki.link./mirror": remote.as_uri()}
    )

    def run_sync():
        return dict(
            sync_folder(
                viewfs_spark, str(source), "viewfs://wiki/mirror/new/store"
            ).collect()
        )

    assert set(run_sync().values()) == {"created"}
    store = remote / "new/store"
    (store / "cut").write_bytes(b"li")
    (store / "spoilt").write_bytes(b"#ine\n")
    (store / "lost").rename(store / "other")
    original_inode = (store / "same").stat().st_ino
    assert run_sync() == dict(
        same="unchanged", cut="replaced", spoilt="replaced", lost="created"
    )
    assert read_folder_contents(store) == read_folder_contents(source) | {
        "other": b"line\n"
    }
    assert (store / "same").stat().st_ino == original_inode


def test_write_and_move_on_non_local_filesystem(monkeypatch):
    monkeypatch.setattr("pagemill.sources.filesystem._connections", {})
    make_folder("mock:///store/drafts")
    with AtomicFileWriter("mock:///store", "mock:///store/drafts").create(
        "50% é"
    ) as stream:
        stream.write(b"bytes")
    move_into("mock:///store/50% é", "mock:///old")
    assert not exists("mock:///store/50% é")
    assert open_file("mock:///old/50% é").read() == b"bytes"


def test_vacuum_keeps_latest_revisions_and_is_idempotent(spark, tmp_path):
    old = page(1, "A")
    new = page(1, "A", revision=2)
    other = page(2, "B")
    store = tmp_path / "store"
    store.mkdir()
    contents = dict(
        dead=f"{old}\n\n", mixed=f"{old}\n{new}\ncut\n", live=f"{other}\n", none=""
    )
    for name, content in contents.items():
        (store / name).write_text(content)

    report_df = vacuum(spark, str(store), superseded=f"{tmp_path}/old")
    retired_rows = [("dead", "retired", len(old) + 2), ("none", "retired", 0)]
    assert_rows(
        report_df,
        [*retired_rows, ("mixed", "rewritten", len(old) + 5), ("live", "kept", 0)],
    )
    assert read_folder_contents(store) == {
        "mixed": f"{new}\n".encode(),
        "live": f"{other}\n".encode(),
    }
    assert sorted(path.name for path in tmp_path.glob("old/*/*")) == ["dead", "none"]
    assert_rows(vacuum(spark, str(store)), [("mixed", "kept", 0), ("live", "kept", 0)])
