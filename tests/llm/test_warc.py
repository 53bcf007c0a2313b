"""The pages, records and corrupt files in this module are synthetic test data."""

import gzip
import hashlib

from pyspark.sql import functions as F

from pagemill.llm import jobs, warc
from tests.support import (
    assert_rows,
    read_folder_contents,
    frame,
    select_fields,
    table_rows,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né" * 5
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: request", "é" * 49 + "x"),
    (4, "http://example.org/é", "é" * 49 + "x"),
    (5, "http://example.org/", "é" * 50),
    (5, "http://example.org/", "é" * 50),
    (None, "http://example.org/", "é" * 50),
    (-6, "http://example.org/long", "long " * 1_000_000),
    *((n, "http://example.org/same", WARC_LIKE_PAYLOAD) for n in range(10, 40)),
]


def reference_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = min(
            n for n, other in payloads if other == payload and n is not None
        )
        is_revisit = len(payload) >= 100 and original_id != page_id
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def record(record_type, record_id, *concurrent_ids, block="body"):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}> \r\n" for other_id in concurrent_ids
    )
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return f"{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def read(spark, folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return warc.read_records(
        frame(spark, [(str(folder / name),) for name in files], "path string")
    )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = select_fields(table_rows(sample_dir, "pages"), "page_id url html")
    assert_rows(jobs.archived_pages(spark, sample_dir), reference_report(pages))


def test_edge_case_pages_round_trip(spark, cluster_plans, tmp_path):
    pages_df = frame(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        jobs.archived_pages(spark, str(tmp_path)), reference_report(EDGE_CASE_PAGES)
    )


def test_write_rolls_over_files_and_deduplicates_payloads(spark, tmp_path):
    pages_df = frame(
        spark,
        [(n, "http://example.org/p?q", "<p>" * 50) for n in range(6)],
        PAGE_SCHEMA,
    )
    files_df = warc.write_pages(
        pages_df, str(tmp_path), F.timestamp_seconds(F.lit(0)), file_bytes=1
    )
    assert files_df.count() == len(list(tmp_path.iterdir())) == 6
    content = b"".join(map(gzip.decompress, read_folder_contents(tmp_path).values()))
    assert content.count(b"<p>") == 50 and content.count(b"WARC-Type: revisit\r\n") == 5
    assert content.count(b"WARC-Date: 1970-01-01T00:00:00Z\r\n") == 18
    assert content.count(b"GET /p?q HTTP/1.1\r\nHost: example.org\r\n") == 6


def test_assembles_captures_from_concurrent_to_links_in_either_direction(
    spark, cluster_plans, tmp_path
):
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("response", "r2", "q2"),
        record("metadata", "m2", "q2"),
        record("request", "lost", "absent"),
    ]
    gzip_records = [
        record("response", "r1", "q1"),
        record("request", "q1", "r1"),
        record("metadata", "m1", "r1", "r3"),
        record("revisit", "r3"),
        record("resource", "r4"),
    ]
    files = {
        "a.warc": b"".join(plain_records),
        "b.warc.gz": b"".join(map(gzip.compress, gzip_records)),
    }
    captures_df = warc.assemble_captures(read(spark, tmp_path, files)).selectExpr(
        "response.record_id AS response",
        "requests.record_id AS requests",
        "metadata.record_id",
    )
    expected = [
        ("<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", ["<q2>"], ["<m2>"]),
        ("<r3>", [], ["<m1>"]),
        ("<r4>", [], []),
        (None, ["<lost>"], []),
    ]
    assert_rows(captures_df, expected)


def test_splits_oversized_capture_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"m{n}", "r") for n in range(200)]
    revisit = record("revisit", "again").replace(
        b"\r\n", b"\r\nWARC-Refers-To: <r>\r\n", 1
    )
    files = {"a.warc": b"".join([record("response", "r"), *metadata_records, revisit])}
    captures_df = warc.assemble_captures(read(spark, tmp_path, files), max_nested=20)
    revisit_row, *parts = (
        warc.resolve_revisits(captures_df).orderBy("capture_id", "part").collect()
    )
    assert [(row.part, bool(row.response)) for row in parts] == [
        (n, n == 0) for n in range(10)
    ]
    assert max(len(row.metadata) for row in parts) < 40
    metadata_ids = sorted(entry.record_id for row in parts for entry in row.metadata)
    assert metadata_ids == sorted(f"<m{n}>" for n in range(200))
    assert revisit_row.original.response.record_id == "<r>"


def test_corrupt_file_yields_valid_records_then_error_row(spark, tmp_path):
    valid_record = record("response", "r")
    files = {
        "cut": valid_record + valid_record[:-6],
        "cut.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
        "foreign": valid_record + b"<html>",
        "no_length": valid_record + b"WARC/1.0\r\n\r\n",
        "empty": b"",
    }
    records_df = read(spark, tmp_path, files).selectExpr(
        "record_no", "payload", "error IS NULL AS ok"
    )
    assert_rows(records_df, [(0, b"body", True), (1, None, False)] * 4)
