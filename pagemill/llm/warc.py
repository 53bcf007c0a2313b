"""Write web pages as WARC 1.1 archives, read archives, and assemble their records into captures.

A capture is one fetch: a response or revisit record, plus the request and metadata records linked
to it by ``WARC-Concurrent-To``. Headers are built and parsed with Spark expressions. Python tasks
only compress, write and split records, using one gzip member per record as crawlers do.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.llm.batches import BATCH_BYTES
from pagemill.operators.skew import skew_join
from pagemill.scratch import frees_scratch, materialize, materialize_and_count
from pagemill.sources.filesystem import (
    BUFFER_BYTES,
    AtomicFileWriter,
    move_into,
    open_file,
    outbox,
)
from pagemill.sources.tasks import MAX_TASKS, flat_map_rows

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Roll over to a new file after the capture that reaches this size. Each file is read by one task.
TARGET_FILE_BYTES = 256 << 20
COMPRESSION_LEVEL = 1
MAX_HEADER_BYTES = 1 << 20
# Approximate limit on request and metadata records nested in a row. The rest go into extra rows.
MAX_NESTED_RECORDS = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES_SCHEMA = "path string, n_captures bigint, n_bytes bigint"

_RAW_RECORD_SCHEMA = """
    path string, record_no bigint, head string, http_head string, payload binary, error string"""
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d+)[ \t]*\r?\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_RECORD_ROLES = ("request", "response", "metadata")
_LINE_ENDINGS = (b"\r\n", b"\n")
_IS_CAPTURE = "record_type IN ('response', 'revisit', 'resource')"


def _record_id(capture_col: str, role: str) -> Column:
    """Build a name-based UUID, so that a retried task writes the same record IDs."""
    digest = F.md5(F.concat_ws(" ", F.lit(role), capture_col))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_headers(fields: dict[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` header line."""
    lines = (
        F.concat(*map(F.lit, (f"{name}: ", value, "\r\n")))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _serialize_record(
    record_type: Column | str,
    role: str,
    fields: dict[str, Column | str],
    block_col: str,
) -> Column:
    common_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col(f"{role}_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
    }
    header = _format_headers(
        common_fields | fields | {"Content-Length": F.octet_length(block_col)}
    )
    parts = (
        F.lit("WARC/1.1\r\n"),
        header,
        F.lit("\r\n"),
        F.col(block_col),
        F.lit("\r\n\r\n"),
    )
    return F.concat(*(part.cast("binary") for part in parts)).alias(role)


def _serialize_captures(captures: DataFrame) -> DataFrame:
    """Serialize each capture's request, response and metadata records to bytes."""
    is_revisit = F.col("original").isNotNull()
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length("payload"),
    )
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    host, resource = (
        F.regexp_extract("url", r"//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    blocks = captures.withColumns(
        {
            "question": F.format_string(
                "GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", resource, host
            ),
            "answer": F.concat(http_head.cast("binary"), stored_payload),
            "notes": _format_headers({"page-id": F.col("page_id")}),
        }
        | {f"{role}_id": _record_id("capture", role) for role in _RECORD_ROLES}
    )
    concurrent_to = {"WARC-Concurrent-To": F.col("response_id")}
    response_fields = {
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", "response")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
    }
    request_fields = concurrent_to | {
        "Content-Type": "application/http; msgtype=request"
    }
    return blocks.select(
        _serialize_record("request", "request", request_fields, "question"),
        _serialize_record(
            F.when(is_revisit, "revisit").otherwise("response"),
            "response",
            response_fields,
            "answer",
        ),
        _serialize_record(
            "metadata",
            "metadata",
            concurrent_to | {"Content-Type": "application/warc-fields"},
            "notes",
        ),
    )


def _write_files(
    drafts: AtomicFileWriter, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = (records for batch in batches for records in zip(*batch.columns))
    records = next(captures, None)
    while records:
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        n_captures = n_bytes = 0
        with drafts.create(name) as stream:
            while records and n_bytes < file_bytes:
                for record in records:
                    gzip_member = zlib.compress(
                        record.as_buffer(), COMPRESSION_LEVEL, wbits=31
                    )
                    n_bytes += stream.write(gzip_member)
                n_captures, records = n_captures + 1, next(captures, None)
        yield pa.record_batch(
            {"name": [name], "n_captures": [n_captures], "n_bytes": [n_bytes]}
        )


def _publish(target: AtomicFileWriter, file: dict) -> list[dict]:
    move_into(f"{target.drafts}/{file['name']}", target.folder)
    return [file | {"path": f"{target.folder}/{file['name']}"}]


@frees_scratch
def write_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: Column,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to WARC files in ``folder``.

    Returns one ``FILES_SCHEMA`` row per file. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the one with the smallest ID (nulls last) is stored, and the others become
    revisit records. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and
    whitespace in a URL becomes ``%20``. Duplicate rows are written again with the same record IDs.
    Other columns are ignored. Files from failed task attempts never appear in the folder.
    """
    fetched_at_utc = F.convert_timezone(
        None, F.lit("UTC"), fetched_at.cast("timestamp_ntz")
    )
    captures = pages.select(
        "page_id",
        F.expr(
            r"regexp_replace(coalesce(url, 'about:blank'), '[\\x00-\\x20]', '%20') AS url"
        ),
        F.expr("binary(coalesce(html, '')) AS payload"),
        F.regexp_replace(fetched_at_utc.cast("string"), " (.*)", "T$1Z").alias("date"),
    ).withColumn("digest", F.sha2("payload", 256))
    captures = captures.withColumn(
        "capture", F.concat_ws(" ", "page_id", "url", "digest")
    )
    first_capture = F.expr("min(struct(page_id IS NULL, page_id, capture)) AS first")
    originals = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture, F.expr("count(*) AS n"))
        .where("n > 1")
        .selectExpr("digest", "first.capture AS original")
    )
    captures = skew_join(
        captures, materialize(originals, "originals"), ["digest"], "left"
    )
    records = _serialize_captures(
        captures.withColumn("original", F.nullif("original", "capture"))
    )
    with outbox(pages.sparkSession, folder) as target:
        write_partition = partial(
            _write_files, AtomicFileWriter(target.drafts, target.drafts), file_bytes
        )
        staged_files = materialize(
            records.mapInArrow(write_partition, FILES_SCHEMA.replace("path", "name")),
            "drafts",
        )
        return materialize(
            flat_map_rows(staged_files, partial(_publish, target), FILES_SCHEMA),
            "archives",
        )


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read ``n_bytes`` in chunks, so a corrupt length cannot allocate more than the file holds."""
    chunks = []
    while n_bytes:
        chunks.append(stream.read(min(n_bytes, BUFFER_BYTES)))
        if not chunks[-1]:
            raise ValueError("the file ends inside a record")
        n_bytes -= len(chunks[-1])
    return b"".join(chunks)


def _read_next_record(stream: BinaryIO) -> dict | None:
    while (head := stream.readline(MAX_HEADER_BYTES)) in _LINE_ENDINGS:
        pass
    if not head:
        return None
    if not head.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    while (line := stream.readline(MAX_HEADER_BYTES)) not in _LINE_ENDINGS:
        if not line or len(head := head + line) > MAX_HEADER_BYTES:
            raise ValueError("the header does not end")
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(head)):
        raise ValueError("the header has no Content-Length")
    payload = _read_exactly(stream, int(length_match[1]))
    http_head = None
    if _HTTP_CONTENT_TYPE_PATTERN.search(head):
        http_head, *body = _BLANK_LINE_PATTERN.split(payload, maxsplit=1)
        payload = b"".join(body)
        http_head = http_head.decode(errors="replace")
    return {
        "head": head.decode(errors="replace"),
        "http_head": http_head,
        "payload": payload,
    }


def _iter_raw_records(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, BUFFER_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        for record_no in count():
            location = {"path": path, "record_no": record_no}
            try:
                record = _read_next_record(stream)
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
                yield location | {"error": str(exc)}
                return
            if not record:
                return
            yield location | record


def _read_raw_record_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _iter_raw_records(path):
            buffer.append(record)
            n_bytes += len(record.get("head", "")) + len(record.get("payload", ""))
            if n_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def extract_header_values(header_lines: Column | str, name: str) -> Column:
    """Extract all values of the field ``name`` (case-insensitive) from WARC or HTTP headers."""
    pattern = rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*[^\s])"
    return F.regexp_extract_all(header_lines, F.lit(pattern))


def read_records(files: DataFrame) -> DataFrame:
    """Read one row per record from the plain or gzipped WARC files listed in the ``path`` column.

    ``headers`` lists all fields with lowercase names, and the common ones also get their own
    columns. The ``payload`` of an HTTP message is its body as sent. A corrupt file yields the records
    before the corruption, followed by one row with only ``path``, ``record_no`` and ``error`` set.
    """
    paths, n_files = materialize_and_count(
        files.select("path").dropna().distinct(), "paths"
    )
    raw_records = paths.repartition(min(max(n_files, 1), MAX_TASKS)).mapInArrow(
        partial(
            _read_raw_record_batches,
            to_arrow_schema(StructType.fromDDL(_RAW_RECORD_SCHEMA)),
        ),
        _RAW_RECORD_SCHEMA,
    )
    unfolded_head = r"regexp_replace(head, '\r?\n[ \t]+', ' ')"
    headers = rf"""transform(
        filter(split({unfolded_head}, '\n'), line -> contains(line, ':')),
        line -> struct(
            lower(substring_index(line, ':', 1)) AS name,
            btrim(substr(line, instr(line, ':') + 1), ' \t\r') AS value))"""

    def header_values(name: str) -> str:
        return f"filter(headers, field -> field.name = 'warc-{name}').value"

    return raw_records.selectExpr("*", f"{headers} AS headers").selectExpr(
        "path",
        "record_no",
        f"get({header_values('record-id')}, 0) AS record_id",
        f"lower(get({header_values('type')}, 0)) AS record_type",
        f"get({header_values('target-uri')}, 0) AS target_uri",
        f"try_cast(get({header_values('date')}, 0) AS timestamp) AS fetched_at",
        f"{header_values('concurrent-to')} AS concurrent_to",
        f"get({header_values('refers-to')}, 0) AS refers_to",
        "headers",
        "http_head",
        "payload",
        "error",
    )


def fail_on_corrupt_records(records: DataFrame) -> DataFrame:
    """Fail the job with the file path if ``read_records`` reported a corrupt record."""
    checked_type = F.expr(
        "if(error IS NULL, record_type, raise_error(path || ': ' || error))"
    )
    return records.withColumn("record_type", checked_type).drop("error")


def _chunk_record_ids(memberships: DataFrame, max_nested: int) -> DataFrame:
    """Hash each capture's record IDs into the fewest parts of at most about ``max_nested`` each."""
    n_parts = F.expr(f"ceil(count(*) / {max_nested}) AS n_parts")
    oversized = materialize(
        memberships.groupBy("capture_id").agg(n_parts).where("n_parts > 1"), "crowded"
    )
    part = "int(pmod(xxhash64(id), coalesce(n_parts, 1))) AS part"
    return skew_join(memberships, oversized, ["capture_id"], "left").selectExpr(
        "id", "capture_id", part
    )


@frees_scratch
def assemble_captures(
    records: DataFrame, max_nested: int = MAX_NESTED_RECORDS
) -> DataFrame:
    """Nest ``read_records`` rows into ``capture_id``, ``response``, ``requests`` and ``metadata``.

    Returns one row per response, revisit or resource record, including duplicates. A request or
    metadata record belongs to a capture if either lists the other in ``WARC-Concurrent-To``, or if
    it is linked that way to a request that does; the records may be in different files. Request and
    metadata records are deduplicated by ID, and an unmatched one gets its own row with a null
    response. Other record types are dropped. All columns of ``records`` are nested, so drop unneeded
    ones first.

    A capture with more than ``max_nested`` such records overflows into extra rows with a null
    response and ``part`` greater than 0, which bounds the row size without losing records.
    """
    id_expr = "coalesce(record_id, concat_ws('#', path, record_no)) AS id"
    records = records.selectExpr(
        id_expr, "record_type", "concurrent_to", "struct(*) AS record"
    )
    records = materialize(records, "records")
    responses = records.where(_IS_CAPTURE).selectExpr(
        "id AS capture_id", "record AS response"
    )
    related_records = records.where("record_type IN ('request', 'metadata')")

    edges = records.selectExpr("id", "explode(concurrent_to) AS other")
    edges = edges.selectExpr("stack(2, id, other, other, id) AS (id, capture_id)")
    direct_edges = skew_join(
        edges, responses.select("capture_id"), ["capture_id"], "left_semi"
    )
    direct_edges = materialize(direct_edges.select("id", "capture_id"), "ties")
    request_ids = related_records.where("record_type = 'request'").select("id")
    request_edges = direct_edges.join(request_ids, "id", "left_semi").withColumnRenamed(
        "id", "request_id"
    )
    indirect_edges = skew_join(
        edges.toDF("id", "request_id"), request_edges, ["request_id"]
    ).drop("request_id")
    memberships = _chunk_record_ids(
        materialize(direct_edges.unionByName(indirect_edges).distinct(), "owners"),
        max_nested,
    )

    members = (
        related_records.groupBy("id")
        .agg(F.min("record").alias("record"))
        .join(memberships, "id", "left")
    )
    agg_exprs = (
        f"sort_array(collect_list(record) FILTER (WHERE record.record_type = '{record_type}')) AS {name}"
        for record_type, name in (("request", "requests"), ("metadata", "metadata"))
    )
    grouped = members.groupBy(F.expr("coalesce(capture_id, id) AS capture_id"), "part")
    grouped = materialize(grouped.agg(*map(F.expr, agg_exprs)), "gathered")
    response_rows = skew_join(
        responses, grouped.where("part = 0"), ["capture_id"], "left"
    )
    extra_rows = grouped.where("part IS DISTINCT FROM 0")
    return response_rows.unionByName(extra_rows, allowMissingColumns=True).selectExpr(
        "capture_id",
        "coalesce(part, 0) AS part",
        "response",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the full row of the capture that a revisit refers to, or null if none."""
    captures = materialize(captures.drop("original"), "captures")
    referenced_ids = (
        captures.selectExpr("response.refers_to AS capture_id").dropna().distinct()
    )
    originals = (
        captures.where("response IS NOT NULL")
        .selectExpr("capture_id", "struct(*) AS original")
        .join(referenced_ids, "capture_id", "left_semi")
        .dropDuplicates(["capture_id"])
    )
    keyed_captures = captures.selectExpr(
        "response.refers_to AS capture_id", "struct(*) AS row"
    )
    originals = materialize(originals, "originals")
    revisits = skew_join(
        keyed_captures.where("capture_id IS NOT NULL"),
        originals,
        ["capture_id"],
        "left",
    )
    non_revisits = keyed_captures.where("capture_id IS NULL")
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "row.*", "original"
    )
