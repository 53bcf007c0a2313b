"""Download archives into a staging folder, and index pages into a DataFrame, in parallel."""

import io
import platform
import random
import shutil
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.operators.slots import N_SLOTS
from pagemill.scratch import materialize
from pagemill.sources.files import list_files, move_files
from pagemill.sources.filesystem import (
    BUFFER_BYTES,
    AtomicFileWriter,
    join_path,
    get_file_size,
    resolve_filesystem,
    move_into,
    outbox,
    qualify_path,
    new_superseded_path,
)
from pagemill.sources.tasks import flat_map_rows

# Dump servers send archives with exactly this content type; a busy server returns an HTML page.
# Failed downloads are retried with the attempt limit and delay below.
ARCHIVE_CONTENT_TYPE = "application/octet-stream"
MAX_ATTEMPTS = 3
RETRY_WAIT_SECONDS = 300

SOCKET_TIMEOUT_SECONDS = 120
# Subfolder of the staging folder that holds partial downloads until they are resumed.
PARTIAL_DOWNLOAD_DIR = "_unfinished"

DOWNLOAD_SCHEMA = """
    archive string, url string, modified_at timestamp, worker string, slot int, path string,
    log array<struct<
        attempt: int, turn: bigint, accepted: boolean, started_at: timestamp,
        finished_at: timestamp, content_type: string, n_bytes: bigint, staged_bytes: bigint,
        error_text: string>>"""
RESPONSE_SCHEMA = """
    mirror string, base_url string, fetched_at timestamp, content_type string, body binary,
    error_text string"""

_TRANSFER_ERRORS = (OSError, HTTPException, ValueError)


class Response(NamedTuple):
    """A server response. ``body`` starts at ``offset``; ``n_bytes`` is its Content-Length, if any."""

    content_type: str | None
    body: BinaryIO
    n_bytes: int | None = None
    offset: int = 0


Opener = Callable[[dict, int], AbstractContextManager[Response]]


@contextmanager
def open_url(
    request: dict, attempt: int, urlopen=urllib.request.urlopen
) -> Iterator[Response]:
    """Open ``request['url']``, using a range request if ``request['offset']`` is set.

    A 'file:' URL refers to a mirror on shared storage: a folder resolves to its 'index.html', and
    every file is treated as an octet stream, since there is no header to say otherwise. To use a
    proxy or authentication, pass the ``open`` method of a suitable urllib opener as ``urlopen``.
    """
    url = request["url"]
    offset = request.get("offset", 0)
    is_file = url.startswith("file:")
    if is_file and url.endswith("/"):
        url += "index.html"
    http_request = urllib.request.Request(
        url, headers={"Range": f"bytes={offset}-"} if offset else {}
    )
    try:
        http_response = urlopen(http_request, timeout=SOCKET_TIMEOUT_SECONDS)
    except HTTPError as error:
        if not offset or error.headers.get("Content-Range") != f"bytes */{offset}":
            raise
        # The offset equals the file size, so the download is already complete.
        yield Response(ARCHIVE_CONTENT_TYPE, io.BytesIO(), 0, offset)
        return
    with http_response:
        content_type = (
            ARCHIVE_CONTENT_TYPE
            if is_file
            else http_response.headers.get("Content-Type")
        )
        length = http_response.headers.get("Content-Length", "")
        if http_response.status != HTTPStatus.PARTIAL_CONTENT:
            offset = 0
        elif not http_response.headers.get("Content-Range", "").startswith(
            f"bytes {offset}-"
        ):
            raise ConnectionError(f"the answer does not begin at byte {offset}")
        yield Response(
            content_type,
            http_response,
            int(length) if length.isdigit() else None,
            offset,
        )


@dataclass(frozen=True)
class Transport:
    """Configures how requests are sent to a server.

    ``open`` runs on the executors and receives a request row and the attempt number. ``prepare``
    can first join extra columns that ``open`` needs onto the requests, such as each mirror's proxy.
    """

    open: Opener = open_url
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def dispatch(self, requests: DataFrame, connections: int) -> DataFrame:
        """Prepare requests and repartition them into ``connections`` partitions.

        Planned requests are partitioned by ``slot`` and sorted by ``work_no`` within partitions.
        """
        prepared_df = self.prepare(requests) if self.prepare else requests
        if {"slot", "work_no"} <= set(requests.columns):
            return prepared_df.repartitionById(
                connections, "slot"
            ).sortWithinPartitions("work_no")
        return prepared_df.repartition(connections)


@dataclass(frozen=True)
class RetryPolicy:
    """The attempt limit for a download and the delay between attempts.

    A task tries all its requests before retrying any, so that failures share one delay per round.
    With ``one_by_one``, it makes all attempts for one archive before moving on to the next.
    """

    max_attempts: int = MAX_ATTEMPTS
    wait_seconds: float = RETRY_WAIT_SECONDS
    jitter_seconds: float = 0
    one_by_one: bool = False

    def __post_init__(self):
        if self.max_attempts < 1:
            raise ValueError(f"max_attempts must be positive, not {self.max_attempts}")

    def wait(self) -> None:
        """Sleep for the retry delay plus random jitter."""
        time.sleep(self.wait_seconds + random.uniform(0, self.jitter_seconds))


def _check_length(response: Response, n_bytes: int) -> None:
    if response.n_bytes not in (None, n_bytes):
        raise ConnectionError(f"got {n_bytes} of {response.n_bytes} bytes")


def _move_outdated_file(path: str, outdated: str) -> None:
    """Move a file into a unique subfolder of ``outdated``, so a task retry overwrites nothing."""
    move_into(path, f"{outdated}/{uuid.uuid4().hex}")


def _fetch_full(
    opener: Opener, staging: AtomicFileWriter, outdated: str, request: dict, entry: dict
) -> None:
    """Make one attempt to download the whole file, and record the outcome in ``entry``."""
    _move_outdated_file(join_path(staging.folder, request["archive"]), outdated)
    with opener(request, entry["attempt"]) as response:
        entry["content_type"] = response.content_type
        if response.content_type == ARCHIVE_CONTENT_TYPE:
            with staging.create(request["archive"]) as file:
                shutil.copyfileobj(response.body, file, BUFFER_BYTES)
                entry["n_bytes"] = file.tell()
                _check_length(response, file.tell())
            entry.update(accepted=True, staged_bytes=entry["n_bytes"])


def _fetch_remaining(
    opener: Opener, staging: str, outdated: str, request: dict, entry: dict
) -> None:
    """Make one attempt to resume a partial download, and record the outcome in ``entry``."""
    partial_path = f"{staging}/{PARTIAL_DOWNLOAD_DIR}/{request['unfinished']}"
    entry["staged_bytes"] = offset = get_file_size(partial_path)
    with opener(request | {"offset": offset}, entry["attempt"]) as response:
        entry["content_type"] = response.content_type
        if response.content_type != ARCHIVE_CONTENT_TYPE:
            return
        if response.offset != offset:
            _move_outdated_file(partial_path, outdated)
        filesystem, path = resolve_filesystem(partial_path)
        try:
            with filesystem.open_append_stream(path, compression=None) as file:
                shutil.copyfileobj(response.body, file, BUFFER_BYTES)
        finally:
            entry["staged_bytes"] = get_file_size(partial_path)
            entry["n_bytes"] = entry["staged_bytes"] - response.offset
        _check_length(response, entry["n_bytes"])
    move_into(partial_path, staging, request["archive"])
    entry["accepted"] = True


def _fetch_with_retries(
    fetch: Callable[[dict, dict], None],
    retry: RetryPolicy,
    turns: Iterator[int],
    requests: list,
) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each request with its attempt log. All requests are tried before any is retried."""
    pending = [(request, []) for request in requests]
    for attempt in range(1, retry.max_attempts + 1):
        if pending and attempt > 1:
            retry.wait()
        current_round, pending = pending, []
        for request, log in current_round:
            entry = {"attempt": attempt, "turn": next(turns), "accepted": False}
            entry["started_at"] = datetime.now(UTC)
            try:
                fetch(request, entry)
            except _TRANSFER_ERRORS as error:
                entry["error_text"] = f"{type(error).__name__}: {error}"
            log.append(entry | {"finished_at": datetime.now(UTC)})
            if entry["accepted"] or attempt == retry.max_attempts:
                yield request, log
            else:
                pending.append((request, log))


def _run_downloads(
    dispatched_df: DataFrame,
    fetch: Callable[[dict, dict], None],
    retry: RetryPolicy,
    staging: str,
) -> DataFrame:
    """Run each partition's requests sequentially and return a materialized report."""
    schema = StructType.fromDDL(DOWNLOAD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_report_row(request: dict, log: list[dict]) -> dict:
        task_info = {"worker": platform.node(), "slot": TaskContext.get().partitionId()}
        path = join_path(staging, request["archive"]) if log[-1]["accepted"] else None
        return request | task_info | {"path": path, "log": log}

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        download = partial(_fetch_with_retries, fetch, retry, count())
        for requests in map(pa.RecordBatch.to_pylist, batches):
            groups = (
                [[request] for request in requests] if retry.one_by_one else [requests]
            )
            rows = [
                build_report_row(*result)
                for group in groups
                for result in download(group)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    report_df = materialize(
        dispatched_df.mapInArrow(download_partition, schema), "downloads"
    )
    content_type_error = "'content type is ' || coalesce(last.content_type, 'missing')"
    return report_df.selectExpr("*", "element_at(log, -1) AS last").selectExpr(
        *report_df.columns,
        "size(log) AS attempts",
        "path IS NOT NULL AS ok",
        "if(path IS NULL, NULL, last.staged_bytes) AS n_bytes",
        f"if(path IS NULL, coalesce(last.error_text, {content_type_error}), NULL) AS error_text",
        "log[0].started_at AS started_at",
        "last.finished_at",
    )


def download_archives(
    requests: DataFrame,
    staging: str,
    retry: RetryPolicy = RetryPolicy(),
    transport: Transport = Transport(),
    connections: int = N_SLOTS,
    superseded: str | None = None,
) -> DataFrame:
    """Download each distinct ``archive`` from its ``url`` into ``staging`` and return a report.

    At most ``connections`` downloads run concurrently, regardless of the number of cores. A copy
    from an earlier run is moved under ``superseded`` before the first attempt. Each attempt writes
    to a new temporary file, which is renamed to the archive's name only on success. An archive that
    fails, for whatever reason, does not stop the others.
    """
    spark = requests.sparkSession
    outdated = new_superseded_path(spark, staging, superseded)
    with outbox(spark, staging) as writer:
        fetch = partial(_fetch_full, transport.open, writer, outdated)
        return _run_downloads(
            transport.dispatch(requests, connections), fetch, retry, writer.folder
        )


def partial_file_name() -> Column:
    """Build a partial download's file name from the MD5 of ``archive`` and its ``modified_at``."""
    return F.expr("concat_ws('_', md5(archive), unix_micros(modified_at))")


def resume_archives(
    requests: DataFrame,
    staging: str,
    retry: RetryPolicy = RetryPolicy(),
    transport: Transport = Transport(),
    connections: int = N_SLOTS,
    superseded: str | None = None,
) -> DataFrame:
    """Like ``download_archives``, but keep partial downloads and resume them with range requests.

    Requests must also have the server's ``modified_at`` and ``size_bytes``. Partial files persist
    across runs. They are moved under ``superseded`` if their version is different or unknown, if
    they exceed ``size_bytes``, or if the server restarts from byte 0. The report adds
    ``received_bytes`` and the file's ``staged_path`` and ``staged_bytes``, complete or not. The
    file system must support appends, and speculative execution must be disabled so that no two
    tasks append to the same file.
    """
    spark = requests.sparkSession
    staging, outdated = qualify_path(spark, staging), new_superseded_path(
        spark, staging, superseded
    )
    requests = materialize(
        requests.withColumn("unfinished", partial_file_name()), "requests"
    )
    partials_df = list_files(spark, f"{staging}/{PARTIAL_DOWNLOAD_DIR}").drop(
        "modified_at"
    )
    partials_df = partials_df.join(
        requests, F.substring_index("name", "_", 1) == F.md5("archive")
    )
    is_stale = "name != unfinished OR modified_at IS NULL OR n_bytes > size_bytes"
    move_files(partials_df.where(is_stale), outdated)
    fetch = partial(_fetch_remaining, transport.open, staging, outdated)
    report_df = _run_downloads(
        transport.dispatch(requests, connections), fetch, retry, staging
    )
    partial_path = F.concat(F.lit(f"{staging}/{PARTIAL_DOWNLOAD_DIR}/"), "unfinished")
    return report_df.join(requests.select("archive", "unfinished"), "archive").select(
        *report_df.columns,
        F.expr(
            "aggregate(log.n_bytes, 0L, (sum, n) -> sum + coalesce(n, 0)) AS received_bytes"
        ),
        F.coalesce("path", partial_path).alias("staged_path"),
        F.expr("element_at(log, -1).staged_bytes AS staged_bytes"),
    )


def downloads_to_transfers(downloads: DataFrame, run_id: int) -> DataFrame:
    """Convert a ``download_archives`` report into ``transfers`` table rows, one per attempt."""
    attempts_df = downloads.selectExpr(
        "archive", "url", "worker", "slot", "inline(log)"
    )
    return attempts_df.selectExpr(
        "*",
        "xxhash64(url, attempt, started_at) AS transfer_id",
        f"{run_id}L AS run_id",
        "coalesce(try_parse_url(url, 'AUTHORITY'), '') AS mirror",
        "left(url, length(url) - length(archive)) AS base_url",
        "current_timestamp() AS logged_at",
    ).drop("url")


def _fetch_index(opener: Opener, request: dict) -> Iterator[dict]:
    try:
        with opener(request, 1) as response:
            result = {
                "content_type": response.content_type,
                "body": response.body.read(),
            }
    except _TRANSFER_ERRORS as error:
        result = {"error_text": f"{type(error).__name__}: {error}"}
    site = {"mirror": request["mirror"], "base_url": request["base_url"]}
    yield site | result | {"fetched_at": datetime.now(UTC)}


def download_indexes(
    sites: DataFrame, transport: Transport = Transport(), connections: int = N_SLOTS
) -> DataFrame:
    """Fetch the index page of each distinct ``base_url``. ``sites`` must also have ``mirror``.

    Bodies are stored as raw bytes. A failed request produces a row with a null body.
    """
    requests = sites.groupBy("base_url").agg(
        F.min("mirror").alias("mirror"), F.col("base_url").alias("url")
    )
    fetch = partial(_fetch_index, transport.open)
    dispatched_df = transport.dispatch(requests, connections)
    return materialize(
        flat_map_rows(dispatched_df, fetch, RESPONSE_SCHEMA, 64), "responses"
    )
