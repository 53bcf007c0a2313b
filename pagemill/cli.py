"""Load archives into a store, export the store as tables, and run batch or streaming jobs."""

import argparse
import inspect
import json
import time
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators.discovery import ARCHIVE_LINK_PATTERN, build_manifest
from pagemill.operators.publishing import MAX_PAGES, Layout
from pagemill.operators.slots import N_SLOTS
from pagemill.operators.store_checks import find_unstaged_archives
from pagemill.plans import (
    archives,
    indexes,
    lines,
    links,
    pages,
    snapshot,
    store,
    transfers,
)
from pagemill.plans.ingest import Ledger, Loader, plan_load, refresh_indexes
from pagemill.plans.store import STAGING, STORE
from pagemill.plans.vacuum import MIN_LIVE_PERCENT, vacuum
from pagemill.scratch import frees_scratch, materialize
from pagemill.session import build_session
from pagemill.sources.downloads import RETRY_WAIT_SECONDS, RetryPolicy, resume_archives
from pagemill.sources.files import list_files, sync_folder
from pagemill.sources.stored_table import StoredTable
from pagemill.sources.streams import stream_table
from pagemill.sources.tables import SCHEMAS
from pagemill.streaming.indexes import ArchiveRegister, DownloadLag
from pagemill.streaming.lines import PageAssembler
from pagemill.streaming.pages import ArchiveIngest, PageUpsert
from pagemill.streaming.transfers import (
    ExhaustedDownloads,
    FailureBursts,
    HourlyFigures,
)

MAX_DISPLAY_ROWS = 100

STREAM_JOBS = {
    "stream_ingest_archives": ArchiveIngest,
    "stream_flatten_lines": PageAssembler,
    "stream_page_upsert": PageUpsert,
    "stream_new_archives": ArchiveRegister,
    "stream_download_lag": DownloadLag,
    "stream_transfer_windows": HourlyFigures,
    "stream_exhausted_downloads": ExhaustedDownloads,
    "stream_failure_bursts": FailureBursts,
}


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: job
        for module in (indexes, archives, lines, store, transfers, pages, links)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _create_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    return Loader(
        spark,
        store=options.store,
        staging=f"{options.work_dir}/staging",
        ledger=Ledger(spark, f"{options.work_dir}/ledger"),
        layout=Layout(options.max_pages, options.numbered),
        retry=RetryPolicy(
            wait_seconds=options.retry_wait, jitter_seconds=options.retry_jitter
        ),
        connections=options.connections,
        attempt_log=f"{options.work_dir}/transfers",
        superseded=options.superseded,
        run_id=options.run_id,
    )


def _report_load_result(report: DataFrame) -> int:
    """Print a load report, failures first. Return exit code 1 if any archive was not published."""
    summary_df = report.select(
        "archive", "status", "reason", "n_pages", "n_parts", "elapsed_ms"
    )
    summary_df.orderBy("status", "archive").show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if report.filter("status != 'published'").isEmpty() else 1


def _read_index_responses(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    mirrors = [(urlsplit(url).netloc, url) for url in options.index]
    mirrors = spark.createDataFrame(mirrors, "mirror string, base_url string")
    responses = refresh_indexes(mirrors, f"{options.work_dir}/index_pages")
    return responses.filter(responses.base_url.isin(options.index))


def _load_new(spark: SparkSession, options: argparse.Namespace) -> int:
    responses = _read_index_responses(spark, options)
    loader = _create_loader(spark, options)
    if options.dry_run:
        missing_df = loader.missing(responses, link_pattern=options.link_pattern)
        plan = plan_load(missing_df, options.connections)
        plan.orderBy("work_no").show(MAX_DISPLAY_ROWS, truncate=False)
        return 0
    return _report_load_result(
        loader.load_new(responses, link_pattern=options.link_pattern)
    )


def _load_list(spark: SparkSession, options: argparse.Namespace) -> int:
    archives_df = spark.createDataFrame(
        enumerate(options.archives), "pos bigint, archive string"
    )
    loader = _create_loader(spark, options)
    return _report_load_result(loader.load_list(archives_df, options.base_url))


def _load_staged(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_load_result(_create_loader(spark, options).load_staged())


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    altered_df = materialize(
        _create_loader(spark, options).verify().filter("NOT intact"), "altered"
    )
    altered_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if altered_df.isEmpty() else 1


def _download(spark: SparkSession, options: argparse.Namespace) -> int:
    loader = _create_loader(spark, options)
    missing_df = loader.missing(
        _read_index_responses(spark, options), link_pattern=options.link_pattern
    )
    unstaged_df = find_unstaged_archives(missing_df, list_files(spark, loader.staging))
    report = resume_archives(
        unstaged_df.selectExpr(
            "archive", "url", "listed_at AS modified_at", "size_bytes"
        ),
        loader.staging,
        loader.retry,
        connections=options.connections,
        superseded=options.superseded,
    )
    summary_df = report.select(
        "archive", "ok", "error_text", "received_bytes", "staged_bytes"
    )
    summary_df.orderBy("ok", "archive").show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if report.filter("NOT ok").isEmpty() else 1


def _repair(spark: SparkSession, options: argparse.Namespace) -> int:
    manifest = build_manifest(
        _read_index_responses(spark, options), options.link_pattern
    )
    report = _create_loader(spark, options).repair(
        manifest.withColumnRenamed("listed_at", "modified_at")
    )
    issues_df = report.filter("finding != 'intact'")
    issues_df.orderBy("repaired", "archive").show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if issues_df.filter("NOT repaired").isEmpty() else 1


def _vacuum(spark: SparkSession, options: argparse.Namespace) -> int:
    ledger = Ledger(spark, f"{options.work_dir}/ledger") if options.work_dir else None
    report = vacuum(
        spark, options.store, options.min_live_percent, options.superseded, ledger
    )
    report.groupBy("action").agg({"name": "count", "freed_bytes": "sum"}).show()
    return 0


def _sync(spark: SparkSession, options: argparse.Namespace) -> int:
    sync_folder(spark, options.store, options.to).groupBy("action").count().show()
    return 0


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> int:
    staging_dir = f"{options.work_dir}/staging"
    tables = {
        "stored_pages": snapshot.stored_pages(spark, options.store),
        "store_files": snapshot.store_files(
            spark, {STORE: options.store, STAGING: staging_dir}
        ),
    }
    for name in ("index_pages", "transfers"):
        tables[name] = StoredTable(
            spark, f"{options.work_dir}/{name}", SCHEMAS[name]
        ).read()
    if options.dump_lines:
        tables["dump_lines"] = snapshot.dump_lines(spark, staging_dir)
    for name, df in tables.items():
        df.write.parquet(f"{options.tables}/{name}.parquet")
    return 0


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    job_class = STREAM_JOBS[options.job]
    expected_inputs = job_class.inputs or ["archives"]
    if len(options.input) != len(expected_inputs):
        raise SystemExit(
            f"{options.job} takes one input folder for each of: {', '.join(expected_inputs)}"
        )
    streams = [
        stream_table(spark, *source) for source in zip(options.input, job_class.inputs)
    ]
    job = job_class(spark, options.output, *([] if streams else options.input))
    if options.every:
        job.watch(*streams, every_seconds=options.every)
    else:
        job.catch_up(*streams)
        job.result().show(MAX_DISPLAY_ROWS, truncate=80)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    result = get_table_jobs()[options.job](spark, options.tables, **options.arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
    return 0


def _add_directory_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder for the published page files"
    )
    parser.add_argument(
        "--work-dir", required=True, help="folder for staging, ledger and logs"
    )


def _add_load_options(parser: argparse.ArgumentParser, numbered: bool = False) -> None:
    _add_directory_options(parser)
    parser.add_argument(
        "--max-pages", type=int, default=MAX_PAGES, help="most pages in one file"
    )
    parser.add_argument(
        "--numbered",
        action=argparse.BooleanOptionalAction,
        default=numbered,
        help="name files ARCHIVE-part-00000 even where there is only one",
    )
    parser.add_argument(
        "--retry-wait", type=float, default=RETRY_WAIT_SECONDS, metavar="SECONDS"
    )
    parser.add_argument("--retry-jitter", type=float, default=0, metavar="SECONDS")
    parser.add_argument(
        "--connections", type=int, default=N_SLOTS, help="most downloads at once"
    )
    parser.add_argument("--superseded", metavar="FOLDER", help="keeps outdated files")
    parser.add_argument(
        "--run-id", type=int, default=int(time.time()), help="for ledger and log"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    load_new_parser = add_command(
        "load-new", _load_new, "load what the indexes newly offer"
    )
    download_parser = add_command(
        "download", _download, "stage what is missing, continuing broken downloads"
    )
    repair_parser = add_command(
        "repair", _repair, "load again what is lost, altered or stale"
    )
    for subparser in (load_new_parser, download_parser, repair_parser):
        _add_load_options(subparser)
        subparser.add_argument(
            "--index", nargs="+", required=True, help="URLs that end in a slash"
        )
        subparser.add_argument(
            "--link-pattern",
            default=ARCHIVE_LINK_PATTERN,
            help="captures name and size",
        )
    load_new_parser.add_argument(
        "--dry-run", action="store_true", help="show the plan, download no archive"
    )

    load_list_parser = add_command("load-list", _load_list, "load the named archives")
    _add_load_options(load_list_parser, numbered=True)
    load_list_parser.add_argument(
        "--base-url", required=True, metavar="URL", help="ending in a slash"
    )
    load_list_parser.add_argument("archives", nargs="+")

    _add_load_options(
        add_command("load-staged", _load_staged, "load what is already staged")
    )
    _add_load_options(
        add_command(
            "verify", _verify, "list archives whose files differ from the ledger"
        )
    )

    vacuum_parser = add_command(
        "vacuum", _vacuum, "take lines out of the store that newer ones have replaced"
    )
    vacuum_parser.add_argument("--store", required=True, metavar="FOLDER")
    vacuum_parser.add_argument(
        "--work-dir", help="the loader's, so that its ledger is kept right"
    )
    vacuum_parser.add_argument(
        "--min-live-percent", type=float, default=MIN_LIVE_PERCENT
    )
    vacuum_parser.add_argument(
        "--superseded", metavar="FOLDER", help="keeps retired files"
    )

    sync_parser = add_command(
        "sync", _sync, "bring a copy of the store on any file system up to date"
    )
    sync_parser.add_argument("--store", required=True, metavar="FOLDER")
    sync_parser.add_argument("--to", required=True, metavar="URI")

    snapshot_parser = add_command(
        "snapshot", _snapshot, "write the store and the loader's logs as tables"
    )
    _add_directory_options(snapshot_parser)
    snapshot_parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="a new folder"
    )
    snapshot_parser.add_argument(
        "--dump-lines", action="store_true", help="add the staged archives' lines"
    )

    run_parser = add_command("run", _run, "run a job over a folder of Parquet tables")
    run_parser.add_argument("job", choices=sorted(get_table_jobs()))
    run_parser.add_argument("--tables", required=True, metavar="FOLDER")
    run_parser.add_argument(
        "--arguments", type=json.loads, default={}, help="the job's, as a JSON object"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet to a new folder"
    )

    watch_parser = add_command(
        "watch", _watch, "run a streaming job over what lands in folders"
    )
    watch_parser.add_argument("job", choices=sorted(STREAM_JOBS))
    watch_parser.add_argument("--input", nargs="+", required=True, metavar="FOLDER")
    watch_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="for tables and progress"
    )
    watch_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="default: catch up and stop"
    )
    return parser


@frees_scratch
def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    return options.command(build_session(), options)
