"""Reports on the download attempt log.

The log can be heavily skewed toward one mirror, so no report sorts a mirror's rows in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.units import elapsed_ms, utc_day
from pagemill.operators.running import (
    last_preceding,
    add_running_aggregates,
    sum_preceding,
)
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize
from pagemill.sources.downloads import ARCHIVE_CONTENT_TYPE, MAX_ATTEMPTS

MIN_OUTAGE_FAILURES = 5

_URL_PATTERN = "(?:https?|ftp|file)://[^ ]*"


def is_accepted() -> Column:
    """Return whether an attempt finished without an error and with the archive content type."""
    return F.expr(
        "finished_at IS NOT NULL AND error_text IS NULL"
        f" AND content_type <=> '{ARCHIVE_CONTENT_TYPE}'"
    )


def attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated attempts with ``transfer_id``, ``accepted`` and the given columns."""
    return log.select(
        "transfer_id", is_accepted().alias("accepted"), *columns
    ).distinct()


def summarize_outcomes(log: DataFrame) -> DataFrame:
    """Return the attempt count, outcome, wasted bytes and elapsed time per run and archive."""
    deduped = attempts(
        log, "run_id", "archive", "attempt", "n_bytes", "started_at", "finished_at"
    )
    return deduped.groupBy("run_id", "archive").agg(
        F.expr("count(*) AS n_attempts"),
        F.expr(f"""CASE WHEN bool_or(accepted) THEN 'ok'
                     WHEN max(attempt) >= {MAX_ATTEMPTS} THEN 'exhausted'
                     ELSE 'open' END AS outcome"""),
        F.expr("coalesce(sum(n_bytes) FILTER (WHERE NOT accepted), 0) AS wasted_bytes"),
        elapsed_ms(F.min("started_at"), F.max("finished_at")).alias("elapsed_ms"),
    )


def count_failures_by_cause(log: DataFrame) -> DataFrame:
    """Count failures per mirror and cause, and how many were recovered by a retry in the same run.

    The cause is 'worker died', 'wrong content type', or the error's first line with URLs masked.
    """
    first_line = "substring_index(error_text, char(10), 1)"
    cause_expr = f"""CASE
        WHEN finished_at IS NULL THEN 'worker died'
        WHEN error_text IS NULL THEN 'wrong content type'
        ELSE regexp_replace({first_line}, '{_URL_PATTERN}', 'URL') END AS cause"""
    keys = ["run_id", "archive"]
    failed = log.filter(~is_accepted()).selectExpr("*", cause_expr)
    failures = attempts(failed, *keys, "mirror", "cause", "started_at", "n_bytes")
    successes = (
        log.filter(is_accepted())
        .groupBy(*keys)
        .agg(F.expr("max(started_at) AS accepted_at"))
    )
    return (
        skew_join(failures, successes, keys, "left")
        .groupBy("mirror", "cause")
        .agg(
            F.expr("count(*) AS n_failed"),
            F.expr("count_if(accepted_at > started_at) AS n_made_good"),
            F.expr("coalesce(sum(n_bytes), 0) AS wasted_bytes"),
            F.expr("max(started_at) AS last_at"),
        )
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return the download volume, wall-clock time and slowest slot of each run."""
    volumes = (
        attempts(log, "run_id", "archive", "n_bytes")
        .groupBy("run_id", "archive")
        .agg(
            F.expr("bool_or(accepted) AS arrived"),
            F.expr("sum(n_bytes) FILTER (WHERE accepted) AS n_bytes"),
        )
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS n_archives"),
            F.expr("count_if(NOT arrived) AS n_failed"),
            F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
        )
    )
    # Duplicate rows do not affect min or max, so the timings need no deduplication.
    timings = (
        log.groupBy("run_id", "slot")
        .agg(
            F.expr("min(started_at) AS began_at"),
            F.expr("max(greatest(started_at, finished_at)) AS ended_at"),
        )
        .withColumn("span_ms", elapsed_ms("began_at", "ended_at"))
        .groupBy("run_id")
        .agg(
            elapsed_ms(F.min("began_at"), F.max("ended_at")).alias("wall_ms"),
            F.expr("min_by(slot, struct(-span_ms, slot)) AS slowest_slot"),
            F.expr("max(span_ms) AS slowest_ms"),
            F.expr("try_divide(max(span_ms), avg(span_ms)) AS imbalance"),
        )
    )
    return volumes.join(timings, "run_id")


def compute_daily_health(log: DataFrame) -> DataFrame:
    """Compute failures, throughput and the rolling 7-day failure rate per mirror and day."""
    timed = (
        "FILTER (WHERE accepted AND n_bytes IS NOT NULL AND finished_at > started_at)"
    )
    micros = "double(unix_micros(finished_at) - unix_micros(started_at))"
    daily_stats = (
        attempts(log, "mirror", "started_at", "finished_at", "n_bytes")
        .groupBy("mirror", utc_day("started_at").alias("day"))
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("count_if(NOT accepted) AS n_failed"),
            F.expr(
                f"sum(double(n_bytes)) {timed} / (sum({micros}) {timed} / 1e6) AS bytes_per_s"
            ),
        )
    )
    window_7d = (
        Window.partitionBy("mirror").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    failure_rate = F.sum("n_failed").over(window_7d) / F.sum("n_attempts").over(
        window_7d
    )
    return daily_stats.withColumn("failure_rate_7d", failure_rate)


def find_size_mismatches(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Find accepted downloads whose size differs from the size last listed in their index.

    This is an as-of join: links and downloads are unioned into one timeline per URL and archive.
    Most downloads match the only size ever listed for them and are filtered out beforehand.
    """
    keys = ["base_url", "archive"]
    links = offers.selectExpr("*", "inline(offers)").selectExpr(
        *keys,
        "fetched_at AS at",
        "false AS is_download",
        "listing_id AS id",
        "size_bytes n_bytes",
    )
    links = materialize(links, "links")
    size_bounds = links.groupBy(*keys).agg(
        F.expr("min(n_bytes) AS least"), F.expr("max(n_bytes) AS most")
    )
    accepted = log.filter(is_accepted()).select(
        *keys, "transfer_id", "started_at", "n_bytes"
    )
    downloads = (
        skew_join(accepted, size_bounds, keys)
        .filter("n_bytes != least OR n_bytes != most")
        .selectExpr(
            *keys,
            "started_at AS at",
            "true AS is_download",
            "transfer_id AS id",
            "n_bytes",
        )
        .distinct()
    )
    timeline = add_running_aggregates(
        downloads.unionByName(links),
        keys,
        ["at", "is_download", "id"],
        link=last_preceding("if(is_download, NULL, struct(id, n_bytes))"),
    )
    return timeline.filter("is_download AND n_bytes != link.n_bytes").selectExpr(
        "id AS transfer_id",
        "archive",
        "link.id AS listing_id",
        "link.n_bytes AS listed_bytes",
        "n_bytes",
        "if(n_bytes < link.n_bytes, 'short', 'long') AS kind",
    )


def compute_daily_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute peak concurrent downloads per mirror and day, and when the peak was first reached."""
    deltas = (
        attempts(log, "mirror", "started_at", "finished_at")
        .filter("finished_at > started_at")
        .selectExpr("mirror", "stack(2, started_at, 1, finished_at, -1) AS (at, step)")
        .groupBy("mirror", "at")
        .agg(F.expr("sum(step) AS step"), F.expr("max(step) > 0 AS has_start"))
    )
    return (
        add_running_aggregates(
            deltas, ["mirror"], ["at"], open_before=sum_preceding("step")
        )
        .filter("has_start")
        .groupBy(
            "mirror", utc_day("at").alias("day"), F.expr("open_before + step AS n_open")
        )
        .agg(F.expr("min(at) AS first_at"))
        .groupBy("mirror", "day")
        .agg(
            F.expr("max(n_open) AS peak"), F.expr("max_by(first_at, n_open) AS peak_at")
        )
    )


def find_outages(log: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES) -> DataFrame:
    """Find periods in which a mirror failed at least ``min_failures`` consecutive requests.

    This is a gaps-and-islands query: an outage's failures and the success that ends it all have
    the same number of preceding successes, which serves as the grouping key.
    """
    sequenced_attempts = add_running_aggregates(
        attempts(log, "mirror", "run_id", "started_at"),
        ["mirror"],
        ["started_at", "transfer_id"],
        successes_before=sum_preceding("int(accepted)"),
        after_failure=last_preceding("NOT accepted"),
    )
    failed_filter = "FILTER (WHERE NOT accepted)"
    return (
        sequenced_attempts.filter("NOT accepted OR after_failure")
        .groupBy("mirror", "successes_before")
        .agg(
            F.expr("max(if(after_failure, NULL, transfer_id)) AS first_transfer_id"),
            F.expr(f"min(started_at) {failed_filter} AS first_at"),
            F.expr(f"max(started_at) {failed_filter} AS last_at"),
            F.expr("count_if(NOT accepted) AS n_failed"),
            F.expr("count(DISTINCT if(accepted, NULL, run_id)) AS n_runs"),
            F.expr("max(started_at) FILTER (WHERE accepted) AS recovered_at"),
        )
        .filter(F.col("n_failed") >= min_failures)
        .drop("successes_before")
    )
