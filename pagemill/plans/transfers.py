"""Jobs over the download attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.units import elapsed_ms, utc_week
from pagemill.operators import discovery, forecasts, sketches, transfers
from pagemill.sources.tables import read_table

DURATION_PERCENTILES = (50, 95, 99)
# Train/test cutoff: models are trained on earlier attempts and evaluated on the rest.
TRAIN_BEFORE = "2024-02-15T00:00:00Z"


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome, attempt count, wasted bytes and elapsed time per run and archive."""
    return transfers.summarize_outcomes(read_table(spark, data_dir, "transfers"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by mirror and cause, including how many were recovered by a retry."""
    return transfers.count_failures_by_cause(read_table(spark, data_dir, "transfers"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load run and identify its slowest worker slot."""
    return transfers.summarize_runs(read_table(spark, data_dir, "transfers"))


def mirror_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failures, throughput and a rolling seven-day failure rate per mirror."""
    return transfers.compute_daily_health(read_table(spark, data_dir, "transfers"))


def wrong_size_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted downloads whose size differs from the size listed in the index."""
    listed_archives = discovery.links_to_offers(
        discovery.parse_listings(read_table(spark, data_dir, "index_pages"))
    )
    return transfers.find_size_mismatches(
        read_table(spark, data_dir, "transfers"), listed_archives
    )


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent downloads per mirror and day, to stay within connection limits."""
    return transfers.compute_daily_peak_concurrency(
        read_table(spark, data_dir, "transfers")
    )


def mirror_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a mirror failed every request, and when it recovered."""
    return transfers.find_outages(read_table(spark, data_dir, "transfers"))


def approx_transfer_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate download duration percentiles per mirror and week, for tuning timeouts."""
    transfer_log = read_table(spark, data_dir, "transfers")
    downloads = (
        transfers.attempts(transfer_log, "mirror", "started_at", "finished_at")
        .withColumn("week", utc_week("started_at"))
        .withColumn("duration_ms", elapsed_ms("started_at", "finished_at"))
        .filter("accepted AND duration_ms > 0")
    )
    group_keys = ["mirror", "week"]
    return sketches.estimate_quantiles(
        downloads, group_keys, "duration_ms", DURATION_PERCENTILES, "n_transfers"
    )


def transfer_time_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Fit a download duration model on size, mirror, worker and hour, and score the test set."""
    transfer_log = read_table(spark, data_dir, "transfers")
    return forecasts.predict_durations(
        transfer_log, F.lit(train_before).cast("timestamp")
    )


def transfer_failure_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Model the probability that an attempt fails, to choose mirrors and times for retries."""
    transfer_log = read_table(spark, data_dir, "transfers")
    return forecasts.predict_failures(
        transfer_log, F.lit(train_before).cast("timestamp")
    )
