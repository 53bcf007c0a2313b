"""Streaming aggregations over the download attempt log. Each job consumes ``transfers`` rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.operators.skew import skew_join
from pagemill.operators.transfers import is_accepted
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.downloads import MAX_ATTEMPTS
from pagemill.sources.stored_table import KeyedTable, StoredTable
from pagemill.streaming.job import StreamJob

BURST_GAP_SECONDS = 600
MIN_BURST_FAILURES = 3


def _deduplicate_attempts(transfers_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate attempts by ``transfer_id``, regardless of how late duplicates arrive."""
    attempts_df = transfers_df.select(
        "transfer_id", is_accepted().alias("accepted"), *columns
    )
    return attempts_df.dropDuplicates(["transfer_id"])


class HourlyFigures(StreamJob):
    """Aggregate attempts, failures, retries and bytes per mirror and hour."""

    inputs = ("transfers",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = """
            mirror string, window_start timestamp, n_attempts bigint, n_failed bigint,
            n_retries bigint, n_bytes bigint"""
        self._hours = KeyedTable.at(
            spark, f"{base_dir}/hours", schema, ["mirror", "window_start"]
        )

    def transform(self, transfers_df: DataFrame) -> DataFrame:
        return (
            _deduplicate_attempts(
                transfers_df, "mirror", "started_at", "attempt", "n_bytes"
            )
            .groupBy("mirror", F.window("started_at", "1 hour"))
            .agg(
                F.expr("count(*) AS n_attempts"),
                F.expr("count_if(NOT accepted) AS n_failed"),
                F.expr("count_if(attempt > 1) AS n_retries"),
                F.expr("coalesce(sum(if(accepted, n_bytes, 0)), 0) AS n_bytes"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.for_batch(batch_id).upsert(batch_df)

    def result(self) -> DataFrame:
        return self._hours.read()


class ExhaustedDownloads(StreamJob):
    """Track archives for which every download attempt in a run has failed.

    Each is appended to ``alerts`` once, in the micro-batch that exhausts its attempts. Its metrics
    in the result continue to update as more of its rows arrive.
    """

    inputs = ("transfers",)
    output_mode = "update"
    _KEY = ["run_id", "archive"]

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        key_schema = "run_id bigint, archive string"
        metrics_schema = f"""
            {key_schema}, n_failed bigint, first_at timestamp, last_at timestamp, recovered boolean"""
        self.alerts = StoredTable(
            spark, f"{base_dir}/alerts", f"{key_schema}, batch_id bigint"
        )
        self._figures = KeyedTable.at(
            spark, f"{base_dir}/figures", metrics_schema, self._KEY
        )

    def transform(self, transfers_df: DataFrame) -> DataFrame:
        all_failed_sql = " AND ".join(
            f"bool_or(attempt = {attempt} AND NOT accepted)"
            for attempt in range(1, MAX_ATTEMPTS + 1)
        )
        return (
            _deduplicate_attempts(transfers_df, *self._KEY, "attempt", "started_at")
            .groupBy(*self._KEY)
            .agg(
                F.expr(f"{all_failed_sql} AS exhausted"),
                F.expr("count_if(NOT accepted) AS n_failed"),
                F.expr("min(if(accepted, NULL, started_at)) AS first_at"),
                F.expr("max(if(accepted, NULL, started_at)) AS last_at"),
                F.expr("bool_or(accepted) AS recovered"),
            )
            .filter("exhausted")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df, "exhausted")
        alerts_table = self.alerts.for_batch(batch_id)
        new_alerts_df = updates_df.join(alerts_table.read(), self._KEY, "left_anti")
        alerts_table.append(new_alerts_df.withColumn("batch_id", F.lit(batch_id)))
        self._figures.for_batch(batch_id).upsert(updates_df)

    def result(self) -> DataFrame:
        return self._figures.read()


class FailureBursts(StreamJob):
    """Sessionize each mirror's failures into bursts, with a maximum gap of ten minutes.

    Spark's session windows would sort each mirror in one task and cannot update a stored result.
    Instead, failures are assigned to time buckets (``cell``) as wide as the gap, so all failures
    in a bucket belong to the same burst. Each micro-batch is aggregated per bucket and merged with
    the stored bursts. A mirror has at most one bucket and one burst per ten minutes, regardless of
    input volume.
    """

    inputs = ("transfers",)

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        failures_schema = (
            "mirror string, cell bigint, archive string, started_at timestamp"
        )
        bursts_schema = """
            mirror string, first_at timestamp, last_at timestamp, n_failed bigint,
            n_archives bigint"""
        self._failures = StoredTable(spark, f"{base_dir}/failures", failures_schema)
        self._bursts = StoredTable(spark, f"{base_dir}/bursts", bursts_schema)

    def transform(self, transfers_df: DataFrame) -> DataFrame:
        failures_df = _deduplicate_attempts(
            transfers_df.filter(~is_accepted()), "mirror", "archive", "started_at"
        )
        return failures_df.selectExpr("*", f"{self._cell('started_at')} AS cell")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bursts_table = self._bursts.for_batch(batch_id)
        new_failures_df = self._failures.for_batch(batch_id).append(batch_df)
        buckets_df = new_failures_df.groupBy("mirror", "cell").agg(
            F.expr("min(started_at) AS first_at"),
            F.expr("max(started_at) AS last_at"),
            F.expr("count(*) AS n_failed"),
        )
        merged_df, metrics = materialize_and_measure(
            self._merge(
                bursts_table.read().unionByName(buckets_df, allowMissingColumns=True)
            ),
            "bursts",
            first_cell=F.expr(
                f"min(if(n_archives IS NULL, {self._cell('first_at')}, NULL))"
            ),
        )
        candidates_df = self._failures.read().filter(
            F.col("cell") >= F.lit(metrics["first_cell"])
        )
        recounted_df = self._count_archives(
            merged_df.filter("n_archives IS NULL"), candidates_df
        )
        bursts_table.overwrite(
            merged_df.filter("n_archives IS NOT NULL").unionByName(recounted_df)
        )

    def result(self) -> DataFrame:
        return self._bursts.read().filter(F.col("n_failed") >= MIN_BURST_FAILURES)

    @staticmethod
    def _cell(timestamp_col: str) -> str:
        return f"floor(unix_seconds({timestamp_col}) / {BURST_GAP_SECONDS})"

    @staticmethod
    def _merge(intervals_df: DataFrame) -> DataFrame:
        """Merge intervals within the burst gap. ``n_archives`` is null where it needs a recount."""
        mirror_window = Window.partitionBy("mirror").orderBy("first_at")
        preceding_window = mirror_window.rowsBetween(Window.unboundedPreceding, -1)
        session_end = F.max("last_at").over(preceding_window) + F.expr(
            f"INTERVAL {BURST_GAP_SECONDS} SECONDS"
        )
        return (
            intervals_df.withColumn("is_apart", F.col("first_at") > session_end)
            .withColumn("burst_no", F.count_if("is_apart").over(mirror_window))
            .groupBy("mirror", "burst_no")
            .agg(
                F.expr("min(first_at) AS first_at"),
                F.expr("max(last_at) AS last_at"),
                F.expr("sum(n_failed) AS n_failed"),
                F.expr("if(count(*) = 1, max(n_archives), NULL) AS n_archives"),
            )
            .drop("burst_no")
        )

    @classmethod
    def _count_archives(cls, bursts_df: DataFrame, failures_df: DataFrame) -> DataFrame:
        bursts_df = bursts_df.drop("n_archives")
        buckets_sql = f"explode(sequence({cls._cell('first_at')}, {cls._cell('last_at')})) AS cell"
        joined_df = skew_join(
            failures_df, bursts_df.selectExpr("*", buckets_sql), ["mirror", "cell"]
        )
        return joined_df.groupBy(*bursts_df.columns).agg(
            F.expr("count(DISTINCT archive) AS n_archives")
        )
