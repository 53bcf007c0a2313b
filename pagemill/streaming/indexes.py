"""Streaming jobs that track when archives appear in directory indexes and their download lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.units import elapsed_ms
from pagemill.operators import discovery
from pagemill.operators.skew import skew_join
from pagemill.operators.transfers import is_accepted
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.stored_table import KeyedTable, StoredTable
from pagemill.streaming.job import StreamJob

N_PENDING_BUCKETS = 1024


class ArchiveRegister(StreamJob):
    """Track each archive's first and latest listing in a stream of ``index_pages`` rows."""

    inputs = ("index_pages",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            archive string, first_seen_at timestamp, first_url string, last_seen_at timestamp,
            size_bytes bigint, n_listings bigint"""
        self._register = KeyedTable.at(spark, f"{folder}/register", schema, ["archive"])

    def transform(self, index_pages_df: DataFrame) -> DataFrame:
        first_listing_sql = "min(struct(fetched_at, listing_id, base_url))"
        last_listing_sql = "max(struct(fetched_at, listing_id, size_bytes))"
        return (
            discovery.links_to_offers(discovery.parse_listings(index_pages_df))
            .dropDuplicates(["listing_id"])
            .selectExpr("*", "inline(offers)")
            .groupBy("archive")
            .agg(
                F.expr(f"{first_listing_sql}.fetched_at AS first_seen_at"),
                F.expr(f"{first_listing_sql}.base_url AS first_url"),
                F.expr(f"{last_listing_sql}.fetched_at AS last_seen_at"),
                F.expr(f"{last_listing_sql}.size_bytes AS size_bytes"),
                F.expr("count(*) AS n_listings"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._register.for_batch(batch_id).upsert(batch_df)

    def result(self) -> DataFrame:
        return self._register.read()


class DownloadLag(StreamJob):
    """Track the lag between each archive's first listing and its next accepted download.

    Consumes the ``index_pages`` and ``transfers`` streams. A stream-stream join would pair every
    listing of an archive with every download, so the job instead keeps two minimum timestamps per
    archive. These are unaffected by duplicate rows.

    Downloads that started before the first known listing are buffered, because a late-arriving
    listing may still make them eligible. The buffer is sorted by the archive's hash bucket, so a
    micro-batch can skip buckets for which it has no listings.
    """

    inputs = ("index_pages", "transfers")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lags_schema = "archive string, first_seen_at timestamp, downloaded_at timestamp, lag_ms bigint"
        pending_schema = (
            "bucket int, archive string, started_at timestamp, finished_at timestamp"
        )
        self._lags = KeyedTable.at(spark, f"{folder}/lags", lags_schema, ["archive"])
        self._held = StoredTable(spark, f"{folder}/held_downloads", pending_schema)

    def transform(
        self, index_pages_df: DataFrame, transfers_df: DataFrame
    ) -> DataFrame:
        links_df = discovery.explode_links(discovery.parse_listings(index_pages_df))
        listed_df = links_df.selectExpr("archive", "fetched_at AS seen_at")
        downloads_df = transfers_df.filter(is_accepted()).select(
            "archive", "started_at", "finished_at"
        )
        return listed_df.unionByName(downloads_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lags_table = self._lags.for_batch(batch_id)
        pending_table = self._held.for_batch(batch_id)
        bucket_col = F.expr(f"pmod(hash(archive), {N_PENDING_BUCKETS})")
        listed_buckets = F.collect_set(F.when(F.col("seen_at").isNotNull(), bucket_col))
        new_events_df, metrics = materialize_and_measure(
            batch_df, "events", buckets=listed_buckets
        )
        existing_df = lags_table.read(keys=new_events_df).selectExpr(
            "archive",
            "first_seen_at AS seen_at",
            "first_seen_at AS started_at",
            "downloaded_at AS finished_at",
        )
        events_df = new_events_df.unionByName(existing_df)
        first_seen_df = (
            events_df.groupBy("archive")
            .agg(F.min("seen_at").alias("first_seen_at"))
            .dropna()
        )
        first_seen_df = materialize(first_seen_df, "first-seen")

        pending_df = (
            pending_table.read()
            .filter(F.col("bucket").isin(*metrics["buckets"]))
            .drop("bucket")
        )
        all_events_df = events_df.unionByName(pending_df, allowMissingColumns=True)
        lags_table.upsert(
            skew_join(all_events_df, first_seen_df, ["archive"])
            .groupBy("archive", "first_seen_at")
            .agg(
                F.expr(
                    "min(if(started_at >= first_seen_at, finished_at, NULL)) AS downloaded_at"
                )
            )
            .withColumn("lag_ms", elapsed_ms("first_seen_at", "downloaded_at"))
        )
        downloads_df = skew_join(
            new_events_df.filter("seen_at IS NULL"), first_seen_df, ["archive"], "left"
        )
        pending_table.append(
            self._too_early(downloads_df.withColumn("bucket", bucket_col)),
            condense=lambda df: self._too_early(
                skew_join(df, lags_table.read(), ["archive"], "left")
            ),
        )

    @staticmethod
    def _too_early(downloads_df: DataFrame) -> DataFrame:
        """Return the distinct downloads that started before any known listing of their archive.

        The rest need no buffering: once a download is eligible, it stays eligible.
        """
        early_df = downloads_df.filter(
            "first_seen_at IS NULL OR started_at < first_seen_at"
        )
        distinct_df = early_df.select(
            "bucket", "archive", "started_at", "finished_at"
        ).distinct()
        return distinct_df.orderBy(*distinct_df.columns)

    def result(self) -> DataFrame:
        return self._lags.read()
