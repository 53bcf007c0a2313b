"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagemill.scratch import frees_scratch
from pagemill.session import LARGE_STATE_SETTINGS

# Number of trigger intervals between a long-running job's checks for input that Spark skipped.
TRIGGERS_PER_CLEANUP = 10


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    Each micro-batch reads the table snapshots that precede it and commits under its own batch ID.
    A retried batch replaces its earlier commit, which gives exactly-once semantics. Jobs do not
    use watermarks, because input can arrive days late and must not be dropped.

    ``inputs`` names the job's input tables, one per stream.
    """

    inputs: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches go to ``store``."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result as of its latest micro-batch."""

    def sweep(self) -> None:
        """Enqueue any input that Spark's sources skip. Does nothing by default."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, using the RocksDB state store unless configured otherwise."""
        stream_df = self.transform(*streams)
        for key, value in LARGE_STATE_SETTINGS.items():
            stream_df.sparkSession.conf.set(
                key, stream_df.sparkSession.conf.get(key, value)
            )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(frees_scratch(self.store))
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint, process all available input, and stop."""
        self.sweep()
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    def watch(self, *streams: DataFrame, every_seconds: int) -> None:
        """Resume from the checkpoint and keep processing until the query is stopped."""
        query = (
            self.writer(*streams)
            .trigger(processingTime=f"{every_seconds} seconds")
            .start()
        )
        while query.isActive:
            self.sweep()
            query.awaitTermination(TRIGGERS_PER_CLEANUP * every_seconds)
        query.awaitTermination()
