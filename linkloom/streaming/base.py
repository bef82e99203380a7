"""Shared feed source, folder layout and startup logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.times import HOUR, micros_between
from linkloom.plans.lineage import temporary_tables
from linkloom.sources.folders import ACCEPT_OLD_FILES
from linkloom.sources.tables import REVISION_FEED

# Windowed jobs drop revisions published more than this many hours after their event time.
MAX_DELAY_HOURS = 24


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream revisions, including `published_at`, from the Parquet files that land in `path`."""
    reader = spark.readStream.schema(REVISION_FEED).options(
        **ACCEPT_OLD_FILES, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(path)


def drop_late_revisions(feed: DataFrame) -> DataFrame:
    """Drop revisions published over `MAX_DELAY_HOURS` late. Unlike a watermark, this ignores batch boundaries."""
    return feed.filter(micros_between("ts", "published_at") <= MAX_DELAY_HOURS * HOUR)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under `path`.

    A job restarted with the same path resumes from its checkpoint. Spark then replays the in-flight
    micro-batch, so `apply` must be idempotent, even if the previous attempt completed only some of
    its writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations upstream of the sink, and initialize any required tables."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". By default, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, _: int) -> None:
        with temporary_tables(self.spark):
            self.apply(batch)
