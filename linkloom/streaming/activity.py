"""Streaming jobs that report on editing activity in event time.

Each job updates its tables on every micro-batch, so open hourly windows, open sessions and unrepaired
page blankings are visible, and late-arriving revisions correct them.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.times import DAY, add_micros, time_bucket
from linkloom.operators.activity import (
    REPAIR_WINDOW,
    SESSION_GAP,
    blanking_repairs,
    editing_sessions,
)
from linkloom.plans.skew import balanced_join
from linkloom.sources import folders
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.base import MAX_DELAY_HOURS, StreamJob, drop_late_revisions


class HourlyActivity(StreamJob):
    """Count edits, distinct editors and anonymous edits per page and UTC hour from a feed ordered by `published_at`.

    Revisions and each page-hour's editors are deduplicated first, so plain counts give exact distinct
    counts without storing a set per group. All state is evicted one day after its hourly window.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "title string, hour_start timestamp, edits bigint, editors bigint, anonymous_edits bigint"
        self.hours = VersionedTable(
            spark, f"{path}/hours", schema, ["title", "hour_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        feed = drop_late_revisions(stream).select(
            "title", "rev_id", "username", "ts", "published_at"
        )
        watermark_delay = f"{MAX_DELAY_HOURS} hours 1 second"
        hour = F.window("ts", "1 hour").alias("hour")
        # Spark uses the minimum of the two watermarks, so `published_at` bounds the global watermark and a
        # revision with a far-future timestamp cannot cause on-time revisions to be treated as late.
        editors = (
            feed.withWatermark("ts", watermark_delay)
            .select("title", hour, "username")
            .distinct()
            .withColumn("editors", F.isnotnull("username"))
        )
        edits = (
            feed.withWatermark("published_at", watermark_delay)
            .dropDuplicates(["rev_id", "published_at"])
            .select(
                "title",
                hour,
                F.expr("true AS edits"),
                F.expr("startswith(username, 'ip:') AS anonymous_edits"),
            )
        )
        counts = [
            F.count_if(name).alias(name)
            for name in ("edits", "editors", "anonymous_edits")
        ]
        hourly_counts = (
            editors.unionByName(edits, allowMissingColumns=True)
            .groupBy("title", "hour")
            .agg(*counts)
        )
        return hourly_counts.withColumn("hour_start", F.col("hour.start")).drop("hour")

    def apply(self, batch: DataFrame) -> None:
        self.hours.merge(batch)

    def result(self) -> DataFrame:
        return self.hours.read()


class JournalJob(StreamJob):
    """Base class for jobs that append input to a day-partitioned journal and recompute only the affected output.

    Spark's session windows and stream-stream outer joins would withhold open results until the watermark
    passes, and would send a hot editor or page to a single task. These jobs instead run the skew-safe batch
    operators on recent partitions for the affected keys. The operators ignore duplicates, so replays are safe.
    """

    key: str

    @abstractmethod
    def affected(self, earliest_by_key: DataFrame) -> DataFrame:
        """Map each key's `earliest` new event time to `since`, the time from which its output may change."""

    @abstractmethod
    def recompute(self, edits: DataFrame, affected_keys: DataFrame) -> None:
        """Recompute the output from each affected key's journaled edits at or after its `since` time."""

    def apply(self, batch: DataFrame) -> None:
        new_edits = batch.distinct().withColumn("day", time_bucket("ts", DAY))
        new_edits.write.mode("append").partitionBy("day").parquet(
            f"{self.path}/journal"
        )
        affected_keys = self.affected(
            batch.groupBy(self.key).agg(F.min("ts").alias("earliest"))
        ).persist()
        try:
            first_day = affected_keys.agg(F.min(time_bucket("since", DAY))).first()[0]
            if first_day is not None:
                recent_edits = self.spark.read.schema(batch.schema).parquet(
                    *self._day_folders(first_day)
                )
                self.recompute(
                    balanced_join(recent_edits, affected_keys, self.key).filter(
                        "ts >= since"
                    ),
                    affected_keys,
                )
        finally:
            affected_keys.unpersist()

    def _day_folders(self, first_day: int) -> list[str]:
        names = folders.list_names(self.spark, f"{self.path}/journal")
        return [
            f"{self.path}/journal/{name}"
            for name in names
            if int(name.removeprefix("day=")) >= first_day
        ]


class EditorSessions(JournalJob):
    """Maintain editing sessions per non-null username. A late revision can extend a session or merge two."""

    key = "username"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "username string, first_ts timestamp, last_ts timestamp, edits bigint, pages bigint"
        self.sessions = VersionedTable(
            spark,
            f"{path}/sessions",
            schema,
            ["username", "first_ts"],
            for_lookups=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            drop_late_revisions(stream)
            .filter("username IS NOT NULL")
            .select("username", "title", "ts", "rev_id")
        )

    def affected(self, earliest_by_key: DataFrame) -> DataFrame:
        is_affected = F.col("last_ts") >= add_micros("earliest", -SESSION_GAP)
        since = F.min(F.least("earliest", F.when(is_affected, F.col("first_ts"))))
        existing = self.sessions.rows_for(earliest_by_key.select("username"))
        return (
            earliest_by_key.join(existing, "username", "left")
            .groupBy("username")
            .agg(since.alias("since"))
        )

    def recompute(self, edits: DataFrame, affected_keys: DataFrame) -> None:
        existing = self.sessions.rows_for(affected_keys.select("username"))
        stale_keys = (
            existing.join(affected_keys, "username")
            .filter("first_ts >= since")
            .select(*self.sessions.keys)
        )
        changes = editing_sessions(edits).join(stale_keys, self.sessions.keys, "full")
        self.sessions.merge(changes.withColumn("deleted", F.isnull("edits")))

    def result(self) -> DataFrame:
        return self.sessions.read()


class BlankingRepairs(JournalJob):
    """Track each revision that left its page without links, along with any repair made within an hour."""

    key = "title"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "rev_id bigint, title string, ts timestamp, repair_rev_id bigint, repair_ts timestamp"
        self.cases = VersionedTable(spark, f"{path}/cases", schema, ["rev_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_late_revisions(stream).selectExpr(
            "title", "ts", "rev_id", "size(main) = 0 AS is_blank"
        )

    def affected(self, earliest_by_key: DataFrame) -> DataFrame:
        return earliest_by_key.select(
            "title", add_micros("earliest", -REPAIR_WINDOW).alias("since")
        )

    def recompute(self, edits: DataFrame, affected_keys: DataFrame) -> None:
        self.cases.merge(blanking_repairs(edits))

    def result(self) -> DataFrame:
        return self.cases.read()
