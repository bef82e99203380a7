"""Streaming jobs that append each revision or alert exactly once.

Duplicates can arrive arbitrarily far apart, so no watermark can bound the deduplication state. These
jobs deduplicate against their output tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.links import count_difference
from linkloom.functions.times import HOUR, micros_between
from linkloom.operators.snapshots import get_latest_revisions_by_id
from linkloom.plans.skew import balanced_join
from linkloom.sources.append_only import REVISIONS_PER_FOLDER, AppendOnlyTable
from linkloom.sources.dump import validate_records, to_typed_revisions
from linkloom.sources.tables import REVISION_FEED
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.base import StreamJob

LATENESS_THRESHOLD = HOUR


class DumpIngest(StreamJob):
    """Append distinct (rev_id, title, ts, main) rows from a stream of dump records and quarantine malformed ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.revisions = AppendOnlyTable(
            spark,
            f"{path}/revisions",
            "rev_id bigint, title string, ts timestamp, main array<string>",
            ["rev_id", "title", "ts", "main"],
            REVISIONS_PER_FOLDER,
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{path}/quarantine",
            "file_name string, record_text string, reason string, copies bigint",
            ["file_name", "record_text"],
        )

    def apply(self, batch: DataFrame) -> None:
        validated = validate_records(batch)
        malformed = validated.filter("reason IS NOT NULL").groupBy(
            "file_name", "record_text", "reason"
        )
        self.quarantine.insert_new(malformed.agg(F.count("*").alias("copies")))
        self.revisions.insert_new(
            to_typed_revisions(validated).select(*self.revisions.keys).distinct()
        )

    def result(self) -> DataFrame:
        return self.revisions.read()


class LateRouting(StreamJob):
    """Append each revision once: to `late` if published over an hour after its event time, otherwise to `on_time`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.on_time = AppendOnlyTable(
            spark, f"{path}/on_time", REVISION_FEED, ["rev_id"], REVISIONS_PER_FOLDER
        )
        self.late = AppendOnlyTable(
            spark, f"{path}/late", REVISION_FEED, ["rev_id"], REVISIONS_PER_FOLDER
        )

    def apply(self, batch: DataFrame) -> None:
        is_late = micros_between("ts", "published_at") > LATENESS_THRESHOLD
        self.on_time.insert_new(batch.filter(~is_late).distinct())
        self.late.insert_new(batch.filter(is_late).distinct())

    def result(self) -> DataFrame:
        on_time = self.on_time.read().withColumn("route", F.lit("on_time"))
        return on_time.union(self.late.read().withColumn("route", F.lit("late")))


class LinkLossAlerts(StreamJob):
    """Alert when an incoming revision is missing more than half of the links its page had when it was ranked.

    The baseline is built from `revisions` and `scores` on the first run and is never refreshed.
    """

    def __init__(
        self, spark: SparkSession, path: str, revisions: DataFrame, scores: DataFrame
    ):
        super().__init__(spark, path)
        self.revisions = revisions
        self.scores = scores
        baseline_schema = (
            "title string, ranked_id bigint, links array<string>, score double"
        )
        self.baseline = VersionedTable(
            spark, f"{path}/baseline", baseline_schema, ["title"], for_lookups=True
        )
        self.alerts = AppendOnlyTable(
            spark,
            f"{path}/alerts",
            "rev_id bigint, title string, ts timestamp, links_before bigint, links_lost bigint, score double",
            ["rev_id"],
            REVISIONS_PER_FOLDER,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.baseline.latest() is None:
            ranked_pages = get_latest_revisions_by_id(self.revisions).join(
                self.scores, "title", "left"
            )
            columns = [
                "title",
                "rev_id AS ranked_id",
                "array_distinct(main) AS links",
                "score",
            ]
            self.baseline.replace(ranked_pages.selectExpr(*columns))
        return stream.select("rev_id", "title", "ts", "main")

    def apply(self, batch: DataFrame) -> None:
        link_losses = (
            balanced_join(
                batch.distinct(), self.baseline.rows_for(batch.select("title")), "title"
            )
            .filter("rev_id > ranked_id")
            .select(
                "rev_id",
                "title",
                "ts",
                F.size("links").cast("bigint").alias("links_before"),
                count_difference("links", "main").alias("links_lost"),
                "score",
            )
        )
        self.alerts.insert_new(link_losses.filter("2 * links_lost > links_before"))

    def result(self) -> DataFrame:
        return self.alerts.read()
