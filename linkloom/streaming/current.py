"""Streaming jobs that maintain the current state of the wiki: pages, inbound link counts and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.maintenance import (
    SNAPSHOT_COLUMNS,
    compute_link_changes,
    filter_newer_revisions,
    score_table,
    snapshot_table,
    initialise_snapshot,
    upsert_snapshot,
)
from linkloom.operators.edges import simple_link_edges
from linkloom.operators.ranking import validate_iterations, rank_all_pages
from linkloom.operators.revision_ranking import get_snapshot_edges
from linkloom.plans.lineage import cut
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.base import StreamJob


class CurrentSnapshot(StreamJob):
    """Maintain each page's latest revision by event time, regardless of late or duplicate delivery.

    The state holds one row per page, and each micro-batch writes only the pages it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.pages = snapshot_table(spark, f"{path}/pages")

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_revisions = stream.groupBy("title").agg(
            F.max(F.struct("ts", "rev_id", "main")).alias("newest")
        )
        return latest_revisions.select(
            "title", "newest.rev_id", "newest.ts", "newest.main"
        )

    def apply(self, batch: DataFrame) -> None:
        self.pages.merge(batch)

    def result(self) -> DataFrame:
        return self.pages.read()


class InlinkCounts(StreamJob):
    """Maintain the number of other pages that link to each page, bootstrapped from the `revisions` log.

    A revision with a higher id supersedes the page's current one, and only the link changes are applied.
    """

    def __init__(self, spark: SparkSession, path: str, revisions: DataFrame):
        super().__init__(spark, path)
        self.revisions = revisions
        self.pages = snapshot_table(spark, f"{path}/pages")
        schema = "title string, in_pages bigint"
        self.counts = VersionedTable(
            spark, f"{path}/counts", schema, ["title"], for_lookups=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        initialise_snapshot(self.pages, self.revisions)
        if self.counts.latest() is None:
            edges_by_target = simple_link_edges(self.pages.read()).groupBy(
                F.col("dst").alias("title")
            )
            self.counts.replace(edges_by_target.agg(F.count("*").alias("in_pages")))
        return stream.select(*SNAPSHOT_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        # Link changes must not be applied twice. Write the counts first, labelled with the pages version
        # they were diffed against, so a replayed batch can detect that they are already committed.
        label = f"past_{self.pages.latest().number}"
        newer_revisions = cut(filter_newer_revisions(self.pages, batch))
        if self.counts.latest().label != label:
            self.counts.merge(
                self._recounted(compute_link_changes(newer_revisions)), label
            )
        self.pages.merge(newer_revisions.drop("replaced"))

    def result(self) -> DataFrame:
        return self.counts.read()

    def _recounted(self, link_changes: DataFrame) -> DataFrame:
        deltas = link_changes.groupBy(F.col("dst").alias("title")).agg(
            F.expr("sum(if(deleted, -1, 1)) AS gained")
        )
        return (
            deltas.filter("gained <> 0")
            .join(self.counts.rows_for(deltas.select("title")), "title", "left")
            .selectExpr("title", "coalesce(in_pages, 0) + gained AS in_pages")
            .withColumn("deleted", F.col("in_pages") == 0)
        )


class RankRefresh(StreamJob):
    """Republish scores from the latest revisions after each micro-batch, bootstrapped from the `revisions` log."""

    def __init__(
        self, spark: SparkSession, path: str, revisions: DataFrame, iterations: int
    ):
        super().__init__(spark, path)
        self.revisions = revisions
        self.iterations = validate_iterations(iterations)
        self.pages = snapshot_table(spark, f"{path}/pages")
        self.scores = score_table(spark, f"{path}/scores")

    def prepare(self, stream: DataFrame) -> DataFrame:
        initialise_snapshot(self.pages, self.revisions)
        return stream.select(*SNAPSHOT_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        upsert_snapshot(self.pages, batch)
        # The ranking loop changes session config while it runs, so use the stream's session, not the caller's.
        pages = snapshot_table(batch.sparkSession, self.pages.path).read()
        self.scores.replace(rank_all_pages(get_snapshot_edges(pages), self.iterations))

    def result(self) -> DataFrame:
        return self.scores.read()
