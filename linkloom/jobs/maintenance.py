"""Jobs that update stored snapshots, link tables and scores. Every update is safe to retry."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.links import links_or_empty, distinct_outlinks
from linkloom.functions.times import DAY, time_bucket
from linkloom.operators.edges import simple_link_edges
from linkloom.operators.revision_ranking import rank_by_year, rank_latest
from linkloom.operators.snapshots import (
    get_latest_revisions_by_id,
    get_revisions_to_upsert,
)
from linkloom.plans.lineage import cut
from linkloom.session import run_concurrently
from linkloom.sources import folders
from linkloom.sources.append_only import REVISIONS_PER_FOLDER, AppendOnlyTable
from linkloom.sources.tables import EDGES, SCORES
from linkloom.sources.versioned import VersionedTable

SNAPSHOT_COLUMNS = ("title", "rev_id", "ts", "main")
YEAR_PARTITION_PREFIX = "cutoff_year="


def snapshot_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the snapshot table at `path`, which holds one revision per page."""
    schema = "title string, rev_id bigint, ts timestamp, main array<string>"
    return VersionedTable(spark, path, schema, ["title"], for_lookups=True)


def score_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the score table at `path`, which holds one score per page."""
    return VersionedTable(spark, path, SCORES, ["title"])


def initialise_snapshot(table: VersionedTable, revisions: DataFrame) -> None:
    """Populate a snapshot table with each page's latest revision, unless it is already initialised."""
    if table.latest() is None:
        table.replace(get_latest_revisions_by_id(revisions.select(*SNAPSHOT_COLUMNS)))


def filter_newer_revisions(table: VersionedTable, revisions: DataFrame) -> DataFrame:
    """Return the revisions to upsert into a snapshot table. See `get_revisions_to_upsert`."""
    return get_revisions_to_upsert(
        revisions.select(*SNAPSHOT_COLUMNS), table.rows_for(revisions.select("title"))
    )


def upsert_snapshot(table: VersionedTable, revisions: DataFrame) -> None:
    """Insert new pages, and update existing ones only if the incoming revision id is higher."""
    table.merge(filter_newer_revisions(table, revisions).drop("replaced"))


def upsert_daily(table: VersionedTable, feed: DataFrame) -> None:
    """Upsert a backlog in one batch per UTC day of `published_at`. Each batch creates one table version."""
    days = feed.select(time_bucket("published_at", DAY).alias("day")).distinct()
    for day in sorted(row.day for row in days.collect()):
        start, end = (
            F.timestamp_micros(F.lit(epoch_day * DAY)) for epoch_day in (day, day + 1)
        )
        upsert_snapshot(
            table,
            feed.filter(
                (F.col("published_at") >= start) & (F.col("published_at") < end)
            ),
        )


class LinkTable:
    """The current links (excluding self-loops) and their change log, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.links = VersionedTable(spark, f"{path}/links", EDGES, ["src", "dst"])
        log_schema = f"rev_id bigint, {EDGES}, change_kind string"
        self.change_log = AppendOnlyTable(
            spark,
            f"{path}/change_log",
            log_schema,
            ["rev_id", "dst"],
            REVISIONS_PER_FOLDER,
        )
        self.pages = snapshot_table(spark, f"{path}/pages")

    def start(self, revisions: DataFrame) -> None:
        """Store the links of each page's latest revision, unless the table is already initialised."""
        initialise_snapshot(self.pages, revisions)
        if self.links.latest() is None:
            self.links.replace(simple_link_edges(self.pages.read()))

    def merge(self, revisions: DataFrame) -> None:
        """Insert and delete links for the pages that have a newer revision.

        The page table determines which revisions are newer and is written last, so an interrupted
        merge can be completed by rerunning it with the same revisions.
        """
        newer_revisions = cut(filter_newer_revisions(self.pages, revisions))
        changes = compute_link_changes(newer_revisions)
        change_kind = (
            F.when(F.col("deleted"), "removed").otherwise("added").alias("change_kind")
        )
        self.change_log.insert_new(changes.select("rev_id", "src", "dst", change_kind))
        self.links.merge(changes.drop("rev_id"))
        self.pages.merge(newer_revisions.drop("replaced"))


def compute_link_changes(newer_revisions: DataFrame) -> DataFrame:
    """Return (rev_id, src, dst, deleted) for links added or removed by the output of `get_revisions_to_upsert`."""
    outlinks = newer_revisions.select(
        "rev_id",
        "title",
        distinct_outlinks().alias("after"),
        distinct_outlinks(links_or_empty("replaced.main")).alias("before"),
    )
    return outlinks.selectExpr(
        "rev_id",
        "title",
        "stack(2, false, array_except(after, before),  true, array_except(before, after)) AS (deleted, links)",
    ).selectExpr("rev_id", "title AS src", "explode(links) AS dst", "deleted")


def refresh_scores(
    table: VersionedTable, revisions: DataFrame, iterations: int
) -> DataFrame:
    """Rank the latest revisions, warm-starting from the stored scores, and publish the result once complete."""
    return table.replace(rank_latest(revisions, iterations, start=table.read()))


def backfill_years(
    revisions: DataFrame, history_path: str, years: Collection[int], iterations: int
) -> None:
    """Write the scores as of the start of each year to that year's partition. Other partitions are unchanged."""
    spark = revisions.sparkSession
    scores = rank_by_year(revisions, iterations, years)

    def write_partition(year: int) -> None:
        table = score_table(spark, f"{history_path}/{YEAR_PARTITION_PREFIX}{year}")
        table.replace(scores.filter(F.col("cutoff_year") == year).drop("cutoff_year"))

    run_concurrently(spark, write_partition, set(years))


def read_score_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Return (cutoff_year, title, score) from the latest committed version of each year."""
    yearly_scores = [
        score_table(spark, f"{history_path}/{name}")
        .read()
        .select(
            F.lit(int(name.removeprefix(YEAR_PARTITION_PREFIX))).alias("cutoff_year"),
            "title",
            "score",
        )
        for name in folders.list_names(spark, history_path)
        if name.startswith(YEAR_PARTITION_PREFIX)
    ]
    if not yearly_scores:
        raise FileNotFoundError(f"no score history at {history_path}")
    return reduce(DataFrame.union, yearly_scores)
