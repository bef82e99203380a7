"""Queries that run the streaming jobs to completion over a replay of the archived feed or dump."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import join_with_spaces
from linkloom.functions.times import seconds_between
from linkloom.plans.skew import choose_partition_count
from linkloom.queries.common import FULL_ITERATIONS, prepare_dump_dir
from linkloom.session import session_settings, new_scratch_path
from linkloom.sources.archive import unpack_feed
from linkloom.sources.dump import stream_records
from linkloom.sources.folders import list_names
from linkloom.sources.tables import read_table
from linkloom.streaming.activity import BlankingRepairs, EditorSessions, HourlyActivity
from linkloom.streaming.base import StreamJob, read_feed
from linkloom.streaming.current import CurrentSnapshot, InlinkCounts, RankRefresh
from linkloom.streaming.ingest import DumpIngest, LateRouting, LinkLossAlerts

REPLAY_BATCHES = 3
REVISIONS_PER_FILE = 100_000


def replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire archived feed in `published_at` order."""
    feed = read_table(spark, data_dir, "revision_feed")
    path = new_scratch_path(spark, "feed")
    files_per_batch = 1 + feed.count() // (REPLAY_BATCHES * REVISIONS_PER_FILE)
    unpack_feed(feed, path, REPLAY_BATCHES * files_per_batch)
    return read_feed(spark, path, files_per_batch)


def replay_with_state(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the feed through a stateful job, setting the shuffle partition count first as it is fixed at startup."""
    num_partitions = choose_partition_count(
        job.spark, read_table(job.spark, data_dir, "revision_feed").count()
    )
    with session_settings(job.spark, {"spark.sql.shuffle.partitions": num_partitions}):
        return job.catch_up(replay_feed(job.spark, data_dir))


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump files as they arrive, appending each revision's ID, title, timestamp and links exactly once."""
    path = prepare_dump_dir(spark, data_dir)
    records = stream_records(
        spark, path, max(1, math.ceil(len(list_names(spark, path)) / REPLAY_BATCHES))
    )
    revisions = DumpIngest(spark, new_scratch_path(spark, "ingest")).catch_up(records)
    link_count = F.size("main").cast("bigint").alias("link_count")
    return revisions.select(
        "rev_id", "title", "ts", join_with_spaces("main").alias("outlinks"), link_count
    )


def stream_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each page's current revision from a feed with late and duplicate events."""
    pages = replay_with_state(
        CurrentSnapshot(spark, new_scratch_path(spark, "snapshot")), data_dir
    )
    return pages.select(
        "title", "rev_id", "ts", join_with_spaces("main").alias("outlinks")
    )


def stream_inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each page's inbound link count, decrementing it when a new revision removes a link."""
    job = InlinkCounts(
        spark,
        new_scratch_path(spark, "inlinks"),
        read_table(spark, data_dir, "revisions"),
    )
    return job.catch_up(replay_feed(spark, data_dir))


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an updated ranking after each micro-batch of new revisions and return the final ranking."""
    job = RankRefresh(
        spark,
        new_scratch_path(spark, "refresh"),
        read_table(spark, data_dir, "revisions"),
        FULL_ITERATIONS,
    )
    return job.catch_up(replay_feed(spark, data_dir))


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and route late revisions separately, since they can change published rankings."""
    routed = LateRouting(spark, new_scratch_path(spark, "routing")).catch_up(
        replay_feed(spark, data_dir)
    )
    return routed.select(
        "rev_id",
        "title",
        "ts",
        seconds_between("ts", "published_at").alias("delay_seconds"),
        "route",
    )


def stream_hourly_page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits and editors per page and hour to detect frequently edited pages."""
    return replay_with_state(
        HourlyActivity(spark, new_scratch_path(spark, "hours")), data_dir
    )


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed to detect editors who change many pages in a single session."""
    return EditorSessions(spark, new_scratch_path(spark, "sessions")).catch_up(
        replay_feed(spark, data_dir)
    )


def stream_link_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with the page's score when an incoming edit removes most links from a ranked page."""
    revisions = read_table(spark, data_dir, "revisions")
    scores = read_table(spark, data_dir, "saved_scores")
    job = LinkLossAlerts(spark, new_scratch_path(spark, "alerts"), revisions, scores)
    return job.catch_up(replay_feed(spark, data_dir))


def stream_blanking_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming revision with no links to the first revision that restores links within an hour, if any."""
    return BlankingRepairs(spark, new_scratch_path(spark, "repairs")).catch_up(
        replay_feed(spark, data_dir)
    )
