"""Queries for revision log snapshots and page and link history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.text import join_with_spaces
from linkloom.operators import history, link_history, snapshots
from linkloom.operators.edges import counted_link_edges
from linkloom.queries.common import CUTOFF, read_current_pages
from linkloom.session import new_scratch_path
from linkloom.sources.tables import read_table, write_table


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each page by revision ID."""
    return _select_with_outlinks(read_current_pages(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each page as of the cutoff."""
    return _select_with_outlinks(
        snapshots.get_snapshot_as_of(read_table(spark, data_dir, "revisions"), CUTOFF)
    )


def compact_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted log that reproduces every ranking, with the reason each revision is retained."""
    compacted = link_history.compact_history(read_table(spark, data_dir, "revisions"))
    return (
        write_table(compacted, new_scratch_path(spark, "link-history"))
        .withColumn("outlinks", join_with_spaces("main"))
        .drop("main")
    )


def stale_cutoff_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff ranges where the feed changes a page's links, so published rankings must be recomputed."""
    revisions, feed = (
        read_table(spark, data_dir, name) for name in ("revisions", "revision_feed")
    )
    return link_history.stale_cutoffs(revisions, feed)


def link_edges_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the link graph as of the cutoff to a table, without duplicate edges or self-links."""
    snapshot = snapshots.get_snapshot_as_of(
        read_table(spark, data_dir, "revisions"), CUTOFF
    )
    return write_table(counted_link_edges(snapshot), new_scratch_path(spark, "edges"))


def snapshot_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose latest revisions by ID and by timestamp differ, giving the ranking jobs different links."""
    return snapshots.find_latest_revision_conflicts(
        read_table(spark, data_dir, "revisions")
    )


def sample_article_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of a deterministic 1% sample of pages for trial runs."""
    sample = snapshots.sample_histories(
        read_table(spark, data_dir, "revisions"), fraction=0.01
    )
    return write_table(sample, new_scratch_path(spark, "sample")).select(
        "rev_id", "title", "ts"
    )


def revision_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each revision's validity interval, so any point-in-time snapshot is a simple filter."""
    intervals = history.compute_validity_intervals(
        read_table(spark, data_dir, "revisions")
    )
    return write_table(intervals, new_scratch_path(spark, "intervals"))


def link_changes_per_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added, removed and retained by each revision."""
    return history.count_link_changes(read_table(spark, data_dir, "revisions"))


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the temporal link graph: every link with the times it was added and removed."""
    lifetimes = history.compute_link_lifetimes(read_table(spark, data_dir, "revisions"))
    return write_table(lifetimes, new_scratch_path(spark, "lifetimes"))


def graph_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the link graph at the end of each month with edits."""
    return history.compute_monthly_growth(read_table(spark, data_dir, "revisions"))


def link_targets_at_edit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each revision's link targets that had outlinks, were dangling or did not exist at edit time."""
    return history.count_targets_at_edit_time(read_table(spark, data_dir, "revisions"))


def reverted_link_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link edits reverted by the next revision; a snapshot taken before the revert includes the bad edit."""
    return history.find_reverted_edits(read_table(spark, data_dir, "revisions"))


def contested_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links removed at least twice, with the number of distinct editors who added or removed them."""
    return history.find_contested_links(read_table(spark, data_dir, "revisions"))


def title_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article renames, which explain why a title's score history starts or ends."""
    return history.find_title_moves(read_table(spark, data_dir, "revisions"))


def editor_link_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links added and removed per editor, weighting additions by the targets' saved scores."""
    return history.compute_editor_impact(
        read_table(spark, data_dir, "revisions"),
        read_table(spark, data_dir, "saved_scores"),
    )


def _select_with_outlinks(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "title",
        "article_id",
        "rev_id",
        "ts",
        join_with_spaces("main").alias("outlinks"),
    )
