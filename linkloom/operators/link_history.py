"""Compact the revision log for ranking, and find the cutoffs invalidated by incoming revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.links import links_or_empty, distinct_outlinks
from linkloom.plans.lineage import store
from linkloom.plans.ordered import OrderedGroups
from linkloom.plans.skew import balanced_join, first_per_group


def compact_history(revisions: DataFrame) -> DataFrame:
    """Return (rev_id, title, ts, reason, main): a compacted log that yields the same rankings as the full log.

    Among a page's revisions with the same timestamp, only the highest id takes effect. It is kept if
    it is the page's `first`, if its link list has `changed`, or if it is the page's `newest` by id.
    """
    projected = revisions.select("rev_id", "title", "ts", "main")
    candidates = store(first_per_group(projected, ["title", "ts"], [F.desc("rev_id")]))
    latest_ids = (
        candidates.groupBy("title")
        .agg(F.max("rev_id").alias("rev_id"))
        .selectExpr("rev_id", "true AS is_newest")
    )
    annotated = (
        _group_by_title_in_time_order(candidates)
        .annotate(previous=["main"])
        .join(latest_ids, "rev_id", "left")
    )
    reason_expr = """CASE WHEN prev_main IS NULL THEN 'first' WHEN main <> prev_main THEN 'changed'
                WHEN is_newest THEN 'newest' END AS reason"""
    return annotated.selectExpr("rev_id", "title", "ts", reason_expr, "main").filter(
        "reason IS NOT NULL"
    )


def stale_cutoffs(revisions: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return (title, stale_after, stale_through): the maximal cutoff intervals in which a page is stale.

    A page is stale at a cutoff if appending the `incoming` revisions whose ids are not yet in the log
    changes its targets. Intervals exclude their start and include their end, which is null if
    unbounded. Only pages with a new revision are compared.
    """
    columns = (
        "rev_id",
        "title",
        "ts",
        F.sort_array(distinct_outlinks()).alias("targets"),
    )
    incoming = store(incoming.select(*columns).distinct())
    existing_ids = balanced_join(
        revisions.select("rev_id"), incoming.select("rev_id"), "rev_id", "left_semi"
    ).distinct()
    new_revisions = store(incoming.join(existing_ids, "rev_id", "left_anti"))
    existing_revisions = balanced_join(
        revisions.select(*columns),
        store(new_revisions.select("title").distinct()),
        "title",
        "left_semi",
    )

    combined = existing_revisions.withColumn("stored_id", F.col("rev_id")).unionByName(
        new_revisions, allowMissingColumns=True
    )
    latest_target_aggs = F.max_by("targets", "rev_id").alias("new"), F.max_by(
        "targets", "stored_id"
    ).alias("old")
    target_history = _group_by_title_in_time_order(
        store(combined.groupBy("title", "ts").agg(*latest_target_aggs))
    ).annotate(last_known=["old"])
    stale_flags = store(
        target_history.select(
            "title",
            "ts",
            (F.col("new") != links_or_empty("known_old")).alias("is_stale"),
        )
    )
    transitions = store(
        _group_by_title_in_time_order(stale_flags)
        .annotate(previous=["is_stale"])
        .filter("is_stale <> coalesce(prev_is_stale, false)")
    )
    stale_intervals = (
        _group_by_title_in_time_order(transitions)
        .annotate(following=["ts"])
        .filter("is_stale")
    )
    return stale_intervals.selectExpr(
        "title", "ts AS stale_after", "next_ts AS stale_through"
    )


def _group_by_title_in_time_order(df: DataFrame) -> OrderedGroups:
    return OrderedGroups(df, ["title"], ["ts"])
