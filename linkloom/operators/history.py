"""Detect changes between consecutive revisions of a page. Duplicate rows are always counted once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.links import (
    count_intersection,
    count_difference,
    links_or_empty,
    distinct_outlinks,
)
from linkloom.functions.times import (
    cutoff_literal,
    micros_between,
    seconds_between,
    utc_date,
)
from linkloom.operators.snapshots import filter_revisions_before
from linkloom.plans.lineage import store
from linkloom.plans.ordered import OrderedGroups
from linkloom.plans.skew import balanced_join

TIME_ORDER = ("ts", "rev_id")


def timeline(revisions: DataFrame, *columns: str, **annotations) -> DataFrame:
    """Return the distinct revisions with `columns`, annotated per page in chronological order.

    Keyword arguments are passed to `OrderedGroups.annotate`.
    """
    projected = revisions.select("title", *TIME_ORDER, *columns)
    return OrderedGroups(projected, ["title"], TIME_ORDER).annotate(**annotations)


def compute_validity_intervals(revisions: DataFrame) -> DataFrame:
    """Return each revision's version number within its page and its validity interval (SCD Type 2)."""
    return timeline(revisions, position=True, following=["ts"]).selectExpr(
        "rev_id",
        "title",
        "position AS version_no",
        "ts AS valid_from",
        "next_ts AS valid_to",
    )


def count_link_changes(revisions: DataFrame) -> DataFrame:
    """Count the distinct links that each revision added, removed and kept."""
    prev_links = links_or_empty("prev_main")
    return timeline(revisions, "main", previous=["rev_id", "main"]).select(
        "rev_id",
        "title",
        "prev_rev_id",
        count_difference("main", prev_links).alias("links_added"),
        count_difference(prev_links, "main").alias("links_removed"),
        count_intersection("main", prev_links).alias("links_kept"),
    )


def extract_link_events(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return (src, dst, ts, rev_id, added, *columns) for each link addition or removal, excluding self-links."""
    return (
        timeline(revisions, "main", *columns, previous=["main"])
        .withColumn("prev_main", links_or_empty("prev_main"))
        .selectExpr(
            "title AS src",
            *TIME_ORDER,
            *columns,
            "stack(2, true, array_except(main, prev_main),  false, array_except(prev_main, main)) AS (added, links)",
        )
        .selectExpr("src", "explode(links) AS dst", *TIME_ORDER, "added", *columns)
        .filter("src <> dst")
    )


def compute_link_lifetimes(revisions: DataFrame) -> DataFrame:
    """Return one row per continuous interval in which a link existed, open-ended if it still does.

    Only changes are exploded into rows, not every link of every revision. A link's additions and
    removals alternate, so each interval runs from an addition to the link's next event.
    """
    events = store(extract_link_events(revisions))
    events_with_next = OrderedGroups(events, ["src", "dst"], TIME_ORDER).annotate(
        following=TIME_ORDER
    )
    return events_with_next.filter("added").selectExpr(
        "src",
        "dst",
        "rev_id AS added_rev_id",
        "ts AS added_at",
        "next_rev_id AS removed_rev_id",
        "next_ts AS removed_at",
    )


def find_contested_links(revisions: DataFrame, min_removals: int = 2) -> DataFrame:
    """Find links removed at least `min_removals` times, which make their targets' scores cutoff-dependent."""
    return (
        extract_link_events(revisions, "username")
        .groupBy("src", "dst")
        .agg(
            F.expr("count_if(NOT added) AS removals"),
            F.count_distinct("username").alias("editors"),
            F.max("ts").alias("last_changed_at"),
            F.expr("2 * count_if(added) > count(*) AS is_standing"),
        )
        .filter(F.col("removals") >= min_removals)
    )


def find_title_moves(revisions: DataFrame) -> DataFrame:
    """Find revisions that changed an article's title, which splits its score between two pages."""
    by_article = OrderedGroups(
        revisions.select("article_id", "title", *TIME_ORDER), ["article_id"], TIME_ORDER
    )
    moves = by_article.annotate(previous=["title"]).filter("title <> prev_title")
    return moves.selectExpr(
        "article_id", "rev_id", "ts", "prev_title AS old_title", "title AS new_title"
    )


def compute_link_ages(revisions: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Return (src, dst, weight): the total microseconds each link existed before the cutoff, if positive."""
    intervals = timeline(
        filter_revisions_before(revisions, cutoff), "main", following=["ts"]
    ).select(
        F.col("title").alias("src"),
        distinct_outlinks().alias("links"),
        micros_between("ts", F.coalesce("next_ts", cutoff_literal(cutoff))).alias(
            "micros"
        ),
    )
    link_durations = intervals.filter("micros > 0").selectExpr(
        "src", "explode(links) AS dst", "micros"
    )
    return link_durations.groupBy("src", "dst").agg(F.sum("micros").alias("weight"))


def find_reverted_edits(revisions: DataFrame) -> DataFrame:
    """Find revisions whose link list changes were reverted by the next revision."""
    with_prev_and_next = timeline(
        revisions,
        "username",
        "main",
        previous=["main"],
        following=["main", *TIME_ORDER],
    )
    return with_prev_and_next.filter(
        "prev_main = next_main AND prev_main <> main"
    ).select(
        "rev_id",
        "title",
        "username",
        F.col("next_rev_id").alias("reverted_by"),
        seconds_between("ts", "next_ts").alias("seconds_live"),
    )


def compute_editor_impact(revisions: DataFrame, scores: DataFrame) -> DataFrame:
    """Count the links each named editor added and removed, and sum the scores of the added targets."""
    prev_links = links_or_empty("prev_main")
    edits = (
        timeline(revisions, "username", "main", previous=["main"])
        .filter("username IS NOT NULL")
        .withColumns(
            {
                "added": F.array_except("main", prev_links),
                "removed": count_difference(prev_links, "main"),
            }
        )
    )
    # Per-edit counts are read from the edit's first exploded row. An edit with no additions gets an
    # empty placeholder link, which matches no score.
    additions = edits.selectExpr(
        "username",
        "title",
        "rev_id",
        "removed",
        "posexplode(if(size(added) = 0, array(''), added)) AS (index, link)",
    )
    scored_additions = balanced_join(
        additions, scores.selectExpr("title AS link", "score"), "link", "left"
    )
    return scored_additions.groupBy("username").agg(
        F.expr("count_if(index = 0) AS edits"),
        F.count_distinct("title").alias("pages"),
        F.expr("count_if(link <> '') AS links_added"),
        F.expr("sum(if(index = 0, removed, 0)) AS links_removed"),
        F.expr("coalesce(sum(score), 0D) AS added_score"),
    )


def compute_monthly_growth(revisions: DataFrame) -> DataFrame:
    """Return the edit count and the month-end size of the link graph for each UTC month.

    Each page is reduced to its last state per month. The totals are running sums of the deltas
    between a page's consecutive states, so no snapshot is built. Both windows have at most one row
    per calendar month in each partition.
    """
    edits = revisions.select(
        "title",
        *TIME_ORDER,
        F.trunc(utc_date("ts"), "month").alias("month"),
        F.size(distinct_outlinks()).alias("links"),
    ).distinct()
    page_months = edits.groupBy("title", "month").agg(
        F.count("*").alias("edits"),
        F.max_by("links", F.struct(*TIME_ORDER)).alias("links"),
    )
    monthly_deltas = (
        page_months.withColumn(
            "before", F.lag("links").over(Window.partitionBy("title").orderBy("month"))
        )
        .groupBy("month")
        .agg(
            F.sum("edits").alias("edits"),
            F.expr("count_if(before IS NULL) AS pages"),
            F.expr("count_if(links > 0) - count_if(before > 0) AS linking_pages"),
            F.expr("sum(links - coalesce(before, 0)) AS edges"),
        )
    )
    running_totals = [
        F.sum(name).over(Window.orderBy("month")).alias(name)
        for name in ("pages", "linking_pages", "edges")
    ]
    year_month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return monthly_deltas.select(
        year_month.alias("year_month"), "edits", *running_totals
    )


def count_targets_at_edit_time(revisions: DataFrame) -> DataFrame:
    """Count each revision's targets that were missing, dead ends or live when it was saved.

    Emulates an as-of join with a forward fill: each link is inserted into its target's history,
    before any target revisions with the same timestamp, and takes the last known state.
    """
    saves_and_lookups = revisions.selectExpr(
        "title",
        *TIME_ORDER,
        "size(main) > 0 AS filled",
        "explode(array_union(main, array(title))) AS page",
    ).selectExpr(
        "title",
        *TIME_ORDER,
        "page",
        "page = title AS is_save",
        "if(is_save, filled, NULL) AS has_links",
    )
    by_page = OrderedGroups(saves_and_lookups, ["page"], ["ts", "is_save", "rev_id"])
    return (
        by_page.annotate(last_known=["has_links"])
        .groupBy("rev_id", "title")
        .agg(
            F.expr("count_if(known_has_links IS NULL) AS missing_targets"),
            F.expr("count_if(NOT is_save AND NOT known_has_links) AS dead_end_targets"),
            F.expr("count_if(NOT is_save AND known_has_links) AS live_targets"),
        )
    )
