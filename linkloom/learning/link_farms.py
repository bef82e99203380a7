"""Detection of page groups whose links appear designed to inflate one page's score.

A candidate group is the set of pages whose active links to one target were added by the same editor.
There are no labelled farms, so detection is unsupervised: signals are standardised across all groups,
and outliers with a high combined z-score are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.history import TIME_ORDER, extract_link_events
from linkloom.plans.lineage import store, store_with_metrics
from linkloom.plans.skew import balanced_join

# Aggregates over a group's pages. Higher values are more indicative of a farm.
SIGNALS = {
    "size": "log(count(*))",
    "share_of_inlinks": "count(*) / max(target_inlinks)",
    "burst": "-log1p((unix_seconds(max(ts)) - unix_seconds(min(ts))) / count(*))",
    "own_pages": "avg(int(creator <=> editor))",
    "focus": "avg(1 / outlinks)",
    "obscurity": "-avg(log1p(inlinks))",
    "thinness": "-coalesce(avg(log1p(word_count)), 0D)",
}
# Cap z-scores so that no single signal can flag a group, e.g. size when a bot links many pages to a hub.
MAX_DEVIATION = 3.0


def detect_link_farms(
    revisions: DataFrame, min_pages: int = 3, threshold: float = 3.0
) -> DataFrame:
    """Return (target, editor, title, pages, suspicion, flagged), with one row per page in each candidate group.

    `suspicion` is the sum of the group's capped z-scores divided by the square root of the number of signals.
    """
    links = store(_get_active_links(revisions))
    profiles = store(_page_profiles(revisions, links))
    members = links.filter("editor IS NOT NULL")
    enriched = balanced_join(members, profiles, "title")
    enriched = balanced_join(
        enriched,
        profiles.selectExpr("title AS target", "inlinks AS target_inlinks"),
        "target",
    )
    groups = (
        enriched.groupBy("target", "editor")
        .agg(
            F.count("*").alias("pages"),
            *(F.expr(signal).alias(name) for name, signal in SIGNALS.items()),
        )
        .filter(F.col("pages") >= min_pages)
    )
    means = {name: F.avg(name) for name in SIGNALS}
    stddevs = {f"{name}_spread": F.stddev_pop(name) for name in SIGNALS}
    groups, stats = store_with_metrics(groups, **means, **stddevs)
    varying_signals = [
        name for name in SIGNALS if (stats[f"{name}_spread"] or 0) > 1e-9
    ]
    z_scores = [
        (F.col(name) - stats[name]) / stats[f"{name}_spread"]
        for name in varying_signals
    ]
    z_score_sum = sum(
        (F.least(z_score, F.lit(MAX_DEVIATION)) for z_score in z_scores), F.lit(0.0)
    )
    scored_groups = groups.select(
        "target",
        "editor",
        "pages",
        (z_score_sum / len(SIGNALS) ** 0.5).alias("suspicion"),
    )
    scored_members = balanced_join(
        members.select("target", "editor", "title"), scored_groups, ["target", "editor"]
    )
    return scored_members.withColumn("flagged", F.col("suspicion") >= threshold)


def _get_active_links(revisions: DataFrame) -> DataFrame:
    """Return (title, target, editor, ts) for links whose latest event is an addition."""
    return (
        extract_link_events(revisions, "username")
        .groupBy("src", "dst")
        .agg(F.max(F.struct(*TIME_ORDER, "added", "username")).alias("last"))
        .filter("last.added")
        .selectExpr(
            "src AS title", "dst AS target", "last.username AS editor", "last.ts"
        )
    )


def _page_profiles(revisions: DataFrame, links: DataFrame) -> DataFrame:
    time_order = F.struct(*TIME_ORDER)
    histories = revisions.groupBy("title").agg(
        F.min_by("username", time_order).alias("creator"),
        F.max_by("word_count", time_order).alias("word_count"),
    )
    endpoints = links.selectExpr(
        "stack(2, title, 1, 0,  target, 0, 1) AS (title, sent, got)"
    )
    degrees = endpoints.groupBy("title").agg(
        F.sum("sent").alias("outlinks"), F.sum("got").alias("inlinks")
    )
    return degrees.join(histories, "title", "left")
