"""Reports that explain scores and identify gaps in the wiki."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import url_host
from linkloom.plans.lineage import cut
from linkloom.plans.skew import top_n_per_group
from linkloom.sources.tables import LIST_COLUMNS


def get_top_contributors(contributions: DataFrame, count: int = 3) -> DataFrame:
    """Return each page's top `count` inbound links by contribution, with their `share` of its total."""
    contributions = cut(contributions)
    totals = contributions.groupBy("dst").agg(F.sum("contrib").alias("total"))
    top_contributors = top_n_per_group(
        contributions, ["dst"], [F.desc("contrib"), "src"], count
    )
    return top_contributors.join(totals, "dst").selectExpr(
        "dst", "place", "src", "contrib", "contrib / total AS share"
    )


def get_top_pages_by_category(
    snapshot: DataFrame, scores: DataFrame, count: int = 5
) -> DataFrame:
    """Return each category's top `count` pages, with the number and total score of all its scored members."""
    scored_pages = snapshot.join(scores, "title")
    members = scored_pages.selectExpr(
        "explode(array_distinct(category)) AS category", "title", "score"
    )
    totals = members.groupBy("category").agg(
        F.count("title").alias("members"), F.sum("score").alias("category_score")
    )
    top_pages = top_n_per_group(
        members, ["category"], [F.desc("score"), "title"], count
    )
    return top_pages.join(totals, "category").select(
        "category", "place", "title", "score", "members", "category_score"
    )


def score_external_hosts(snapshot: DataFrame, scores: DataFrame) -> DataFrame:
    """Score each external host by summing the scores of the distinct pages that link to it."""
    links = (
        snapshot.join(scores, "title", "left")
        .selectExpr(
            "title",
            "coalesce(score, 0D) AS score",
            "explode(external_links) AS address",
        )
        .select("title", "score", url_host(F.col("address")).alias("host"))
        .filter("host <> ''")
    )
    host_page_stats = links.groupBy("host", "title").agg(
        F.count("*").alias("links"), F.max("score").alias("score")
    )
    return host_page_stats.groupBy("host").agg(
        F.sum("links").alias("links"),
        F.count("*").alias("pages"),
        F.sum("score").alias("score_sum"),
    )


def find_wanted_pages(snapshot: DataFrame, scores: DataFrame) -> DataFrame:
    """List link targets that have no article, with the count and total score of the pages linking to them."""
    links = _explode_targets_with_self(
        snapshot.join(scores, "title", "left"), "coalesce(score, 0D) AS score"
    )
    targets = links.groupBy("title").agg(
        F.expr("bool_or(title = linker) AS has_article"),
        F.count("*").alias("linking_pages"),
        F.sum("score").alias("linking_score"),
        F.min("linker").alias("first_linker"),
    )
    return targets.filter("NOT has_article").drop("has_article")


def find_orphans_and_dead_ends(snapshot: DataFrame) -> DataFrame:
    """List the articles that no other page links to, or that link to no other page."""
    degrees = (
        _explode_targets_with_self(
            snapshot, "bigint(size(array_except(main, array(title)))) AS targets"
        )
        .groupBy("title")
        .agg(
            F.expr("count_if(title <> linker) AS in_pages"),
            F.expr("max(if(title = linker, targets, NULL)) AS out_pages"),
        )
    )
    return degrees.filter(
        "out_pages IS NOT NULL AND (in_pages = 0 OR out_pages = 0)"
    ).selectExpr(
        "title",
        "CASE WHEN in_pages > 0 THEN 'dead_end' WHEN out_pages > 0 THEN 'orphan' ELSE 'isolated' END AS kind",
        "in_pages",
        "out_pages",
    )


def count_item_usage(snapshot: DataFrame) -> DataFrame:
    """Count the pages and occurrences of each category, image, template, URL and other-namespace link.

    Each list is exploded once as is and once deduplicated, so a single partial aggregation yields
    both counts and the titles are never shuffled.
    """
    kinds = [kind for kind in LIST_COLUMNS if kind != "main"]
    stack_args = ", ".join(
        f"'{kind}', false, {kind},  '{kind}', true, array_distinct({kind})"
        for kind in kinds
    )
    return (
        snapshot.selectExpr(
            f"stack({2 * len(kinds)}, {stack_args}) AS (kind, once_per_page, items)"
        )
        .selectExpr("kind", "once_per_page", "explode(items) AS item")
        .groupBy("kind", "item")
        .agg(
            F.expr("count_if(once_per_page) AS pages"),
            F.expr("count_if(NOT once_per_page) AS occurrences"),
        )
    )


def _explode_targets_with_self(snapshot: DataFrame, metric_expr: str) -> DataFrame:
    """Return one row per article (`linker`) and distinct target (`title`), always including a self-link.

    The self-link lets an aggregation by target detect whether the target exists, which avoids a join
    skewed by heavily linked pages.
    """
    articles = snapshot.selectExpr(
        "title AS linker", metric_expr, "array_union(main, array(title)) AS titles"
    )
    return articles.withColumn("title", F.explode("titles")).drop("titles")
