"""Rank correlation between two lists of page scores. All metrics are exact and computed without enumerating pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.ranking import order_by_score
from linkloom.plans.lineage import store
from linkloom.plans.ordered import OrderedGroups, add_global_row_number
from linkloom.plans.skew import balanced_join


def rank_agreement(
    scores_a: DataFrame, scores_b: DataFrame, top_k: int = 20
) -> DataFrame:
    """Return one row of agreement metrics for two (title, score) lists, each with one row per title.

    shared_pages, only_a, only_b   titles in both lists, only in `scores_a`, and only in `scores_b`
    concordant, discordant         pairs of shared titles ranked in the same and in the opposite order
    kendall_tau, spearman          both corrected for ties; null if all shared titles are tied in either list
    top_shared                     titles in the `top_k` of both lists, with ties broken by title
    """
    joined = scores_a.selectExpr("title", "score AS a").join(
        scores_b.selectExpr("title", "score AS b"), "title", "full"
    )
    joined = store(joined)
    # Each ranking breaks ties by the other score, so the two differ in exactly the discordant pairs.
    ranked_by_a = store(
        add_global_row_number(joined.dropna(), ["a", "b", "title"], "place_a")
    )
    ranked = store(
        add_global_row_number(ranked_by_a, ["b", "a", "title"], "place_b").drop("title")
    )

    top_pages = [
        order_by_score(joined.selectExpr("title", f"{side} AS score").dropna(), top_k)
        for side in "ab"
    ]
    count_exprs = (
        "count(a, b) AS shared_pages",
        "count_if(b IS NULL) AS only_a",
        "count_if(a IS NULL) AS only_b",
    )
    metrics = [
        joined.selectExpr(*count_exprs),
        top_pages[0].join(top_pages[1], "title").selectExpr("count(*) AS top_shared"),
        *(_count_tied_pairs(ranked, score_cols) for score_cols in ("a", "b", "ab")),
        _count_inversions(ranked),
        _spearman_correlation(ranked),
    ]
    metric_rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    totals = metric_rows.select(
        *(F.max(name).alias(name) for name in metric_rows.columns)
    )
    totals = totals.withColumn(
        "pairs", F.expr("shared_pages * (shared_pages - 1) DIV 2")
    )
    totals = totals.withColumn(
        "concordant", F.expr("pairs - tied_a - tied_b + tied_ab - discordant")
    )
    return totals.selectExpr(
        *("shared_pages", "only_a", "only_b", "concordant", "discordant"),
        "try_divide(concordant - discordant, sqrt(double(pairs - tied_a) * (pairs - tied_b))) AS kendall_tau",
        *("spearman", "top_shared"),
    )


def _count_tied_pairs(ranked: DataFrame, score_cols: str) -> DataFrame:
    group_sizes = ranked.groupBy(*score_cols).count()
    return group_sizes.selectExpr(
        f"coalesce(sum(count * (count - 1) DIV 2), 0) AS tied_{score_cols}"
    )


def _count_inversions(ranked: DataFrame) -> DataFrame:
    """Count each inversion at the most significant bit in which its two `place_b` values differ.

    Among rows with the same higher bits, ordered by `place_a`, an inversion is a 1 preceding a 0.
    The count is the sum of the positions of the 0s, minus what that sum would be if all 0s came first.
    """
    bits = ranked.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(ranked.count().bit_length())))
    )
    digits = bits.selectExpr(
        "bit",
        "shiftright(place_b, bit + 1) AS above",
        "getbit(place_b, bit) AS digit",
        "place_a",
    )
    zeros = (
        OrderedGroups(digits, ["bit", "above"], ["place_a"])
        .annotate(position=True)
        .filter("digit = 0")
    )
    inversions = zeros.groupBy("bit", "above").agg(
        F.expr("sum(position) - count(*) * (count(*) + 1) DIV 2 AS excess")
    )
    return inversions.selectExpr("coalesce(sum(excess), 0) AS discordant")


def _spearman_correlation(ranked: DataFrame) -> DataFrame:
    mean_ranks = ranked
    for side in "ab":
        mean_rank_by_score = store(
            ranked.groupBy(side).agg(F.avg(f"place_{side}").alias(f"mean_{side}"))
        )
        mean_ranks = balanced_join(mean_ranks, mean_rank_by_score, side)
    stddev_product = F.stddev_pop("mean_a") * F.stddev_pop("mean_b")
    return mean_ranks.select(
        F.try_divide(F.covar_pop("mean_a", "mean_b"), stddev_product).alias("spearman")
    )
