"""Approximate aggregations using mergeable sketches, where exact counts would shuffle every link."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.search import with_bisect_right

# A frequent-items sketch of capacity m has a per-item count error of at most this factor times total / m.
FREQUENT_ITEMS_ERROR = 3.5
# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 512


def estimate_distinct_linkers(revisions: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate the number of distinct pages that have ever linked to each page.

    The Theta sketch keeps the 2^precision smallest hashes of the linking titles. It is exact up to
    that cardinality and unaffected by duplicates or row order.
    """
    links = revisions.selectExpr("title AS linker", "explode(main) AS title")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("linker", precision))
    return links.groupBy("title").agg(estimate.alias("linkers"))


def find_frequent_link_targets(
    revisions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the pages that receive at least `min_share` of all links, in one pass that shuffles only sketches.

    The count error is less than a quarter of `min_share` times the total, so no page with less than
    half of `min_share` is reported.
    """
    sketch_capacity = 2 ** math.ceil(math.log2(FREQUENT_ITEMS_ERROR / (min_share / 4)))
    partial_sketches = (
        revisions.selectExpr(
            "explode(main) AS title",
            f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merger",
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(title, {sketch_capacity}) AS sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_capacity}), {math.ceil(2 / min_share)})"
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"), F.expr(top_k_expr).alias("heaviest")
    )
    candidates = summary.selectExpr("total", "inline(heaviest) AS (title, links)")
    return candidates.filter(F.col("links") >= 0.75 * min_share * F.col("total")).drop(
        "total"
    )


def add_score_percentiles(scores: DataFrame, log2_buckets: int = 8) -> DataFrame:
    """Add each score's approximate `percentile`: the midpoint of its bucket among 2^log2_buckets quantile buckets."""
    num_buckets = 2**log2_buckets
    quantiles = scores.approxQuantile(
        "score", [k / num_buckets for k in range(1, num_buckets)], 0.25 / num_buckets
    )
    # One literal that Spark constant-folds into an array is much faster to build than a column per quantile.
    boundaries = F.from_json(F.lit(str(quantiles)), "array<double>")
    bucketed_scores = with_bisect_right(
        scores, "passed", boundaries, F.col("score"), len(quantiles)
    )
    return bucketed_scores.select(
        *scores.columns,
        ((F.col("passed") + 0.5) * 100 / num_buckets).alias("percentile"),
    )
