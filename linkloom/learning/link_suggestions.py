"""Link prediction based on the graph's past growth.

The rate at which a page gains a link is modelled as a weighted sum of four features: the target is
popular, several of the page's targets recommend it, it links back to the page, or the page linked to it
before. A page recommends only its few most popular targets, so feature computation is linear in the
number of links. The weights are fitted to the links added in the lookback window before the cutoff.

Every eligible target is a candidate. Those with none of the last three features differ only in
popularity, so the best of them are the top entries of a global ranking that the page doesn't link to.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.links import distinct_outlinks
from linkloom.functions.times import parse_cutoff
from linkloom.operators.edges import simple_link_edges
from linkloom.operators.snapshots import (
    get_latest_revisions_by_time,
    filter_revisions_before,
    get_snapshot_as_of,
)
from linkloom.plans.lineage import (
    cut,
    checkpoint_with_metrics,
    store,
    store_with_metrics,
)
from linkloom.plans.ordered import add_global_row_number
from linkloom.plans.skew import balanced_join, top_n_per_group

log = logging.getLogger(__name__)

PAIR_FEATURES = ("mutual", "backlink", "former")
FEATURES = ("popular", *PAIR_FEATURES)
EM_ITERATIONS = 4
RECOMMENDATIONS = 5
# Bit flags for how a pair of pages is or was linked.
CURRENT, BACKLINK, FORMER = 1, 2, 4


@dataclass(frozen=True)
class LinkState:
    """A point-in-time snapshot of the model's inputs.

    `pages` is (src, links) for pages with links.
    `popularity` is (dst, popular), a target's share of all links. `leads` is (src, dst, *FEATURES) for the
    candidate pairs with any of the `PAIR_FEATURES`. `exposure` is each feature's total over all pairs.
    """

    pages: DataFrame
    popularity: DataFrame
    leads: DataFrame
    exposure: dict[str, int]


@dataclass(frozen=True)
class HitCounts:
    """The number of correct suggestions for the model and for the popularity baseline."""

    model: int
    baseline: int


def build_link_state(revisions: DataFrame, cutoff: datetime) -> LinkState:
    """Compute the features from the revisions before a cutoff."""
    snapshot = get_snapshot_as_of(revisions, cutoff).select(
        F.col("title").alias("src"), distinct_outlinks().alias("links")
    )
    out_degree = F.size("links")
    pages_with_links = snapshot.filter(out_degree > 0)
    pages, page_stats = store_with_metrics(
        pages_with_links, count=F.count("*"), sum=F.sum(out_degree)
    )
    targets = pages.selectExpr("explode(links) AS dst").groupBy("dst")
    popularity = store(
        targets.agg((F.count("*") / (page_stats["sum"] or 1)).alias("popular"))
    )

    pair_features = _compute_pair_features(
        filter_revisions_before(revisions, cutoff), pages, popularity
    )
    pairs = balanced_join(pair_features, pages.select("src"), "src")
    candidates, totals = store_with_metrics(
        balanced_join(pairs, popularity, "dst"),
        **{name: F.sum(name) for name in PAIR_FEATURES},
    )
    exposure = {
        name: total or 1
        for name, total in {"popular": page_stats["count"], **totals}.items()
    }
    return LinkState(
        pages, popularity, candidates.select("src", "dst", *FEATURES), exposure
    )


def fit_weights(earlier: LinkState, later: LinkState) -> dict[str, float]:
    """Fit the weights to the links added between two snapshots, using expectation maximisation.

    Each iteration attributes every new link proportionally to its features, then sets each weight to the
    feature's expected link count per unit of exposure. Add-one smoothing keeps the weights above 0.
    """
    joined = earlier.pages.join(
        later.pages.withColumnRenamed("links", "later_links"), "src"
    )
    added_links = joined.selectExpr(
        "src", "explode(array_except(later_links, links)) AS dst"
    )
    features = balanced_join(added_links, earlier.popularity, "dst").join(
        earlier.leads.drop("popular"), ["src", "dst"], "left"
    )
    features, metrics = checkpoint_with_metrics(
        features.select(*FEATURES).fillna(0), gains=F.count("*")
    )
    weights = {name: 1 / earlier.exposure[name] for name in FEATURES}
    for _ in range(EM_ITERATIONS if metrics["gains"] else 0):
        count_exprs = [
            f"sum({weight!r}D * {name} / ({_weighted_score_expr(weights)})) AS {name}"
            for name, weight in weights.items()
        ]
        expected_counts = features.selectExpr(*count_exprs).first()
        weights = {
            name: (expected_counts[name] + 1) / earlier.exposure[name]
            for name in FEATURES
        }
    return weights


def most_linked_targets(state: LinkState, count: int) -> DataFrame:
    """Return (src, dst, popular): the most popular targets each page doesn't link to, with ties broken by title."""
    ranking = add_global_row_number(
        state.popularity.withColumn("rarity", -F.col("popular")),
        ["rarity", "dst"],
        "chart_no",
    )
    # For a page with d links, the results are in the top d + count + 1 ranks, so only links in that range matter.
    pages = state.pages.withColumn("reach", F.size("links") + count + 1)
    ranking = store(
        ranking.filter(
            F.col("chart_no") <= (pages.agg(F.max("reach")).first()[0] or 0)
        ).drop("rarity")
    )
    excluded = pages.selectExpr(
        "src", "reach", "explode(array_append(links, src)) AS dst"
    )
    excluded_in_range = balanced_join(excluded, ranking, "dst", "left").filter(
        "chart_no <= reach OR src = dst"
    )
    excluded_ranks = excluded_in_range.groupBy("src").agg(
        F.collect_list("chart_no").alias("taken")
    )
    available_ranks_expr = f"explode(slice(array_except(sequence(1L, size(taken) + {count}L), taken), 1, {count})) AS chart_no"
    return store(
        balanced_join(
            excluded_ranks.selectExpr("src", available_ranks_expr), ranking, "chart_no"
        ).select("src", "dst", "popular")
    )


def predict_top_links(
    state: LinkState, most_linked: DataFrame, weights: dict[str, float], count: int
) -> DataFrame:
    """Return (src, place, dst): each page's top-scoring new links from `state.leads` and `most_linked_targets`."""
    candidates = state.leads.unionByName(most_linked, allowMissingColumns=True).fillna(
        0
    )
    scored = candidates.groupBy("src", "dst").agg(
        F.expr(f"max({_weighted_score_expr(weights)}) AS rate")
    )
    return top_n_per_group(scored, ["src"], [F.desc("rate"), "dst"], count).select(
        "src", "place", "dst"
    )


def suggest_links(
    revisions: DataFrame,
    cutoff: str | datetime,
    count: int = 5,
    lookback: timedelta = timedelta(days=365),
) -> tuple[DataFrame, HitCounts]:
    """Suggest links from the history before the cutoff, and count hits against each page's latest revision."""
    cutoff = parse_cutoff(cutoff)
    state = build_link_state(revisions, cutoff)
    weights = fit_weights(build_link_state(revisions, cutoff - lookback), state)
    baseline = most_linked_targets(state, count)
    suggestions = cut(predict_top_links(state, baseline, weights, count))

    predictions = suggestions.selectExpr("src", "dst", "true AS by_model").union(
        baseline.selectExpr("src", "dst", "false")
    )
    latest_revisions = get_latest_revisions_by_time(revisions).selectExpr(
        "title AS src", "main"
    )
    true_positives = predictions.join(latest_revisions, "src").filter(
        "array_contains(main, dst)"
    )
    hits = HitCounts(
        *true_positives.selectExpr(
            "count_if(by_model)", "count_if(NOT by_model)"
        ).first()
    )
    log.info(
        "link suggestions: %d hits, baseline %d, weights %s",
        hits.model,
        hits.baseline,
        weights,
    )
    return suggestions, hits


def _compute_pair_features(
    history: DataFrame, pages: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return the unlinked (src, dst) pairs that have at least one of the `PAIR_FEATURES`.

    A single recommendation is a very weak signal, so `mutual` counts only those beyond the first.
    Nearly all pairs have just one, so recommendations are counted using short lists of numeric page
    ids, and only the repeated ones are joined back to titles.
    """
    edges = pages.selectExpr("src", "explode(links) AS dst")
    targets = store(popularity.withColumn("number", F.monotonically_increasing_id()))
    top_targets = top_n_per_group(
        balanced_join(edges, targets, "dst"),
        ["src"],
        [F.desc("popular"), "dst"],
        RECOMMENDATIONS,
    )
    recommended = store(
        top_targets.groupBy("src").agg(F.collect_list("number")).toDF("dst", "numbers")
    )
    two_hop = (
        balanced_join(edges, recommended, "dst")
        .select("src", "numbers")
        .repartition("src")
    )
    two_hop_counts = (
        two_hop.selectExpr("src", "explode(numbers) AS number")
        .groupBy("src", "number")
        .count()
    )
    mutual = balanced_join(
        two_hop_counts.filter("count > 1"), targets.drop("popular"), "number"
    )
    bidirectional_expr = (
        f"stack(2, src, dst, {CURRENT},  dst, src, {BACKLINK}) AS (src, dst, kind)"
    )
    return store(
        edges.selectExpr(bidirectional_expr, "0L AS mutual")
        .union(mutual.selectExpr("src", "dst", "0", "count - 1"))
        .union(simple_link_edges(history).selectExpr("src", "dst", f"{FORMER}", "0L"))
        .groupBy("src", "dst")
        .agg(F.max("mutual").alias("mutual"), F.bit_or("kind").alias("kinds"))
        .filter(f"src <> dst AND kinds & {CURRENT} = 0")
        .selectExpr(
            "*",
            f"int(kinds & {BACKLINK} > 0) AS backlink",
            f"int(kinds & {FORMER} > 0) AS former",
        )
        .drop("kinds")
    )


def _weighted_score_expr(weights: dict[str, float]) -> str:
    return " + ".join(f"{weight!r}D * {name}" for name, weight in weights.items())
