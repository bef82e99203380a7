"""Ranking state as a single (title, score, outlinks) table that can be saved and resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.links import links_or_empty
from linkloom.operators.ranking import (
    START_SCORE,
    validate_iterations,
    apply_damping,
    rank_all_pages,
)
from linkloom.plans.lineage import cut


def build_initial_state(snapshot: DataFrame) -> DataFrame:
    """Assign every article the initial score. Pages that are only link targets appear after one iteration."""
    return snapshot.select(
        "title", F.lit(START_SCORE).alias("score"), F.col("main").alias("outlinks")
    )


def get_state_edges(state: DataFrame) -> DataFrame:
    """Return the state's links as (src, dst); a page without links has one row with a null `dst`."""
    return state.selectExpr("title AS src", "explode_outer(outlinks) AS dst")


def run_rank_iteration(state: DataFrame) -> DataFrame:
    """Advance the state by one iteration, returning exactly one row per page.

    If a title is duplicated, all its rows contribute and the lexicographically greatest link list is kept.
    """
    exploded = state.selectExpr(
        "score",
        "outlinks",
        "posexplode(array_prepend(outlinks, title)) AS (place, title)",
    )
    # Only the page's own row (position 0) carries its link list into the aggregation.
    contributions = exploded.selectExpr(
        "title",
        "if(place = 0, 0D, score / size(outlinks)) AS contrib",
        "if(place = 0, outlinks, NULL) AS outlinks",
    )
    score = apply_damping(F.sum("contrib"))
    outlinks = links_or_empty(F.max("outlinks"))
    return contributions.groupBy("title").agg(
        score.alias("score"), outlinks.alias("outlinks")
    )


def continue_ranking(state: DataFrame, iterations: int) -> DataFrame:
    """Return (title, score) after `iterations` more iterations. Only the first shuffles the link lists."""
    validate_iterations(iterations)
    state = cut(run_rank_iteration(state))
    if iterations == 1:
        return state.select("title", "score")
    return rank_all_pages(get_state_edges(state), iterations - 1, start=state)
