"""Rankings that start from a revision log: choose revisions, build their graph, iterate."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.times import parse_cutoff
from linkloom.operators.edges import first_link_edges, simple_link_edges
from linkloom.operators.ranking import (
    validate_iterations,
    iteration,
    build_graph_with_self_loops,
    rank_all_pages,
    rank_inbound_only,
    initialize_source_scores,
)
from linkloom.operators.snapshots import (
    get_latest_revisions_by_id,
    filter_pages_with_outlinks,
    get_snapshot_as_of,
    get_snapshots_at_cutoffs,
)
from linkloom.plans.lineage import iterate
from linkloom.plans.routing import routed

Run = tuple[datetime, int]


def get_snapshot_edges(snapshot: DataFrame) -> DataFrame:
    """Every link of a snapshot as (src, dst); an article without links has one row with a null `dst`."""
    return snapshot.selectExpr("title AS src", "explode_outer(main) AS dst")


def rank_latest(
    revisions: DataFrame, iterations: int, start: DataFrame | None = None
) -> DataFrame:
    """Rank the newest revisions. Repeated links and self-links count, and every page stays scored."""
    return rank_all_pages(
        get_snapshot_edges(get_latest_revisions_by_id(revisions)),
        iterations,
        start=start,
    )


def rank_as_of(
    revisions: DataFrame, iterations: int, cutoff: str | datetime
) -> DataFrame:
    """Rank the distinct links between different pages at a cutoff; pages that receive nothing drop out."""
    return rank_inbound_only(
        simple_link_edges(get_snapshot_as_of(revisions, cutoff)), iterations
    )


def rank_as_of_first_link(
    revisions: DataFrame, iterations: int, cutoff: str | datetime
) -> DataFrame:
    """Like `rank_as_of`, but an article's first link stands in for the article as the source."""
    return rank_inbound_only(
        first_link_edges(
            filter_pages_with_outlinks(get_snapshot_as_of(revisions, cutoff))
        ),
        iterations,
    )


def rank_at_cutoffs(
    revisions: DataFrame, iterations: int, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return (cutoff_no, title, score): `rank_as_of` at ascending cutoffs, in one scan and one loop."""
    edges = simple_link_edges(
        get_snapshots_at_cutoffs(revisions, cutoffs), keep=["cutoff_no"]
    )
    return rank_inbound_only(edges, iterations, group=["cutoff_no"])


def rank_by_year(
    revisions: DataFrame, iterations: int, years: Collection[int]
) -> DataFrame:
    """Return (cutoff_year, title, score): an independent ranking as of the first instant of each year."""
    years = sorted(set(years))
    scores = rank_at_cutoffs(
        revisions,
        iterations,
        [datetime(year, 1, 1, tzinfo=timezone.utc) for year in years],
    )
    return scores.select(
        F.get(F.lit(years), "cutoff_no").alias("cutoff_year"), "title", "score"
    )


def rank_runs(revisions: DataFrame, runs: Collection[Run]) -> dict[Run, DataFrame]:
    """Return the `rank_as_of` scores for each (cutoff, iterations).

    All runs share one loop. A shorter run takes its scores on the way, and a cutoff leaves the loop
    after its longest run.
    """
    stops = sorted({validate_iterations(iterations) for _, iterations in runs})
    cutoffs = sorted({cutoff for cutoff, _ in runs})
    if not runs:
        return {}
    edges = simple_link_edges(
        get_snapshots_at_cutoffs(revisions, cutoffs), keep=["cutoff_no"]
    ).withColumn("weight", F.lit(1.0))
    after = {}
    with routed(edges, ["cutoff_no"]) as graph:
        scores = initialize_source_scores(graph)
        for done, stop in zip([0, *stops], stops):
            running = {
                cutoffs.index(cutoff)
                for cutoff, iterations in runs
                if iterations >= stop
            }
            scores = iterate(
                scores.filter(F.col("cutoff_no").isin(running)),
                iteration(graph),
                stop - done,
            )
            after[stop] = scores
    return {
        (cutoff, iterations): after[iterations]
        .filter(F.col("cutoff_no") == cutoffs.index(cutoff))
        .drop("cutoff_no")
        for cutoff, iterations in runs
    }


def find_rank_movers(
    revisions: DataFrame, iterations: int, before: str | datetime, after: str | datetime
) -> DataFrame:
    """Compare the rankings at two cutoffs: which pages rose, fell, appeared or vanished."""
    scores = rank_at_cutoffs(
        revisions, iterations, [parse_cutoff(before), parse_cutoff(after)]
    )
    return _pivot_scores(
        scores, "cutoff_no", ["score_before", "score_after"]
    ).selectExpr(
        "*",
        "score_after / score_before AS ratio",
        """CASE WHEN score_before IS NULL THEN 'appeared'
                WHEN score_after IS NULL THEN 'vanished'
                ELSE 'both' END AS presence""",
    )


def compare_variants(
    revisions: DataFrame, iterations: int, cutoff: str | datetime
) -> DataFrame:
    """Put `rank_latest`, `rank_as_of` and `rank_as_of_first_link` side by side, computed in one loop."""
    snapshot = get_snapshot_as_of(revisions, cutoff)
    graphs = (
        build_graph_with_self_loops(
            get_snapshot_edges(get_latest_revisions_by_id(revisions))
        )
        .selectExpr("0 AS variant", "src", "dst", "weight")
        .union(simple_link_edges(snapshot).selectExpr("1", "src", "dst", "1D"))
        .union(first_link_edges(snapshot).selectExpr("2", "src", "dst", "1D"))
    )
    scores = rank_inbound_only(graphs, iterations, group=["variant"])
    return _pivot_scores(
        scores, "variant", ["score_latest", "score_as_of", "score_first_link"]
    )


def _pivot_scores(scores: DataFrame, number: str, names: Sequence[str]) -> DataFrame:
    columns = [
        F.expr(f"max(if({number} = {index}, score, NULL)) AS {name}")
        for index, name in enumerate(names)
    ]
    return scores.groupBy("title").agg(*columns)
