"""Damped link ranking: score(u) = 0.15 + 0.85 * sum of score(v) / links(v) over the links v -> u.

Scores start at 1 and are not normalised; a page without links passes nothing on. One loop serves
every ranking. It scores the pages that receive something, so a page that is to stay in the result
gets an edge of weight 0 to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import compute_out_degree, get_vertices
from linkloom.plans.lineage import Step, iterate
from linkloom.plans.numbering import run_with_page_ids
from linkloom.plans.routing import PartitionedEdges, routed
from linkloom.plans.skew import balanced_join

# Both are written out because 1 - 0.85 is not 0.15 in floating point.
BASE_SCORE = 0.15
DAMPING = 0.85
START_SCORE = 1.0


def validate_iterations(iterations: int) -> int:
    """Refuse anything but a whole number of at least 1."""
    if (
        isinstance(iterations, bool)
        or not isinstance(iterations, int)
        or iterations < 1
    ):
        raise ValueError(
            f"iterations must be a whole number of at least 1, not {iterations!r}"
        )
    return iterations


def apply_damping(total: Column) -> Column:
    """Return the score of a page that received `total`."""
    return BASE_SCORE + DAMPING * total


def sum_contributions(score: str = "score") -> Column:
    """Aggregate what a page gets along its inbound edges from the sources' column `score`."""
    return F.expr(f"coalesce(sum(share * {score}), 0D)")


def initialize_ranks(edges: DataFrame) -> DataFrame:
    """Give every end of an edge the starting score."""
    return get_vertices(edges).withColumn("score", F.lit(START_SCORE))


def compute_contributions(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Return (src, dst, contrib): each scored source splits its score equally among its edges."""
    sources = compute_out_degree(edges).join(
        scores.withColumnRenamed("title", "src"), "src"
    )
    return balanced_join(
        edges.select("src", "dst"),
        sources.selectExpr("src", "score / degree AS contrib"),
        "src",
    )


def compute_damped_scores(contributions: DataFrame) -> DataFrame:
    """Score the pages that receive a contribution."""
    return contributions.groupBy(F.col("dst").alias("title")).agg(
        apply_damping(F.sum("contrib")).alias("score")
    )


def build_graph_with_self_loops(
    edges: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Merge repeated edges into a `weight`, and give every page an edge to itself so that it stays scored.

    The pages are the ends of the edges and the titles in `pages`. A row with a null `dst` only names
    a page. Each row counts 1, unless `edges` has a `weight` of its own.
    """
    rows = edges.selectExpr(
        "src",
        "dst",
        "CAST(weight AS double)" if "weight" in edges.columns else "1D AS weight",
    )
    if pages is not None:
        rows = rows.union(pages.selectExpr("title", "NULL", "0D"))
    return (
        rows.selectExpr(
            "stack(3, src, dst, weight,  src, src, 0D,  dst, dst, 0D) AS (src, dst, weight)"
        )
        .filter("dst IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def initialize_source_scores(graph: PartitionedEdges) -> DataFrame:
    """Give every source of the graph the starting score."""
    return graph.sources().withColumn("score", F.lit(START_SCORE))


def iteration(graph: PartitionedEdges) -> Step:
    """Return the step from one iteration's scores to the next: a local join and one pre-summed shuffle."""
    target = F.col("dst").alias("title")
    score = apply_damping(sum_contributions()).alias("score")
    return lambda scores: graph.send(scores).groupBy(*graph.group, target).agg(score)


def rank_inbound_only(
    edges: DataFrame, iterations: int, group: Sequence[str] = ()
) -> DataFrame:
    """Rank a graph in which a page that receives nothing loses its score and stops sending.

    Edges may have a `weight`. Several independent graphs, told apart by the `group` columns, can
    share the loop.
    """
    validate_iterations(iterations)
    weighted = (
        edges if "weight" in edges.columns else edges.withColumn("weight", F.lit(1.0))
    )

    def rank(links: DataFrame) -> DataFrame:
        with routed(links, group) as graph:
            return iterate(
                initialize_source_scores(graph), iteration(graph), iterations
            )

    return run_with_page_ids(rank, weighted.select(*group, "src", "dst", "weight"))


def rank_all_pages(
    edges: DataFrame,
    iterations: int,
    pages: DataFrame | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Rank a graph in which every page (see `keep_all_pages`) keeps a score of at least 0.15.

    Pages listed in `start` (title, score) begin with that score instead of 1.
    """
    validate_iterations(iterations)
    edges = edges.select(
        *(name for name in ("src", "dst", "weight") if name in edges.columns)
    )
    if pages is not None:
        edges = edges.unionByName(
            pages.selectExpr("title AS src"), allowMissingColumns=True
        )

    def rank(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
        with routed(build_graph_with_self_loops(links)) as graph:
            if known is None:
                scores = initialize_source_scores(graph)
            else:
                scores = (
                    graph.sources()
                    .join(known, "title", "left")
                    .fillna(START_SCORE, "score")
                )
            return iterate(scores, iteration(graph), iterations)

    return run_with_page_ids(
        rank, edges, *([] if start is None else [start.select("title", "score")])
    )


def order_by_score(scores: DataFrame, count: int | None = None) -> DataFrame:
    """Sort best first with ties in title order, optionally keeping the first `count` pages."""
    ordered = scores.orderBy(F.desc("score"), "title")
    return ordered if count is None else ordered.limit(count)


def get_top_pages(scores: DataFrame, count: int = 20) -> DataFrame:
    """Return (place, title, score) of the best `count` pages."""
    best = order_by_score(scores, count).selectExpr(
        "sort_array(collect_list(struct(-score, title, score))) AS pages"
    )
    return best.selectExpr("posexplode(pages) AS (index, page)").selectExpr(
        "index + 1 AS place", "page.title", "page.score"
    )
