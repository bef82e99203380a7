"""Shortest paths to a target page, and approximate inbound reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import drop_self_loops
from linkloom.operators.ranking import validate_iterations
from linkloom.plans.lineage import cut, iterate, iterate_while
from linkloom.plans.routing import routed


def shortest_paths_to_page(edges: DataFrame, goal: str | None = None) -> DataFrame:
    """Return (title, clicks, next_title): each page's distance to `goal` and its next hop, ties broken by title.

    `goal` defaults to the page with the highest in-degree. Both values are null if no path exists.
    """
    group_key = F.col("dst").alias("title")
    agg_exprs = [
        F.expr("min(clicks + int(src <> dst)) AS clicks"),
        F.expr("bool_and(src <> dst) AS is_new"),
    ]
    with routed(
        _with_self_loops(edges.selectExpr("dst AS src", "src AS dst"))
    ) as backlinks:

        def expand_frontier(distances: DataFrame) -> DataFrame:
            return (
                backlinks.send(distances)
                .filter("is_new OR src = dst")
                .groupBy(group_key)
                .agg(*agg_exprs)
            )

        candidates = (
            backlinks.edges
            if goal is None
            else backlinks.edges.filter(F.col("src") == goal)
        )
        goal_page = (
            candidates.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
        )
        distances = goal_page.selectExpr(
            "src AS title", "0 AS clicks", "true AS is_new"
        )
        distances = iterate_while(distances, expand_frontier, F.bool_or("is_new"))
        return cut(
            backlinks.send(distances, "left")
            .groupBy(group_key)
            .agg(
                F.expr("min(if(src = dst, clicks, NULL)) AS clicks"),
                F.expr(
                    "min(if(src <> dst AND clicks IS NOT NULL, struct(clicks, src), NULL)).src AS nearest"
                ),
            )
            .selectExpr(
                "title", "clicks", "if(clicks > 0, nearest, NULL) AS next_title"
            )
        )


def inbound_reach(edges: DataFrame, max_hops: int = 3, precision: int = 9) -> DataFrame:
    """Estimate how many other pages can reach each page within `max_hops`.

    Each page holds a HyperLogLog sketch of 2^precision registers, merged along the edges once per
    hop (Boldi et al., "HyperANF", 2011). Enumerating the exact pairs would be quadratic around any hub.
    """
    validate_iterations(max_hops)
    group_key = F.col("dst").alias("title")
    sketch_union = F.hll_union_agg("reached_from").alias("reached_from")
    with routed(_with_self_loops(edges)) as graph:
        sketches = graph.edges.groupBy(group_key).agg(
            F.hll_sketch_agg("src", precision).alias("reached_from")
        )
        sketches = iterate(
            sketches,
            lambda previous: graph.send(previous).groupBy(group_key).agg(sketch_union),
            max_hops - 1,
        )
    return sketches.selectExpr(
        "title", "greatest(hll_sketch_estimate(reached_from) - 1, 0L) AS reach"
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and add one self-loop per page to carry its value between iterations."""
    return (
        drop_self_loops(edges)
        .selectExpr("stack(3, src, dst,  src, src,  dst, dst) AS (src, dst)")
        .distinct()
    )
