"""Weakly and strongly connected components, computed by minimum-label propagation.

Label propagation advances one hop per iteration. It converges quickly on a wiki graph, but a long
chain needs one iteration per page. If labels have not converged after the first few checkpoints,
pointer jumping is applied as well: pages known to be in the same component merge their labels, and
each page adopts the label of the page that its own label points to.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import build_bidirectional_edges
from linkloom.plans.lineage import (
    chain,
    cut,
    checkpoint_with_metrics,
    store,
    store_with_metrics,
)
from linkloom.plans.routing import PartitionedEdges, routed
from linkloom.plans.skew import balanced_join

CUTS_BEFORE_SHORTCUTS = 3
SMALLEST_ID = -(2**63)


def weak_components(edges: DataFrame) -> DataFrame:
    """Return (title, component, component_size), ignoring edge direction. `component` is its minimum title."""
    with routed(build_bidirectional_edges(edges)) as graph:
        labels = _propagate_min_ids(graph, {"label": "true"}).select("title", "label")
    components = labels.groupBy("label").agg(
        F.min("title").alias("component"), F.count("*").alias("component_size")
    )
    return balanced_join(labels, store(components), "label").drop("label")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return (title, component, component_size, is_trap) for the strongly connected components.

    Each page is labelled with the minimum id upstream and the minimum id downstream of it. If the two
    match, the page belongs to that id's component. Pages in the same component share both labels, so
    edges between differently labelled pages are dropped and the search repeats on the remaining
    subgraph. A trap is a multi-page component with no outgoing edges.
    """
    bidirectional_edges = cut(build_bidirectional_edges(edges))
    remaining_edges = bidirectional_edges
    assignments = []
    while True:
        with routed(remaining_edges) as graph:
            labels = _propagate_min_ids(
                graph, {"upstream": "forward", "downstream": "backward"}
            )
            unassigned_edges, metrics = store_with_metrics(
                _filter_unassigned_edges(graph, labels), count=F.count("*")
            )
        assigned = labels.filter("upstream = downstream")
        assignments.append(
            assigned.selectExpr(
                "title", f"struct({len(assignments)} AS search, upstream) AS label"
            )
        )
        if not metrics["count"]:
            break
        remaining_edges = build_bidirectional_edges(unassigned_edges)

    labelled = reduce(DataFrame.union, assignments)
    components = balanced_join(
        labelled,
        store(labelled.groupBy("label").agg(F.min("title").alias("component"))),
        "label",
    )
    pages = bidirectional_edges.filter("src = dst").selectExpr("src AS title")
    members = store(
        pages.join(components, "title", "left").selectExpr(
            "title", "coalesce(component, title) AS component"
        )
    )
    return balanced_join(
        members, store(_summarise_components(bidirectional_edges, members)), "component"
    ).select("title", "component", "component_size", "is_trap")


def _propagate_min_ids(
    graph: PartitionedEdges, edge_filters: Mapping[str, str]
) -> DataFrame:
    """Give each page, per lane, the smallest id that reaches it along the edges that the lane's condition picks.

    Neighbours have already heard a label that did not move, so its page sends it only to itself.
    """
    labels = _assign_page_ids(graph).selectExpr(
        "title", "id", "true AS moved", *(f"id AS {column}" for column in edge_filters)
    )
    min_exprs = {
        column: f"min(if({condition} OR src = dst, {column}, NULL))"
        for column, condition in edge_filters.items()
    }
    changed_expr = " OR ".join(
        f"{min_exprs[column]} < {_self_loop_value_expr(column)}"
        for column in edge_filters
    )
    group_key = F.col("dst").alias("title")
    agg_exprs = [
        F.expr(f"{min_expr} AS {column}") for column, min_expr in min_exprs.items()
    ]
    agg_exprs += [
        F.expr(f"{_self_loop_value_expr('id')} AS id"),
        F.expr(f"{changed_expr} AS moved"),
    ]

    def propagate(previous: DataFrame) -> DataFrame:
        return (
            graph.send(previous)
            .filter("moved OR src = dst")
            .groupBy(group_key)
            .agg(*agg_exprs)
        )

    for num_checkpoints in count(1):
        updated = chain(labels, propagate)
        updated, metrics = checkpoint_with_metrics(updated, moved=F.count_if("moved"))
        if not metrics["moved"]:
            return updated
        labels = (
            updated
            if num_checkpoints < CUTS_BEFORE_SHORTCUTS
            else _apply_pointer_jumping(labels, updated, list(edge_filters))
        )


def _assign_page_ids(graph: PartitionedEdges) -> DataFrame:
    """Assign unique pseudorandom ids, as pointer jumping requires, with the lowest for the best-connected page.

    That page is most likely in the largest component, which is then found in the first pass.
    Hashing a single bigint and XOR with a constant are both bijective, so the ids stay unique.
    """
    pages = graph.edges.groupBy(F.col("src").alias("title")).agg(
        F.expr("least(count_if(forward), count_if(backward)) AS links")
    )
    page_ids = pages.withColumn("id", F.xxhash64(F.monotonically_increasing_id()))
    page_ids, metrics = checkpoint_with_metrics(page_ids, best=F.max_by("id", "links"))
    return page_ids.withColumn(
        "id", F.col("id").bitwiseXOR(F.lit((metrics["best"] or 0) ^ SMALLEST_ID))
    )


def _apply_pointer_jumping(
    previous_labels: DataFrame, labels: DataFrame, label_cols: list[str]
) -> DataFrame:
    # If a page's previous labels matched, it shares a component with the page they point to and sends it its labels.
    anchors = previous_labels.selectExpr(
        "title",
        f"if({label_cols[0]} = {label_cols[-1]}, {label_cols[0]}, id) AS anchor",
    )
    candidates = labels.join(anchors, "title").selectExpr(
        "explode(array(id, anchor)) AS id", *label_cols
    )
    min_labels = store(
        candidates.groupBy("id").agg(
            *(F.min(column).alias(column) for column in label_cols)
        )
    )
    for column in label_cols:
        lookup = min_labels.selectExpr(f"id AS {column}", f"{column} AS onward")
        labels = store(
            balanced_join(labels, lookup, column)
            .withColumn(column, F.col("onward"))
            .drop("onward")
        )
    return labels.withColumn("moved", F.lit(True))


def _filter_unassigned_edges(graph: PartitionedEdges, labels: DataFrame) -> DataFrame:
    """Keep edges whose endpoints have the same labels and are not yet assigned to a component."""
    endpoint_labels = graph.send(labels.filter("upstream <> downstream")).selectExpr(
        "upstream",
        "downstream",
        "stack(2, src, dst, forward,  dst, src, backward) AS (src, dst, is_edge)",
    )
    return (
        endpoint_labels.filter("is_edge")
        .groupBy("src", "dst", "upstream", "downstream")
        .count()
        .filter("count = 2")
    )


def _summarise_components(
    bidirectional_edges: DataFrame, members: DataFrame
) -> DataFrame:
    edges = bidirectional_edges.filter("forward OR src = dst").select("src", "dst")
    edges = balanced_join(edges, members.selectExpr("title AS src", "component"), "src")
    edges = balanced_join(
        edges, members.selectExpr("title AS dst", "component AS reached"), "dst"
    )
    return edges.groupBy("component").agg(
        F.expr("count_if(src = dst) AS component_size"),
        F.expr("count_if(src = dst) > 1 AND bool_and(reached = component) AS is_trap"),
    )


def _self_loop_value_expr(column: str) -> str:
    """Return a SQL aggregate that reads a page's previous value from its self-loop."""
    return f"min(if(src = dst, {column}, NULL))"
