"""Cohesion of the undirected link graph: triangle counts, k-core decomposition and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.edges import (
    drop_self_loops,
    to_simple_graph,
    build_bidirectional_edges,
    get_vertices,
)
from linkloom.operators.ranking import validate_iterations
from linkloom.plans.lineage import (
    chain,
    cut,
    checkpoint_with_metrics,
    iterate,
    iterate_while,
    store,
    temporary_tables,
)
from linkloom.plans.numbering import assign_page_ids
from linkloom.plans.routing import PartitionedEdges, routed
from linkloom.plans.skew import balanced_join


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return (title, neighbours, triangles, clustering).

    Each edge is oriented towards its higher-degree endpoint. This caps out-degree at sqrt(2E), with hubs
    well below that, and each triangle is found once by intersecting the adjacency lists of an edge's
    endpoints. Pairs of a page's neighbours are never enumerated.
    """
    pairs = cut(
        drop_self_loops(edges)
        .selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b")
        .distinct()
    )
    endpoints = pairs.selectExpr("explode(array(a, b)) AS title")
    degrees = store(endpoints.groupBy("title").agg(F.count("*").alias("neighbours")))
    for endpoint in ("a", "b"):
        pairs = balanced_join(
            pairs, degrees.toDF(endpoint, f"degree_{endpoint}"), endpoint
        )
    oriented = cut(
        pairs.selectExpr(
            "if(degree_a <= degree_b, a, b) AS low",
            "if(degree_a <= degree_b, b, a) AS high",
        )
    )
    adjacency_lists = store(oriented.groupBy("low").agg(F.collect_list("high")))
    for endpoint in ("high", "low"):
        oriented = balanced_join(
            oriented, adjacency_lists.toDF(endpoint, f"above_{endpoint}"), endpoint
        )
    triangles = oriented.selectExpr(
        "low", "high", "explode(array_intersect(above_low, above_high)) AS top"
    )
    counts = (
        triangles.selectExpr("explode(array(low, high, top)) AS title")
        .groupBy("title")
        .count()
    )
    return degrees.join(counts, "title", "left").selectExpr(
        "title",
        "neighbours",
        "coalesce(count, 0) AS triangles",
        "coalesce(try_divide(2D * count, neighbours * (neighbours - 1D)), 0D) AS clustering",
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (title, core_no): the largest k such that the page is in a subgraph with minimum degree k.

    A page's upper bound is repeatedly lowered to the largest h for which h neighbours have a bound of at
    least h (Montresor et al., "Distributed k-Core Decomposition", 2013). Neighbours are counted per
    distinct bound before the shuffle, so even a hub's window holds at most sqrt(2E) rows.

    Most bounds converge in a few such passes over all edges. The rest can decrease in a cascade lasting
    hundreds of steps, which `_propagate_decrements` handles without shuffling unaffected pages.
    """
    edges = store(to_simple_graph(edges))
    page_ids = assign_page_ids(get_vertices(edges))
    histogram_aggs = [
        F.expr("count_if(NOT own) AS neighbours"),
        F.expr("bool_or(own) AS own"),
    ]
    cumulative_window = (
        Window.partitionBy("title")
        .orderBy(F.desc("bound"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    supported_bound = F.least("bound", F.sum("neighbours").over(cumulative_window))
    bound_aggs = [
        F.max("supported").alias("bound"),
        F.expr("max(supported) < max(if(own, bound, NULL)) AS lowered"),
    ]
    with routed(
        build_bidirectional_edges(page_ids.replace(edges, "dst", "src")).select(
            "src", "dst"
        )
    ) as graph:

        def tighten_bounds(bounds: DataFrame) -> DataFrame:
            histogram = (
                _gather_neighbour_values(graph, bounds)
                .groupBy("title", "bound")
                .agg(*histogram_aggs)
            )
            return (
                histogram.withColumn("supported", supported_bound)
                .groupBy("title")
                .agg(*bound_aggs)
            )

        bounds = graph.edges.groupBy(F.col("src").alias("title")).agg(
            F.expr("count(*) - 1 AS bound")
        )
        while True:
            bounds, metrics = checkpoint_with_metrics(
                chain(bounds, tighten_bounds), lowered=F.bool_or("lowered")
            )
            if not metrics["lowered"]:
                return page_ids.titled(
                    bounds.selectExpr("title", "int(bound) AS core_no")
                )
            bounds = _propagate_decrements(graph, bounds.drop("lowered"))


def communities(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """Return (title, community, community_size) by label propagation.

    All pages synchronously adopt the most frequent label among themselves and their neighbours, breaking
    ties by the smallest. Label counts are pre-aggregated before the shuffle to limit skew from hubs.
    """
    validate_iterations(iterations)
    most_frequent_label = F.expr(
        "min(struct(-count, community)).community AS community"
    )
    with routed(build_bidirectional_edges(edges).select("src", "dst")) as graph:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return (
                _gather_neighbour_values(graph, labels)
                .groupBy("title", "community")
                .count()
                .groupBy("title")
                .agg(most_frequent_label)
            )

        labels = iterate(
            graph.sources().selectExpr("title", "title AS community"),
            propagate_labels,
            iterations,
        )
    sizes = store(labels.groupBy("community").agg(F.count("*").alias("community_size")))
    return balanced_join(labels, sizes, "community").select(
        "title", "community", "community_size"
    )


def _propagate_decrements(graph: PartitionedEdges, bounds: DataFrame) -> DataFrame:
    """Decrement every bound supported by too few neighbours, cascading to those that lose support as a result.

    A decrement affects only neighbours with the same bound, so the loop needs only the edges between
    them. A page notifies them once, when its `lost` supporter count exceeds its slack (`spare`).
    """
    target = F.col("dst").alias("title")
    lost_support = F.expr("sum(if(src = dst, lost, 1))")
    is_decremented = lost_support > F.max("spare")
    is_newly_decremented = is_decremented & ~F.expr("bool_or(src = dst AND fallen)")
    state_aggs = [
        lost_support.alias("lost"),
        is_decremented.alias("fallen"),
        is_newly_decremented.alias("fresh"),
    ]
    with temporary_tables(bounds.sparkSession):
        edge_bounds = balanced_join(
            graph.send(bounds).select("src", "dst", "bound"),
            bounds.toDF("dst", "needed"),
            "dst",
        )
        supporting_edges = store(edge_bounds.filter("bound >= needed"))
        slack = store(
            supporting_edges.groupBy("dst").agg(
                F.expr("count(*) - 1 - max(needed) AS spare")
            )
        )
        same_bound_edges = store(
            balanced_join(
                supporting_edges.filter("bound = needed").select("src", "dst"),
                slack,
                "dst",
            )
        )
        initial_state = slack.filter("spare < 0").selectExpr(
            "dst AS title", "0L AS lost", "true AS fallen", "true AS fresh"
        )
        with routed(same_bound_edges) as subgraph:

            def propagate(state: DataFrame) -> DataFrame:
                return (
                    subgraph.send(state)
                    .filter("fresh OR src = dst")
                    .groupBy(target)
                    .agg(*state_aggs)
                )

            decrements = (
                iterate_while(initial_state, propagate, F.bool_or("fresh"))
                .filter("fallen")
                .selectExpr("title", "-1")
            )
    return cut(
        bounds.union(decrements).groupBy("title").agg(F.sum("bound").alias("bound"))
    )


def _gather_neighbour_values(graph: PartitionedEdges, values: DataFrame) -> DataFrame:
    """Return the values that each `title` receives from its neighbours and from itself (flagged `own`).

    Callers group the result by page and value, and then by page. A bidirectional graph without hot
    source keys has no hot target keys either, so one shuffle by page can serve both aggregations.
    """
    value_columns = [name for name in values.columns if name != "title"]
    messages = graph.send(values).selectExpr(
        "dst AS title", "src = dst AS own", *value_columns
    )
    return messages.repartition("title") if graph.hot_sources is None else messages
