"""Personalised ranking for every page at once, from simulated readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import compute_out_degree, to_simple_graph
from linkloom.operators.ranking import BASE_SCORE, DAMPING, rank_all_pages
from linkloom.plans.lineage import cut, checkpoint_with_metrics, store
from linkloom.plans.ordered import OrderedGroups
from linkloom.plans.routing import PartitionedEdges, routed
from linkloom.plans.skew import balanced_join, get_rows_per_split

# A short ranking foretells where readers will crowd. It affects only the balance of the work.
TRAFFIC_ITERATIONS = 10


def personalized_rank(
    edges: DataFrame, readers: int = 64, min_probability: float = 0.05, seed: int = 0
) -> DataFrame:
    """Estimate (title, related, probability) that a reader who starts at `title` stops at another page.

    At each page a reader stops with probability 0.15, or surely at a dead end, and otherwise follows
    a random link. The walks go on until no reader is left. Readers of one origin on one page travel as
    a party that is dealt evenly over the page's numbered links, so the work per origin is bounded by
    `readers` whatever the degrees. Every visit is credited with its chance of being the last. Draws
    are hashes, so a repeated task makes the same moves.
    """
    graph = cut(to_simple_graph(edges))
    pages = store(_source_degrees_and_replicas(graph, readers))
    parties = pages.selectExpr(
        "src AS origin", "src AS title", "degree", "copies", f"{readers:d}L AS size"
    )
    parties = parties.withColumn("click", F.lit(0))
    visits = []
    with routed(
        _index_links(graph, pages), ["link_no", "copy"], load=max(1, readers // 8)
    ) as links:
        while True:
            parties, measured = checkpoint_with_metrics(
                _advance_walkers(parties, links, seed), going=F.count("degree")
            )
            visits.append(parties)
            if not measured["going"]:
                break
    stops = F.expr(f"sum(size * if(degree IS NULL, 1D, {BASE_SCORE}D))")
    return (
        reduce(DataFrame.union, visits)
        .filter("origin <> title")
        .groupBy("origin", "title")
        .agg(F.least(stops / readers, F.lit(1.0)).alias("probability"))
        .filter(F.col("probability") >= min_probability)
        .toDF("title", "related", "probability")
    )


def _source_degrees_and_replicas(graph: DataFrame, readers: int) -> DataFrame:
    """Return (src, degree, copies). The links of a crowded page get copies, over which its parties spread."""
    traffic = rank_all_pages(graph, TRAFFIC_ITERATIONS).withColumnRenamed(
        "title", "src"
    )
    copies = F.ceil(
        readers
        * F.col("score")
        / F.col("degree")
        / get_rows_per_split(graph.sparkSession)
    )
    return (
        compute_out_degree(graph)
        .join(traffic, "src")
        .select("src", "degree", copies.alias("copies"))
    )


def _index_links(graph: DataFrame, pages: DataFrame) -> DataFrame:
    links = balanced_join(
        OrderedGroups(graph, ["src"], ["dst"]).annotate(position=True), pages, "src"
    )
    links = balanced_join(
        links, pages.toDF("dst", "next_degree", "next_copies"), "dst", "left"
    )
    copy = "explode(sequence(0L, copies - 1)) AS copy"
    return links.selectExpr(
        "src", "position - 1 AS link_no", copy, "dst", "next_degree", "next_copies"
    )


def _advance_walkers(
    parties: DataFrame, links: PartitionedEdges, seed: int
) -> DataFrame:
    """Thin each party by the damping factor, split it over evenly spaced links, and merge those that meet."""
    uniform = f"(shiftrightunsigned(xxhash64({seed:d}L, click, origin, title, {{}}), 11) / pow(2, 53))"
    going = (
        parties.filter("degree IS NOT NULL")
        .selectExpr(
            "*",
            f"floor(size * {DAMPING}D + {uniform.format(1)}) AS going",
            f"floor(degree * {uniform.format(2)}) AS first_link",
        )
        .filter("going > 0")
        .selectExpr(
            "*",
            "least(going, degree) AS ways",
            "explode(sequence(0L, least(going, degree) - 1)) AS way",
        )
        .selectExpr(
            *("origin", "title", "click"),
            "pmod(first_link + way * degree DIV ways, degree) AS link_no",
            "pmod(xxhash64(origin), copies) AS copy",
            "going DIV ways + int(way < pmod(going, ways)) AS size",
        )
    )
    merged = (
        "max(next_degree) AS degree",
        "max(next_copies) AS copies",
        "sum(size) AS size",
        "max(click) + 1 AS click",
    )
    return (
        links.send(going)
        .groupBy("origin", F.col("dst").alias("title"))
        .agg(*map(F.expr, merged))
    )
