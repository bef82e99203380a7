"""Build link graphs as (src, dst) edge lists and compute their degrees and adjacency lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.links import distinct_outlinks
from linkloom.functions.text import join_with_spaces
from linkloom.plans.ordered import OrderedGroups


def link_edges(snapshot: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one edge per link on each page, including duplicates and self-loops."""
    return snapshot.selectExpr(*keep, "title AS src", "explode(main) AS dst")


def simple_link_edges(snapshot: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each page's distinct edges, excluding self-loops. Deduplication needs no shuffle."""
    return snapshot.select(
        *keep, F.col("title").alias("src"), F.explode(distinct_outlinks()).alias("dst")
    )


def first_link_edges(snapshot: DataFrame) -> DataFrame:
    """Return distinct edges from each page's first link to its other links, ignoring the page's own title."""
    return to_simple_graph(
        snapshot.selectExpr("get(main, 0) AS src", "explode(main) AS dst")
    )


def counted_link_edges(snapshot: DataFrame) -> DataFrame:
    """Return (src, dst, rev_id, occurrences): the simple edges and how often each link occurs on its page."""
    links = drop_self_loops(link_edges(snapshot, keep=["rev_id"]))
    return links.groupBy("src", "dst", "rev_id").agg(F.count("*").alias("occurrences"))


def valid_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null or empty endpoint."""
    return edges.filter("string(src) <> '' AND string(dst) <> ''")


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and invalid edges."""
    return valid_edges(edges).filter("src <> dst")


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct (src, dst) pairs."""
    return edges.select("src", "dst").distinct()


def to_simple_graph(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges, self-loops and invalid edges."""
    return deduplicate_edges(drop_self_loops(edges))


def build_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return one edge in each direction between neighbouring pages, plus a self-loop per page.

    `forward` means that src links to dst, and `backward` that dst links to src. Both are false on
    self-loops, which let iterative algorithms carry over a page's previous value.
    """
    expanded_edges = drop_self_loops(edges).selectExpr(
        """stack(4, src, dst, true, false,  dst, src, false, true,  src, src, false, false,  dst, dst, false, false)
           AS (src, dst, forward, backward)"""
    )
    return expanded_edges.groupBy("src", "dst").agg(
        F.max("forward").alias("forward"), F.max("backward").alias("backward")
    )


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `title`."""
    return edges.selectExpr("explode(array(src, dst)) AS title").distinct()


def compute_out_degree(edges: DataFrame) -> DataFrame:
    """Return (src, degree), counting every row."""
    return edges.groupBy("src").agg(F.count("*").alias("degree"))


def compute_page_degrees(edges: DataFrame) -> DataFrame:
    """Compute each page's in- and out-degree, with and without duplicates, and its reciprocal link count.

    Grouping by the unordered pair finds reciprocal links without a self-join.
    """
    pair_counts = (
        valid_edges(edges)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.expr("count_if(src <= dst) AS up"), F.expr("count_if(src > dst) AS down")
        )
    )
    endpoints = pair_counts.selectExpr(
        "low <> high AS other",
        "stack(2, low, up, down,  high, down, up) AS (title, sent, got)",
    )
    return endpoints.groupBy("title").agg(
        F.sum("sent").alias("out_links"),
        F.sum("got").alias("in_links"),
        F.expr("count_if(other AND sent > 0) AS out_pages"),
        F.expr("count_if(other AND got > 0) AS in_pages"),
        F.expr("count_if(other AND sent > 0 AND got > 0) AS mutual_pages"),
    )


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """For each in- and out-degree in the simple graph, count the pages with exactly and at least that degree."""
    endpoints = to_simple_graph(edges).selectExpr(
        "stack(2, src, 1, 0,  dst, 0, 1) AS (title, sent, got)"
    )
    histogram = (
        endpoints.groupBy("title")
        .agg(F.sum("sent").alias("sent"), F.sum("got").alias("got"))
        .selectExpr("stack(2, 'in', got,  'out', sent) AS (direction, degree)")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("pages"))
    )
    # A graph with E edges has at most about sqrt(2E) distinct degrees, so this window stays small.
    degree_desc_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn(
        "pages_at_least", F.sum("pages").over(degree_desc_window)
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return (title, outlinks, degree): each source's distinct targets, sorted and space-separated.

    Self-loops are excluded. A skewed source is sorted in runs across multiple tasks, and only the
    resulting strings are merged into its output row.
    """
    by_source = OrderedGroups(
        drop_self_loops(edges).select("src", "dst"), ["src"], ["dst"]
    )
    runs = (
        by_source.in_runs()
        .groupBy(F.col("src").alias("title"), "run")
        .agg(F.sort_array(F.collect_set("dst")).alias("links"))
        .select(
            "title",
            "run",
            join_with_spaces("links").alias("outlinks"),
            F.size("links").cast("bigint").alias("degree"),
        )
    )
    if not by_source.is_split:
        return runs.drop("run")
    sorted_runs = F.sort_array(F.collect_list(F.struct("run", "outlinks")))
    return runs.groupBy("title").agg(
        join_with_spaces(sorted_runs["outlinks"]).alias("outlinks"),
        F.sum("degree").alias("degree"),
    )


def build_backlink_index(edges: DataFrame, slice_size: int = 500) -> DataFrame:
    """Return each page's backlinks, sorted and split into slices numbered from 1."""
    numbered_edges = OrderedGroups(
        drop_self_loops(edges).select("src", "dst"), ["dst"], ["src"]
    ).annotate(position=True)
    slice_no = F.expr(f"CAST((position - 1) DIV {slice_size:d} + 1 AS int) AS slice_no")
    return numbered_edges.groupBy(F.col("dst").alias("title"), slice_no).agg(
        join_with_spaces(F.sort_array(F.collect_list("src"))).alias("sources"),
        F.count("*").cast("int").alias("source_count"),
    )


def build_adjacency_slices(edges: DataFrame, slice_size: int = 500) -> DataFrame:
    """Like `build_adjacency_lists`, but in numbered slices, for lists too large to fit in one row."""
    slices = build_backlink_index(
        edges.selectExpr("dst AS src", "src AS dst"), slice_size
    )
    return slices.withColumnsRenamed(
        {"sources": "targets", "source_count": "target_count"}
    )
