"""Exact co-citation: find the pages that are most often linked from the same source pages.

Pairing all targets of a source is quadratic in its out-degree, so this is done only for small
(low-degree) sources. Pages linked from the same set of large sources form an equivalence class (`kind`):
only one representative per class is paired, and only the first few titles of a class can reach a top-N
list through large sources alone. Prefix filtering prunes further: a page that needs `n` shared sources
to improve its list can exclude its `n - 1` largest from pair generation, since every qualifying pair
shares at least one other. No step collects a page's sources into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import compute_out_degree, to_simple_graph
from linkloom.plans.lineage import cut, store
from linkloom.plans.skew import balanced_join, pairing_join, top_n_per_group
from linkloom.session import get_shuffle_partitions

MIN_SHARED = 2
# An excluded source is looked up for every candidate pair instead, which only pays off for the largest few.
MAX_LOOKUP_SOURCES = 4


def cocited_pages(
    edges: DataFrame, top_n: int = 5, large_degree: int = 512
) -> DataFrame:
    """Return (title, place, related, shared_sources): each page's top co-cited pages with at least two shared sources."""
    graph = cut(to_simple_graph(edges))
    with_degree = balanced_join(
        graph,
        store(compute_out_degree(graph).filter(F.col("degree") > large_degree)),
        "src",
        "left",
    )
    large_source_edges = store(with_degree.filter("degree IS NOT NULL"))
    fingerprint = F.expr(
        "struct(bit_xor(xxhash64(1, src)) AS a, bit_xor(xxhash64(2, src)) AS b) AS kind"
    )
    source_bitmap = F.expr("bit_or(shiftleft(1L, hash(src) & 63)) AS bits")
    pages = store(
        large_source_edges.groupBy("dst").agg(
            F.count("*").alias("sources"), fingerprint, source_bitmap
        )
    )

    small_source_edges = with_degree.filter("degree IS NULL")
    pairs = _count_small_source_pairs(
        balanced_join(small_source_edges, pages.select("dst", "sources"), "dst", "left")
    )
    if pages.isEmpty():
        return _top_pairs_per_page(_symmetrise_pairs(pairs), top_n)
    top_pairs = store(
        _top_pairs_per_page(
            _symmetrise_pairs(
                _add_shared_source_counts(pairs, large_source_edges, large_source_edges)
            ),
            top_n,
        )
    )
    # A pair that also shares a small source may be on both sides of the union; `top_pairs` has its full count.
    combined = top_pairs.drop("place").union(
        _top_pairs_from_large_sources(large_source_edges, pages, top_pairs, top_n)
    )
    return _top_pairs_per_page(
        combined.groupBy("title", "related").agg(
            F.max("shared_sources").alias("shared_sources")
        ),
        top_n,
    )


def _count_small_source_pairs(edges: DataFrame) -> DataFrame:
    """Count the shared small sources of each pair that could reach `MIN_SHARED`.

    Each pair appears once, with the page that has fewer large sources as `title`.
    """
    targets = F.expr(
        "sort_array(collect_list(struct(coalesce(sources, 0) AS sources, dst))) AS targets"
    )
    # The exploded pairs are many times the size of the lists, so AQE must not coalesce these partitions.
    adjacency_lists = (
        edges.repartition(get_shuffle_partitions(edges.sparkSession), "src")
        .groupBy("src")
        .agg(targets)
    )
    return (
        adjacency_lists.selectExpr("targets", "posexplode(targets) AS (at, page)")
        .selectExpr("page", "explode(slice(targets, at + 2, size(targets))) AS later")
        .groupBy(
            F.col("page.dst").alias("title"),
            F.col("later.dst").alias("related"),
            "page.sources",
        )
        .agg(F.count("*").alias("shared_sources"))
        .filter(F.col("shared_sources") + F.col("sources") >= MIN_SHARED)
        .drop("sources")
    )


def _add_shared_source_counts(
    pairs: DataFrame, uncounted_edges: DataFrame, large_source_edges: DataFrame
) -> DataFrame:
    """Add to each pair's count the sources of `title` in `uncounted_edges` that also link to `related`."""
    pairs = store(pairs)
    lookups = balanced_join(
        pairs.select("title", "related"),
        uncounted_edges.selectExpr("dst AS title", "src"),
        "title",
    )
    matched = balanced_join(
        lookups,
        large_source_edges.selectExpr("src", "dst AS related"),
        ["src", "related"],
        "left_semi",
    )
    grouped = pairs.union(matched.selectExpr("title", "related", "1L")).groupBy(
        "title", "related"
    )
    return grouped.agg(F.sum("shared_sources").alias("shared_sources")).filter(
        F.col("shared_sources") >= MIN_SHARED
    )


def _top_pairs_from_large_sources(
    large_source_edges: DataFrame, pages: DataFrame, top_pairs: DataFrame, top_n: int
) -> DataFrame:
    """Return each page's top pairs counting only large sources, pruning those that cannot improve `top_pairs`."""
    pages = pages.filter(F.col("sources") >= MIN_SHARED)
    nth_best_counts = top_pairs.filter(F.col("place") == top_n).selectExpr(
        "title AS dst", "shared_sources"
    )
    # A class with more than `top_n` pages can fill its top-N lists from its own members.
    threshold_expr = f"greatest(min(coalesce(shared_sources, {MIN_SHARED})), if(count(*) > {top_n}, sources, 0)) AS needed"
    classes = pages.join(nth_best_counts, "dst", "left").groupBy(
        "kind", "sources", "bits"
    )
    classes = store(classes.agg(F.min("dst").alias("dst"), F.expr(threshold_expr)))

    class_edges = store(balanced_join(large_source_edges, classes.drop("kind"), "dst"))
    eligible_edges = class_edges.filter("sources >= needed")
    largest_sources = top_n_per_group(
        eligible_edges, ["dst"], [F.desc("degree"), "src"], MAX_LOOKUP_SOURCES
    )
    excluded_edges = store(
        largest_sources.filter("place < needed").select("src", "dst")
    )
    cocitations = pairing_join(
        eligible_edges.join(excluded_edges, ["src", "dst"], "left_anti").selectExpr(
            "src", "dst AS title", "needed", "bits"
        ),
        class_edges.selectExpr(
            "src",
            "dst AS related",
            "bits AS other_bits",
            "sources - bit_count(bits) AS hidden",
        ),
        "src",
    )
    # Upper bound on shared sources: bits set in both bitmaps, plus sources `hidden` by hash collisions.
    candidates = cocitations.filter("bit_count(bits & other_bits) + hidden >= needed")
    pair_counts = candidates.groupBy("title", "related").agg(
        F.count("*").alias("shared_sources")
    )

    # Keep `top_n + 1` rows throughout, since a page's top pairs may include a self-pair.
    first_members = top_n_per_group(pages, ["kind"], ["dst"], top_n + 1).groupBy("kind")
    first_members = store(
        first_members.agg(
            F.min("dst").alias("related"), F.collect_list("dst").alias("firsts")
        ).drop("kind")
    )
    related_pages = balanced_join(
        _top_pairs_per_page(
            _add_shared_source_counts(pair_counts, excluded_edges, class_edges),
            top_n + 1,
        ),
        first_members,
        "related",
    )
    related_pages = _top_pairs_per_page(
        related_pages.selectExpr(
            "title", "explode(firsts) AS related", "shared_sources"
        ),
        top_n + 1,
    )
    related_by_class = store(
        related_pages.join(classes.selectExpr("dst AS title", "kind"), "title").drop(
            "title"
        )
    )
    matched = balanced_join(pages, related_by_class, "kind").filter("dst <> related")
    return matched.selectExpr("dst AS title", "related", "shared_sources")


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, title, related,  related, title) AS (title, related)",
        "shared_sources",
    )


def _top_pairs_per_page(pairs: DataFrame, top_n: int) -> DataFrame:
    top_pairs = top_n_per_group(
        pairs, ["title"], [F.desc("shared_sources"), "related"], top_n
    )
    return top_pairs.select("title", "place", "related", "shared_sources")
