"""Exact Jaccard similarity join on pages' outbound link sets.

Identical link sets are deduplicated before comparison. Prefix filtering then sorts each set by ascending
link frequency: two sets can only be similar if their prefixes overlap (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008), so hub pages rarely appear as join keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import cut, store
from linkloom.plans.skew import balanced_join, pairing_join


def link_sets(snapshot: DataFrame, min_links: int) -> DataFrame:
    """Return (title, set_id, links) for pages with at least `min_links` distinct links. Equal sets share an id."""
    return (
        snapshot.selectExpr("title", "sort_array(array_distinct(main)) AS links")
        .filter(F.size("links") >= min_links)
        .selectExpr(
            "title", "unhex(sha2(array_join(links, ' '), 256)) AS set_id", "links"
        )
    )


def equal_link_groups(snapshot: DataFrame, min_links: int = 5) -> DataFrame:
    """Return (title, first_title, group_size) for pages that share their exact link set with others.

    Unlike `similar_link_sets`, which returns pairs, this returns one row per page regardless of group size.
    """
    pages = store(link_sets(snapshot, min_links).drop("links"))
    groups = pages.groupBy("set_id").agg(
        F.min("title").alias("first_title"), F.count("*").alias("group_size")
    )
    return balanced_join(pages, groups.filter("group_size > 1"), "set_id").drop(
        "set_id"
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (set_a, set_b, shared_links, similarity) once per pair of distinct, similar (set_id, links) rows."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    pairs = cut(_generate_candidate_pairs(sets, min_similarity))
    for side in ("a", "b"):
        pairs = balanced_join(
            pairs, sets.toDF(f"set_{side}", f"links_{side}"), f"set_{side}"
        )
    return (
        pairs.selectExpr(
            "set_a",
            "set_b",
            "bigint(size(array_intersect(links_a, links_b))) AS shared_links",
            "size(links_a) + size(links_b) - shared_links AS either",
        )
        .filter(
            f"shared_links * {min_similarity.denominator} >= either * {min_similarity.numerator}"
        )
        .selectExpr(
            "set_a", "set_b", "shared_links", "shared_links / either AS similarity"
        )
    )


def similar_link_sets(
    snapshot: DataFrame, threshold: float = 0.8, min_links: int = 5
) -> DataFrame:
    """Return (title_a, title_b, shared_links, similarity) for pages whose link sets meet the Jaccard threshold.

    Set pairs are expanded to page pairs only in the last two joins, so no dissimilar page pairs are generated.
    """
    pages = store(link_sets(snapshot, min_links))
    sets = store(pages.groupBy("set_id", "links").count())
    exact_matches = sets.filter("count > 1").selectExpr(
        "set_id", "set_id", "bigint(size(links))", "1D"
    )
    matches = store(similar_sets(sets.drop("count"), threshold).union(exact_matches))
    left_matches = balanced_join(
        pages.selectExpr("title AS page_a", "set_id AS set_a"), matches, "set_a"
    )
    pairs = pairing_join(
        left_matches, pages.selectExpr("title AS page_b", "set_id AS set_b"), "set_b"
    )
    return pairs.filter("set_a <> set_b OR page_a < page_b").selectExpr(
        "least(page_a, page_b) AS title_a",
        "greatest(page_a, page_b) AS title_b",
        "shared_links",
        "similarity",
    )


def _generate_candidate_pairs(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Pair each set with the sets of equal or smaller size that pass the prefix and positional filters."""
    members = sets.selectExpr("set_id", "explode(links) AS link")
    sorted_by_frequency = (
        balanced_join(members, store(members.groupBy("link").count()), "link")
        .groupBy("set_id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, link))) AS links"),
            F.count("*").alias("size"),
        )
    )
    prefixes = store(
        sorted_by_frequency.selectExpr(
            "set_id", "size", "posexplode(links) AS (skipped, entry)"
        )
        .selectExpr(
            "entry.link", "set_id", "size", "size - skipped AS rest", "entry.count"
        )
        .filter(
            f"count > 1 AND rest * {min_similarity.denominator} >= size * {min_similarity.numerator}"
        )
        .drop("count")
    )
    # At threshold t, similar sets share at least t / (1 + t) of their summed sizes, so the smaller needs a shorter prefix.
    min_overlap = min_similarity / (1 + min_similarity)
    short_prefixes = prefixes.filter(
        f"rest * {min_overlap.denominator} >= 2 * size * {min_overlap.numerator}"
    )
    prefix_matches = pairing_join(
        prefixes.toDF("link", "set_a", "size_a", "rest_a"),
        short_prefixes.toDF("link", "set_b", "size_b", "rest_b"),
        "link",
    )
    return (
        prefix_matches.filter("size_b < size_a OR (size_b = size_a AND set_b < set_a)")
        .filter(
            f"least(rest_a, rest_b) * {min_overlap.denominator} >= (size_a + size_b) * {min_overlap.numerator}"
        )
        .select("set_a", "set_b")
        .distinct()
    )
