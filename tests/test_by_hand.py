"""Small operator tests with expected results derived from each definition, by hand or with dense matrices."""

from __future__ import annotations

import numpy as np
import pytest

from linkloom.graph import cohesion
from linkloom.operators import (
    edges,
    history,
    rank_variants,
    ranking,
    reports,
    snapshots,
)
from linkloom.queries import rankings
from linkloom.queries.common import CUTOFF
from linkloom.sources.tables import EDGES, REVISIONS, SCORES
from tests.compare import assert_same_rows
from tests.made_up import revision, utc, write_wiki

SECONDS_PER_DAY = 86_400
# Bob blanks A and Ada reverts the edit. B is created, without links, at the same timestamp as A's first link to it.
HISTORY = [
    revision(1, "A", "2006-01-01", "B B A", username="Ada"),
    revision(3, "A", "2006-01-02", "", username="Bob"),
    revision(2, "A", "2006-01-03", "B B A", username="Ada"),
    revision(2, "A", "2006-01-03", "B B A", username="Ada"),
    revision(4, "B", "2006-01-01", "", article_id=2),
    revision(5, "C", "2006-03-01", "A X", article_id=2, username="Bob"),
]
PAGES = [
    revision(
        1,
        "A",
        "2006-01-01",
        "B X X A",
        category=["K", "K"],
        external_links=["HTTP://E.org", "ftp://u@e.org:21"],
    ),
    revision(2, "B", "2006-01-01", "", category=["K"], external_links=["e.org"]),
    revision(
        3, "C", "2006-01-01", "X", category=["K"], external_links=["https://e.org?q"]
    ),
    revision(4, "D", "2006-01-01", "D"),
]


def assert_result_rows(result_df, *expected) -> None:
    assert_same_rows(
        (row.values() for row in result_df.toArrow().to_pylist()), expected
    )


def dense_pagerank(
    pages: str,
    weights: dict[str, float],
    iterations: int,
    base=1.0,
    share_dead_ends=False,
) -> dict:
    matrix = np.array([[weights.get(src + dst, 0.0) for src in pages] for dst in pages])
    if share_dead_ends:
        matrix[:, matrix.sum(axis=0) == 0] = 1
    matrix /= np.maximum(matrix.sum(axis=0), 1e-300)
    scores = base = np.ones(len(pages)) * base
    for _ in range(iterations):
        scores = 0.15 * base + 0.85 * matrix @ scores
    return {page: score for page, score in zip(pages, scores) if score}


def test_graph_construction_operators(frame):
    pages = frame(PAGES, REVISIONS)
    assert_result_rows(
        snapshots.filter_pages_with_outlinks(pages).select("title"), "A", "C", "D"
    )
    assert_result_rows(edges.link_edges(pages), "AB", "AX", "AX", "AA", "CX", "DD")
    raw_edges = frame(["AC", "AB", "AB", "AA", "aA"], EDGES)
    assert_result_rows(
        edges.drop_self_loops(raw_edges.union(frame([("A", ""), (None, "A")], EDGES))),
        "AC",
        "AB",
        "AB",
        "aA",
    )
    assert_result_rows(edges.deduplicate_edges(raw_edges), "AC", "AB", "AA", "aA")
    assert_result_rows(edges.compute_out_degree(raw_edges), ("A", 4), ("a", 1))
    assert_result_rows(
        edges.build_adjacency_lists(raw_edges), ("A", "B C", 2), ("a", "A", 1)
    )
    assert_result_rows(
        ranking.initialize_ranks(raw_edges), *((title, 1.0) for title in "ABCa")
    )


def test_single_pagerank_iteration(frame):
    scores = frame([("A", 3.0), ("B", 0.5)], SCORES)
    contributions = ranking.compute_contributions(
        frame(["AB", "AC", "BC", "UA"], EDGES), scores
    )
    assert_result_rows(contributions, ("A", "B", 1.5), ("A", "C", 1.5), ("B", "C", 0.5))
    assert_result_rows(
        ranking.compute_damped_scores(contributions), ("B", 1.425), ("C", 1.85)
    )
    assert_result_rows(
        reports.get_top_contributors(contributions, 1),
        ("B", 1, "A", 1.5, 1.0),
        ("C", 1, "A", 1.5, 0.75),
    )


def test_page_snapshot_reports(frame):
    pages = frame(PAGES, REVISIONS)
    scores = frame([("A", 2.0), ("B", 2.0), ("X", 9.0)], SCORES)
    assert_result_rows(
        reports.get_top_pages_by_category(pages, scores),
        ("K", 1, "A", 2.0, 2, 4.0),
        ("K", 2, "B", 2.0, 2, 4.0),
    )
    assert_result_rows(
        reports.score_external_hosts(pages, scores), ("e.org", 3, 2, 2.0)
    )
    assert_result_rows(reports.find_wanted_pages(pages, scores), ("X", 2, 2.0, "A"))
    orphans = ("A", "orphan", 0, 2), ("C", "orphan", 0, 1)
    assert_result_rows(
        reports.find_orphans_and_dead_ends(pages),
        *orphans,
        ("B", "dead_end", 1, 0),
        ("D", "isolated", 0, 0),
    )
    assert_result_rows(
        reports.count_item_usage(pages).filter("kind = 'category'"),
        ("category", "K", 3, 4),
    )


def test_revision_history_operators(frame):
    revisions, (day1, day2, day3) = frame(HISTORY, REVISIONS), (
        utc(f"2006-01-0{day}") for day in (1, 2, 3)
    )
    a_revisions = revisions.filter("title = 'A'")
    intervals = (
        (1, "A", 1, day1, day2),
        (3, "A", 2, day2, day3),
        (2, "A", 3, day3, None),
    )
    assert_result_rows(history.compute_validity_intervals(a_revisions), *intervals)
    assert_result_rows(
        history.count_link_changes(a_revisions),
        (1, "A", None, 2, 0, 0),
        (3, "A", 1, 0, 2, 0),
        (2, "A", 3, 2, 0, 0),
    )
    assert_result_rows(
        history.compute_link_lifetimes(a_revisions),
        ("A", "B", 1, day1, 3, day2),
        ("A", "B", 2, day3, None, None),
    )
    assert_result_rows(
        history.find_contested_links(revisions, min_removals=1),
        ("A", "B", 1, 2, day3, True),
    )
    assert_result_rows(
        history.find_reverted_edits(revisions), (3, "A", "Bob", 2, SECONDS_PER_DAY)
    )
    assert_result_rows(
        history.find_title_moves(revisions), (2, 5, utc("2006-03-01"), "B", "C")
    )
    assert_result_rows(
        history.compute_link_ages(revisions, "2006-01-05T00:00:00Z"),
        ("A", "B", 3 * SECONDS_PER_DAY * 10**6),
    )
    assert_result_rows(
        history.compute_editor_impact(revisions, frame([("B", 2.0)], SCORES)),
        ("Ada", 2, 1, 4, 0, 4.0),
        ("Bob", 2, 2, 2, 2, 0.0),
    )
    assert_result_rows(
        history.compute_monthly_growth(revisions),
        ("2006-01", 4, 2, 1, 1),
        ("2006-03", 1, 3, 2, 3),
    )
    target_counts = history.count_targets_at_edit_time(revisions).filter(
        "rev_id IN (1, 2, 5)"
    )
    assert_result_rows(
        target_counts, (1, "A", 1, 0, 0), (2, "A", 0, 1, 0), (5, "C", 1, 0, 1)
    )


def test_cohesion_metrics_on_diamond_graph_with_tail(frame):
    graph = frame(["AB", "BA", "BC", "CA", "DB", "DC", "DE", "EE", "XY"], EDGES)
    leaf_rows = [(title, 1, 0, 0.0) for title in "EXY"]
    triangle_rows = (
        ("A", 2, 1, 1.0),
        ("B", 3, 2, 2 / 3),
        ("C", 3, 2, 2 / 3),
        ("D", 3, 1, 1 / 3),
    )
    assert_result_rows(cohesion.triangle_counts(graph), *triangle_rows, *leaf_rows)
    assert_result_rows(
        cohesion.core_numbers(graph), *zip("ABCDEXY", [2, 2, 2, 2, 1, 1, 1])
    )
    assert_result_rows(
        cohesion.communities(graph, 1),
        *zip("ABCDEXY", "AAABDXX", [3, 3, 3, 1, 1, 2, 2]),
    )
    assert_result_rows(
        cohesion.communities(graph, 2),
        *zip("ABCDEXY", "AAAABXX", [4, 4, 4, 4, 1, 2, 2]),
    )


def test_hubs_and_authorities_after_two_iterations(frame):
    actual = rank_variants.hubs_and_authorities(
        frame(["AC", "AD", "BC", "BC", "BB"], EDGES), 2
    )
    assert_result_rows(
        actual, ("A", 0.0, 1.0), ("B", 0.0, 5 / 8), ("C", 1.0, 0.0), ("D", 3 / 5, 0.0)
    )


def test_normalized_and_topic_pagerank_match_dense_reference(frame):
    weights = dict.fromkeys(["AB", "AC", "BC", "DA"], 1.0)
    normalized_scores = dict(
        rank_variants.rank_normalized(frame(weights, EDGES), 3).collect()
    )
    assert normalized_scores == pytest.approx(
        dense_pagerank("ABCD", weights, 3, base=0.25, share_dead_ends=True)
    )
    pages = [
        revision(1, "A", "2006-01-01", "B C C A", category=["K"]),
        revision(2, "B", "2006-01-01", "C"),
    ]
    topic_scores = rank_variants.rank_by_topic(
        frame([*pages, revision(3, "D", "2006-01-01", "A")], REVISIONS), 3
    )
    assert dict(topic_scores.drop("topic").collect()) == pytest.approx(
        dense_pagerank("ABCD", weights, 3, base=[1, 0, 0, 0])
    )


def test_age_weighted_and_rename_merged_pagerank_match_dense_reference(spark, tmp_path):
    pre_cutoff_times = [utc(f"2007-{day}{CUTOFF[10:-1]}") for day in ("11-29", "12-02")]
    revisions = [
        revision(1, "A", pre_cutoff_times[0], "B"),
        revision(2, "A", pre_cutoff_times[1], "B D"),
        revision(3, "B", pre_cutoff_times[0], "A", article_id=2),
        revision(4, "C", "2008-01-01", "A", article_id=2),
    ]
    wiki_dir = write_wiki(tmp_path, revisions=revisions)
    expected_scores = dense_pagerank("ABD", {"AB": 4, "AD": 1, "BA": 4}, 10)
    assert dict(
        rankings.rank_weighted_by_link_age(spark, wiki_dir).collect()
    ) == pytest.approx(expected_scores)
    merged_scores = dict(
        rankings.rank_with_renames_merged(spark, wiki_dir)
        .select("title", "score")
        .collect()
    )
    assert merged_scores == pytest.approx(
        dense_pagerank("ACD", {"AC": 1, "AD": 1, "CA": 1}, 15)
    )
