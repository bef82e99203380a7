"""Tests for PageRank invariants and the three ranking variants, using a history on which their results differ."""

from __future__ import annotations

import random

import pytest

from linkloom.operators import (
    aliases,
    edges,
    rank_state,
    rank_variants,
    ranking,
    revision_ranking,
    snapshots,
)
from linkloom.plans.skew import ROWS_PER_SPLIT_SETTING
from linkloom.session import session_settings
from linkloom.sources.tables import EDGES, REVISIONS, SCORES
from tests.compare import assert_same_rows
from tests.made_up import CUTOFF, SMALL_HISTORY, revision, utc
from tests.traffic import measure_shuffle_per_iteration


@pytest.fixture
def history(frame):
    return frame(SMALL_HISTORY, REVISIONS)


def scores(df) -> dict[str, float]:
    return dict(df.select("title", "score").collect())


def close_to(**expected: float):
    return pytest.approx(expected, abs=1e-8)


def test_latest_by_id_and_as_of_select_different_revisions(history):
    assert sorted(
        row.rev_id for row in snapshots.get_latest_revisions_by_id(history).collect()
    ) == [10, 21, 31, 41, 50, 60, 70]
    assert sorted(
        row.rev_id for row in snapshots.get_snapshot_as_of(history, CUTOFF).collect()
    ) == [10, 20, 30, 41, 50, 70]


def test_edge_source_is_page_title_or_first_link(history):
    snapshot_df = snapshots.get_snapshot_as_of(history, CUTOFF)
    assert (
        sorted(map("".join, edges.simple_link_edges(snapshot_df).collect()))
        == "AB AC BA BC CA CB CX EA ED".split()
    )
    assert (
        sorted(map("".join, edges.first_link_edges(snapshot_df).collect()))
        == "AB AD AX BA BC CA".split()
    )


def test_rank_latest_counts_duplicate_links_and_keeps_all_pages(history):
    unlinked_scores = {"E": 0.15, "F": 0.15, "G": 0.15}
    assert scores(revision_ranking.rank_latest(history, 1)) == close_to(
        A=2.0625, B=0.3625, C=0.575, D=1.425, X=0.575, **unlinked_scores
    )
    assert scores(revision_ranking.rank_latest(history, 10)) == close_to(
        A=0.671254807,
        B=0.293358808,
        C=0.436717617,
        D=0.464145999,
        X=0.336645999,
        **unlinked_scores,
    )


def test_rank_as_of_drops_pages_without_inbound_contributions(history):
    assert scores(revision_ranking.rank_as_of(history, 1, CUTOFF)) == close_to(
        A=1.283333333, B=0.858333333, C=1.0, D=0.575, X=0.433333333
    )
    assert scores(revision_ranking.rank_as_of(history, 10, CUTOFF)) == close_to(
        A=0.60801948, B=0.60821174, C=0.676120565, X=0.345055328
    )


def test_first_link_ranking(history):
    assert scores(
        revision_ranking.rank_as_of_first_link(history, 10, CUTOFF)
    ) == close_to(
        A=0.511894752, B=0.295761369, C=0.276118231, D=0.295761369, X=0.295761369
    )


def test_stepwise_iterations_match_full_run(history):
    state_df = rank_state.run_rank_iteration(
        rank_state.build_initial_state(snapshots.get_latest_revisions_by_id(history))
    )
    expected = scores(revision_ranking.rank_latest(history, 2))
    assert scores(rank_state.continue_ranking(state_df, 1)) == pytest.approx(expected)


def test_cycle_scores_stay_at_one_and_chain_scores_decay(frame):
    edges_df = frame(["AB", "BC", "CA", "XY", "YZ"], EDGES)
    assert scores(ranking.rank_inbound_only(edges_df, 3)) == close_to(A=1, B=1, C=1)
    assert scores(ranking.rank_all_pages(edges_df, 3)) == close_to(
        A=1, B=1, C=1, X=0.15, Y=0.2775, Z=0.385875
    )


def test_score_is_lost_only_at_dangling_nodes(history):
    edges_df = revision_ranking.get_snapshot_edges(
        snapshots.get_latest_revisions_by_id(history)
    )
    report = sorted(rank_variants.audit_iterations(edges_df, 7).collect())
    assert [row.round_no for row in report] == [1, 2, 3, 4, 5, 6, 7]
    for before, after in zip(report, report[1:]):
        assert after.total_score == pytest.approx(
            0.15 * 8 + 0.85 * (before.total_score - before.dead_end_score)
        )


def test_converged_graph_stops_after_one_iteration(frame):
    assert {
        row.rounds
        for row in rank_variants.rank_until_converged(
            frame(["AB", "BA"], EDGES)
        ).collect()
    } == {1}


def test_top_pages_breaks_ties_at_limit_by_title(frame):
    top_pages_df = ranking.get_top_pages(
        frame([("b", 2.0), ("c", 3.0), ("B", 2.0), ("a", 2.0)], SCORES), count=3
    )
    assert [tuple(row) for row in top_pages_df.collect()] == [
        (1, "c", 3.0),
        (2, "B", 2.0),
        (3, "a", 2.0),
    ]


def test_redirects_resolve_to_their_final_page_or_are_marked_circular(frame):
    redirects = {"A": "B", "B": "Page", "C": "D", "D": "D", "E": "Missing"}
    rows = [
        revision(n, title, "2006-01-01", redirects[title], word_count=2)
        for n, title in enumerate(redirects)
    ]
    rows.append(revision(9, "Page", "2006-01-01", "A", word_count=6))
    assert sorted(
        map(tuple, aliases.resolve_redirects(frame(rows, REVISIONS)).collect())
    ) == [
        ("A", "Page", 2, False),
        ("B", "Page", 1, False),
        ("C", None, None, True),
        ("D", None, None, True),
        ("E", "Missing", 1, False),
    ]


@pytest.mark.parametrize("iterations", [0, -2, 2.5, "3", None, True])
def test_rejects_invalid_iteration_counts(history, iterations):
    with pytest.raises(ValueError, match="iterations"):
        revision_ranking.rank_latest(history, iterations)


def test_rejects_unsorted_cutoffs(history):
    with pytest.raises(ValueError, match="ascending"):
        snapshots.get_snapshots_at_cutoffs(
            history, [utc("2007-01-01"), utc("2006-01-01")]
        )


@pytest.fixture
def long_titles(frame):
    rng = random.Random(0)
    titles = [rng.randbytes(50).hex() for _ in range(1000)]
    return frame(
        [
            revision(n, title, "2005-01-01", rng.sample(titles, 4))
            for n, title in enumerate(titles)
        ],
        REVISIONS,
    )


def assert_iterates_without_titles(spark, rank_fn) -> None:
    with session_settings(spark, {ROWS_PER_SPLIT_SETTING: "100"}):
        shuffle_metrics = measure_shuffle_per_iteration(spark, rank_fn)
        large_mode_rows = rank_fn(2).collect()
    assert shuffle_metrics["bytes"] < 30 * shuffle_metrics["rows"]
    assert_same_rows(large_mode_rows, rank_fn(2).collect())


def test_variant_comparison_on_large_graph_iterates_without_shuffling_titles(
    spark, long_titles
):
    assert_iterates_without_titles(
        spark,
        lambda iterations: revision_ranking.compare_variants(
            long_titles, iterations, CUTOFF
        ),
    )


def test_hubs_and_authorities_propagate_in_one_direction_at_a_time(spark, frame):
    edges_df = frame([(f"Hub{n}", f"Authority{n}") for n in range(2000)], EDGES)
    shuffle_metrics = measure_shuffle_per_iteration(
        spark,
        lambda iterations: rank_variants.hubs_and_authorities(edges_df, iterations),
    )
    assert 0 < shuffle_metrics["rows"] <= 3 * 2000


def test_warm_start_on_large_graph_iterates_without_shuffling_titles(
    spark, long_titles
):
    initial_scores_df = long_titles.filter("rev_id % 2 = 0").selectExpr(
        "title", "double(rev_id) AS score"
    )
    assert_iterates_without_titles(
        spark,
        lambda iterations: revision_ranking.rank_latest(
            long_titles, iterations, initial_scores_df
        ),
    )
