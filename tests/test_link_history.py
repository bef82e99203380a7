"""Tests for log compaction, stale cutoff intervals, page ID assignment and rank agreement."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from linkloom.jobs.numbering import IndexedGraph
from linkloom.operators.agreement import rank_agreement
from linkloom.operators.link_history import compact_history, stale_cutoffs
from linkloom.sources.tables import REVISIONS, SCORES
from tests.compare import assert_same_rows
from tests.made_up import revision, utc
from tests.stops import InjectedFailure, inject_failure

CUTOFFS = [utc("2006-01-01") + timedelta(hours=12 * step) for step in range(-1, 42)]


def random_revisions(rng: random.Random, rev_ids: range) -> list[dict]:
    days = CUTOFFS[1:-1:2]
    return [
        revision(
            n,
            rng.choice("AAABC"),
            rng.choice(days),
            rng.choices("AB", k=rng.randrange(3)),
        )
        for n in rev_ids
    ]


def links_as_of(log: list[dict], title: str, cutoff) -> list[str] | None:
    prior_revisions = [
        (row["ts"], row["rev_id"], row["main"])
        for row in log
        if row["title"] == title and row["ts"] < cutoff
    ]
    return max(prior_revisions)[2] if prior_revisions else None


def test_compaction_preserves_links_at_every_cutoff(frame):
    log = random_revisions(random.Random(0), range(120))
    compacted_df = compact_history(frame(log + log[:9], REVISIONS))
    compacted_log = compacted_df.toArrow().to_pylist()
    assert len(compacted_log) < len(log) / 2
    assert all(
        links_as_of(compacted_log, title, cutoff) == links_as_of(log, title, cutoff)
        for title in "ABC"
        for cutoff in CUTOFFS
    )
    assert set({row["title"]: row["rev_id"] for row in log}.values()) <= {
        row["rev_id"] for row in compacted_log
    }
    assert_same_rows(compact_history(compacted_df).collect(), compacted_df.collect())


def test_cutoff_is_in_one_stale_interval_iff_link_targets_differ(frame):
    rng = random.Random(1)
    old = random_revisions(rng, range(0, 60, 2))
    new = [*random_revisions(rng, range(1, 60, 2)), revision(99, "D", CUTOFFS[5], "A")]
    intervals = (
        stale_cutoffs(frame(old, REVISIONS), frame(new + new[:5] + old[:5], REVISIONS))
        .toArrow()
        .to_pylist()
    )
    for title in "ABCD":
        page_intervals = [
            (row["stale_after"], row["stale_through"])
            for row in intervals
            if row["title"] == title
        ]
        assert not {start for start, _ in page_intervals} & {
            end for _, end in page_intervals
        }
        for cutoff in CUTOFFS:
            before, after = (
                set(links_as_of(log, title, cutoff) or []) - {title}
                for log in (old, old + new)
            )
            assert sum(
                start < cutoff <= (end or cutoff) for start, end in page_intervals
            ) == (before != after)


def test_page_ids_are_stable_across_interrupted_and_repeated_loads(
    spark, frame, tmp_path
):
    graph = IndexedGraph(spark, str(tmp_path))
    graph.load(
        frame(
            [revision(5, "M", "2006-01-01", "Z M Z"), revision(6, "K", "2006-01-01")],
            REVISIONS,
        ),
        1,
    )
    second_batch_df = frame(
        [
            revision(7, "M", "2005-01-01", "N A K"),
            revision(1, "K", "2009-01-01", "Ignored"),
        ],
        REVISIONS,
    )
    with inject_failure(graph.links, "merge"), pytest.raises(InjectedFailure):
        graph.load(second_batch_df, 2)
    graph.load(second_batch_df, 2)
    paths_before = set(tmp_path.rglob("*"))
    graph.load(second_batch_df, 2)
    assert set(tmp_path.rglob("*")) == paths_before
    assert_same_rows(
        graph.numbers.read().collect(), zip(range(5), "KMZAN", [1, 1, 1, 2, 2])
    )
    assert_same_rows(graph.links.read().collect(), [(0, []), (1, [4, 3, 0])])


def test_rank_agreement_matches_brute_force_pair_counts(frame):
    rng = random.Random(2)
    a = {f"P{n:03d}": float(rng.randrange(12)) for n in range(130)}
    b = {f"P{n:03d}": a.get(f"P{n:03d}", 0) + rng.randrange(9) for n in range(10, 135)}
    common_titles = sorted(a.keys() & b.keys())
    signs = np.array(
        [
            [np.sign(scores[x] - scores[y]) for scores in (a, b)]
            for x, y in combinations(common_titles, 2)
        ]
    )
    products = signs.prod(axis=1)
    ranks = [
        [
            sum(np.sign(scores[x] - scores[y]) for y in common_titles)
            for x in common_titles
        ]
        for scores in (a, b)
    ]
    top_titles = [
        set(sorted(scores, key=lambda title: (-scores[title], title))[:20])
        for scores in (a, b)
    ]
    tau = products.sum() / math.sqrt(np.abs(signs).sum(axis=0).prod())
    expected = (
        120,
        10,
        5,
        sum(products > 0),
        sum(products < 0),
        tau,
        np.corrcoef(ranks)[0, 1],
        len(top_titles[0] & top_titles[1]),
    )
    assert_same_rows(
        rank_agreement(frame(a.items(), SCORES), frame(b.items(), SCORES)).collect(),
        [expected],
    )


def test_rank_correlation_is_null_for_fully_tied_or_empty_ranking(frame):
    tied_df = frame([("A", 1.0), ("B", 1.0)], SCORES)
    ordered_df = frame([("A", 1.0), ("B", 2.0)], SCORES)
    assert_same_rows(
        rank_agreement(tied_df, ordered_df).collect(), [(2, 0, 0, 0, 0, None, None, 2)]
    )
    assert_same_rows(
        rank_agreement(frame([], SCORES), ordered_df).collect(),
        [(0, 0, 2, 0, 0, None, None, 0)],
    )
