"""Tests for graph algorithms on worst-case topologies: long chains, hubs and bulk-generated pages."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations
from unittest import mock

import numpy as np
import pytest

from linkloom.graph import (
    betweenness,
    chains,
    cocitation,
    cohesion,
    components,
    paths,
    similarity,
)
from linkloom.plans.skew import ROWS_PER_SPLIT_SETTING
from linkloom.session import session_settings
from linkloom.sources.tables import EDGES
from tests import brute_force
from tests.compare import assert_same_rows
from tests.traffic import shuffled

PAGES_SCHEMA = "title string, main array<string>"


def shuffled_titles(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i:04d}" for i in random.Random(0).sample(range(count), count)]


def random_edges(num_pages: int, num_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(0)
    return [
        (f"P{rng.randrange(num_pages)}", f"P{rng.randrange(num_pages)}")
        for _ in range(num_edges)
    ]


def test_weak_components_converge_quickly_on_long_path(frame):
    path = shuffled_titles("P", 2000)
    with mock.patch.object(components, "chain", wraps=components.chain) as chain_spy:
        actual = components.weak_components(
            frame([*zip(path, path[1:]), ("X", "Y")], EDGES)
        ).collect()
    assert Counter(row[1:] for row in actual) == {("P0000", 2000): 2000, ("X", 2): 2}
    assert chain_spy.call_count < 20


def test_strong_components_converge_quickly_on_long_cycles_and_bidirectional_paths(
    frame,
):
    cycle = shuffled_titles("R", 400)
    path = shuffled_titles("P", 400)
    edges = [
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(path, path[1:]),
        *zip(path[1:], path),
        (path[0], "End"),
    ]
    with mock.patch.object(components, "chain", wraps=components.chain) as chain_spy:
        actual = components.strong_components(frame(edges, EDGES)).collect()
    expected = {
        ("R0000", 400, True): 400,
        ("P0000", 400, False): 400,
        ("End", 1, False): 1,
    }
    assert Counter(row[1:] for row in actual) == expected
    assert chain_spy.call_count < 25


def test_converged_components_stop_propagating_labels(spark, frame):
    cliques = [
        (f"{a}{i}", f"{b}{i}")
        for i in range(300)
        for a, b in permutations("ABCDEFGHIJ", 2)
    ]
    cycle = shuffled_titles("R", 14)
    with session_settings(spark, {ROWS_PER_SPLIT_SETTING: "1000"}), shuffled(
        spark
    ) as shuffle_metrics:
        actual = components.strong_components(
            frame([*cliques, *zip(cycle, cycle[1:] + cycle[:1])], EDGES)
        ).collect()
    expected = {(f"A{i}", 10, True): 10 for i in range(300)} | {("R0000", 14, True): 14}
    assert Counter(row[1:] for row in actual) == expected
    assert shuffle_metrics["rows"] < 9 * len(cliques)


def test_cascading_core_number_updates_do_not_shuffle_converged_pages(spark, frame):
    triangles = [
        (f"{a}{i}", f"{b}{i}") for i in range(2000) for a, b in combinations("ABC", 2)
    ]
    tail = shuffled_titles("T", 60)
    with shuffled(spark) as shuffle_metrics:
        actual = dict(
            cohesion.core_numbers(
                frame([*triangles, *zip(["A0", *tail], tail)], EDGES)
            ).collect()
        )
    assert actual == {page: 2 for edge in triangles for page in edge} | dict.fromkeys(
        tail, 1
    )
    assert shuffle_metrics["rows"] < len(tail) * len(triangles)


def test_first_link_chains_resolve_long_path_into_cycle(frame):
    tail = shuffled_titles("A", 300)
    cycle = shuffled_titles("R", 64)
    pages = [
        (title, [target])
        for title, target in zip(tail + cycle, tail[1:] + cycle + cycle[:1])
    ]
    expected = [
        (title, "loop", "R0000", max(300 - i, 0))
        for i, title in enumerate(tail + cycle)
    ]
    assert_same_rows(
        chains.first_link_chains(frame(pages, PAGES_SCHEMA)).collect(), expected
    )


def test_shortest_paths_to_target_page(frame):
    actual = paths.shortest_paths_to_page(
        frame(["AB", "AC", "BG", "CG", "GA", "GZ", "BZ", "CZ"], EDGES), goal="G"
    )
    assert_same_rows(
        actual.collect(),
        [
            ("A", 2, "B"),
            ("B", 1, "G"),
            ("C", 1, "G"),
            ("G", 0, None),
            ("Z", None, None),
        ],
    )


def test_betweenness_is_exact_with_all_origins(frame):
    edges = [*random_edges(14, 30), (None, "P1"), ("P1", "")]
    actual = dict(betweenness.betweenness(frame(edges, EDGES)).collect())
    assert actual == pytest.approx(brute_force.betweenness(brute_force.graph_of(edges)))


def test_betweenness_handles_long_paths(frame):
    cycle = shuffled_titles("R", 30)
    actual = betweenness.betweenness(
        frame(zip(cycle, cycle[1:] + cycle[:1]), EDGES), origins=1
    ).collect()
    assert sorted(row.betweenness for row in actual) == [
        30 * num_downstream for num_downstream in [0, *range(29)]
    ]


def test_betweenness_extrapolates_from_sampled_origins(frame):
    spokes = [f"S{i}" for i in range(60)]
    edges = [
        edge for spoke in spokes for edge in ((spoke, "Centre"), ("Centre", spoke))
    ]
    actual = dict(betweenness.betweenness(frame(edges, EDGES), origins=10).collect())
    assert actual == {
        "Centre": pytest.approx(60 * 59, rel=0.1),
        **dict.fromkeys(spokes, 0),
    }


def test_sampled_betweenness_has_high_top_k_recall(frame):
    rng, num_pages = np.random.default_rng(0), 3000
    edges = np.unique(
        (num_pages * rng.random((10_000, 2)) ** [1.5, 2.5]).astype(int), axis=0
    )
    exact = brute_force.betweenness_by_accumulation(*edges.T.copy(), num_pages)
    top_rows = (
        betweenness.betweenness(frame(edges.astype(str).tolist(), EDGES))
        .orderBy("betweenness")
        .tail(100)
    )
    assert (
        betweenness.BATCH_ORIGINS
        < betweenness.required_sample_size(num_pages, 0.125, 0.1)
        < num_pages / 8
    )
    assert (
        len({int(row.title) for row in top_rows} & set(np.argsort(exact)[-100:])) >= 80
    )


def test_betweenness_shuffles_far_fewer_rows_than_pages_times_origins(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(betweenness, "BLOCK_LOAD", 400_000)
    num_pages = 500
    edges = np.unique(
        np.random.default_rng(1).integers(num_pages, size=(4000, 2)), axis=0
    )
    with shuffled(spark) as shuffle_metrics:
        actual = dict(
            betweenness.betweenness(
                frame(edges.astype(str).tolist(), EDGES), origins=num_pages
            ).collect()
        )
    exact = brute_force.betweenness_by_accumulation(*edges.T.copy(), num_pages)
    assert [actual[str(page)] for page in range(num_pages)] == pytest.approx(exact)
    assert 0 < shuffle_metrics["rows"] < num_pages * num_pages / 10


def index_page_edges(
    num_sources: int, min_degree: int, num_pages: int
) -> list[tuple[str, str]]:
    rng = random.Random(1)
    return [
        (f"Index{n}", f"P{page}")
        for n in range(num_sources)
        for page in rng.sample(range(num_pages), min_degree + n)
    ]


@pytest.mark.parametrize(("large_degree", "differing_lists"), [(0, 0), (8, 0), (8, 30)])
def test_cocitation_is_exact_regardless_of_degree_threshold(
    frame, large_degree, differing_lists
):
    edges = random_edges(25, 180) + [
        (f"List{n}", f"P{page}") for n in range(3) for page in range(5 * n, 45)
    ]
    edges += index_page_edges(differing_lists, 15, 300)
    pair_counts = Counter(
        pair
        for targets in brute_force.graph_of(edges).values()
        for pair in permutations(targets, 2)
    )
    expected, ranks = [], Counter()
    for (title, related), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[title] += 1
        if count >= 2 and ranks[title] <= 5:
            expected.append((title, ranks[title], related, count))
    assert_same_rows(
        cocitation.cocited_pages(
            frame(edges, EDGES), large_degree=large_degree
        ).collect(),
        expected,
    )


def test_cocitation_avoids_pair_explosion_for_high_degree_sources(spark):
    targets = spark.range(30_000).selectExpr("format_string('%05d', id) AS dst")
    edges = targets.selectExpr(
        "explode(array('List0', 'List1', 'List2')) AS src", "dst"
    )
    actual = (
        cocitation.cocited_pages(edges)
        .groupBy("related", "shared_sources")
        .count()
        .collect()
    )
    assert_same_rows(
        actual, [*((f"0000{n}", 3, 29_999) for n in range(5)), ("00005", 3, 5)]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_link_sets_match_brute_force_jaccard(frame, threshold):
    rng = random.Random(0)
    link_sets = {
        f"P{n:03d}": set(rng.sample("abcdefghijkl", rng.randrange(3, 12)))
        | {f"own {n // 3}"}
        for n in range(150)
    }
    expected = [
        (a, b, len(link_sets[a] & link_sets[b]), jaccard)
        for a, b in combinations(
            [title for title in link_sets if len(link_sets[title]) >= 5], 2
        )
        if (
            jaccard := len(link_sets[a] & link_sets[b])
            / len(link_sets[a] | link_sets[b])
        )
        >= threshold
    ]
    pages = frame(
        [(title, [*links, *links]) for title, links in link_sets.items()], PAGES_SCHEMA
    )
    assert expected
    assert_same_rows(similarity.similar_link_sets(pages, threshold).collect(), expected)
