"""Tests that approximate results stay within their error bounds when compared with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from linkloom.graph import walks
from linkloom.operators import sketches, snapshots
from linkloom.queries import estimates, history
from linkloom.sources.tables import EDGES
from tests import brute_force
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample", "odd"])
def wiki(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def fraction_within_tolerance(
    estimated: dict, exact: dict, rel_tol: float, abs_tol: float
) -> float:
    assert estimated.keys() == exact.keys()
    return mean(
        abs(estimated[key] - value) <= max(rel_tol * value, abs_tol)
        for key, value in exact.items()
    )


def load_link_graph(wiki_dir: str) -> brute_force.Graph:
    return brute_force.graph_of(
        connect_duckdb(wiki_dir).sql("FROM edge_list").fetchall()
    )


def test_distinct_linkers(spark, wiki):
    links = "(SELECT title, unnest(main) AS link FROM revisions)"
    exact = dict(
        connect_duckdb(wiki)
        .sql(f"SELECT link, count(DISTINCT title) FROM {links} GROUP BY link")
        .fetchall()
    )
    assert (
        fraction_within_tolerance(
            dict(estimates.approx_distinct_linkers(spark, wiki).collect()),
            exact,
            0.05,
            1,
        )
        == 1
    )


def test_hub_linker_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    revisions = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) AS title", "array('Hub') AS main"
    )
    estimate = sketches.estimate_distinct_linkers(revisions).first().linkers
    assert estimate == pytest.approx(30_000, rel=0.05)
    assert (
        sketches.estimate_distinct_linkers(revisions.union(revisions).repartition(7))
        .first()
        .linkers
        == estimate
    )


def test_heavy_link_targets(spark, wiki):
    exact = Counter(
        link
        for (link,) in connect_duckdb(wiki)
        .sql("SELECT unnest(main) FROM revisions")
        .fetchall()
    )
    estimated = dict(estimates.approx_heavy_link_targets(spark, wiki).collect())
    total = sum(exact.values())
    assert {
        title for title, count in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for title, count in estimated.items():
        assert (
            exact[title] >= 0.001 * total
            and abs(count - exact[title]) <= 0.0005 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    link_expr = "CASE WHEN pmod(id, 500) = 0 THEN 'Heavy' WHEN pmod(id, 1100) = 1 THEN 'Light' ELSE string(id) END"
    estimated = dict(
        sketches.find_frequent_link_targets(
            spark.range(500_000).selectExpr(f"array({link_expr}) AS main")
        ).collect()
    )
    assert estimated == {"Heavy": pytest.approx(1000, abs=250)}


def test_score_percentiles(spark, wiki):
    rows = sorted(
        estimates.approx_score_percentiles(spark, wiki).collect(),
        key=lambda row: row.score,
    )
    assert sorted(row[:2] for row in rows) == sorted(
        connect_duckdb(wiki).sql("FROM saved_scores").fetchall()
    )
    scores = [row.score for row in rows]
    percentiles = [row.percentile for row in rows]
    assert percentiles == sorted(percentiles) and len(
        set(zip(scores, percentiles))
    ) == len(set(scores))
    for score, percentile in zip(scores, percentiles):
        lower, upper = (
            100 * bisect_fn(scores, score) / len(scores)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert max(lower - 1, 0) <= percentile <= min(upper + 1, 100)


def test_inbound_reach(spark, wiki):
    exact = brute_force.inbound_reach(load_link_graph(wiki), 3)
    estimated = dict(estimates.approx_inbound_reach(spark, wiki).collect())
    assert (
        fraction_within_tolerance(estimated, exact, 0.15, 2) >= 0.9
        and fraction_within_tolerance(estimated, exact, 0.4, 3) >= 0.99
    )
    assert all(estimated[title] == 0 for title, reach in exact.items() if reach == 0)


def assert_close_to_stopping_probabilities(
    rows: list, graph: brute_force.Graph
) -> None:
    exact = brute_force.stopping_probabilities(graph)
    estimated = {row[:2]: row.probability for row in rows}
    assert estimated.keys() <= exact.keys() and all(
        0.05 <= probability <= 1 for probability in estimated.values()
    )
    assert (
        mean(
            pair in estimated
            for pair, probability in exact.items()
            if probability >= 0.1
        )
        >= 0.9
    )
    expected = {pair: exact[pair] for pair in estimated}
    assert (
        fraction_within_tolerance(estimated, expected, 0, 0.1) >= 0.95
        and fraction_within_tolerance(estimated, expected, 0, 0.05) >= 0.85
    )


def test_personalized_rank(spark, wiki):
    assert_close_to_stopping_probabilities(
        estimates.approx_personalized_rank(spark, wiki).collect(), load_link_graph(wiki)
    )


def test_random_walks_traverse_cycles_and_deep_layered_dag(frame):
    long_cycle = [(f"L{n}", f"L{(n + 1) % 400}") for n in range(400)]
    short_cycles = [(f"S{n}", f"S{n - n % 5 + (n + 1) % 5}") for n in range(100)]
    layered_dag = [
        (f"F{n}", f"F{min(n - n % 3 + step, 48)}")
        for n in range(48)
        for step in (3, 4, 5)
    ] + [("F48", "F49")]
    rows = walks.personalized_rank(
        frame(long_cycle + short_cycles + layered_dag, EDGES)
    ).collect()
    for graph in map(brute_force.graph_of, (long_cycle, short_cycles, layered_dag)):
        assert_close_to_stopping_probabilities(
            [row for row in rows if row.title in graph], graph
        )
    assert (
        max(
            (int(row.related[1:]) - int(row.title[1:])) % 400
            for row in rows
            if row.title[0] == "L"
        )
        <= 8
    )


def test_random_walks_reconverge_after_high_fan_out(spark):
    edges = spark.range(5000).selectExpr(
        "stack(2, 'List', string(id),  string(id), 'End') AS (src, dst)"
    )
    rows = walks.personalized_rank(edges).filter("title = 'List'").collect()
    assert [tuple(row) for row in rows] == [
        ("List", "End", pytest.approx(0.85**2, abs=0.1))
    ]


def test_sampled_pages_retain_all_revisions(spark, data_root):
    wiki_dir = f"{data_root}/sf0.1"
    sample = history.sample_article_histories(spark, wiki_dir).collect()
    titles = dict(
        connect_duckdb(wiki_dir).sql("SELECT rev_id, title FROM revisions").fetchall()
    )
    sampled_titles = {row.title for row in sample}
    expected_count = 0.01 * len(set(titles.values()))
    assert abs(len(sampled_titles) - expected_count) <= 1 + 4 * expected_count**0.5
    assert sorted(row.rev_id for row in sample) == sorted(
        rev_id for rev_id in titles if titles[rev_id] in sampled_titles
    )


def test_page_sampling_is_stable_when_rows_are_added(spark):
    small_df, large_df = (
        spark.range(count).selectExpr("string(id) AS title") for count in (500, 2000)
    )
    actual = snapshots.sample_histories(
        large_df.union(small_df).repartition(3), 0.1
    ).filter("int(title) < 500")
    assert sorted(actual.collect()) == sorted(
        snapshots.sample_histories(small_df, 0.1).collect()
    )
