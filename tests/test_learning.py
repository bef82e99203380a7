"""Tests for model accuracy on held-out data and for label leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.functions.times import parse_cutoff
from linkloom.jobs import models
from linkloom.learning import categories, link_farms, link_suggestions, minor_edits
from linkloom.queries import estimates
from linkloom.queries.common import CUTOFF
from linkloom.queries.common_sql import as_of, simple_links
from linkloom.sources.tables import REVISIONS, read_table
from tests import brute_force
from tests.compare import connect_duckdb
from tests.made_up import revision, utc
from tests.traffic import shuffled


def compute_auc(positives, negatives) -> float:
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_minor_edit_classifier_is_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    revisions_df = read_table(spark, f"{data_root}/sf0.01", "revisions")
    scored_df, auc = minor_edits.classify_new_edits(
        revisions_df, CUTOFF, str(tmp_path / "model")
    )
    rows = scored_df.collect()
    probabilities_by_label = [
        [row.probability for row in rows if row.minor is label]
        for label in (True, False)
    ]
    assert (
        auc == pytest.approx(compute_auc(*probabilities_by_label), abs=0.01)
        and auc >= 0.75
    )

    flipped_df = revisions_df.withColumn(
        "minor", F.col("minor") == (F.col("ts") < parse_cutoff(CUTOFF))
    )
    rescored_df, _ = minor_edits.classify_new_edits(
        flipped_df, CUTOFF, str(tmp_path / "other")
    )
    assert {row[0]: row[2] for row in rescored_df.collect()} == pytest.approx(
        {row[0]: row[2] for row in rows}, abs=1e-9
    )


def test_edits_with_null_fields_are_scored_even_without_training_labels(
    frame, tmp_path
):
    at_cutoff = revision(2, "A", parse_cutoff(CUTOFF))
    rows = [
        revision(1, "A", "2005-01-01"),
        at_cutoff,
        at_cutoff,
        revision(3, "B", "2008-01-01"),
    ]
    scored_df, auc = minor_edits.classify_new_edits(
        frame(rows, REVISIONS), CUTOFF, str(tmp_path / "model")
    )
    assert (
        sorted(map(tuple, scored_df.collect())) == [(2, None, 0.5), (3, None, 0.5)]
        and auc is None
    )


def test_category_suggestions_beat_majority_baseline_without_label_leakage(
    spark, data_root
):
    revisions_df = read_table(spark, f"{data_root}/sf0.01", "revisions")
    suggestions_df, hit_rates = categories.suggest_categories(revisions_df, CUTOFF)
    rows = suggestions_df.collect()
    assert hit_rates.model == pytest.approx(
        np.mean([row.hit for row in rows if row.hit is not None])
    )
    assert hit_rates.model >= hit_rates.baseline + 0.25

    is_new = F.col("title").isin([row.title for row in rows])
    masked_df = revisions_df.withColumn(
        "category",
        F.when(is_new, F.array(F.lit("Secret"))).otherwise(F.col("category")),
    )
    masked_suggestions_df, _ = categories.suggest_categories(masked_df, CUTOFF)
    assert sorted(row[:2] for row in masked_suggestions_df.collect()) == sorted(
        row[:2] for row in rows
    )


def test_new_pages_without_features_fall_back_to_largest_category(frame):
    rows = [
        revision(n, f"Old_{n}", "2005-01-01", category=[name])
        for n, name in enumerate(["Big", "Big", "Small"])
    ]
    rows += [
        revision(5, "Blank", "2008-01-01"),
        revision(6, "Linked", "2008-01-01", "Old_2", category=["Small"]),
    ]
    suggestions_df, _ = categories.suggest_categories(
        frame(rows * 2, REVISIONS), CUTOFF
    )
    assert sorted(map(tuple, suggestions_df.collect())) == [
        ("Blank", "Big", None),
        ("Linked", "Small", True),
    ]


def test_link_suggestions_are_eligible_and_beat_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    suggestions_df, hits = link_suggestions.suggest_links(
        read_table(spark, data_dir, "revisions"), CUTOFF
    )
    edges = set(
        connect_duckdb(data_dir).sql(f"FROM {simple_links(as_of())}").fetchall()
    )
    final_edges = set(
        connect_duckdb(data_dir)
        .sql(f"FROM {simple_links(as_of(cutoff='infinity'))}")
        .fetchall()
    )
    in_degree = Counter(dst for _, dst in edges)
    sources = {src for src, _ in edges}
    rows = suggestions_df.collect()
    pairs = {(row.src, row.dst) for row in rows}
    assert sorted(row[:2] for row in rows) == [
        (src, rank) for src in sorted(sources) for rank in range(1, 6)
    ]
    assert (
        len(pairs) == len(rows)
        and not pairs & edges
        and all(src != dst and dst in in_degree for src, dst in pairs)
    )

    ranked_targets = sorted(in_degree, key=lambda dst: (-in_degree[dst], dst))
    baseline = {
        (src, dst)
        for src in sources
        for dst in [d for d in ranked_targets if d != src and (src, d) not in edges][:5]
    }
    assert (
        hits
        == link_suggestions.HitCounts(
            len(pairs & final_edges), len(baseline & final_edges)
        )
        and hits.model > hits.baseline
    )


def test_link_suggestions_match_brute_force_top_k(spark, odd_dir, as_if_huge):
    state = link_suggestions.build_link_state(
        read_table(spark, odd_dir, "revisions"), parse_cutoff(CUTOFF)
    )
    weights = {"popular": 1.0, "mutual": 0.01, "backlink": 0.02, "former": 0.03}
    top_links_df = link_suggestions.predict_top_links(
        state, link_suggestions.most_linked_targets(state, 5), weights, 5
    )
    suggestions_by_src = defaultdict(list)
    for row in sorted(top_links_df.collect()):
        suggestions_by_src[row.src].append(row.dst)

    edges = connect_duckdb(odd_dir).sql(f"FROM {simple_links(as_of())}").fetchall()
    history_sql = f"(FROM revisions WHERE ts < '{CUTOFF}')"
    historical_edges = set(
        connect_duckdb(odd_dir).sql(f"FROM {simple_links(history_sql)}").fetchall()
    )
    graph = brute_force.graph_of(edges)
    in_degree = Counter(dst for _, dst in edges)
    assert suggestions_by_src.keys() == {src for src, _ in edges}
    top_outlinks = {
        page: sorted(graph[page], key=lambda dst: (-in_degree[dst], dst))[:5]
        for page in graph
    }
    for src, targets in suggestions_by_src.items():
        scores = {
            dst: in_degree[dst] / len(edges)
            + 0.01 * max(sum(dst in top_outlinks[link] for link in graph[src]) - 1, 0)
            + 0.02 * (src in graph[dst])
            + 0.03 * ((src, dst) in historical_edges)
            for dst in in_degree.keys() - {src, *graph[src]}
        }
        assert [scores[dst] for dst in targets] == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )


def test_candidates_with_one_common_neighbour_are_not_shuffled_as_pairs(spark, frame):
    rng = random.Random(0)
    titles = [f"Page{n}" for n in range(3000)]
    pages = [
        revision(n, title, "2005-01-01", rng.sample(titles, 10))
        for n, title in enumerate(titles)
    ]
    with shuffled(spark) as shuffle_metrics:
        candidates_df = link_suggestions.build_link_state(
            frame(pages, REVISIONS), parse_cutoff(CUTOFF)
        ).leads
    assert not candidates_df.filter("mutual > 0").isEmpty()
    assert shuffle_metrics["rows"] < 6 * 10 * len(pages)


def test_candidates_via_two_hubs_scale_linearly_with_link_count(frame):
    def count_candidates(size: int) -> int:
        hubs = [
            revision(-n, f"Hub{n}", "2005-01-01", [f"Target{i}" for i in range(size)])
            for n in (1, 2)
        ]
        pages = [
            revision(n, f"Page{n}", "2005-01-01", "Hub1 Hub2") for n in range(size)
        ]
        return link_suggestions.build_link_state(
            frame(hubs + pages, REVISIONS), parse_cutoff(CUTOFF)
        ).leads.count()

    assert count_candidates(400) == 2 * count_candidates(200)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (models.classify_edits, {"area_under_roc": 0.5}),
        (models.suggest_links, {"model_hits": 1, "baseline_hits": 1}),
        (models.suggest_categories, {"model_share": 1.0, "baseline_share": 0.0}),
    ],
)
def test_each_model_publishes_its_metrics(spark, frame, tmp_path, job, expected):
    rows = [
        revision(1, "A", "2005-01-01", "B"),
        revision(2, "B", "2005-01-01", "C", category=["L"]),
    ]
    rows += [
        revision(3, "A", "2008-01-01", "B C"),
        revision(9, "Other", "2005-01-01", category=["K"]),
    ]
    rows += [
        revision(4 + flag, f"New{flag}", "2008-01-01", "C", category=["L"], minor=flag)
        for flag in (False, True)
    ]
    frame(rows, REVISIONS).write.parquet(str(tmp_path / "log"))
    assert not job(
        spark, str(tmp_path / "log"), str(tmp_path / "out"), CUTOFF
    ).isEmpty()
    assert spark.read.parquet(
        str(tmp_path / "out" / "metrics")
    ).toArrow().to_pylist() == [expected]


@pytest.mark.parametrize("name", ["sample", "odd"])
def test_linked_pages_have_similar_unit_norm_embeddings(
    spark, data_root, odd_dir, name
):
    data_dir = odd_dir if name == "odd" else f"{data_root}/sf0.01"
    graph = brute_force.graph_of(
        connect_duckdb(data_dir).sql("FROM edge_list").fetchall()
    )
    vectors = {
        row.title: np.array(row.embedding)
        for row in estimates.page_embeddings(spark, data_dir).collect()
    }
    assert vectors.keys() == graph.keys()
    assert all(
        vector.shape == (16,) and np.linalg.norm(vector) == pytest.approx(1)
        for vector in vectors.values()
    )

    rng, pages = random.Random(0), list(graph)
    linked = {frozenset((src, dst)) for src in graph for dst in graph[src]}
    unlinked = {frozenset(rng.sample(pages, 2)) for _ in range(20_000)} - linked
    linked_similarities, unlinked_similarities = (
        [vectors[a] @ vectors[b] for a, b in pairs] for pairs in (linked, unlinked)
    )
    assert compute_auc(linked_similarities, unlinked_similarities) >= 0.8


def test_detects_injected_link_farm(spark, frame, data_root):
    # The link farm and its editor are synthetic.
    stubs = [f"Stub_{n}" for n in range(12)]
    farm_rows = [
        revision(
            -n,
            stub,
            utc("2008-05-01") + timedelta(minutes=n),
            "Shop",
            username="Farmer",
            word_count=9,
        )
        for n, stub in enumerate(stubs, start=1)
    ]
    null_editor_row = revision(-99, "Bystander", "2008-05-01", "Shop Shop Bystander")
    revisions_df = read_table(spark, f"{data_root}/sf0.01", "revisions")
    rows = link_farms.detect_link_farms(
        revisions_df.union(frame([*farm_rows, *farm_rows, null_editor_row], REVISIONS))
    ).collect()
    detected_rows = [row for row in rows if row.target == "Shop"]
    assert sorted(row.title for row in detected_rows) == sorted(stubs)
    assert {(row.editor, row.pages, row.flagged) for row in detected_rows} == {
        ("Farmer", 12, True)
    }
    assert detected_rows[0].suspicion == max(row.suspicion for row in rows)
    assert np.mean(list({row[:2]: row.flagged for row in rows}.values())) < 0.05


def test_farm_page_classifier_is_accurate_on_held_out_reviews(
    spark, data_root, tmp_path
):
    paths = [
        f"{data_root}/sf0.1/{name}.parquet"
        for name in ("patrolled_revisions", "page_reviews")
    ]
    rows = models.find_farm_pages(spark, *paths, str(tmp_path / "out")).collect()
    held_out_rows = [row for row in rows if row.held_out]
    probabilities_by_label = [
        [row.probability for row in held_out_rows if row.reviewed_as_farm is label]
        for label in (True, False)
    ]
    (auc,) = spark.read.parquet(str(tmp_path / "out" / "metrics")).first()
    assert (
        auc == pytest.approx(compute_auc(*probabilities_by_label), abs=0.01)
        and auc >= 0.85
    )
    assert 0.04 < np.mean([row.probability > 0.5 for row in rows]) < 0.12
