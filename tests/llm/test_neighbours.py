"""Test the blocked nearest-neighbour search against brute-force distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.compare import assert_same_rows
from tests.llm.made_up import add_input_noise


def make_embeddings_df(spark, vectors: dict):
    values = pa.array(
        [None if vector is None else list(vector) for vector in vectors.values()],
        pa.list_(pa.float64()),
    )
    return spark.createDataFrame(
        pa.table({"vec_id": pa.array(list(vectors), pa.int64()), "embedding": values})
    )


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_quantised_bounds_contain_exact_distances(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, dimensions)) * 10.0 ** rng.integers(-6, 7, (40, 1))
    lower, upper = QuantisedVectors(vectors).distance_bounds(QuantisedVectors(vectors))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert np.median((upper - lower) / (exact + 1e-300)) < 0.05


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    valid = {
        vec_id: rng.normal(size=8) * (1e6 if vec_id % 37 == 0 else 1)
        for vec_id in range(-20, 300)
    }
    valid |= {vec_id: valid[10] for vec_id in range(300, 460)}
    valid |= {
        vec_id: valid[20] + rng.normal(size=8) * 1e-9 for vec_id in range(460, 490)
    }
    valid |= {
        500: np.array([1.0, 2.0]),
        501: np.array([1.0, 3.0]),
        510: np.array([5.0]),
    }
    ones = [1.0] * 7
    invalid = {
        600: None,
        610: [],
        620: [0.0] * 8,
        630: [*ones, None],
        640: [*ones, np.nan],
        650: [*ones, -np.inf],
    }
    vectors_df = add_input_noise(make_embeddings_df(spark, valid | invalid), "vec_id")
    actual_df = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=7,
        block_rows=60,
        block_queries=20,
    )

    expected = []
    for query_id, query in valid.items():
        candidates = [
            (vec_id, vector)
            for vec_id, vector in valid.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (float(np.linalg.norm(vector - query)), vec_id)
            for vec_id, vector in candidates
            if query_id % 10 == 0
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:7], start=1)
        ]
    assert_same_rows(actual_df.collect(), expected)


def test_empty_queries_or_candidates_produce_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, {})
    vectors_df = make_embeddings_df(spark, {1: [1.0], 2: [2.0]})
    assert (
        nearest_neighbours(empty_df, vectors_df).isEmpty()
        and nearest_neighbours(vectors_df, empty_df).isEmpty()
    )
