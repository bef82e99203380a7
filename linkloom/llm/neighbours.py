"""Exact k-nearest-neighbour search using a block matrix join over 8-bit quantised vectors.

Queries and rows are hash-partitioned into blocks, and each pair of blocks forms a tile. Within a tile,
an integer matrix product estimates all distances. By the triangle inequality, an estimate is off by at
most the sum of the two vectors' quantisation errors, so only pairs that could still be in a query's top k
are rescored from the original vectors. Per-tile results are merged with a heap. No true neighbour is missed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.corpus import deduplicate_by_id

NEIGHBOURS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
MAX_QUANTISED_VALUE = 127
# Number of queries per matrix multiplication, which limits memory use per tile.
QUERIES_PER_MATMUL = 128
# Tolerance for floating-point rounding in the distance bounds, relative to the vector norms.
ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` nearest neighbours, excluding self-matches.

    Both inputs need `vec_id` and `embedding`. `score` is the double-precision Euclidean distance between
    the original vectors, and ties are broken by smallest `vec_id`. Vectors that are null, empty, all zero
    or contain a null or non-finite component are ignored, and only vectors of equal dimension are compared.
    Rows with a null id are dropped, rows are deduplicated by id, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_row_blocks = max(1, math.ceil(vectors.count() / block_rows))
    tile_keys = ("dimensions", "query_block", "row_block")
    left = queries.withColumn(
        "query_block", _assign_block(num_query_blocks)
    ).withColumn("row_block", _explode_block_ids(num_row_blocks))
    right = vectors.withColumn("row_block", _assign_block(num_row_blocks)).withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    )
    tile_results = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(
            lambda tile_queries, tile_rows: _search_tile(tile_queries, tile_rows, k),
            NEIGHBOURS_SCHEMA,
        )
    )
    merged = (
        tile_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_tile_results, k), NEIGHBOURS_SCHEMA)
    )
    ranked = merged.select(
        "query_id", "scores", F.posexplode("vec_ids").alias("place", "vec_id")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
    )


class QuantisedVectors:
    """Vectors quantised to 8-bit codes, with a scale and a quantisation error bound per vector."""

    def __init__(self, vectors: np.ndarray):
        self.scales = np.maximum(
            np.abs(vectors).max(axis=1) / MAX_QUANTISED_VALUE, np.finfo(float).tiny
        )
        self.codes = np.rint(vectors / self.scales[:, None]).astype(np.int8)
        dequantised = self.codes * self.scales[:, None]
        self.squares = np.square(dequantised).sum(axis=1)
        self.errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + ROUNDING_TOLERANCE * np.sqrt(self.squares)

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return matrices of lower and upper bounds on the true pairwise distances to the vectors in `other`."""
        # Floating-point matmul is faster than integer matmul, and exact as long as the sums fit in the mantissa.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        dot_products = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        )
        squared_distances = (
            self.squares[:, None]
            + other.squares
            - dot_products * (2 * self.scales[:, None]) * other.scales
        )
        estimates = np.sqrt(np.maximum(squared_distances, 0))
        errors = self.errors[:, None] + other.errors
        return estimates - errors, estimates + errors


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
    )
    valid_vectors = deduplicate_by_id(df, "vec_id", "embedding").filter(is_valid)
    return valid_vectors.withColumn("dimensions", F.size("embedding"))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not rows.num_rows:
        return NEIGHBOURS_ARROW_SCHEMA.empty_table()
    row_ids = rows["vec_id"].to_numpy()
    row_vectors = _to_embedding_matrix(rows)
    # Distances are translation-invariant, and centring the vectors reduces quantisation error.
    centroid = row_vectors.mean(axis=0)
    quantised_rows = QuantisedVectors(row_vectors - centroid)
    kth = min(k, len(row_ids)) - 1
    results = []
    for start in range(0, queries.num_rows, QUERIES_PER_MATMUL):
        query_batch = queries.slice(start, QUERIES_PER_MATMUL)
        query_ids = query_batch["vec_id"].to_numpy()
        query_vectors = _to_embedding_matrix(query_batch)
        lower, upper = QuantisedVectors(query_vectors - centroid).distance_bounds(
            quantised_rows
        )
        is_self_match = query_ids[:, None] == row_ids
        upper[is_self_match] = np.inf
        is_pruned = is_self_match | (
            lower > np.partition(upper, kth, axis=1)[:, kth, None]
        )
        for query_id, vector, is_candidate in zip(query_ids, query_vectors, ~is_pruned):
            ids = row_ids[is_candidate]
            scores = np.sqrt(np.square(row_vectors[is_candidate] - vector).sum(axis=1))
            top_k = np.lexsort((ids, scores))[:k]
            results.append(
                {"query_id": query_id, "vec_ids": ids[top_k], "scores": scores[top_k]}
            )
    return pa.Table.from_pylist(results, NEIGHBOURS_ARROW_SCHEMA)


def _merge_tile_results(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    merged = (
        _select_top_k(query_id, tile_results, k)
        for query_id, tile_results in groupby(rows, lambda row: row["query_id"])
    )
    while chunk := list(islice(merged, 1024)):
        yield pa.RecordBatch.from_pylist(chunk, NEIGHBOURS_ARROW_SCHEMA)


def _select_top_k(query_id: int, tile_results: Iterator[dict], k: int) -> dict:
    """Merge a query's sorted per-tile results using a max-heap of size `k`."""
    heap: list[tuple[float, int]] = []
    for result in tile_results:
        for score, vec_id in zip(result["scores"], result["vec_ids"]):
            if len(heap) < k:
                heapq.heappush(heap, (-score, -vec_id))
            elif heapq.heappushpop(heap, (-score, -vec_id))[1] == -vec_id:
                break
    top_k = sorted(heap, reverse=True)
    return {
        "query_id": query_id,
        "vec_ids": [-vec_id for _, vec_id in top_k],
        "scores": [-score for score, _ in top_k],
    }
