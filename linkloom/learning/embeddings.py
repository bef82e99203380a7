"""Low-dimensional page embeddings that place linked pages close together.

Random vectors are smoothed over the neighbours for a few iterations (Chen et al., "Fast and Accurate
Network Embeddings via Very Sparse Random Projection", 2019). Each iteration is one shuffle with
map-side aggregation, and the model stays distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edges import build_bidirectional_edges
from linkloom.operators.ranking import validate_iterations
from linkloom.plans.lineage import iterate
from linkloom.plans.routing import routed

# A page's weight decays with this power of its degree, so that hubs don't collapse all embeddings to one point.
HUB_DISCOUNT = 0.3
# Weight of the initial random vector added back after each iteration. Smoothing alone would make the
# leaves of a hub, which are not linked to each other, more similar than any linked pair.
RESTART_PROBABILITY = 0.3


def page_embeddings(
    edges: DataFrame, dimensions: int = 16, passes: int = 5, seed: int = 0
) -> DataFrame:
    """Return (title, embedding) with L2-normalised vectors, treating links as undirected."""
    validate_iterations(passes)
    dim_cols = [f"x{i}" for i in range(dimensions)]
    norm_expr = f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)})"
    # Uniform hashes, scaled so that the random vector's expected norm is about RESTART_PROBABILITY.
    scale = RESTART_PROBABILITY / math.sqrt(dimensions / 3) / 2**63
    noise = {
        dim: f"xxhash64({seed:d}, '{dim}', title) * {scale!r}D" for dim in dim_cols
    }
    target = F.col("dst").alias("title")
    aggregates = [
        F.count("*").alias("degree"),
        *(F.expr(f"sum({dim} * pull) AS {dim}") for dim in dim_cols),
    ]
    with routed(build_bidirectional_edges(edges).select("src", "dst")) as graph:

        def smooth(vectors: DataFrame) -> DataFrame:
            weighted = vectors.selectExpr(
                "*", f"1 / ({norm_expr} * pow(degree, {HUB_DISCOUNT})) AS pull"
            )
            summed = graph.send(weighted).groupBy(target).agg(*aggregates)
            return summed.selectExpr(
                "title",
                "degree",
                *(f"{dim} + {noise[dim]} AS {dim}" for dim in dim_cols),
            )

        degrees = graph.edges.groupBy(F.col("src").alias("title")).agg(
            F.count("*").alias("degree")
        )
        vectors = iterate(
            degrees.selectExpr("*", *(f"{noise[dim]} AS {dim}" for dim in dim_cols)),
            smooth,
            passes,
        )
    unit_vector = (
        f"array({', '.join(f'{dim} / length' for dim in dim_cols)}) AS embedding"
    )
    return vectors.selectExpr("*", f"{norm_expr} AS length").selectExpr(
        "title", unit_vector
    )
