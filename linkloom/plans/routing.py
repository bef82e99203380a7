"""Partition an edge table once and reuse it for iterative message passing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import checkpoint_with_metrics, store_with_metrics
from linkloom.plans.skew import (
    replicate_per_salt,
    estimate_hot_keys,
    choose_partition_count,
    get_rows_per_split,
    add_salt,
)
from linkloom.session import session_settings

# Up to this many splits, processing a source in one task is faster than starting an extra stage for salting.
SALTING_THRESHOLD_SPLITS = 10

LOOP_SETTINGS = {
    # Every iteration uses the same co-partitioned plan. Adaptive query execution (AQE) would replan
    # each stage, and its checkpoints lose their partitioning metadata.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # With these disabled, all iterations generate the same code, which is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # The JVM does not JIT-compile longer methods, which iterations with many columns would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges partitioned by source. `group` lists the columns that identify independent graphs."""

    edges: DataFrame
    group: Sequence[str]
    hot_sources: DataFrame | None

    def sources(self) -> DataFrame:
        """Return the `title` of every page that has an outbound edge."""
        return self.edges.select(*self.group, F.col("src").alias("title")).distinct()

    def send(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge with the row of `state` whose `title` is the edge's source.

        The edges are not shuffled. State that was just aggregated by target also avoids a shuffle,
        unless it must be replicated across the salt buckets of a hot source.
        """
        join_keys = [*self.group, "src"]
        state = state.withColumnRenamed("title", "src")
        if self.hot_sources is not None:
            state = replicate_per_salt(state, self.hot_sources, join_keys)
            join_keys.append("_salt")
        return self.edges.join(state.hint("shuffle_hash"), join_keys, how)


@contextmanager
def routed(
    edges: DataFrame, group: Sequence[str] = (), load: int = 1
) -> Iterator[PartitionedEdges]:
    """Partition and cache `edges` (src, dst, ...) for iteration. Checkpoint the result before exiting the context.

    A `weight` column is normalized to `share`, the edge's fraction of its source's total weight, or
    null if that total is 0. The cache is backed by a checkpoint, so executor loss triggers a re-read
    rather than recomputing the edges. `load` is the approximate number of state rows joined to each
    edge per iteration, and is used to size the partitions.
    """
    spark = edges.sparkSession
    edges, metrics = checkpoint_with_metrics(edges, count=F.count("*"))
    num_partitions = choose_partition_count(spark, metrics["count"] * load)
    with session_settings(
        spark, {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
    ):
        hot_sources = _find_hot_sources(edges, group, metrics["count"], num_partitions)
        partitioned_df = (
            _partition_by_source(edges, group)
            if hot_sources is None
            else _partition_by_salted_source(edges, group, hot_sources)
        )
        partitioned_df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield PartitionedEdges(partitioned_df, group, hot_sources)
        finally:
            partitioned_df.unpersist()


def _find_hot_sources(
    edges: DataFrame, group: Sequence[str], edge_count: int, num_partitions: int
) -> DataFrame | None:
    """Return the sources to salt, or None if none is large enough to justify a second shuffle per iteration."""
    rows_per_split = get_rows_per_split(edges.sparkSession)
    skew_threshold = max(
        SALTING_THRESHOLD_SPLITS * rows_per_split, edge_count / num_partitions / 2
    )
    if edge_count <= skew_threshold:
        return None
    # Use Parquet because a checkpoint retains its sort order, and Spark matches a sorted checkpoint to a
    # cached plan only once per query. All other chained iterations would then reshuffle the edges.
    hot_sources, metrics = store_with_metrics(
        estimate_hot_keys(edges, [*group, "src"], rows_per_split),
        pieces=F.max("_pieces"),
    )
    return (
        hot_sources
        if (metrics["pieces"] or 0) * rows_per_split > skew_threshold
        else None
    )


def _partition_by_source(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    partitioned_df = edges.repartition(*group, "src")
    if "weight" not in edges.columns:
        return partitioned_df
    total_weight = F.sum("weight").over(Window.partitionBy(*group, "src"))
    return partitioned_df.withColumn(
        "share", F.try_divide("weight", total_weight)
    ).drop("weight")


def _partition_by_salted_source(
    edges: DataFrame, group: Sequence[str], hot_sources: DataFrame
) -> DataFrame:
    partitioned_df = add_salt(edges, hot_sources, [*group, "src"]).repartition(
        *group, "src", "_salt"
    )
    if "weight" not in edges.columns:
        return partitioned_df
    total_weights = edges.groupBy(*group, F.col("src").alias("title")).agg(
        F.sum("weight").alias("total")
    )
    with_totals = PartitionedEdges(partitioned_df, group, hot_sources).send(
        total_weights
    )
    return with_totals.withColumn("share", F.try_divide("weight", "total")).drop(
        "weight", "total"
    )
