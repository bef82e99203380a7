"""Truncate lineage with checkpoints or Parquet tables. Both use shared storage to survive executor loss."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.session import session_settings, get_shared_dir, new_scratch_path
from linkloom.sources.folders import remove_at_exit, remove_scratch

Step = Callable[[DataFrame], DataFrame]

# Checkpoint interval. Higher values run fewer jobs; lower values limit planning time and recomputation on failure.
STEPS_PER_CUT = 5
# Plan nodes that shuffle or run Python, and so should not be recomputed.
COSTLY_NODE = re.compile(
    r"(?m)^[ :+-]*(Join|Aggregate|Window|Sort|Repartition|\w*(Python|Pandas|Arrow))"
)
# Shuffle files are not reused after a write completes, but Spark would keep them until its next garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def cut(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with an eager, reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize `rows` as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size statistics.
    Iterative self-joins need these statistics, or the size estimate is squared on every iteration.
    Upstream shuffle files are freed immediately. Set `lasting` to exempt the table from `temporary_tables` cleanup.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    with session_settings(spark, FREE_SHUFFLES):
        rows.write.parquet(path)
    remove_at_exit(spark, path)
    if not lasting:
        _temporary_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_if_costly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse if the plan shuffles or runs Python."""
    return (
        store(rows)
        if COSTLY_NODE.search(rows._jdf.queryExecution().optimizedPlan().toString())
        else rows
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored in this context on exit. Checkpoint any result with `cut` before exiting."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            remove_scratch(spark, path)


def checkpoint_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute aggregate metrics in the same job."""
    return _materialize_with_metrics(cut, rows, metric_exprs)


def store_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` with `store` and compute aggregate metrics in the same job."""
    return _materialize_with_metrics(store, rows, metric_exprs)


def chain(state: DataFrame, step: Step, times: int = STEPS_PER_CUT) -> DataFrame:
    """Lazily apply `step` for `times` iterations."""
    for _ in range(times):
        state = step(state)
    return state


def iterate(state: DataFrame, step: Step, times: int) -> DataFrame:
    """Run `step` a fixed number of times, checkpointing periodically and at the end."""
    for completed_steps in range(0, times, STEPS_PER_CUT):
        state = cut(chain(state, step, min(STEPS_PER_CUT, times - completed_steps)))
    return state


def iterate_while(state: DataFrame, step: Step, unfinished: Column) -> DataFrame:
    """Run `step` until the aggregate condition `unfinished` is no longer true.

    Convergence is only checked at checkpoints, so `step` must be a no-op once the fixed point is reached.
    """
    while True:
        state, metrics = checkpoint_with_metrics(
            chain(state, step), unfinished=unfinished
        )
        if not metrics["unfinished"]:
            return state


def _materialize_with_metrics(
    save: Step, rows: DataFrame, metric_exprs: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized_df = save(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return materialized_df, observation.get
