"""Helpers for measuring shuffle writes in a local Spark session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_METRICS = {"rows": "shuffleRecordsWritten", "bytes": "shuffleBytesWritten"}


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the `rows` and `bytes` shuffled in the block, valid only after the block exits."""
    registry = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    shuffle_writes = Counter(
        {
            unit: -registry.counter(name).getCount()
            for unit, name in SHUFFLE_METRICS.items()
        }
    )
    yield shuffle_writes
    shuffle_writes.update(
        {
            unit: registry.counter(name).getCount()
            for unit, name in SHUFFLE_METRICS.items()
        }
    )


def measure_shuffle_per_iteration(
    spark: SparkSession, run: Callable[[int], DataFrame]
) -> Counter:
    """Return the additional rows and bytes `run` shuffles for three iterations compared with two."""
    with shuffled(spark) as two_iteration_metrics:
        run(2).collect()
    with shuffled(spark) as three_iteration_metrics:
        run(3).collect()
    return three_iteration_metrics - two_iteration_metrics
