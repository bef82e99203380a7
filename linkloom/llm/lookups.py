"""Bounded-size lookup structures for a keyed table, safe to broadcast at any scale.

Word and n-gram frequencies are heavily skewed. A map-side lookup of the most frequent keys (the head)
removes most of the rows and the skew from the join on the remaining keys (the tail), and a Bloom filter
prunes most missing keys before that join. Neither optimisation affects results. Keys are 64-bit hashes
in a column named `key`.
"""

from __future__ import annotations

import pickle
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.lineage import store
from linkloom.plans.skew import balanced_join

HEAD_KEYS_SETTING = "spark.linkloom.llm.headKeys"
DEFAULT_HEAD_KEYS = 1 << 20
# A Bloom filter has at most this many 64-bit cells (32 MB) and targets four keys per cell.
MAX_FILTER_CELLS = 1 << 22
KEYS_PER_CELL = 4
# Each shift selects six bits of the key, used as a bit index into its cell.
FILTER_SHIFTS = (40, 46, 52, 58)


class KeyTable:
    """An in-memory lookup table of numeric column arrays, indexed by the keys' leading bits."""

    def __init__(self, rows: pa.Table):
        columns = {name: rows[name].to_numpy() for name in rows.column_names}
        keys = columns.pop("key").view(np.uint64)
        order = np.argsort(keys)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._directory = np.searchsorted(
            keys[order] >> self._shift, np.arange(1 << prefix_bits, dtype=np.uint64)
        )
        self._directory = self._directory.astype(np.int32)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._columns = {
            name: np.append(values[order], values.dtype.type(0))
            for name, values in columns.items()
        }

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index, or -1 if it is missing."""
        indices = self._directory[(keys >> self._shift).view(np.int64)].astype(np.int64)
        probed_keys = self._keys[indices]
        pending = np.flatnonzero(probed_keys < keys)
        while pending.size:
            indices[pending] += 1
            probed_keys[pending] = self._keys[indices[pending]]
            pending = pending[probed_keys[pending] < keys[pending]]
        return np.where(probed_keys == keys, indices, -1)

    def values(self, column: str, indices: np.ndarray) -> np.ndarray:
        """Return a column's values at the row indices from `find`, with 0 for missing keys (index -1)."""
        return self._columns[column][indices]


class KeyFilter:
    """A blocked Bloom filter. Past its size limit, false positives increase but false negatives never occur."""

    def __init__(self, table: DataFrame):
        num_cells = min(
            MAX_FILTER_CELLS, 1 << (table.count() // KEYS_PER_CELL).bit_length()
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
        cells = (
            table.groupBy(F.expr(f"key & {num_cells - 1} AS cell"))
            .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        self._cells = np.zeros(num_cells, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        cells = self._cells[keys & (len(self._cells) - 1)]
        present = np.ones(len(keys), np.int64)
        for shift in FILTER_SHIFTS:
            present &= cells >> ((keys >> shift) & 63)
        return present.astype(bool)


def collect_head(table: DataFrame) -> KeyTable:
    """Collect the rows with the highest `count`, up to the session's `HEAD_KEYS_SETTING` limit."""
    return KeyTable(table.filter(head_predicate(table)).toArrow())


def head_predicate(
    table: DataFrame, default_capacity: int = DEFAULT_HEAD_KEYS
) -> Column:
    """Return a predicate on `count` selecting the top rows, up to `HEAD_KEYS_SETTING` (or `default_capacity` if unset)."""
    capacity = int(
        table.sparkSession.conf.get(HEAD_KEYS_SETTING, str(default_capacity))
    )
    level = F.floor(4 * F.log2("count"))
    min_level = float("inf")
    for row in sorted(
        table.groupBy(level.alias("level")).count().collect(), reverse=True
    ):
        capacity -= row["count"]
        min_level = row.level if capacity >= 0 else min_level
    return level >= min_level


def add_tail_sums(
    partial_sums: DataFrame, table: DataFrame, **terms: Column
) -> DataFrame:
    """Add the contributions of tail keys (those not in the head) to per-document partial sums.

    `partial_sums` has `doc_id` and an array of those keys in `tail`. For each key found in `table`, every
    expression in `terms` is evaluated on the matching row and added to the column of the same name.
    """
    partial_sums = store(partial_sums)
    values = table.select("key", *(term.alias(name) for name, term in terms.items()))
    matched = balanced_join(
        partial_sums.select("doc_id", F.explode("tail").alias("key")), values, "key"
    )
    tail_sums = matched.groupBy("doc_id").agg(
        F.struct(*(F.sum(name).alias(name) for name in terms)).alias("rest")
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0)) for name in terms
    }
    return (
        partial_sums.drop("tail")
        .join(tail_sums, "doc_id", "left")
        .withColumns(totals)
        .drop("rest")
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value along with its class definitions, which may not be installed on executors."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled:
    def __init__(self, data: bytes):
        self._data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._data,)
