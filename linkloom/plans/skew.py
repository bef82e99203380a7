"""Hot key detection, with skew-aware joins and top-k selection that spread hot keys across tasks.

Sampling only affects partitioning, never which rows are processed. It is based on row hashes,
so a retried task assigns every row to the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import cut, store_if_costly
from linkloom.session import get_shuffle_partitions

ROWS_PER_SPLIT_SETTING = "spark.linkloom.rowsPerPiece"
MIN_ROWS_PER_SPLIT = 10_000
# Caps the hot keys or split points per broadcast, and the splits per key. Beyond this limit, splits get larger.
MAX_SPLITS = 50_000
# A key sampled fewer times than this is not worth splitting.
MIN_SPLITS = 3
# Divisor applied to the split size for joins with high fan-out.
PAIRING_FACTOR = 50
# Caps the hash table or state that one task holds in memory.
MAX_ROWS_PER_PARTITION = 2_000_000


def get_rows_per_split(spark: SparkSession) -> int:
    """Return the target number of rows per split of a hot key.

    The default scales with the session's shuffle partition count to keep samples of very large inputs small.
    """
    default = max(MIN_ROWS_PER_SPLIT, 50 * get_shuffle_partitions(spark))
    return int(spark.conf.get(ROWS_PER_SPLIT_SETTING, str(default)))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for a non-adaptive shuffle, adjusting the session value for small or very large inputs."""
    num_splits = math.ceil(row_count / get_rows_per_split(spark))
    return max(
        2,
        min(get_shuffle_partitions(spark), num_splits),
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
    )


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame:
    """Return hot keys and their split counts (`_pieces`), estimated by sampling about one row per split."""
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64(*_get_non_float_columns(df)), 1)
        <= (2**63 - 1) // rows_per_split
    )
    num_splits = F.least(F.count("*"), F.lit(MAX_SPLITS)).cast("int").alias("_pieces")
    hot_keys = (
        df.filter(is_sampled)
        .groupBy(*keys)
        .agg(num_splits)
        .filter(F.col("_pieces") >= MIN_SPLITS)
    )
    return hot_keys.orderBy(F.desc("_pieces"), *keys).limit(MAX_SPLITS)


def add_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `_salt` column that distributes each hot key's rows across its splits."""
    salt = F.pmod(F.hash(*_get_non_float_columns(df)), F.coalesce("_pieces", F.lit(1)))
    return df.join(F.broadcast(hot_keys), list(keys), "left").select(
        *df.columns, salt.alias("_salt")
    )


def replicate_per_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each hot key's rows once per `_salt` value so they join with every split."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
    return df.join(F.broadcast(hot_keys), list(keys), "left").select(
        *df.columns, salts.alias("_salt")
    )


def balanced_join(
    facts: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `lookup` to skewed `facts`, where one join key may account for a large share of the distinct rows.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the facts.
    Otherwise, hot keys are salted, which also handles joins that adaptive execution cannot split, such as
    those against an aggregate on the same key. In that case `facts` is computed eagerly, and only once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    facts = store_if_costly(facts)
    hot_keys = _find_hot_keys(facts, keys, get_rows_per_split(facts.sparkSession))
    if hot_keys is None:
        return facts.join(lookup, keys, how)
    return (
        add_salt(facts, hot_keys, keys)
        .join(replicate_per_salt(lookup, hot_keys, keys), [*keys, "_salt"], how)
        .drop("_salt")
    )


def pairing_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner equi-join, where the cost per key is the product of its row counts on both sides.

    Input size is a poor predictor of that cost, so hot keys are salted into small splits. The join
    strategy and partition count are fixed to stop Spark from coalescing the splits.
    """
    spark = left.sparkSession
    left = store_if_costly(left)
    hot_keys = _find_hot_keys(
        left, [key], max(1, get_rows_per_split(spark) // PAIRING_FACTOR)
    )
    if hot_keys is None:
        return left.repartition(get_shuffle_partitions(spark), key).join(
            right.hint("merge"), key
        )
    salted_left = add_salt(left, hot_keys, [key]).repartition(
        get_shuffle_partitions(spark), key, "_salt"
    )
    return salted_left.join(
        replicate_per_salt(right, hot_keys, [key]).hint("merge"), [key, "_salt"]
    ).drop("_salt")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`.

    Spark applies the limit before and after the shuffle, so each map task shuffles at most `n` rows
    per group, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_cols, 1).drop("place")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame | None:
    hot_keys = cut(estimate_hot_keys(df, keys, rows_per_split))
    return None if hot_keys.isEmpty() else hot_keys


def _get_non_float_columns(df: DataFrame) -> list[str]:
    """Return the columns to hash, excluding floats because their sums can differ in the last bit when recomputed."""
    return [name for name, dtype in df.dtypes if dtype not in ("float", "double")]


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold > 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
