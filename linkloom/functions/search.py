"""Binary search in a sorted array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bisect_right(
    df: DataFrame, output_col: str, items: Column, value: Column, max_length: int
) -> DataFrame:
    """Add `output_col` with the number of elements <= `value` in the ascending array `items`.

    The search is unrolled into one projection per step. A higher-order function would fall out of
    whole-stage codegen, and the array would then be copied for every row.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        candidate = F.col(output_col) + 2**bit
        df = df.withColumn(
            output_col,
            F.when(F.get(items, candidate - 1) <= value, candidate).otherwise(
                F.col(output_col)
            ),
        )
    return df
