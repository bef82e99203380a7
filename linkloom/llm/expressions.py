"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace into an array of non-empty words."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for use in `body`; Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]
