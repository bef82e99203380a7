"""Read and write rank state as text, with one line of title, score and outbound links per page."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import TOKEN, parse_unsigned_double, tokens
from linkloom.sources.validation import InputCounts, counted, with_rejection_reason

REJECTION_REASONS = ("no_score", "bad_score")


def read_state_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the non-blank lines under `path`, with a rejection `reason` for malformed lines."""
    fields = F.col("fields")
    parsed = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(F.col("value").rlike(TOKEN))
        .select(
            F.col("_metadata.file_path").alias("file_path", metadata={}),
            F.col("value").alias("line_text"),
            tokens(F.col("value")).alias("fields"),
        )
        .withColumn("score", parse_unsigned_double(F.get(fields, 1)))
    )
    return with_rejection_reason(
        parsed,
        F.when(F.size(fields) < 2, "no_score").when(F.isnull("score"), "bad_score"),
    )


def to_rank_state(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert valid lines to (title, score, outlinks, *extra_cols). Titles are not deduplicated."""
    return lines.filter(F.isnull("reason")).selectExpr(
        "fields[0] AS title",
        "score",
        "slice(fields, 3, size(fields)) AS outlinks",
        *extra_cols,
    )


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Read (title, score, outlinks) from the text files under `path`, skipping malformed lines."""
    return to_rank_state(read_state_lines(spark, path))


@contextmanager
def open_rank_state(
    spark: SparkSession, path: str
) -> Iterator[tuple[DataFrame, InputCounts]]:
    """Yield a saved rank state and its accepted and rejected line counts, which are populated on exit."""
    with counted(
        read_state_lines(spark, path), REJECTION_REASONS, f"lines of {path}"
    ) as (lines, counts):
        yield to_rank_state(lines), counts


def write_rank_state(state: DataFrame, path: str) -> None:
    """Write `title<TAB>score links` lines. Scores round-trip without loss of precision."""
    score_and_links = F.concat_ws(" ", F.col("score").cast("string"), "outlinks")
    state.select(F.concat_ws("\t", "title", score_and_links)).write.text(path)
