"""Read and write published scores as text lines of title and score, sorted by score or sharded by title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import tokens
from linkloom.plans.lineage import cut
from linkloom.plans.ordered import OrderedGroups

DEFAULT_SHARDS = 80


def write_ordered(scores: DataFrame, path: str) -> None:
    """Write `title score` lines, globally sorted by descending score with ties broken by title."""
    scores.orderBy(F.desc("score"), "title").select(_format_line(" ")).write.text(path)


def write_sharded(scores: DataFrame, path: str, shards: int = DEFAULT_SHARDS) -> None:
    """Write `title<TAB>score` lines to one file per shard, hash-partitioned and sorted by title."""
    lines = (
        scores.repartition(shards, "title")
        .sortWithinPartitions("title")
        .select(_format_line("\t"))
    )
    lines.write.option("maxRecordsPerFile", 0).text(path)


def read_scores(spark: SparkSession, path: str, *extra_cols: Column) -> DataFrame:
    """Read (*extra_cols, title, score) from either layout. `extra_cols` may reference file metadata."""
    return spark.read.text(path).select(*extra_cols, *_parse_fields())


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read (line_no, title, score), numbering lines across all files in file name order."""
    return _read_numbered_lines(spark, path, F.lit(0)).select(
        "line_no", "title", "score"
    )


def read_sharded(spark: SparkSession, path: str) -> DataFrame:
    """Read (title, score, shard_no, line_no), numbering lines within each shard's file."""
    shard_no = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")
    return _read_numbered_lines(spark, path, shard_no).select(
        "title", "score", "shard_no", "line_no"
    )


def _format_line(separator: str) -> Column:
    return F.concat_ws(separator, "title", F.col("score").cast("string"))


def _parse_fields() -> list[Column]:
    fields = tokens(F.col("value"))
    return [
        F.get(fields, 0).alias("title"),
        F.get(fields, 1).cast("double").alias("score"),
    ]


def _read_numbered_lines(spark: SparkSession, path: str, shard_no: Column) -> DataFrame:
    # A single task reads each block sequentially, so its row ids increase in line order. The ids depend
    # on the scan's partitioning, so materialize them before multiple branches of the plan read them.
    lines = cut(
        spark.read.text(path).select(
            *_parse_fields(),
            shard_no.alias("shard_no"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    lines_by_shard = OrderedGroups(
        lines, ["shard_no"], ["file_name", "file_block_start", "row_id"]
    )
    return lines_by_shard.annotate(position=True).withColumnRenamed(
        "position", "line_no"
    )
