"""Restore job input files from the tables they were archived in."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.sources import folders


def unpack_dump(chunks: DataFrame, path: str, compression: str = "none") -> None:
    """Write `dump_text` chunks as dump files, with a blank line between chunks."""
    text = F.concat(F.lit("\n"), "dump_text")
    non_empty_chunks = chunks.filter(F.col("dump_text") != "")
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    if len(chunks.inputFiles()) < parallelism:
        non_empty_chunks = non_empty_chunks.repartition(parallelism, "chunk_id")
    non_empty_chunks.select(text).write.text(path, compression=compression)


def unpack_state(lines: DataFrame, path: str, num_partitions: int = 4) -> None:
    """Write `line_text` rows as state files, hash-partitioned into subdirectories by `file_path`."""
    partition_col = F.pmod(F.xxhash64("file_path"), F.lit(num_partitions)).alias(
        "folder"
    )
    lines.filter(F.isnotnull("line_text")).select(
        partition_col, "line_text"
    ).write.partitionBy("folder").text(path)


def unpack_feed(feed: DataFrame, path: str, num_files: int) -> None:
    """Write feed rows as Parquet files that a file stream picks up in `published_at` order."""
    spark = feed.sparkSession
    feed.repartitionByRange(num_files, "published_at", "rev_id").write.parquet(path)
    file_names = folders.list_names(spark, path)
    start_seconds = int(time.time()) - len(file_names)
    for mtime_seconds, file_name in enumerate(file_names, start=start_seconds):
        folders.set_modification_time(
            spark, f"{path}/{file_name}", mtime_seconds * 1000
        )
