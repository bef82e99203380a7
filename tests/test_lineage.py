"""Tests for cleanup of shuffle files and temporary tables after materialization."""

from __future__ import annotations

import time
from pathlib import Path

from linkloom.plans.lineage import FREE_SHUFFLES, store, temporary_tables
from linkloom.sources.folders import exists


def list_shuffle_files(spark) -> set[Path]:
    disk_block_manager = (
        getattr(spark._jvm, "org.apache.spark.SparkEnv")
        .get()
        .blockManager()
        .diskBlockManager()
    )
    return {
        file
        for local_dir in disk_block_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_store_removes_only_its_own_shuffle_files(spark):
    counts_df = spark.range(1000).selectExpr("id % 10 AS key").groupBy("key").count()
    initial_files = list_shuffle_files(spark)
    expected = sorted(counts_df.collect())
    active_files = list_shuffle_files(spark) - initial_files
    stored_df = store(counts_df)
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files(spark) - initial_files != active_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert active_files and list_shuffle_files(spark) - initial_files == active_files
    assert sorted(stored_df.collect()) == sorted(store(counts_df).collect()) == expected
    assert all(spark.conf.get(key) == "false" for key in FREE_SHUFFLES)


def test_only_persistent_tables_survive_context_exit(spark):
    with temporary_tables(spark):
        temp_df = store(spark.range(5))
        temp_files = temp_df.inputFiles()
        persistent_df = store(temp_df, lasting=True)
    assert persistent_df.count() == 5 and not any(
        exists(spark, file) for file in temp_files
    )
