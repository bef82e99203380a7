"""Tests for versioned and append-only tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkloom.session import session_settings
from linkloom.sources import versioned
from linkloom.sources.append_only import AppendOnlyTable
from linkloom.sources.tables import SCORES

CHANGES_SCHEMA = f"{SCORES}, deleted boolean"


@pytest.fixture
def table(spark, tmp_path):
    return versioned.VersionedTable(spark, str(tmp_path / "table"), SCORES, ["title"])


def rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_merge_upserts_deletes_and_compacts(table, frame, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    assert table.latest() is None and rows(table) == []
    table.merge(frame([("A", 1.0), ("B", 1.0)], SCORES))
    table.merge(
        frame(
            [("A", None, True), ("C", 2.0, False), ("Unknown", None, True)],
            CHANGES_SCHEMA,
        )
    )
    assert rows(table) == [("B", 1.0), ("C", 2.0)]
    table.merge(frame([("A", 3.0, False), ("C", None, True)], CHANGES_SCHEMA))
    assert rows(table) == [("A", 3.0), ("B", 1.0)] and table.superseded_folders() == []
    table.merge(frame([("B", 4.0)], SCORES))
    assert rows(table) == [("A", 3.0), ("B", 4.0)]
    assert table.latest().is_whole and len(table.superseded_folders()) == 4


@pytest.mark.parametrize("write", ["replace", "merge"])
def test_failed_write_leaves_previous_version_readable(spark, table, frame, write):
    table.replace(frame([("A", 1.0)], SCORES))
    previous_version_df = table.read()
    failing_df = spark.range(4).select(
        F.lit("A").alias("title"),
        F.expr("if(id = 3, raise_error('stop'), 9D) AS score"),
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert rows(table) == [("A", 1.0)]
    getattr(table, write)(frame([("A", 2.0)], SCORES))
    assert rows(table) == [("A", 2.0)] and previous_version_df.first().score == 1.0


def test_each_key_is_appended_once(spark, frame, tmp_path):
    log_table = AppendOnlyTable(spark, str(tmp_path / "log"), SCORES, ["title"])
    assert rows(log_table) == []
    for batch in (
        [("B", 1.0), ("D", 1.0)],
        [],
        [("A", 2.0), ("B", 2.0), ("C", 2.0)],
        [("D", 3.0)],
    ):
        log_table.insert_new(frame(batch, SCORES))
    assert rows(log_table) == [("A", 2.0), ("B", 1.0), ("C", 2.0), ("D", 1.0)]


def test_batch_with_very_late_key_scans_only_affected_partitions(spark, tmp_path):
    log_table = AppendOnlyTable(
        spark, str(tmp_path / "log"), "id bigint", ["id"], ids_per_folder=1000
    )
    log_table.insert_new(spark.range(19_500))
    # Add corrupt files to the partitions that should be pruned, so scanning any of them fails.
    corrupt_paths = [
        tmp_path / "log" / f"id_range={id_range}" / "unreadable.parquet"
        for id_range in range(1, 19)
    ]
    for path in corrupt_paths:
        path.write_bytes(b"no table")
    log_table.insert_new(spark.range(19_400, 20_100).union(spark.range(5, 6)))
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert rows(log_table) == [(row_id,) for row_id in range(20_100)]


def test_lookups_prune_partitions_and_small_merges_do_not_rewrite_table(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 1)
    table = versioned.VersionedTable(
        spark, str(tmp_path), SCORES, ["title"], for_lookups=True
    )
    with session_settings(spark, {versioned.ROWS_PER_PART_SETTING: 1000}):
        table.replace(
            spark.range(30_000).selectExpr("string(id) AS title", "1D AS score")
        )
    for change in (("1", 2.0, False), ("2", None, True), ("New", 3.0, False)):
        table.merge(frame([change], CHANGES_SCHEMA))
    matched_df = table.rows_for(
        frame([("1",), ("2",), ("29999",), ("New",)], "title string")
    )
    assert sorted(map(tuple, matched_df.collect())) == [
        ("1", 2.0),
        ("29999", 1.0),
        ("New", 3.0),
    ]
    assert (
        len(matched_df.inputFiles()) <= 5
        and len(table.read().inputFiles()) == 31
        and table.read().count() == 30_000
    )
    assert (
        len(list(tmp_path.glob("*-whole"))) == 1
        and len(table.superseded_folders()) == 4
    )
