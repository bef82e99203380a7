"""Queries that load raw files into tables and merge new revisions into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import join_with_spaces
from linkloom.jobs import loading, maintenance, numbering
from linkloom.queries.common import prepare_dump_dir, prepare_state_dir
from linkloom.session import new_scratch_path
from linkloom.sources.archive import unpack_dump
from linkloom.sources.dump import (
    split_chunks_into_records,
    parse_revisions,
    read_records,
    write_dump,
)
from linkloom.sources.tables import LIST_COLUMNS, REVISIONS, read_table, write_table


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the dump into a mix of plain-text and gzip files and return each complete record."""
    chunks = read_table(spark, data_dir, "dump_chunks")
    path = new_scratch_path(spark, "dump")
    should_compress = F.xxhash64("file_name") < 0
    unpack_dump(chunks.filter(should_compress), f"{path}/packed", compression="gzip")
    unpack_dump(chunks.filter(~should_compress), f"{path}/plain")
    return read_records(spark, path).select(
        "record_text", F.size(F.split("record_text", "\n")).alias("line_count")
    )


def load_revision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump once into a typed table with all fields, returning arrays as space-separated strings."""
    table_path = new_scratch_path(spark, "revisions")
    loading.load_dump(spark, prepare_dump_dir(spark, data_dir), table_path)
    return (
        spark.read.schema(REVISIONS)
        .parquet(table_path)
        .withColumns({name: join_with_spaces(name) for name in LIST_COLUMNS})
    )


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the revision log as dump files for jobs that read that format, then parse them back."""
    path = new_scratch_path(spark, "dump")
    write_dump(read_table(spark, data_dir, "revisions"), path)
    revisions = parse_revisions(read_records(spark, path))
    return revisions.select(
        "rev_id", "title", "ts", join_with_spaces("main").alias("outlinks"), "minor"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed dump records with their source chunk and rejection reason."""
    table_path = new_scratch_path(spark, "quarantine")
    loading.quarantine_records(
        split_chunks_into_records(read_table(spark, data_dir, "dump_chunks")),
        table_path,
    )
    return spark.read.schema(
        "chunk_id bigint, file_name string, reason string, record_text string"
    ).parquet(table_path)


def merge_dump_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump into a copy of the revision log and flag the inserted revisions."""
    table_path = new_scratch_path(spark, "log")
    existing = write_table(
        read_table(spark, data_dir, "revisions").distinct(), table_path
    )
    loading.merge_dump(spark, prepare_dump_dir(spark, data_dir), table_path)
    origins = existing.selectExpr("rev_id", "'stored' AS origin")
    return (
        spark.read.schema(REVISIONS)
        .parquet(table_path)
        .selectExpr("rev_id", "title", "ts", "bigint(size(main)) AS link_count")
        .join(origins, "rev_id", "left")
        .fillna({"origin": "inserted"})
    )


def upsert_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the latest-revision snapshot in daily batches and return each page's change type."""
    table = maintenance.snapshot_table(spark, new_scratch_path(spark, "snapshot"))
    maintenance.initialise_snapshot(table, read_table(spark, data_dir, "revisions"))
    initial_snapshot = table.read().selectExpr("title", "rev_id AS started_id")
    maintenance.upsert_daily(table, read_table(spark, data_dir, "revision_feed"))
    is_unchanged = F.col("rev_id") == F.col("started_id")
    change_kind = (
        F.when(F.isnull("started_id"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    joined = table.read().join(initial_snapshot, "title", "left")
    return joined.select(
        "title",
        "rev_id",
        "ts",
        join_with_spaces("main").alias("outlinks"),
        change_kind.alias("change_kind"),
    )


def merge_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a link table built from the revision log and label each link as kept, added or removed."""
    table = maintenance.LinkTable(spark, new_scratch_path(spark, "links"))
    table.start(read_table(spark, data_dir, "revisions"))
    table.merge(read_table(spark, data_dir, "revision_feed"))
    changes = table.change_log.read().drop("rev_id")
    return (
        table.links.read()
        .join(changes, ["src", "dst"], "full")
        .fillna({"change_kind": "kept"})
    )


def export_numbered_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign integer IDs to pages in the log, then to new pages in the feed, and return each page's adjacency list."""
    graph = numbering.IndexedGraph(spark, new_scratch_path(spark, "numbered-graph"))
    for load_no, table_name in enumerate(("revisions", "revision_feed"), start=1):
        graph.load(read_table(spark, data_dir, table_name), load_no)
    pages = graph.numbers.read().join(graph.links.read(), "page_no", "left")
    return pages.withColumn(
        "targets", F.concat_ws(" ", F.col("targets").cast("array<string>"))
    )


def load_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved state into a typed table that reports duplicate titles, for inspection before resuming."""
    table_path = new_scratch_path(spark, "state-table")
    loading.load_state(
        spark,
        prepare_state_dir(spark, data_dir),
        table_path,
        new_scratch_path(spark, "quarantine"),
    )
    return (
        spark.read.schema(loading.STATE_TABLE)
        .parquet(table_path)
        .withColumn("outlinks", join_with_spaces("outlinks"))
    )
