"""Jobs that load dumps and state files into typed tables and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.lineage import store
from linkloom.plans.skew import balanced_join, first_per_group
from linkloom.sources import dump, state_files
from linkloom.sources.append_only import AppendOnlyTable
from linkloom.sources.folders import require_absent
from linkloom.sources.tables import RANK_STATE, REVISIONS
from linkloom.sources.validation import InputCounts, counted

STATE_TABLE = f"{RANK_STATE}, title_lines bigint"


def load_dump(
    spark: SparkSession, input_path: str, table_path: str, strict: bool = False
) -> InputCounts:
    """Parse a dump into a Parquet revision table, without a shuffle. If `strict`, a malformed record fails the job."""
    with dump.open_dump(spark, input_path, strict) as (revisions, counts):
        revisions.write.parquet(table_path)
    return counts


def quarantine_records(records: DataFrame, quarantine_path: str) -> InputCounts:
    """Write malformed records to a quarantine table, with all their original columns and the rejection `reason`."""
    with counted(dump.validate_records(records), dump.DEFECTS, "dump records") as (
        validated,
        counts,
    ):
        validated.filter("reason IS NOT NULL").select(
            *records.columns, "reason"
        ).write.parquet(quarantine_path)
    return counts


def quarantine_dump(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> InputCounts:
    """Validate dump files and quarantine each malformed record with its source file and rejection reason."""
    return quarantine_records(dump.read_records(spark, input_path), quarantine_path)


def merge_dump(spark: SparkSession, input_path: str, table_path: str) -> InputCounts:
    """Idempotently append a dump's new revisions to a Parquet revision log.

    Existing rows are never rewritten. Records are deduplicated by id, preferring the most complete link list.
    """
    revision_log = AppendOnlyTable(spark, table_path, REVISIONS, ["rev_id"])
    with dump.open_dump(spark, input_path) as (revisions, counts):
        sort_cols = dict.fromkeys(["main", "ts", "title", *revisions.columns])
        revision_log.insert_new(
            first_per_group(revisions, ["rev_id"], [F.desc(name) for name in sort_cols])
        )
    return counts


def load_state(
    spark: SparkSession, state_path: str, table_path: str, quarantine_path: str
) -> InputCounts:
    """Load state files into a table for inspection. `title_lines` > 1 indicates corrupt state (a duplicate title)."""
    require_absent(spark, table_path)
    require_absent(spark, quarantine_path)
    lines = state_files.read_state_lines(spark, state_path)
    with counted(lines, state_files.REJECTION_REASONS, f"lines of {state_path}") as (
        lines,
        counts,
    ):
        # A unique id lets the join below distribute even exact duplicate lines across tasks.
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
        lines = store(
            lines.withColumn(
                "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
            )
        )
    lines.filter("reason IS NOT NULL").select(
        "file_path", "line_text", "reason"
    ).write.parquet(quarantine_path)

    state = state_files.to_rank_state(lines, "line_id")
    title_counts = state.groupBy("title").agg(F.count("*").alias("title_lines"))
    balanced_join(state, title_counts, "title").drop("line_id").write.parquet(
        table_path
    )
    return counts
