"""Shared default parameters and input helpers for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.snapshots import get_latest_revisions_by_id
from linkloom.session import new_scratch_path
from linkloom.sources.archive import unpack_dump, unpack_state
from linkloom.sources.tables import read_table

CUTOFF = "2007-12-03T12:12:12Z"
AFTER_ALL_REVISIONS = "2057-12-03T12:12:12Z"
HISTORY_YEARS = range(2002, 2010)

# PageRank iteration counts for the current graph, an as-of snapshot, and a warm start from earlier scores.
FULL_ITERATIONS = 15
AS_OF_ITERATIONS = 10
WARM_ITERATIONS = 5


def read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each page from the stored log."""
    return get_latest_revisions_by_id(
        read_table(spark, data_dir, "revisions"), ids_identify=True
    )


def prepare_dump_dir(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived dump into text files and return their directory."""
    path = new_scratch_path(spark, "dump")
    unpack_dump(read_table(spark, data_dir, "dump_chunks"), path)
    return path


def prepare_state_dir(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived rank state into text files and return their root directory."""
    path = new_scratch_path(spark, "state")
    unpack_state(read_table(spark, data_dir, "state_lines"), path)
    return path
