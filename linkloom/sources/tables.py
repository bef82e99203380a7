"""Schemas for the wiki tables, and helpers to read and write them as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIONS = (
    "article_id bigint, rev_id bigint, title string, ts timestamp, username string, user_id string, "
    "category array<string>, image array<string>, main array<string>, talk array<string>, "
    "user_links array<string>, user_talk array<string>, other array<string>, "
    "external_links array<string>, templates array<string>, "
    "edit_comment string, minor boolean, word_count bigint"
)
REVISION_FEED = f"{REVISIONS}, published_at timestamp"
SCORES = "title string, score double"
RANK_STATE = f"{SCORES}, outlinks array<string>"
EDGES = "src string, dst string"

# The array columns of a revision, in the order their lines appear in a dump record.
LIST_COLUMNS = (
    "category",
    "image",
    "main",
    "talk",
    "user_links",
    "user_talk",
    "other",
    "external_links",
    "templates",
)

SCHEMAS = {
    "revisions": REVISIONS,
    "revision_feed": REVISION_FEED,
    "dump_chunks": "chunk_id bigint, file_name string, dump_text string",
    "state_lines": "file_path string, line_text string",
    "edge_list": EDGES,
    "saved_scores": SCORES,
    "run_requests": "request_id bigint, iterations string, cutoff string",
    "patrolled_revisions": REVISIONS,
    "page_reviews": "review_id bigint, title string, reviewed_at timestamp, verdict string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_folders(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Recursively read the Parquet files under zero or more folders, without partition discovery."""
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else create_empty_df(spark, schema)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame([])`, this does not start a Python worker."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
