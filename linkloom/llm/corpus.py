"""Corpus table schemas and the input normalisation shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.skew import first_per_group

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, selecting and casting columns to match the declared schema."""
    fields = (field.split(" ") for field in SCHEMAS[name].split(", "))
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return table.select(
        *(F.col(column).cast(data_type) for column, data_type in fields)
    )


def deduplicate_by_id(df: DataFrame, key: str, *value_cols: Column | str) -> DataFrame:
    """Select a bigint `key` and `value_cols`, dropping null keys and keeping the highest-sorting row per key.

    The duplicate check shuffles only the key column, so a table with unique keys avoids a full shuffle.
    """
    df = df.select(F.col(key).cast("bigint"), *value_cols).filter(
        F.col(key).isNotNull()
    )
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    return first_per_group(df, [key], [F.desc(name) for name in df.columns])


def prepare_texts(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return (doc_id, text, *passthrough_cols) with unique ids and non-null, valid UTF-8 text."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )
    return deduplicate_by_id(docs, "doc_id", text, *passthrough_cols)
