"""From raw documents to training sequences: clean, filter, deduplicate and pack.

Each stage takes the session, the previous stage's output and the directory of the corpus tables.
All but the last return the `documents` schema, with `n_chars` recomputed from the text; other columns
are dropped. Rows with a null id are dropped, rows are deduplicated by id, null text is treated as an
empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.chunk_dedup import deduplicate_passages
from linkloom.llm.corpus import read_corpus_table, prepare_texts
from linkloom.llm.expressions import WORD
from linkloom.llm.jaccard_join import SimilaritySettings, similar_components
from linkloom.llm.quality_classifier import classify_quality
from linkloom.llm.quality_rules import clean_lines
from linkloom.llm.queries import training_sequences, trusted_documents
from linkloom.plans.lineage import store
from linkloom.session import new_scratch_path
from linkloom.sources.tables import write_table

PASSTHROUGH_COLUMNS = ("lang", "source")


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, boilerplate and noise lines, and drop documents that are short, repetitive or lose too much text."""
    cleaned = clean_lines(
        prepare_texts(docs, *PASSTHROUGH_COLUMNS), *PASSTHROUGH_COLUMNS
    ).filter("kept")
    return _to_document_schema(cleaned.withColumnRenamed("cleaned_text", "text"))


def drop_perplexing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity against the trusted corpus is unusually high for their language."""
    return _exclude_rejected(
        docs,
        classify_quality(docs, trusted_documents(spark, sf_dir)).filter("NOT kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group that a similarity of 80% or more on 5-word shingles connects."""
    components = similar_components(
        docs, SimilaritySettings(shingle_words=5, percent=80)
    )
    return _exclude_rejected(docs, components.filter("doc_id <> component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that lose all their words."""
    deduplicated = deduplicate_passages(docs, *PASSTHROUGH_COLUMNS)
    return _to_document_schema(
        deduplicated.filter((F.col("removed_chars") == 0) | F.col("text").rlike(WORD))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two, up to 2048."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", apply_line_rules),
    ("quality_classifier", drop_perplexing),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to shared scratch storage, and return the sequences."""
    scratch_path = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_path}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against the rejected ids.

    Materializing the ids gives Spark their size, so a small set is broadcast and the text is not shuffled.
    """
    return _to_document_schema(
        prepare_texts(docs, *PASSTHROUGH_COLUMNS).join(
            store(rejected.select("doc_id")), "doc_id", "left_anti"
        )
    )


def _to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        *PASSTHROUGH_COLUMNS,
        F.length("text").cast("bigint").alias("n_chars"),
    )
