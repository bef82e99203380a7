"""Corpus queries with default settings. Each takes a SparkSession and the directory containing the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.chunk_dedup import deduplicate_passages
from linkloom.llm.corpus import read_corpus_table
from linkloom.llm.encoding import Encoder, tokenizer_path
from linkloom.llm.jaccard_join import SimilaritySettings, similar_components
from linkloom.llm.lattice import decode_pieces, encode_pieces
from linkloom.llm.maxent import score_maxent, train_maxent
from linkloom.llm.neighbours import nearest_neighbours
from linkloom.llm.packing import pack_documents
from linkloom.llm.pieces import Vocabulary
from linkloom.llm.quality_classifier import classify_quality
from linkloom.llm.quality_rules import LINE_RULES, clean_lines
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.session import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1


def default_encoder() -> Encoder:
    """Return the encoder used for token files and packed sequences."""
    return Encoder(tokenizer_path(WORD_VOCABULARY), END_ID, by_word=True)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not flagged as toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens. Each chunk fills a whole sequence, so its offset is 0."""
    return pack_documents(
        docs, new_scratch_path(docs.sparkSession, "sequences"), default_encoder()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a maximum-entropy model, holding out one seventh of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 7 = 2")
    model = train_maxent(docs.filter(~held_out))
    return score_maxent(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def perplexity_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all documents by perplexity under a Kneser-Ney model trained on the trusted documents."""
    return classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        trusted_documents(spark, data_dir),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's token offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, default_encoder()
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into sequences with power-of-two lengths, and report each with its checksum."""
    return training_sequences(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def line_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the number of lines removed per rule, and whether it is kept."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"{rule}_lines" for rule in LINE_RULES),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on 4-word shingles."""
    return similar_components(
        read_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4, percent=85),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids, and report whether decoding reproduces the original text."""
    vocabulary = Vocabulary(tokenizer_path(PIECE_VOCABULARY))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "digest", F.expr("xxhash64(coalesce(text, ''))")
    )
    decoded = decode_pieces(encode_pieces(docs, vocabulary, "digest"), vocabulary)
    return decoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_ids",
        "xxhash64(decoded) = digest AS round_trip",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across all documents, keeping the first occurrence."""
    return deduplicate_passages(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
