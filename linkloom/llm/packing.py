"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length pieces, plus one piece per set bit in the remaining length.
Pieces are bucketed by length, and a trainer samples each batch from a bucket. Every piece is a complete
sequence, so no padding is needed and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    raw_bytes,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.encoding import ENCODING_BLOCK_BYTES, ID_TYPE, Encoder
from linkloom.llm.lookups import share
from linkloom.plans.skew import balanced_join
from linkloom.sources.folders import require_absent

PIECES_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, writer bigint, serial bigint, length bigint"
BASE_OFFSETS_SCHEMA = "length bigint, writer bigint, base bigint"


def pack_documents(
    docs: DataFrame, path: str, encoder: Encoder, max_length: int = 2048
) -> DataFrame:
    """Write sequences to `path`, partitioned by length, and return them via `read_sequences`.

    `path` must not exist. Tokens are never shuffled: each task assigns local indices to its pieces, and
    prefix sums over the per-task counts convert them to global ids. Null or empty text produces one piece
    containing only the end token. Rows with a null id are dropped, rows are deduplicated by id, and empty
    input produces no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = docs.sparkSession
    require_absent(spark, path)
    pieces = prepare_texts(docs).mapInArrow(
        partial(_split_into_pieces, share(spark, encoder), max_length), PIECES_SCHEMA
    )
    pieces.write.partitionBy("length").parquet(f"{path}/buckets", compression="zstd")

    counts = (
        spark.read.schema(PIECES_SCHEMA)
        .parquet(f"{path}/buckets")
        .groupBy("length", "writer")
        .count()
    )
    base_offset = F.sum("count").over(
        Window.orderBy(F.desc("length"), "writer")
    ) - F.col("count")
    counts.select("length", "writer", base_offset.alias("base")).write.parquet(
        f"{path}/bases"
    )
    return read_sequences(spark, path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Return (sequence_id, length, doc_id, start, doc_tokens, ids). Filtering on `length` prunes partitions.

    Sequence ids are consecutive from 0, longest sequences first, so each bucket is a contiguous id range.
    """
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(f"{path}/buckets")
    with_offsets = balanced_join(
        pieces,
        spark.read.schema(BASE_OFFSETS_SCHEMA).parquet(f"{path}/bases"),
        ["length", "writer"],
    )
    return with_offsets.selectExpr(
        "base + serial AS sequence_id", "length", "doc_id", "start", "doc_tokens", "ids"
    )


def _split_into_pieces(
    encoder: Broadcast, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    next_serial = np.zeros_like(bucket_lengths)
    for block in text_blocks(batches, ENCODING_BLOCK_BYTES):
        data, byte_offsets = raw_bytes(encoder.value.encode(block["text"]))
        doc_offsets = byte_offsets // ID_TYPE.itemsize
        doc_tokens = np.diff(doc_offsets)
        piece_counts = doc_tokens[:, None] // bucket_lengths
        piece_counts[:, 1:] &= 1
        doc_indices, bucket_indices = np.divmod(
            np.repeat(np.arange(piece_counts.size), piece_counts.ravel()),
            len(bucket_lengths),
        )
        piece_offsets = lengths_to_offsets(bucket_lengths[bucket_indices])
        serial = np.empty_like(bucket_indices)
        for bucket, count in enumerate(piece_counts.sum(axis=0)):
            serial[bucket_indices == bucket] = next_serial[bucket] + np.arange(count)
            next_serial[bucket] += count
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "doc_tokens": doc_tokens[doc_indices],
                "ids": binary_array(data.view(ID_TYPE), piece_offsets),
                "writer": np.full(len(doc_indices), TaskContext.get().partitionId()),
                "serial": serial,
                "length": bucket_lengths[bucket_indices],
            }
        )
