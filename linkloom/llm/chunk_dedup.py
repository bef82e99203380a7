"""Substring deduplication by content-defined chunking.

A rolling gear hash is computed over each text's bytes, and the minimum in every window of `max_chunk`
bytes marks a chunk boundary. Boundaries thus depend only on nearby bytes: an insertion moves only those
next to it, and two copies of a passage are chunked identically except for a total of at most
`2 * max_chunk + GEAR_BYTES` bytes across both ends. A chunk whose hash occurred earlier in the corpus
is a duplicate, and long runs of duplicates are removed.

A passage of many very short words can span too few bytes to be detected this way. In such passages,
every window of `min_words` words is also hashed and treated like a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    split_lowercase_words,
    segment_ids,
    raw_bytes,
    mix64,
    span_hashes,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.lookups import KeyFilter, share
from linkloom.plans.lineage import store
from linkloom.plans.skew import balanced_join

# The hash has 16 bits and shifts by one per byte, so it depends only on this many trailing bytes.
GEAR_BYTES = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
WHITE_SPACE = frozenset(b" \t\n\x0b\f\r")
# Beyond this length, assume a writing system without spaces and allow a split at any character boundary.
MAX_WORD_BYTES = 48
DEDUP_RESULT_SCHEMA = (
    "text string, removed_spans array<struct<start: bigint, end: bigint>>"
)
DEDUP_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size and duplicate length thresholds. Chunks average half of `max_chunk` bytes.

    Duplicates shorter than both `min_run` bytes and `min_words` words are kept. Detection is guaranteed
    for duplicate passages of at least `min_words` words or `sure_bytes` bytes.
    """

    max_chunk: int = 48
    min_run: int = 128
    min_words: int = 51

    @property
    def sure_bytes(self) -> int:
        return self.min_run + 2 * self.max_chunk + GEAR_BYTES


def deduplicate_passages(
    docs: DataFrame,
    *passthrough_cols: str,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Return (doc_id, text, *passthrough_cols, removed_chars, removed_spans) with duplicate passages removed.

    The first occurrence, by `doc_id` and then by position, is kept. Spans are code point ranges in the
    original text, trimmed to word boundaries. Text without duplicates is returned unchanged, and null
    text as empty. Rows with a null id are dropped, rows are deduplicated by id, and empty input produces
    no rows.
    """
    docs = prepare_texts(docs, *passthrough_cols)
    texts = docs.select("doc_id", "text")
    chunk_hashes = texts.mapInArrow(
        partial(_chunk_rows, chunking, None),
        "key bigint, doc_id bigint, start int, end int",
    )
    key_stats = chunk_hashes.groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("count")
    )
    duplicate_keys = store(key_stats.filter("count > 1").drop("count"))

    # Recomputing chunks is cheaper than persisting them all, and this pass emits only candidate duplicates.
    key_filter = share(docs.sparkSession, KeyFilter(duplicate_keys))
    chunks = texts.mapInArrow(
        partial(_chunk_rows, chunking, key_filter),
        f"{chunk_hashes.schema.toDDL()}, again boolean",
    )
    duplicates = balanced_join(chunks, duplicate_keys, "key").filter(
        "doc_id > first_doc OR again"
    )
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        *(F.collect_list(name).alias(f"{name}s") for name in ("start", "end"))
    )

    @F.arrow_udf(DEDUP_RESULT_SCHEMA)
    def remove_spans(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), starts, ends)
        return pa.array(
            [
                None if row[0] is None else _remove_duplicate_spans(*row, chunking)
                for row in rows
            ],
            DEDUP_RESULT_ARROW_TYPE,
        )

    # Spark would copy a deterministic UDF into a downstream filter, giving each task a second Python worker.
    edited = remove_spans.asNondeterministic()(
        F.when(F.col("starts").isNotNull(), F.col("text")), "starts", "ends"
    )
    text = F.coalesce("edited.text", "text")
    return (
        docs.join(spans_by_doc, "doc_id", "left").withColumn("edited", edited)
    ).select(
        "doc_id",
        text.alias("text"),
        *passthrough_cols,
        (F.length("text") - F.length(text)).cast("bigint").alias("removed_chars"),
        F.coalesce("edited.removed_spans", F.array()).alias("removed_spans"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the value of `hash = (hash << 1) + GEAR_TABLE[byte]` after each byte, doubling the window in each pass."""
    hashes = GEAR_TABLE.take(data)
    window_size = 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_ends(data: np.ndarray, max_chunk: int) -> np.ndarray:
    """Return the chunk end offsets for one text. A run of identical bytes is not split, regardless of length."""
    hashes = gear_hashes(data)
    minima = (hashes.astype(np.int64) << 32) | np.arange(len(data))
    window_size = 1
    while window_size < max_chunk:
        step = min(window_size, max_chunk - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    positions = (
        np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]]) & 0xFFFFFFFF
    )
    positions = positions[
        (positions > 0)
        & (positions < len(data) - 1)
        & (hashes[positions] != hashes[positions - 1])
    ]
    return np.append(positions + 1, len(data))[: len(data)]


def _chunk_rows(
    chunking: ChunkingSettings,
    wanted: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all chunks, or only those passing the `wanted` filter, with `again` marking repeats within a document."""
    for block in text_blocks(batches):
        data, offsets = raw_bytes(block["text"])
        ends_by_doc = [
            start + chunk_ends(data[start:end], chunking.max_chunk)
            for start, end in zip(offsets, offsets[1:])
        ]
        doc_idx = segment_ids(lengths_to_offsets([*map(len, ends_by_doc)]))
        ends = np.concatenate(ends_by_doc)
        starts = np.append(0, ends)[:-1]
        # Short chunks would match by chance, so extend the hashed range to `max_chunk` bytes.
        chunks = (
            doc_idx,
            starts,
            ends,
            np.clip(starts + chunking.max_chunk, ends, offsets[doc_idx + 1]),
        )
        windows = _short_windows(block["text"], offsets, chunking)
        doc_idx, starts, ends, hash_ends = map(np.concatenate, zip(chunks, windows))
        keys = span_hashes(data, starts, hash_ends)
        columns = {
            "key": keys.view(np.int64),
            "doc_id": block["doc_id"].to_numpy()[doc_idx],
            "start": (starts - offsets[doc_idx]).astype(np.int32),
            "end": (ends - offsets[doc_idx]).astype(np.int32),
        }
        if wanted is not None:
            is_candidate = wanted.value.may_hold(keys)
            is_repeat = np.ones(is_candidate.sum(), bool)
            is_repeat[
                np.unique(
                    keys[is_candidate]
                    + doc_idx[is_candidate].astype(np.uint64) * GOLDEN_RATIO_64,
                    return_index=True,
                )[1]
            ] = False
            columns = {
                name: values[is_candidate] for name, values in columns.items()
            } | {"again": is_repeat}
        yield pa.record_batch(columns)


def _short_windows(
    text: pa.Array, offsets: np.ndarray, chunking: ChunkingSettings
) -> tuple[np.ndarray, ...]:
    """Return (document index, start, end, hash end) for windows of `min_words` words shorter than `sure_bytes`."""
    words = split_lowercase_words(text)
    doc_idx = segment_ids(words.bounds)
    last_word_offset = chunking.min_words - 1
    window_ends = words.ends[last_word_offset:]
    first_word_idx = np.flatnonzero(
        window_ends - words.starts[: len(window_ends)] < chunking.sure_bytes
    )
    first_word_idx = first_word_idx[
        doc_idx[first_word_idx] == doc_idx[first_word_idx + last_word_offset]
    ]
    doc_idx = doc_idx[first_word_idx]
    # Word offsets include one separator space appended to each text, so subtract those.
    starts = words.starts[first_word_idx] - doc_idx
    ends = window_ends[first_word_idx] - doc_idx
    return doc_idx, starts, np.minimum(ends + 1, offsets[doc_idx + 1]), ends


def _remove_duplicate_spans(
    text: str,
    chunk_starts: pa.ListScalar,
    chunk_stops: pa.ListScalar,
    chunking: ChunkingSettings,
) -> dict:
    data = text.encode()
    starts = np.sort(chunk_starts.values)
    ends = np.sort(chunk_stops.values)
    is_gap = starts[1:] > ends[:-1]
    output_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(
        starts[np.append(True, is_gap)].tolist(), ends[np.append(is_gap, True)].tolist()
    ):
        meets_min_run = end - start >= chunking.min_run
        if not meets_min_run and end - start < 2 * chunking.min_words - 1:
            continue
        start, end = _find_safe_boundary(data, range(start, end)), _find_safe_boundary(
            data, range(end, start, -1)
        )
        if start < end and (
            meets_min_run or len(data[start:end].split()) >= chunking.min_words
        ):
            output_parts.append(data[byte_offset:start].decode())
            char_offset += len(output_parts[-1])
            spans.append(
                {
                    "start": char_offset,
                    "end": char_offset + len(data[start:end].decode()),
                }
            )
            byte_offset, char_offset = end, spans[-1]["end"]
    return {
        "text": "".join(output_parts) + data[byte_offset:].decode(),
        "removed_spans": spans,
    }


def _find_safe_boundary(data: bytes, search_range: range) -> int:
    """Return the first word boundary within `MAX_WORD_BYTES`, falling back to the first UTF-8 character boundary."""
    for pos in search_range[:MAX_WORD_BYTES]:
        if pos in (0, len(data)) or data[pos - 1] in WHITE_SPACE:
            return pos
    return next(
        (pos for pos in search_range if data[pos] & 0xC0 != 0x80), search_range.stop
    )
