"""SentencePiece encoding and decoding, with segmentation computed in Spark on a relational lattice.

Each distinct word is exploded into its substrings, which are joined with the piece table. The matches
are the edges of the word's lattice, and a single `aggregate` runs the Viterbi algorithm over them. For a
byte-pair encoding (BPE) vocabulary, only transitions consistent with its merges are allowed, so both
model types produce the same ids as the `sentencepiece` library.

Documents are grouped into blocks by id range. Each block looks up its distinct words once, and its texts
are compressed and shuffled to the same partition as the results, which avoids a per-token shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    list_array,
    raw_bytes,
    iter_equal_runs,
    span_hashes,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.expressions import let
from linkloom.llm.lookups import KeyTable, share
from linkloom.llm.pieces import LENGTH_BITS, NO_MERGE_RANK, RANK_BITS, Vocabulary
from linkloom.session import get_shuffle_partitions

# Each block spans 2 ** BLOCK_BITS document ids.
BLOCK_BITS = 14
# Each word is segmented once per region of about this many blocks, which limits skew from frequent words.
BLOCKS_PER_REGION = 4096
PAYLOAD_BYTES = 2 << 20
PAYLOAD_COMPRESSION_LEVEL = 5
# Shuffle partition multiplier for words, since a lattice is hundreds of times larger than its word.
LATTICE_SPREAD = 5
# An edge's end and start are packed into one integer, with this many bits for the start.
START_BITS = 16


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Tokenize documents into (doc_id, *passthrough_cols, ids). Encoding is cheaper when document ids are dense.

    A null or empty text has no token ids. Rows with a null id are dropped, rows are deduplicated by id,
    and an empty input returns no rows.
    """
    spark = docs.sparkSession
    vocabulary_bc = share(spark, vocabulary)
    docs = prepare_texts(docs, *passthrough_cols)
    with_block = docs.withColumn("block", F.shiftright("doc_id", BLOCK_BITS))
    n_regions = max(
        1,
        math.ceil(
            with_block.agg(F.approx_count_distinct("block")).first()[0]
            / BLOCKS_PER_REGION
        ),
    )

    block_words = with_block.select("block", "text").mapInArrow(
        partial(_word_rows, vocabulary_bc), "block bigint, word string"
    )
    block_words = block_words.withColumn(
        "region", F.pmod(F.hash("block"), F.lit(n_regions))
    )
    words = block_words.repartition(
        LATTICE_SPREAD * get_shuffle_partitions(spark), "word", "region"
    ).groupBy("word", "region")
    segmented = segment_words(
        words.agg(F.collect_set("block").alias("blocks")), vocabulary, "region"
    )
    encoded_words = segmented.select(F.explode("blocks").alias("block"), "word", "ids")

    payloads = with_block.mapInArrow(_payload_rows, "block bigint, parcel binary")
    copartitioned = encoded_words.unionByName(
        payloads, allowMissingColumns=True
    ).repartition("block")
    return copartitioned.sortWithinPartitions(
        "block", F.col("word").isNull()
    ).mapInArrow(
        partial(_assemble_token_ids, vocabulary_bc),
        f"{docs.drop('text').schema.toDDL()}, ids array<int>",
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    A null array decodes to null. Null or out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    surfaces = F.split(
        F.lit(",".join(surface.hex() for surface in vocabulary.surfaces)), ","
    )
    hex_pieces = F.transform("ids", lambda token_id: F.get(surfaces, token_id))
    hex_text = F.array_join(
        hex_pieces, "", vocabulary.surfaces[vocabulary.unknown_id].hex()
    )
    text = F.make_valid_utf8(F.unhex(hex_text).cast("string"))
    if vocabulary.adds_space:
        text = let(
            text,
            lambda raw: F.when(raw.startswith(" "), F.substr(raw, F.lit(2))).otherwise(
                raw
            ),
        )
    return encoded.withColumn("decoded", text)


def segment_words(words: DataFrame, vocabulary: Vocabulary, *keys: str) -> DataFrame:
    """Add token `ids` for each non-empty `word`. Rows must be unique on (word, *keys). Ties favour the longer last piece."""
    passthrough_cols = [name for name in words.columns if name not in ("word", *keys)]
    ends = words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
    starts = F.sequence(
        F.greatest(F.lit(0), F.col("end") - vocabulary.longest_piece), F.col("end") - 1
    )
    spans = ends.withColumn("start", F.explode(starts))
    substrings = spans.withColumn(
        "piece", F.expr("substring(word, start + 1, end - start)")
    )
    pieces = F.broadcast(words.sparkSession.createDataFrame(vocabulary.piece_table()))
    # Keep out-of-vocabulary characters as edges with a null id; they are encoded with byte fallback.
    matches = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR end = start + 1"
    )

    edge = F.struct("end", "start", "id", "score", "rank", "left_spine", "right_spine")
    lattices = matches.groupBy("word", *keys).agg(
        F.sort_array(F.collect_list(edge)).alias("edges"),
        *(
            F.first(F.when(F.col("end") == 1, F.col(name)), ignorenulls=True).alias(
                name
            )
            for name in passthrough_cols
        ),
    )
    edges = F.col("edges")
    ranks = F.map_from_arrays(
        F.transform(edges, lambda edge: _pack_span(edge.start, edge.end)), edges.rank
    )
    backpointers = let(ranks, lambda rank_map: _viterbi(edges, rank_map, vocabulary))
    ids = let(
        backpointers,
        lambda pointers: _trace_back(F.col("word"), edges, pointers, vocabulary),
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def _viterbi(edges: Column, ranks: Column, vocabulary: Vocabulary) -> Column:
    """Return backpointers: the index of the best incoming edge at each position. `edges` must be sorted by end.

    Spark copies the whole accumulator at every step, so it holds only numbers. BPE needs no scores,
    since a path is either valid or invalid and exactly one valid path ends at each position.
    """

    def relax_by_merges(backpointers: Column, edge_index: Column) -> Column:
        edge = F.get(edges, edge_index)
        prev_edge = F.get(edges, F.get(backpointers, edge.start))
        is_invalid = F.coalesce(
            _merges_across(prev_edge.right_spine, edge.left_spine, edge.start, ranks),
            F.lit(False),
        )
        # The last edge ending at each position is a single character, used as a fallback if no other was selected.
        is_selected = (F.size(backpointers) == edge.end) & (
            (edge.end - edge.start == 1) | ~is_invalid
        )
        return F.when(is_selected, F.array_append(backpointers, edge_index)).otherwise(
            backpointers
        )

    def relax_by_scores(best: Column, edge_index: Column) -> Column:
        edge = F.get(edges, edge_index)
        score = F.get(best.scores, edge.start) + F.coalesce(
            edge.score, F.lit(vocabulary.unknown_score)
        )
        updated = F.struct(
            F.array_append(F.slice(best.scores, 1, edge.end), score).alias("scores"),
            F.array_append(F.slice(best.arrivals, 1, edge.end), edge_index).alias(
                "arrivals"
            ),
        )
        return F.when(score <= F.get(best.scores, edge.end), best).otherwise(updated)

    edge_indices = F.sequence(F.lit(0), F.size(edges) - 1)
    initial_backpointers = F.array(F.lit(-1))
    if vocabulary.by_merges:
        return F.aggregate(edge_indices, initial_backpointers, relax_by_merges)
    initial_state = F.struct(
        F.array(F.lit(0.0)).alias("scores"), initial_backpointers.alias("arrivals")
    )
    return F.aggregate(edge_indices, initial_state, relax_by_scores).arrivals


def _trace_back(
    word: Column, edges: Column, backpointers: Column, vocabulary: Vocabulary
) -> Column:
    def prepend_prev_edge(path: Column, _: Column) -> Column:
        prev_index = F.get(backpointers, F.get(edges, path[0]).start)
        return F.when(prev_index >= 0, F.concat(F.array(prev_index), path)).otherwise(
            path
        )

    def get_token_ids(edge_index: Column) -> Column:
        edge = F.get(edges, edge_index)
        fallback_ids = _byte_ids(word.substr(edge.end, F.lit(1)), vocabulary)
        return F.when(edge.id.isNull(), fallback_ids).otherwise(F.array(edge.id))

    return F.flatten(
        F.transform(
            F.aggregate(
                backpointers, F.array(F.element_at(backpointers, -1)), prepend_prev_edge
            ),
            get_token_ids,
        )
    )


def _merges_across(
    left: Column, right: Column, boundary: Column, ranks: Column
) -> Column:
    """Return whether two coexisting symbols merge across `boundary` before either merges within its own piece."""

    def unpack(symbol: Column) -> tuple[Column, Column, Column]:
        merged_at = F.shiftright(symbol, LENGTH_BITS).bitwiseAND(NO_MERGE_RANK)
        return (
            symbol.bitwiseAND((1 << LENGTH_BITS) - 1),
            F.shiftright(symbol, LENGTH_BITS + RANK_BITS),
            merged_at,
        )

    def has_merge_priority(a: Column, b: Column) -> Column:
        (a_length, a_created_at, a_merged_at), (b_length, b_created_at, b_merged_at) = (
            unpack(a),
            unpack(b),
        )
        rank = F.coalesce(
            ranks[_pack_span(boundary - a_length, boundary + b_length)],
            F.lit(NO_MERGE_RANK),
        )
        # Merges of equal rank are applied left to right.
        return (
            (a_created_at <= b_merged_at)
            & (b_created_at < a_merged_at)
            & (rank < F.least(a_merged_at, b_merged_at + 1))
        )

    return F.exists(left, lambda a: F.exists(right, lambda b: has_merge_priority(a, b)))


def _pack_span(start: Column, end: Column) -> Column:
    return (F.shiftleft(end, START_BITS) + start).cast("bigint")


def _byte_ids(character: Column, vocabulary: Vocabulary) -> Column:
    hex_pairs = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.transform(
        hex_pairs,
        lambda pair: F.conv(pair, 16, 10).cast("int") + vocabulary.first_byte_id,
    )


def _split_by_block(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    blocks = batch["block"].to_numpy()
    if np.any(blocks[1:] < blocks[:-1]):
        yield from _split_by_block(batch.sort_by("block"))
    elif len(blocks):
        yield from (
            (int(blocks[start]), batch[start:end].drop_columns("block"))
            for start, end in iter_equal_runs(blocks)
        )


def _word_rows(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, parts in groupby(
        (part for batch in batches for part in _split_by_block(batch)),
        lambda part: part[0],
    ):
        words_per_chunk = [
            vocabulary.value.words(chunk["text"])[0].unique()
            for chunk in text_blocks(rows for _, rows in parts)
        ]
        words = pa.chunked_array(words_per_chunk).unique()
        yield pa.record_batch({"block": np.full(len(words), block), "word": words})


def _payload_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", PAYLOAD_COMPRESSION_LEVEL), use_threads=False
    )
    for block, rows in (part for batch in batches for part in _split_by_block(batch)):
        for chunk in text_blocks([rows], PAYLOAD_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            yield pa.record_batch(
                {"block": [block], "parcel": [sink.getvalue().to_pybytes()]}
            )


def _assemble_token_ids(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each block's word-to-ids lookup, then use it to encode the block's payloads one at a time."""
    for _, parts in groupby(
        (part for batch in batches for part in _split_by_block(batch)),
        lambda part: part[0],
    ):
        key_chunks, id_chunks, index = [], [], None
        for _, rows in parts:
            key_chunks.append(_hash_words(rows["word"].drop_null()).view(np.int64))
            id_chunks.append(rows["ids"].drop_null())
            for payload in rows["parcel"].drop_null():
                if index is None:
                    ids_per_word = pa.concat_arrays(id_chunks)
                    index = KeyTable(
                        pa.table(
                            {
                                "key": np.concatenate(key_chunks),
                                "row": np.arange(len(ids_per_word)),
                            }
                        )
                    )
                docs = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
                words, text_offsets = vocabulary.value.words(docs["text"])
                ids = ids_per_word.take(
                    index.values("row", index.find(_hash_words(words)))
                )
                ids_per_text = list_array(
                    ids.values, ids.offsets.to_numpy()[text_offsets]
                )
                yield docs.drop_columns("text").append_column("ids", ids_per_text)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(words)
    return span_hashes(data, offsets[:-1], offsets[1:])
