"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Prefix filtering. Shingles are ordered globally, rarest first. Two similar sets must share a shingle in
their prefixes (Chaudhuri et al., 2006) and be close in size. Documents are grouped by prefix shingle and
size band. The document with the smallest id is the group's leader, and groups with the same leader form
a tile. Every similar pair falls within a tile.

Bitmap filtering. Each shingle flips one bit of its document's bitmap. The Hamming distance between two
bitmaps is at most the size of the sets' symmetric difference (Sandes et al., 2017), which gives an upper
bound on the overlap. Only documents in a pair that passes this filter are joined with their sorted
shingle arrays for the exact intersection.

Verification. Pairs that are already connected are skipped. The first pass compares members with their
leader, which connects a group of near-duplicates at linear cost. The second probes only with members
outside their tile's largest component. Candidate pairs are never shuffled; each task emits only a
spanning forest of the matches it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.graph.components import weak_components
from linkloom.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    list_array,
    split_lowercase_words,
    mix64,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.lookups import KeyFilter, collect_head, share
from linkloom.plans.lineage import cut, store, temporary_tables
from linkloom.plans.skew import balanced_join, first_per_group

SignatureFn = Callable[[np.ndarray], bytes]

# Sample one in this many documents to estimate shingle frequencies. The ordering does not affect correctness.
ORDERING_SAMPLE = 16
BAND_RATIO = 1.25
BITS_PER_SHINGLE = 8
MAX_BITMAP_BITS = 1 << 18
# Tiles are split into cells with about this many documents, or shingles, on each side of the comparison.
CELL_ROWS = 512
CELL_SHINGLES = 2_000_000
CELL = ("tile", "row", "col")


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"need at least one word and 1 to 100 percent, not {self}")


def similar_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), the last being the smallest id reachable by links.

    A to Z are lower-cased. A text shorter than a shingle is one shingle; a null text or one without
    words has none and links with nothing. Shingles are compared by 64-bit hashes. Rows without an id
    are left out, rows that share one count once, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = prepare_texts(docs)
    with temporary_tables(spark):
        summaries = store(_summarise_sets(docs, similarity))
        members = store(
            _tile_members(
                first_per_group(summaries, ["digest"], ["doc_id"]), similarity
            )
        )
        labels = _label_components(members, docs, similarity, cell_rows)

        by_digest = summaries.filter("size > 0").groupBy("digest")
        representatives = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
        matched = representatives.join(labels, "doc_id", "left").filter(
            "n > 1 OR label IS NOT NULL"
        )
        digest_labels = store(
            matched.selectExpr("digest", "coalesce(label, doc_id) AS label")
        )
        labelled = balanced_join(
            summaries.select("doc_id", "size", "digest"),
            digest_labels,
            "digest",
            "left",
        )
        return cut(
            labelled.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(label, doc_id) AS component_id",
            )
        )


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build a bitmap by flipping one bit per shingle. Widths are powers of two so wider bitmaps can be XOR-folded."""
    n_bits = min(
        MAX_BITMAP_BITS,
        max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length()),
    )
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _summarise_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING_SAMPLE)) == 0)
    counts = (
        sample.mapInArrow(partial(_shingle_rows, similarity), "key bigint")
        .groupBy("key")
        .count()
    )
    frequent = share(docs.sparkSession, collect_head(store(counts.filter("count > 1"))))
    return docs.mapInArrow(
        partial(_prefix_rows, similarity, frequent),
        "doc_id bigint, size bigint, digest binary, prefix array<bigint>, n_rare bigint",
    )


def _tile_members(summaries: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return (tile, doc_id, size) for the distinct sets that may have a match. `tile` is the leader's doc_id."""
    entries = summaries.select(
        "doc_id", "size", "n_rare", F.posexplode("prefix").alias("place", "key")
    )
    # Most rare shingles occur in only one document. Frequent ones are always kept, and salted to avoid skew.
    entries = entries.selectExpr(
        "key", "doc_id", "size", "if(place < n_rare, NULL, doc_id) AS spread"
    )
    doc_count = F.count("*").over(Window.partitionBy("key", "spread"))
    shared = entries.withColumn("holders", doc_count).filter(
        "holders > 1 OR spread IS NOT NULL"
    )

    min_match_size = F.expr(f"(size * {similarity.percent} + 99) div 100")
    bands = F.sequence(
        F.floor(F.log(BAND_RATIO, min_match_size)), F.floor(F.log(BAND_RATIO, "size"))
    )
    banded = shared.withColumn("band", F.explode(bands))
    banded = store(banded.selectExpr("xxhash64(key, band) AS key", "doc_id", "size"))
    leaders = (
        banded.groupBy("key")
        .agg(F.min("doc_id").alias("tile"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return balanced_join(banded, store(leaders.drop("n")), "key").drop("key").distinct()


def _label_components(
    members: DataFrame, docs: DataFrame, similarity: SimilaritySettings, cell_rows: int
) -> DataFrame:
    """Return (doc_id, label) for documents with a match, labelled by their component's smallest id."""
    bitmaps = store(_signatures(docs, members, similarity, bitmap_of))

    def find_edges(tiles: DataFrame) -> DataFrame:
        cells = _cells(tiles, cell_rows)
        bitmap_cells = cells.join(bitmaps, "doc_id").groupBy(*CELL)
        candidates = store(
            bitmap_cells.applyInArrow(
                lambda cell: _filter_by_bitmap(cell, similarity.percent), cells.schema
            )
        )
        shingle_cells = candidates.join(
            _signatures(docs, candidates, similarity, np.ndarray.tobytes), "doc_id"
        ).groupBy(*CELL)
        return store(
            shingle_cells.applyInArrow(
                lambda cell: _verify_candidate_pairs(cell, similarity.percent),
                "src bigint, dst bigint",
            )
        )

    leader_edges = find_edges(
        members.selectExpr("*", "doc_id AS label", "doc_id = tile AS probes")
    )
    leader_labels = leader_edges.groupBy(F.col("dst").alias("doc_id")).agg(
        F.min("src").alias("label")
    )
    remaining_edges = find_edges(
        store(_filter_unresolved_tiles(members.filter("doc_id <> tile"), leader_labels))
    )
    return weak_components(leader_edges.union(remaining_edges)).selectExpr(
        "title AS doc_id", "component AS label"
    )


def _filter_unresolved_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep tiles with multiple labels, marking members without their tile's most common label as probes."""
    labelled = store(
        members.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    label_counts = labelled.groupBy("tile", "label").count()
    tiles = label_counts.groupBy("tile").agg(
        F.expr("max(struct(count, label)).label AS main"), F.count("*").alias("parts")
    )
    unresolved = balanced_join(labelled, store(tiles.filter("parts > 1")), "tile")
    return unresolved.selectExpr(
        "tile", "doc_id", "size", "label", "label <> main AS probes"
    )


def _cells(tiles: DataFrame, cell_rows: int) -> DataFrame:
    """Partition each tile into a grid so that every (probe, member) pair is compared in exactly one cell."""
    weight = f"(1 / {cell_rows} + size / {CELL_SHINGLES})"
    grid_shapes = tiles.groupBy("tile").agg(
        F.expr(f"ceil(sum(if(probes, {weight}, 0))) AS height"),
        F.expr(f"ceil(sum({weight})) AS width"),
    )
    with_shape = balanced_join(
        tiles, store(grid_shapes.filter("width > 1")), "tile", "left"
    ).fillna(1, ["height", "width"])
    position_exprs = (
        "pmod(xxhash64(doc_id), height) AS own_row",
        "pmod(xxhash64(doc_id, 1), width) AS own_col",
    )
    # Replicate each member to every cell in its grid column, and each probe also to every cell in its grid row.
    cells_expr = """inline(array_union(
        transform(sequence(0, height - 1), r -> named_struct('row', r, 'col', own_col)),
        transform(if(probes, sequence(0, width - 1), array()), c -> named_struct('row', own_row, 'col', c))))"""
    role_exprs = "probes AND row = own_row AS asks", "col = own_col AS answers"
    replicated = with_shape.selectExpr("*", *position_exprs).selectExpr("*", cells_expr)
    return replicated.selectExpr("doc_id", *CELL, "size", "label", *role_exprs)


def _signatures(
    docs: DataFrame,
    wanted: DataFrame,
    similarity: SimilaritySettings,
    describe: SignatureFn,
) -> DataFrame:
    """Return (doc_id, signature) for the `wanted` documents plus a few false positives, without shuffling text."""
    key_col = F.xxhash64("doc_id").alias("key")
    key_filter = share(docs.sparkSession, KeyFilter(wanted.select(key_col)))
    compute_signatures = partial(_signature_rows, similarity, key_filter, describe)
    return docs.select("*", key_col).mapInArrow(
        compute_signatures, "doc_id bigint, signature binary"
    )


def _shingle_sets(
    block: pa.RecordBatch, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingle hashes in ascending order, and the byte length of each shingle's words."""
    words = split_lowercase_words(block["text"])
    hashes = words.hashes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        span = min(shingle_words, max(1, end - start))
        count = end - start - span + 1
        keys = hashes[start : start + count]
        for step in range(1, span):
            keys = keys * GOLDEN_RATIO_64 + hashes[start + step : start + step + count]
        keys, indices = np.unique(mix64(keys), return_index=True)
        yield keys, byte_offsets[start + span + indices] - byte_offsets[start + indices]


def _shingle_rows(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        keys = np.concatenate(
            [keys for keys, _ in _shingle_sets(block, similarity.shingle_words)]
        )
        yield pa.record_batch({"key": keys.view(np.int64)})


def _prefix_rows(
    similarity: SimilaritySettings,
    frequent: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield prefixes ordered by sampled frequency, then longest first, since long shingles rarely match by chance."""
    head = frequent.value
    for block in text_blocks(batches):
        sizes = []
        digests = []
        prefixes = []
        rare_counts = []
        for keys, lengths in _shingle_sets(block, similarity.shingle_words):
            counts = head.values("count", head.find(keys))
            min_overlap = -(-len(keys) * similarity.percent // 100)
            prefix_indices = np.argsort((counts << 32) - lengths, kind="stable")[
                : len(keys) - min_overlap + 1
            ]
            sizes.append(len(keys))
            digests.append(xxhash.xxh3_128_digest(keys))
            prefixes.append(keys[prefix_indices].view(np.int64))
            rare_counts.append(
                len(prefix_indices) - np.count_nonzero(counts[prefix_indices])
            )
        prefix = list_array(
            np.concatenate(prefixes), lengths_to_offsets([*map(len, prefixes)])
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "digest": digests,
                "prefix": prefix,
                "n_rare": rare_counts,
            }
        )


def _signature_rows(
    similarity: SimilaritySettings,
    wanted: Broadcast,
    describe: SignatureFn,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(
        batch.filter(wanted.value.may_hold(batch["key"].to_numpy()))
        for batch in batches
    ):
        signatures = [
            describe(keys) for keys, _ in _shingle_sets(block, similarity.shingle_words)
        ]
        yield pa.record_batch({"doc_id": block["doc_id"], "signature": signatures})


def _iter_candidates(
    cell: pa.Table, bitmaps: list[bytes], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's row index with the indices of differently labelled rows that pass the bitmap filter."""
    labels, sizes, is_probe, is_target = (
        cell[name].to_numpy() for name in ("label", "size", "asks", "answers")
    )
    width = min(map(len, bitmaps)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))
            for bitmap in bitmaps
        ]
    )
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(is_target & (labels != labels[probe]))
        total_size = sizes[targets] + sizes[probe]
        hamming_distance = np.bitwise_count(folded[targets] ^ folded[probe]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (total_size - hamming_distance) // 2,
            np.minimum(sizes[targets], sizes[probe]),
        )
        yield probe, targets[100 * max_overlap >= percent * (total_size - max_overlap)]


def _filter_by_bitmap(cell: pa.Table, percent: int) -> pa.Table:
    """Keep members of at least one candidate pair, using the bitmaps in `signature`."""
    keep_mask = np.zeros(cell.num_rows, bool)
    for probe, candidates in _iter_candidates(
        cell, cell["signature"].to_pylist(), percent
    ):
        keep_mask[candidates] = True
        keep_mask[probe] |= len(candidates) > 0
    return cell.drop_columns("signature").filter(keep_mask)


def _verify_candidate_pairs(cell: pa.Table, percent: int) -> pa.Table:
    """Return edges verified against the sorted shingle arrays in `signature`, skipping already connected pairs."""
    shingle_sets = [
        np.frombuffer(signature.as_buffer(), np.uint64)
        for signature in cell["signature"]
    ]
    labels = cell["label"].to_numpy().copy()
    edges = []
    for probe, candidates in _iter_candidates(
        cell, [*map(bitmap_of, shingle_sets)], percent
    ):
        for candidate in candidates[labels[candidates] != labels[probe]]:
            if labels[candidate] != labels[probe] and _is_similar(
                shingle_sets[probe], shingle_sets[candidate], percent
            ):
                labels[labels == labels[candidate]] = labels[probe]
                edges.append((probe, candidate))
    endpoints = cell["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"src": endpoints[:, 0], "dst": endpoints[:, 1]})


def _is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    overlap = np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a)
    return bool(100 * overlap >= percent * (len(a) + len(b) - overlap))
