"""Load a SentencePiece vocabulary as a table and pre-tokenize text at boundaries that no piece spans.

Spaces are represented as literal spaces here, not as SentencePiece's whitespace marker.

A BPE vocabulary has no path scores; the valid segmentation is the one in which no merge would have
crossed the boundary between adjacent pieces. To check this, each piece has a left and a right *spine*:
the symbols along that edge of its merge tree. Each symbol is bit-packed into one integer: its length,
the rank of the merge that consumes it, and the rank of the merge that created it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from linkloom.llm.batches import binary_array, raw_bytes

SPACE_MARKER = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0
LENGTH_BITS = 8
RANK_BITS = 24
NO_MERGE_RANK = (1 << RANK_BITS) - 1
# The lattice fold is quadratic, so longer spans with no safe split point are chunked to roughly this size.
MAX_WORD_BYTES = 256
# A private-use character that appears in no piece. It separates SentencePiece's dummy prefix space from the word.
BOUNDARY_MARKER = "\U0010fffd"
PIECE_ARROW_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float64(),
        "rank": pa.int32(),
        "left_spine": pa.list_(pa.int64()),
        "right_spine": pa.list_(pa.int64()),
    }
)


class Vocabulary:
    """A SentencePiece model with byte fallback. BPE is inferred from integer scores unless `by_merges` is set."""

    def __init__(self, path: str, by_merges: bool | None = None):
        self._model = model = SentencePieceProcessor(model_file=path)
        self.first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(self.first_byte_id):
            raise ValueError(
                f"{path} has no byte fallback, so its encoding would lose characters"
            )
        pieces = self._ordinary_pieces()
        self.longest_piece = max(map(len, pieces))
        scores = model.get_score(list(pieces.values()))
        self.by_merges = (
            all(score.is_integer() for score in scores)
            if by_merges is None
            else by_merges
        )
        self.unknown_score = min(scores) - UNKNOWN_PENALTY
        self.unknown_id = model.unk_id()
        self.adds_space = model.normalize("a").startswith(SPACE_MARKER)

        surfaces = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        self._borders = _BoundaryIndex(surfaces.values())
        surfaces |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        surfaces[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.surfaces = [
            surfaces.get(piece_id, b"") for piece_id in range(model.get_piece_size())
        ]

    def piece_table(self) -> pa.Table:
        """Return the pieces usable in a segmentation, with scores (unigram) or ranks and spines (BPE)."""
        pieces = self._ordinary_pieces()
        scores = {
            piece: self._model.get_score(piece_id) for piece, piece_id in pieces.items()
        }
        if self.by_merges:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(
                    sorted(set(scores.values()), reverse=True), 1
                )
            }
            ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
            spines = {piece: _spines(piece, ranks) for piece in pieces}
            rows = [
                (piece, pieces[piece], 0.0, ranks[piece], *spines[piece])
                for piece in pieces
                if spines[piece]
            ]
        else:
            rows = [
                (piece, pieces[piece], scores[piece], NO_MERGE_RANK, [], [])
                for piece in pieces
            ]
        return pa.table(list(map(list, zip(*rows))), PIECE_ARROW_SCHEMA)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and split them into words at boundaries that no piece can span.

        Return a flat array of all words, and each text's offsets into that array.
        """
        normalised = [
            self._model.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = raw_bytes(pa.array(normalised, pa.string()))
        is_split = self._borders.safe_cuts(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        for word_idx in np.flatnonzero(np.diff(split_points) > MAX_WORD_BYTES):
            start, end = split_points[word_idx : word_idx + 2]
            is_split[start + self._cuts_within(data[start:end])] = True
        split_points = np.flatnonzero(is_split)
        return binary_array(data, split_points).view(pa.string()), np.searchsorted(
            split_points, offsets
        )

    def _cuts_within(self, word: np.ndarray) -> np.ndarray:
        """Return split points for an oversized word, using SentencePiece's token boundaries so no id changes."""
        ids = self._model.encode(BOUNDARY_MARKER + word.tobytes().decode())
        boundaries = len(word) - np.cumsum(
            [len(self.surfaces[piece_id]) for piece_id in reversed(ids)]
        )
        boundaries = boundaries[boundaries > 0]
        boundaries = boundaries[word[boundaries] & 0xC0 != 0x80]
        return boundaries[np.unique(boundaries // MAX_WORD_BYTES, return_index=True)[1]]

    def _ordinary_pieces(self) -> dict[str, int]:
        model = self._model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = (
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        )
        return {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in piece_ids
        }


class _BoundaryIndex:
    """Checks whether any piece could span a boundary, using up to two bytes of context on each side."""

    # Contexts are stored in a hashed bitmap. A collision only causes a missed split point.
    SET_BITS = 22
    # Masks for the context bytes that a piece of three or more bytes covers: all four, the first three or the last three.
    COVERS = (0xFFFFFFFF, 0x00FFFFFF, 0xFFFFFF00)

    def __init__(self, pieces: Collection[bytes]):
        self._is_inner_pair = np.zeros((256, 256), bool)
        self._is_never_cut = np.zeros((256, 256), bool)
        self._is_never_cut[:, 0x80:0xC0] = True
        contexts = set()
        for piece in pieces:
            padded = b"\0" + piece + b"\0"
            for i in range(1, len(piece)):
                (self._is_never_cut if len(piece) == 2 else self._is_inner_pair)[
                    piece[i - 1], piece[i]
                ] = True
                contexts.add(padded[i - 1 : i + 3])
        self._is_context = np.zeros(1 << self.SET_BITS, bool)
        self._is_context[self._slots(np.frombuffer(b"".join(contexts), "<u4"))] = True

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to `len(data)` marking the character boundaries that no piece spans."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = ~self._is_never_cut.take(pairs)
        candidates = np.flatnonzero(is_split)
        candidates = candidates[self._is_inner_pair.take(pairs[candidates - 1])]
        contexts = np.ndarray(len(data) + 1, "<u4", np.pad(data, 2), strides=(1,))[
            candidates
        ]
        for mask in self.COVERS:
            is_split[
                candidates[self._is_context[self._slots(contexts & np.uint32(mask))]]
            ] = False
        return is_split

    def _slots(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts * np.uint32(0x9E3779B1)) >> (32 - self.SET_BITS)


def _pack_symbol(length: int, created_rank: int, consumed_rank: int) -> int:
    return (created_rank << RANK_BITS | consumed_rank) << LENGTH_BITS | length


def _spines(piece: str, ranks: Mapping[str, int]) -> tuple[list[int], list[int]] | None:
    """Apply BPE merges to a piece's characters and return its left and right spines, or None if it is unreachable."""
    symbols = list(piece)
    created_ranks = [0] * len(piece)
    left, right = [], []
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(a + b, NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        )
        if rank == NO_MERGE_RANK:
            return None
        if pos == 0:
            left.append(_pack_symbol(len(symbols[0]), created_ranks[0], rank))
        if pos == len(symbols) - 2:
            right.append(_pack_symbol(len(symbols[-1]), created_ranks[-1], rank))
        symbols[pos : pos + 2], created_ranks[pos : pos + 2] = [
            symbols[pos] + symbols[pos + 1]
        ], [rank]
    root = _pack_symbol(len(piece), created_ranks[0], NO_MERGE_RANK)
    return [root, *left], [root, *right]
