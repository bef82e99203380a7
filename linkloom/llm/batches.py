"""Array views of Arrow batches, so that tasks can process text without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19
# An odd multiplier with evenly mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The words of several texts as byte ranges of `data`. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `block_bytes` in the `text` column."""
    for batch in batches:
        if batch.num_rows:
            for start, end in iter_equal_runs(
                raw_bytes(batch["text"])[1][:-1] // block_bytes
            ):
                yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation until they exit.
            pa.default_memory_pool().release_unused()


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end of every run of equal values in a non-empty array."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return zip(bounds, bounds[1:])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and row offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the raw bytes of `items[bounds[i]:bounds[i + 1]]` as row `i`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * items.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Return `items[bounds[i]:bounds[i + 1]]` as row `i`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def concat_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values `parts[bounds[i]:bounds[i + 1]]` into row `i`."""
    return pc.binary_join(list_array(parts, bounds), b"")


def split_lowercase_words(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lane_counts = (ends - starts + 7) >> 3
    bounds = lengths_to_offsets(lane_counts)
    positions = np.repeat(starts - 8 * bounds[:-1], lane_counts) + np.arange(
        0, 8 * bounds[-1], 8
    )
    remaining = np.repeat(ends, lane_counts) - positions
    values = uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return segment_sums(
        mix64(values + remaining.astype(np.uint64) * GOLDEN_RATIO_64), bounds
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, running from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that cover `values`. An empty segment sums to 0."""
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), bounds[:-1])
    sums[bounds[1:] == bounds[:-1]] = 0
    return sums


def lag_within_segments(
    values: np.ndarray, bounds: np.ndarray, fill_value: np.generic | int
) -> np.ndarray:
    """Return each item's predecessor in its segment, or `fill_value` for the first. Segments must be non-empty."""
    lagged = np.roll(values, 1)
    lagged[bounds[:-1]] = fill_value
    return lagged
