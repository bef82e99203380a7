"""Message passing between blocks of pages, with each sparse vector serialized as one compressed row.

Shuffling one row per value costs dozens of bytes per value, compared with about two in a message.
Each message has an owning `block`, a related `peer` block, `values` at the ascending indices in `cells`,
and a `kind` that identifies the message type.
"""

from __future__ import annotations

import struct
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_MESSAGE_SCHEMA = "kind string, block int, peer int, cells binary, values binary"
BLOCK_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "block": pa.int32(),
        "peer": pa.int32(),
        "cells": pa.binary(),
        "values": pa.binary(),
    }
)
# Serialized array header: the NumPy type code and the uncompressed size in bytes.
HEADER_FORMAT = "<cQ"

# One block's messages, keyed by kind and then by peer.
BlockMessages = dict[str, dict[int, dict]]


def parcel(
    kind: str,
    block: int,
    peer: int,
    indices: np.ndarray,
    values: np.ndarray = np.empty(0),
) -> dict:
    """Serialize a sparse vector as a message row with delta-encoded indices."""
    deltas = np.diff(indices, prepend=0)
    return {
        "kind": kind,
        "block": block,
        "peer": peer,
        "cells": _serialize_array(deltas),
        "values": _serialize_array(values),
    }


def opened(message: dict) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a message into (indices, values). Values use the narrowest lossless dtype."""
    return _deserialize_array(message["cells"]).cumsum(
        dtype=np.int64
    ), _deserialize_array(message["values"])


def to_block_messages(kind: str, entries: DataFrame) -> DataFrame:
    """Convert (block, peer, cell, value) rows into one message per block and peer."""

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("peer", "cell", "value")]
        )
        peers, offsets = np.unique(table["peer"].to_numpy(), return_index=True)
        indices, values = (
            np.split(table[name].to_numpy(), offsets[1:]) for name in ("cell", "value")
        )
        block = table["block"][0].as_py()
        return pa.Table.from_pylist(
            [parcel(kind, block, *group) for group in zip(peers, indices, values)],
            BLOCK_MESSAGE_ARROW_SCHEMA,
        )

    return entries.groupBy("block").applyInArrow(serialize_block, BLOCK_MESSAGE_SCHEMA)


def apply_per_block(
    num_blocks: int,
    step: Callable[[int, BlockMessages], Iterable[dict]],
    *message_dfs: DataFrame,
) -> DataFrame:
    """Apply `step` to each block's messages in a separate task and return the messages it emits."""

    def process_block(table: pa.Table) -> pa.Table:
        messages_by_kind = defaultdict(dict)
        for message in table.sort_by("peer").to_pylist():
            messages_by_kind[message["kind"]][message["peer"]] = message
        return pa.Table.from_pylist(
            list(step(table["block"][0].as_py(), messages_by_kind)),
            BLOCK_MESSAGE_ARROW_SCHEMA,
        )

    messages = reduce(DataFrame.union, message_dfs).repartitionById(num_blocks, "block")
    return messages.groupBy("block").applyInArrow(process_block, BLOCK_MESSAGE_SCHEMA)


def _serialize_array(values: np.ndarray) -> bytes:
    max_value = values.max(initial=0)
    if max_value < 2**32:
        downcast_values = values.astype(np.min_scalar_type(int(max_value)))
        values = downcast_values if np.array_equal(downcast_values, values) else values
    header = struct.pack(HEADER_FORMAT, values.dtype.char.encode(), values.nbytes)
    return header + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _deserialize_array(data: bytes) -> np.ndarray:
    type_code, size = struct.unpack_from(HEADER_FORMAT, data)
    return np.frombuffer(
        pa.decompress(
            data[struct.calcsize(HEADER_FORMAT) :], size, "zstd", asbytes=True
        ),
        type_code.decode(),
    )
