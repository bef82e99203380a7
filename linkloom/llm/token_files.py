"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

Each shard covers a range of document ids and has three little-endian files under `shards/`:

    NAME.tokens    all token ids, as unsigned 16-bit integers if the vocabulary fits and 32-bit otherwise
    NAME.offsets   unsigned 64-bit: each document's start offset in the shard, then the final end offset
    NAME.docs      signed 64-bit: the document ids, ascending

The Parquet table `manifest` lists the shards in order, each with its `base`, the number of tokens in
all preceding shards. Each task attempt writes to a unique file name and the manifest is written
last, so files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.llm.batches import binary_array, raw_bytes, iter_equal_runs, text_blocks
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.encoding import ENCODING_BLOCK_BYTES, ID_TYPE, Encoder
from linkloom.llm.lookups import share
from linkloom.session import get_shuffle_partitions
from linkloom.sources.folders import qualify_path, require_absent
from linkloom.sources.tables import write_table

SHARDS_SCHEMA = (
    "shard bigint, name string, token_type string, documents bigint, tokens bigint"
)
MANIFEST_SCHEMA = f"{SHARDS_SCHEMA}, base bigint"
TOKENS_PER_BATCH = 1 << 21


def write_token_files(docs: DataFrame, path: str, encoder: Encoder) -> DataFrame:
    """Encode the documents, write them to a new directory in `doc_id` order, and return the manifest.

    Null or empty text is encoded as just the end token. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces an empty manifest. `path` must also be accessible to pyarrow.
    """
    spark = docs.sparkSession
    require_absent(spark, path)
    write_shard = partial(
        _write_shard, f"{qualify_path(spark, path)}/shards", share(spark, encoder)
    )
    shards = (
        prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, SHARDS_SCHEMA)
    )
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    return write_table(shards.withColumn("base", base_offset), f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, where `start` is its global token offset."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_shards, f"{qualify_path(spark, path)}/shards"),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_shard(
    folder: str, encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = text_blocks(batches, ENCODING_BLOCK_BYTES)
    first_block = next(blocks, None)
    if first_block is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    token_type = "<u2" if encoder.value.id_limit <= 1 << 16 else "<u4"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{root}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{root}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{root}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for block in chain([first_block], blocks):
            data, offsets = raw_bytes(encoder.value.encode(block["text"]))
            end_offsets = n_tokens + offsets[1:] // ID_TYPE.itemsize
            token_file.write(data.view(ID_TYPE).astype(token_type))
            offset_file.write(end_offsets.astype("<u8"))
            doc_file.write(block["doc_id"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + block.num_rows, int(end_offsets[-1])
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "token_type": token_type,
                "documents": n_docs,
                "tokens": n_tokens,
            }
        ]
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_type = np.dtype(shard["token_type"])
        with (
            filesystem.open_input_file(f"{root}/{shard['name']}.tokens") as token_file,
            filesystem.open_input_file(
                f"{root}/{shard['name']}.offsets"
            ) as offset_file,
            filesystem.open_input_file(f"{root}/{shard['name']}.docs") as doc_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
            actual_sizes = (
                len(doc_ids),
                len(offsets) - 1,
                token_file.size() / token_type.itemsize,
            )
            if actual_sizes != (
                shard["documents"],
                shard["documents"],
                shard["tokens"],
            ):
                raise ValueError(
                    f"shard {shard['name']} does not have the size that the manifest gives"
                )
            for start, end in iter_equal_runs(offsets[:-1] // TOKENS_PER_BATCH):
                batch_offsets = offsets[start : end + 1] - offsets[start]
                ids = np.frombuffer(
                    token_file.read_buffer(
                        int(batch_offsets[-1]) * token_type.itemsize
                    ),
                    token_type,
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": shard["base"] + offsets[start:end],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": binary_array(ids.astype(ID_TYPE), batch_offsets),
                    }
                )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a URI. Local files are memory-mapped; other stores use range reads."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
