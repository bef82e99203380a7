"""Deduplicate blank-line-delimited records that Spark reads twice at input split boundaries.

A separator of two line feeds can overlap itself. If a split ends two bytes before the end of an odd-length
run of line feeds, Spark's text source emits the next record in both adjacent splits. In the earlier split
it is the last record and has a leading line feed. For such a record, the four bytes around the split
boundary determine whether it is a duplicate. The record text never leaves the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "\n\n"

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_split_records(scan: DataFrame) -> DataFrame:
    """Return (file_name, text) from a batch or streaming text scan whose `lineSep` is `SEPARATOR`."""
    split_end = F.col("_metadata.file_block_start") + F.col(
        "_metadata.file_block_length"
    )
    is_suspect = F.col("value").startswith("\n") & (
        split_end < F.col("_metadata.file_size")
    )
    records = scan.select(
        F.col("_metadata.file_path").alias("file_name", metadata={}),
        F.col("value").alias("text"),
        split_end.alias("split_end"),
        is_suspect.alias("is_suspect"),
    )
    # The result depends on the next row, so mark the UDF nondeterministic to block filter pushdown past it.
    is_duplicate = F.arrow_udf(_flag_split_duplicates, "boolean").asNondeterministic()
    split_id = F.xxhash64("file_name", "split_end")
    suspect_file = F.when(F.col("is_suspect"), F.col("file_name"))
    return records.filter(~is_duplicate(split_id, "split_end", suspect_file)).select(
        "file_name", "text"
    )


def _flag_split_duplicates(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for (split_ids, split_ends, suspect_files), next_batch in pairwise(
        chain(batches, [None])
    ):
        splits = split_ids.to_numpy()
        is_last = np.append(
            splits[1:] != splits[:-1],
            next_batch is None or next_batch[0][0] != split_ids[-1],
        )
        is_duplicate = np.zeros(len(splits), bool)
        for row in np.flatnonzero(is_last):
            if suspect_files[row].is_valid:
                is_duplicate[row] = _ends_inside_separator(
                    suspect_files[row].as_py(), split_ends[row].as_py()
                )
        yield pa.array(is_duplicate)


def _ends_inside_separator(uri: str, split_end: int) -> bool:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with filesystem.open_input_file(path) as file:
        boundary_bytes = file.read_at(4, split_end - 1)
    return boundary_bytes[:3] == b"\n\n\n" and boundary_bytes[3:] != b"\n"
