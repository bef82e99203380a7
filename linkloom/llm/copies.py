"""Selection of one document per cluster of exact and near duplicates, so that duplicates don't bias statistics.

Two documents match if they share a band of their MinHash signatures over word trigrams. There is no
pairwise comparison or self-join, so a cluster of any size costs no more than as many unrelated documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    GOLDEN_RATIO_64,
    lag_within_segments,
    list_array,
    split_lowercase_words,
    mix64,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts

# With two hashes per band, 99.97% of pairs with a Jaccard similarity of 0.8 match, and 2% at 0.05.
BANDS = 8
HASH_MULTIPLIERS = mix64(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def select_representatives(docs: DataFrame, preferred: DataFrame) -> DataFrame:
    """Return the `doc_id` of every document that ranks first in all of its LSH buckets, within its language.

    Ids in `preferred`, which must be distinct, rank first, with ties broken by smallest id. At most one
    of a set of identical texts is returned.
    """
    signatures = prepare_texts(docs, "lang").mapInArrow(
        _signature_rows, "doc_id bigint, lang string, bands array<bigint>"
    )
    ranked = signatures.join(
        preferred.select("doc_id", F.lit(0).alias("rank")), "doc_id", "left"
    ).fillna(1, "rank")
    bands = ranked.select(
        "rank", "doc_id", "lang", F.posexplode("bands").alias("band", "key")
    )
    first_per_bucket = bands.groupBy("lang", "band", "key").agg(
        F.min(F.struct("rank", "doc_id")).alias("first")
    )
    return (
        first_per_bucket.select("first.doc_id")
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == BANDS)
        .drop("count")
    )


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = split_lowercase_words(block["text"])
        # Append an end token so that even an empty text has a trigram.
        tokens, bounds = np.insert(
            words.hashes(), words.bounds[1:], 1
        ), words.bounds + np.arange(len(words.bounds))
        prev_tokens = lag_within_segments(tokens, bounds, 0)
        trigrams = mix64(
            (
                lag_within_segments(prev_tokens, bounds, 0) * GOLDEN_RATIO_64
                + prev_tokens
            )
            * GOLDEN_RATIO_64
            + tokens
        )
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(trigrams * factor, bounds[:-1])
                for factor in HASH_MULTIPLIERS
            ]
        )
        keys = (
            mix64(minhashes[:, :BANDS] * GOLDEN_RATIO_64 + minhashes[:, BANDS:])
            .ravel()
            .view(np.int64)
        )
        bands = list_array(keys, np.arange(0, len(keys) + 1, BANDS))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "lang": block["lang"].cast(pa.string()),
                "bands": bands,
            }
        )
