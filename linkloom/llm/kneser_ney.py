"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored in a DataFrame.

Probabilities and backoff factors are collapsed into one weight per n-gram (Heafield et al., 2012). A
text's log probability is its token count times the unknown-word log probability, plus the weights of its
n-grams found in the model. Scoring is then one equi-join, partitioned by n-gram hash, and a sum per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    GOLDEN_RATIO_64,
    lag_within_segments,
    list_array,
    split_lowercase_words,
    segment_ids,
    segment_sums,
    mix64,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.lookups import KeyFilter, add_tail_sums, collect_head, share
from linkloom.plans.lineage import store, temporary_tables
from linkloom.sources.tables import create_empty_df

START_KEY, END_KEY = mix64(np.array([1, 2], np.uint64))
# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """`weights` has (key, weight, count) per n-gram; `unknown` is the log10 probability of an unseen word."""

    order: int
    weights: DataFrame
    unknown: float


def train_kneser_ney(docs: DataFrame, order: int = 3) -> NgramModel:
    """Train the model on all documents, lowercasing ASCII letters and appending an end token to each document.

    Null texts are treated as empty. Rows with a null id are dropped and rows are deduplicated by id. An
    empty input returns a model containing only the unknown word, so every text has perplexity 1.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = docs.sparkSession
    # `back0` is the predicted word and `back1` the one before it.
    word_cols = [f"back{lag}" for lag in range(order)]
    with temporary_tables(spark):
        ngrams = prepare_texts(docs).mapInArrow(
            partial(_ngram_rows, word_cols),
            ", ".join(f"{name} bigint" for name in word_cols),
        )
        levels = [
            store(
                ngrams.groupBy(*word_cols)
                .count()
                .withColumn("adjusted", F.col("count"))
            )
        ]
        for length in reversed(range(1, order)):
            count_aggs = F.sum("count").alias("count"), F.count("*").alias("adjusted")
            levels.insert(
                0, store(levels[0].groupBy(*word_cols[:length]).agg(*count_aggs))
            )
        levels = [level.withColumn("discount", _discount(level)) for level in levels]

        vocabulary_size, total, backoff = (
            levels[0].agg(F.count("*"), *_context_totals()).first()
        )
        if not vocabulary_size:
            return NgramModel(
                order,
                create_empty_df(spark, "key bigint, weight double, count bigint"),
                0.0,
            )
        unknown_prob = backoff / (vocabulary_size + 1)
        smoothed = _interpolate(
            levels[0].withColumn("total", F.lit(total)), F.lit(unknown_prob)
        )
        weight_tables = [_to_weight_table(smoothed, word_cols[:1], F.col("gain"))]
        for length, level in enumerate(levels[1:], start=2):
            context_cols, lower_order_cols = (
                word_cols[1:length],
                word_cols[: length - 1],
            )
            contexts = store(
                level.groupBy(*context_cols).agg(
                    F.sum("count").alias("count"), *_context_totals()
                )
            )
            lower_order = smoothed.select(
                *lower_order_cols, F.col("probability").alias("lower")
            )
            joined = level.join(contexts.drop("count"), context_cols).join(
                lower_order, lower_order_cols
            )
            smoothed = store(_interpolate(joined, F.col("backoff") * F.col("lower")))
            weight_tables += [
                _to_weight_table(smoothed, word_cols[:length], F.col("gain")),
                _to_weight_table(contexts, context_cols, F.col("backoff")),
            ]
        weights = reduce(DataFrame.union, weight_tables).groupBy("key")
        weights = weights.agg(
            F.sum("weight").alias("weight"), F.max("count").alias("count")
        )
        return NgramModel(order, store(weights, lasting=True), math.log10(unknown_prob))


def compute_perplexities(
    docs: DataFrame, model: NgramModel, *passthrough_cols: str
) -> DataFrame:
    """Return (doc_id, *passthrough_cols, n_tokens, score, perplexity), where `score` is the text's log10 probability.

    A null or empty text is scored as a single end token. Rows with a null id are dropped, rows are
    deduplicated by id, and an empty input returns no rows.
    """
    docs = prepare_texts(docs, *passthrough_cols)
    summaries = share(
        docs.sparkSession, (collect_head(model.weights), KeyFilter(model.weights))
    )
    partial_sums = docs.mapInArrow(
        partial(_score_rows, model.order, summaries),
        f"{docs.drop('text').schema.toDDL()}, n_tokens bigint, weight double, tail array<bigint>",
    )
    score = F.col("weight") + F.col("n_tokens") * model.unknown
    return add_tail_sums(partial_sums, model.weights, weight=F.col("weight")).select(
        "doc_id",
        *passthrough_cols,
        "n_tokens",
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams seen one to four times."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _discount(level: DataFrame) -> Column:
    d1, d2, d3_plus = estimate_discounts(
        level.agg(*(F.count_if(F.col("adjusted") == k) for k in (1, 2, 3, 4))).first()
    )
    return (
        F.when(F.col("adjusted") == 1, d1)
        .when(F.col("adjusted") == 2, d2)
        .otherwise(d3_plus)
    )


def _context_totals() -> tuple[Column, Column]:
    return F.sum("adjusted").alias("total"), (
        F.sum("discount") / F.sum("adjusted")
    ).alias("backoff")


def _interpolate(level: DataFrame, backoff_prob: Column) -> DataFrame:
    """Compute each n-gram's interpolated `probability` and `gain`, its ratio to the backoff probability."""
    probability = (F.col("adjusted") - F.col("discount")) / F.col(
        "total"
    ) + backoff_prob
    word_cols = level.colRegex(r"`back\d+`")
    return level.select(
        word_cols,
        "count",
        probability.alias("probability"),
        (probability / backoff_prob).alias("gain"),
    )


def _to_weight_table(
    ngrams: DataFrame, words: Sequence[str], factor: Column
) -> DataFrame:
    @F.arrow_udf("bigint")
    def hash_ngram(*columns: pa.Array) -> pa.Array:
        return pa.array(
            _ngram_keys([column.to_numpy().view(np.uint64) for column in columns])[
                -1
            ].view(np.int64)
        )

    return ngrams.select(
        hash_ngram(*words).alias("key"), F.log10(factor).alias("weight"), "count"
    )


def _ngram_keys(history: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the hash keys for each n-gram order, given word hashes ordered from last to first."""
    return list(
        accumulate(history, lambda acc, word_hash: acc * GOLDEN_RATIO_64 + word_hash)
    )


def _histories(
    block: pa.RecordBatch, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Pad each text with start and end tokens; return the token hashes at lags 0 to `order` - 1 and the text offsets."""
    words = split_lowercase_words(block["text"])
    offsets = words.bounds + 2 * np.arange(len(words.bounds))
    tokens = np.full(offsets[-1], END_KEY)
    tokens[offsets[:-1]] = START_KEY
    tokens[np.arange(words.bounds[-1]) + 2 * segment_ids(words.bounds) + 1] = (
        words.hashes()
    )
    history = [tokens]
    while len(history) < order:
        history.append(lag_within_segments(history[-1], offsets, START_KEY))
    return history, offsets


def _ngram_rows(
    words: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        history, offsets = _histories(block, len(words))
        yield pa.record_batch(
            [np.delete(tokens, offsets[:-1]).view(np.int64) for tokens in history],
            names=words,
        )


def _score_rows(
    order: int, summaries: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    head, key_filter = summaries.value
    for block in text_blocks(batches):
        history, offsets = _histories(block, order)
        keys = np.column_stack(_ngram_keys(history)).ravel()
        candidates = np.flatnonzero(key_filter.may_hold(keys))
        head_rows = head.find(keys[candidates])
        tail_indices = candidates[head_rows < 0]
        yield pa.record_batch(
            {
                **{name: block[name] for name in block.column_names if name != "text"},
                "n_tokens": np.diff(offsets) - 1,
                "weight": segment_sums(
                    head.values("weight", head_rows),
                    np.searchsorted(candidates, offsets * order),
                ),
                "tail": list_array(
                    keys[tail_indices].view(np.int64),
                    np.searchsorted(tail_indices, offsets * order),
                ),
            }
        )
