"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

Each word maps to a leaf slot in a hierarchical softmax, and its probability is the product of the branch
probabilities along its path. The most frequent words are at depth two. For other words, the first two
levels select a suffix group, whose subtree is as deep as its words require and reserves one shared slot
for out-of-vocabulary words. Each node's logits are its add-one smoothed log priors plus the weights of
the context's n-gram and skip-gram features, looked up in a single hash table.

The tree is broadcast to every task, so its vocabulary is capped. Rarer words that do not fit split their
group's shared slot in proportion to their exact add-one counts, which are retrieved with a join.

Training runs one epoch of iterative parameter mixing (McDonald et al., 2010): at each step, tasks run
gradient descent from the same weights and Spark averages their updates. The weight table has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lag_within_segments,
    list_array,
    split_lowercase_words,
    segment_ids,
    segment_sums,
    mix64,
    text_blocks,
)
from linkloom.llm.corpus import prepare_texts
from linkloom.llm.lookups import KeyTable, add_tail_sums, head_predicate, share
from linkloom.plans.lineage import store

END_KEY = np.uint64(0)
# Maximum number of words in the tree, unless overridden by the session's `HEAD_KEYS_SETTING`.
MAX_TREE_WORDS = 1 << 19
# Logits are clipped to this magnitude so that `exp` cannot overflow or underflow.
MAX_LOGIT = 60
# Chunk sizes for reading and updating weight rows, small enough for the arrays to stay in the CPU cache.
ROWS_PER_READ = 512
ROWS_PER_UPDATE = 2048
# CPUs fetch memory in aligned pairs of 64-byte cache lines.
ALIGNMENT_BYTES = 128
# Number of tokens a task buffers for map-side aggregation before the shuffle.
TOKENS_PER_COUNT = 1 << 22
# Updates are split into shards, then averaged within each worker group and finally across groups.
UPDATE_SHARDS = 64
WORKERS_PER_GROUP = 256
UPDATES_SCHEMA = "shard bigint, team bigint, tokens bigint, update binary"
PARTIAL_SUMS_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, tail array<bigint>"


@dataclass(frozen=True)
class MaxentSettings:
    """Model and training hyperparameters.

    There are `width` classes of `width` slots: `own_slots` for frequent words, the rest for suffix groups.
    Each feature is a tuple of lags into the context. `ending_features` use only each word's last two
    bytes, which remain informative when the word itself is too rare to have been learned.
    """

    width: int = 32
    own_slots: int = 640
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    ending_features: tuple[tuple[int, ...], ...] = ((1,), (2,))
    table_bits: int = 17
    steps: int = 3
    tokens_per_worker: int = 4_000_000
    batch_tokens: int = 2048
    learning_rate: float = 0.25

    def __post_init__(self) -> None:
        if self.width < 2:
            raise ValueError(f"width must be at least 2, not {self.width}")
        if not 0 <= self.own_slots < self.width**2:
            raise ValueError("own_slots must leave at least one slot to be shared")


@dataclass(frozen=True)
class Tokens:
    """Word hashes and two-byte suffixes for a batch of texts, with an end token after each text."""

    keys: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """A softmax tree in which node 0 selects a class and node `1 + n` selects a slot from `n * width` onwards.

    Classes have negative slot indices. `parents` holds each node's parent slot, and `priors` the log prior
    of each of its branches. `slot_counts` holds the add-one count of each leaf slot, and 0 for other slots.
    """

    settings: MaxentSettings
    words: KeyTable
    shared_slot_of_ending: np.ndarray
    slot_counts: np.ndarray
    parents: np.ndarray
    priors: np.ndarray
    weights: np.ndarray

    def working_copy(self) -> HierarchicalSoftmax:
        """Return a copy with its own priors and weights, cache-aligned for fast row access."""
        return replace(
            self, priors=_aligned_copy(self.priors), weights=_aligned_copy(self.weights)
        )

    def slots(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot and whether that slot is shared."""
        indices = self.words.find(tokens.keys)
        is_shared = indices < 0
        return (
            np.where(
                is_shared,
                self.shared_slot_of_ending[tokens.endings],
                self.words.values("slot", indices),
            ),
            is_shared,
        )

    def log10_slot_probabilities(self, slots: np.ndarray, tokens: Tokens) -> np.ndarray:
        paths, offsets = self._paths(slots)
        softmaxes = self._softmaxes(paths, offsets, tokens)
        probs = [
            exp_logits.ravel()[targets] / totals.astype(np.float64)
            for _, exp_logits, totals, targets in softmaxes
        ]
        return segment_sums(np.log10(np.concatenate(probs)), offsets)

    def learn(self, tokens: Tokens, update_counts: np.ndarray) -> None:
        """Run gradient ascent on the log-likelihood, decaying each row's learning rate with its update count."""
        for rows, exp_logits, totals, targets in self._softmaxes(
            *self._paths(self.slots(tokens)[0]), tokens
        ):
            gradient = np.multiply(exp_logits, (-1 / totals)[:, None], out=exp_logits)
            gradient.ravel()[targets] += 1
            counts_before = update_counts.take(rows, mode="clip")
            np.add.at(update_counts, rows.ravel(), 1)
            counts_after = update_counts.take(rows, mode="clip")
            rates = (self.settings.learning_rate / np.sqrt(counts_after)).astype(
                np.float32
            )
            # Cap the rate so that a row shared by many tokens in the batch moves by at most their mean gradient.
            np.minimum(
                rates, 1 / (counts_after - counts_before).astype(np.float32), out=rates
            )
            _add_to_rows(self.weights, rows, rates, gradient)

    def _paths(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated paths from each slot up to its class, and the path offsets."""
        levels = [slots]
        while levels[-1].max() >= 0:
            levels.append(
                self.parents.take(1 + levels[-1] // self.settings.width, mode="clip")
            )
        on_path = [level != self.parents[0] for level in levels]
        paths = np.column_stack(levels).compress(np.column_stack(on_path).ravel())
        return paths, lengths_to_offsets(np.sum(on_path, axis=0, dtype=np.uint8))

    def _softmaxes(
        self, paths: np.ndarray, offsets: np.ndarray, tokens: Tokens
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (weight rows, exponentiated logits, their row sums, flat target indices) per batch of decisions.

        Each token contributes at least two decisions.
        """
        width = self.settings.width
        bits = self.settings.table_bits
        base_rows = (self._feature_hashes(tokens) >> np.uint64(64 - bits)).view(
            np.int64
        )
        token_indices = segment_ids(offsets)
        for batch in _slices(len(paths), 2 * self.settings.batch_tokens):
            nodes = 1 + paths[batch] // width
            # Indices are always in range; mode="clip" is used because it is faster than bounds checking.
            rows = base_rows.take(token_indices[batch], axis=1, mode="clip")
            rows += nodes
            rows &= (1 << bits) - 1
            exp_logits = self.priors.take(nodes, axis=0)
            for chunk in _slices(len(exp_logits), ROWS_PER_READ):
                logits = exp_logits[chunk]
                for feature_rows in rows[:, chunk]:
                    logits += self.weights.take(feature_rows, axis=0, mode="clip")
                np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
            branches = paths[batch] - (nodes - 1) * width
            yield rows, exp_logits, np.einsum("ij->i", exp_logits), np.arange(
                0, exp_logits.size, width
            ) + branches

    def _feature_hashes(self, tokens: Tokens) -> np.ndarray:
        words = [tokens.keys]
        endings = [tokens.endings.astype(np.uint64)]
        features = [(words, lags) for lags in self.settings.features]
        features += [(endings, lags) for lags in self.settings.ending_features]
        hashes = np.empty((len(features), len(tokens.keys)), np.uint64)
        for i, (history, lags) in enumerate(features):
            while len(history) <= max(lags):
                history.append(lag_within_segments(history[-1], tokens.bounds, END_KEY))
            hashes[i] = i + 1
            for lag in lags:
                hashes[i] = hashes[i] * GOLDEN_RATIO_64 + history[lag]
            hashes[i] = mix64(hashes[i])
        return hashes


@dataclass(frozen=True)
class MaxentModel:
    """A trained network and its vocabulary statistics.

    `counts` holds (key, count) for each of the `vocabulary_size` distinct training tokens.
    `tail` holds the rows that did not fit in the tree, or None if all of them fit.
    """

    network: HierarchicalSoftmax
    counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    tail: DataFrame | None = None


def train_maxent(
    docs: DataFrame, settings: MaxentSettings = MaxentSettings()
) -> MaxentModel:
    """Train on every token in `docs`: the ASCII-lowercased words plus one end token per document.

    Null text is treated as empty. Rows with a null id are dropped and rows are deduplicated by id. Empty
    input produces a model with a uniform distribution over slots.
    """
    docs = prepare_texts(docs).select("doc_id", "text")
    partial_counts = docs.mapInArrow(
        _count_rows, "key bigint, ending bigint, count bigint"
    )
    counts = store(
        partial_counts.groupBy("key").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )
    in_tree = head_predicate(counts, MAX_TREE_WORDS)
    size_aggs = [F.expr("coalesce(sum(count), 0)"), F.count("*"), F.count_if(~in_tree)]
    train_tokens, vocabulary_size, tail_size = counts.select(*size_aggs).first()

    tail = counts.filter(~in_tree)
    network = _initialise_network(counts.filter(in_tree), tail, settings)
    for step in range(settings.steps):
        num_workers = max(
            1, math.ceil(train_tokens / settings.steps / settings.tokens_per_worker)
        )
        step_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(settings.steps)) == step
        ).coalesce(num_workers)
        network = replace(
            network, weights=network.weights + _mean_update(step_docs, network)
        )
    return MaxentModel(
        network,
        counts.drop("ending"),
        train_tokens,
        vocabulary_size,
        tail if tail_size else None,
    )


def score_maxent(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity).

    `score` is the text's log10 probability, and `base_score` is the equivalent under an add-one smoothed
    unigram model with the same counts. `n_known` counts the tokens seen in training. Null or empty text
    is scored as a single end token. Rows with a null id are dropped, rows are deduplicated by id, and
    empty input returns no rows.
    """
    sums = prepare_texts(docs).mapInArrow(
        partial(_score_rows, share(docs.sparkSession, model.network)),
        PARTIAL_SUMS_SCHEMA,
    )
    if model.tail is not None:
        log_count = F.log10(F.col("count") + 1)
        sums = add_tail_sums(
            sums, model.tail, n_known=F.lit(1), log_counts=log_count, score=log_count
        )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.train_tokens + model.vocabulary_size + 1
    )
    return sums.select(
        *("doc_id", "n_tokens", "n_known"),
        base_score.alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def tokens_of(block: pa.RecordBatch) -> Tokens:
    words = split_lowercase_words(block["text"])
    endings = (
        words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint16) << 8
        | words.data[words.ends - 1]
    )
    doc_ends = words.bounds[1:]
    offsets = words.bounds + np.arange(len(words.bounds))
    return Tokens(
        np.insert(words.hashes(), doc_ends, END_KEY),
        np.insert(endings, doc_ends, 0),
        offsets,
    )


def _slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def _aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy aligned to a cache-line pair, so that a row of 32 floats spans two lines instead of three."""
    # A plain copy would also keep the unpickled dtype object, which makes `add.at` ten times slower.
    buffer = np.empty(table.nbytes + ALIGNMENT_BYTES, np.uint8)
    aligned = np.ndarray(
        table.shape, np.float32, buffer, -buffer.ctypes.data % ALIGNMENT_BYTES
    )
    aligned[:] = table
    return aligned


def _add_to_rows(
    weights: np.ndarray, rows: np.ndarray, rates: np.ndarray, gradient: np.ndarray
) -> None:
    """Scatter-add `rates[feature, i] * gradient[i]` to row `rows[feature, i]`, in index order. Rows may repeat."""
    # `add.at` has per-element overhead, so a complex view is used to update two weights per element.
    dtype = np.float32 if weights.shape[1] % 2 else np.complex64
    flat_weights, gradient = weights.view(dtype).ravel(), gradient.view(dtype)
    columns = np.arange(gradient.shape[1])[:, None]
    # Column-major order lets the CPU fetch many rows at once, and NumPy's inner loops span a chunk instead of a row.
    chunks = [
        (chunk, gradient[chunk].T.copy())
        for chunk in _slices(len(gradient), ROWS_PER_UPDATE)
    ]
    for row_offsets, feature_rates in zip(rows * len(columns), rates.astype(dtype)):
        for chunk, gradient_t in chunks:
            np.add.at(
                flat_weights,
                (row_offsets[chunk] + columns).ravel(),
                (gradient_t * feature_rates[chunk]).ravel(),
            )


def _initialise_network(
    head: DataFrame, tail: DataFrame, settings: MaxentSettings
) -> HierarchicalSoftmax:
    """Build a network with zero weights, which predicts each slot in proportion to its add-one count."""
    width = settings.width
    words = head.toArrow().sort_by([("count", "descending"), ("key", "ascending")])
    num_dedicated = min(settings.own_slots, words.num_rows)
    word_counts = words["count"].to_numpy() + 1
    endings = words["ending"].to_numpy()[num_dedicated:]
    tail_by_ending = (
        tail.groupBy("ending").agg(F.expr("sum(count + 1) AS count")).toArrow()
    )
    tail_counts = np.bincount(
        tail_by_ending["ending"].to_numpy(), tail_by_ending["count"].to_numpy(), 1 << 16
    )

    # Assign suffixes to groups round-robin by frequency, so the frequent ones land in different groups.
    num_groups = width**2 - num_dedicated
    ending_counts = (
        np.bincount(endings, word_counts[num_dedicated:], 1 << 16) + tail_counts
    )
    group_by_ending = np.argsort(np.argsort(-ending_counts, kind="stable")) % num_groups
    grouped_ranks = num_dedicated + np.argsort(group_by_ending[endings], kind="stable")
    group_members = np.split(
        grouped_ranks,
        np.bincount(group_by_ending[endings], minlength=num_groups).cumsum()[:-1],
    )

    # Lay out each group's slots as a heap: internal nodes come first, and frequent words get the shortest paths.
    parents = list(range(-width - 1, 0))
    slots = np.arange(words.num_rows)
    shared_slots = np.empty(num_groups, np.int64)
    for group, ranks in enumerate(group_members):
        num_nodes = math.ceil(len(ranks) / (width - 1))
        heap = np.append(
            num_dedicated + group,
            (len(parents) - 1) * width + np.arange(num_nodes + len(ranks)),
        )
        parents += heap[:num_nodes].tolist()
        slots[ranks], shared_slots[group] = heap[num_nodes:-1], heap[-1]
    slot_counts = np.zeros((len(parents) - 1) * width, np.int64)
    slot_counts[slots], slot_counts[shared_slots] = word_counts, 1 + np.bincount(
        group_by_ending, tail_counts, num_groups
    )
    return HierarchicalSoftmax(
        settings,
        KeyTable(pa.table({"key": words["key"], "slot": slots})),
        shared_slots[group_by_ending],
        slot_counts,
        np.array(parents),
        _compute_log_priors(slot_counts, parents, width),
        np.zeros((1 << settings.table_bits, width), np.float32),
    )


def _compute_log_priors(
    slot_counts: np.ndarray, parents: list[int], width: int
) -> np.ndarray:
    """Compute each branch's log prior from its subtree counts. Every node must come after its parent."""
    totals = np.append(np.zeros(width), slot_counts).reshape(-1, width)
    for node in range(len(parents) - 1, 0, -1):
        totals.flat[parents[node] + width] = totals[node].sum()
    with np.errstate(divide="ignore"):
        return np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)


def _mean_update(docs: DataFrame, network: HierarchicalSoftmax) -> np.ndarray:
    network_broadcast = share(docs.sparkSession, network)
    updates = docs.mapInArrow(partial(_update_rows, network_broadcast), UPDATES_SCHEMA)
    group_means = updates.groupBy("shard", "team").applyInArrow(
        _average_updates, UPDATES_SCHEMA
    )
    shards = sorted(
        group_means.groupBy("shard")
        .applyInArrow(_average_updates, UPDATES_SCHEMA)
        .collect()
    )
    network_broadcast.destroy()
    update = np.frombuffer(b"".join(shard["update"] for shard in shards), np.float16)
    return (
        update.reshape(network.weights.shape)
        if shards
        else np.zeros_like(network.weights)
    )


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(token_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = pa.Table.from_batches(token_batches).group_by("key", use_threads=False)
        totals = totals.aggregate(
            [("ending", "min"), ([], "count_all")]
        ).rename_columns(["key", "ending", "count"])
        return totals.cast(
            pa.schema(dict.fromkeys(totals.column_names, pa.int64()))
        ).to_batches()

    buffer = []
    for tokens in map(tokens_of, text_blocks(batches)):
        buffer.append(
            pa.record_batch(
                {"key": tokens.keys.view(np.int64), "ending": tokens.endings}
            )
        )
        if sum(map(len, buffer)) >= TOKENS_PER_COUNT:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _update_rows(
    start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    network = start.value.working_copy()
    update_counts = np.zeros(len(network.weights), np.int64)
    num_tokens = 0
    for tokens in map(tokens_of, text_blocks(batches)):
        network.learn(tokens, update_counts)
        num_tokens += len(tokens.keys)
    if num_tokens:
        worker_group = TaskContext.get().partitionId() // WORKERS_PER_GROUP
        shards = np.array_split(
            (network.weights - start.value.weights).astype(np.float16), UPDATE_SHARDS
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": i,
                    "team": worker_group,
                    "tokens": num_tokens,
                    "update": shard.tobytes(),
                }
                for i, shard in enumerate(shards)
            ]
        )


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average the updates for one shard, weighted by token count."""
    token_counts = updates["tokens"].to_numpy()
    arrays = (
        np.frombuffer(update.as_buffer(), np.float16).astype(np.float64)
        for update in updates["update"]
    )
    mean = (
        sum(array * count for array, count in zip(arrays, token_counts))
        / token_counts.sum()
    )
    keys = updates.select(["shard", "team"]).slice(0, 1).to_pydict()
    return pa.table(
        keys
        | {
            "tokens": [token_counts.sum()],
            "update": [mean.astype(np.float16).tobytes()],
        }
    )


def _score_rows(
    trained: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    network = trained.value.working_copy()
    for block in text_blocks(batches):
        tokens = tokens_of(block)
        slots, is_shared = network.slots(tokens)
        log_counts = np.log10(network.slot_counts[slots])
        # Words in shared slots are scored as out-of-vocabulary here. Counts for tail words are joined in later.
        scores = (
            network.log10_slot_probabilities(slots, tokens) - log_counts * is_shared
        )
        tail_sizes = segment_sums(is_shared.astype(np.int64), tokens.bounds)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": np.diff(tokens.bounds) - tail_sizes,
                "log_counts": segment_sums(log_counts * ~is_shared, tokens.bounds),
                "score": segment_sums(scores, tokens.bounds),
                "tail": list_array(
                    tokens.keys[is_shared].view(np.int64),
                    lengths_to_offsets(tail_sizes),
                ),
            }
        )
