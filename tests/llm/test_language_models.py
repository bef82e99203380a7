"""Test the Kneser-Ney and maxent models and the perplexity filter with reference implementations and held-out text."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import kneser_ney, queries
from linkloom.llm.corpus import read_corpus_table
from linkloom.llm.maxent import MaxentSettings, Tokens, score_maxent, train_maxent
from linkloom.llm.quality_classifier import apply_limits, classify_quality
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, lowercase_words, generate_prose

START, END = ("start",), ("end",)
SMALL_NETWORK = MaxentSettings(
    width=8,
    own_slots=40,
    table_bits=12,
    steps=2,
    tokens_per_worker=3000,
    batch_tokens=64,
)


def reference_kneser_ney(train_texts: list[str], order: int):
    """Return a (context, word) -> probability function that follows the recursive Kneser-Ney definition."""
    counts = {order: Counter()}
    for text in train_texts:
        tokens = [START] * (order - 1) + lowercase_words(text) + [END]
        counts[order].update(zip(*(tokens[shift:] for shift in range(order))))
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length, ngrams in counts.items():
        count_freqs = Counter(ngrams.values())
        discounts[length] = [
            0,
            *kneser_ney.estimate_discounts(
                [count_freqs[1], count_freqs[2], count_freqs[3], count_freqs[4]]
            ),
        ]
        for ngram, count in ngrams.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
    totals = {
        context: (
            sum(word_counts.values()),
            sum(
                discounts[len(context) + 1][min(count, 3)]
                for count in word_counts.values()
            ),
        )
        for context, word_counts in counts_by_context.items()
    }

    def probability(context: tuple, word: object) -> float:
        lower_order_prob = (
            probability(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        )
        if context not in totals:
            return lower_order_prob
        (total, discount_mass), count = totals[context], counts_by_context[context].get(
            word, 0
        )
        return (
            count
            - discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    return probability


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts([5, 0, 0, 0])
        == kneser_ney.estimate_discounts([9, 1, 50, 1])
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3])
def test_kneser_ney_scores_match_reference(spark, as_if_huge, odd_docs, texts, order):
    rng = random.Random(1)
    train_texts = {
        doc_id: generate_prose(rng, 60, longest_word=2) for doc_id in range(40)
    } | {40: None, 41: texts[3]}
    probability = reference_kneser_ney(list(train_texts.values()), order)
    vocabulary = {
        word for text in train_texts.values() for word in lowercase_words(text)
    } | {END, "never-seen"}
    assert sum(
        probability(("ba", "ke")[: order - 1], word) for word in vocabulary
    ) == pytest.approx(1)

    def build_expected_row(doc_id: int) -> tuple:
        tokens = [START] * (order - 1) + lowercase_words(texts[doc_id]) + [END]
        ngrams = list(zip(*(tokens[shift:] for shift in range(order))))
        score = sum(math.log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams)
        return doc_id, len(ngrams), score, 10 ** (-score / len(ngrams))

    model = kneser_ney.train_kneser_ney(documents(spark, train_texts), order)
    assert_same_rows(
        kneser_ney.compute_perplexities(odd_docs, model).collect(),
        map(build_expected_row, texts),
    )


def test_perplexity_threshold_is_computed_per_language(frame):
    baseline = [100.0, 100.0, 110.0, 120.0, 130.0, 140.0, 150.0]
    cases = [("en", value, False, True) for value in baseline] + [
        (None, 50 * value, False, True) for value in baseline
    ]
    cases += [
        ("en", 5000.0, False, False),
        (None, 1e6, False, False),
        ("de", 1e9, False, True),
    ]
    cases += [("fr", 3.0, True, True)] + [("en", 2.0, True, True)] * 20
    rows = [
        (doc_id, lang, 9, value, in_training)
        for doc_id, (lang, value, in_training, _) in enumerate(cases)
    ]
    schema = "doc_id bigint, lang string, n_tokens bigint, perplexity double, in_training boolean"
    classified = sorted(apply_limits(frame(rows, schema)).collect())
    assert [row.kept for row in classified] == [case[-1] for case in cases]
    assert [row.bucket for row in classified[:7]] == [
        "head",
        "head",
        "middle",
        "middle",
        "middle",
        "middle",
        "tail",
    ]


def test_filter_keeps_held_out_good_documents_and_drops_most_junk(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels_df = read_corpus_table(spark, data_dir, "labels")
    trusted_df = queries.trusted_documents(spark, data_dir).filter("doc_id < 500")
    classified_df = classify_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted_df
    ).filter("NOT in_training")
    pass_rates = dict(
        classified_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.35


def test_rejects_junk_when_a_third_of_documents_per_language_are_duplicates(frame):
    # All texts, duplicates and junk are synthetic. Each language has one type of duplicate cluster.
    rng = random.Random(3)

    def generate_good_text() -> str:
        return generate_prose(rng, 120, longest_word=2)

    def generate_junk_text() -> str:
        return " ".join(f"{rng.getrandbits(32):x}" for _ in range(120))

    def perturb_text(text: str) -> str:
        tokens = text.split()
        for i in rng.sample(range(len(tokens)), 3):
            tokens[i] = f"{rng.getrandbits(32):x}"
        return " ".join(tokens)

    original = generate_good_text()
    spam = generate_junk_text()
    cases = [
        ("exact", text, "trusted")
        for text in [original, *(generate_good_text() for _ in range(30))]
    ]
    for lang, text, copy_fn in (
        ("exact", original, str),
        ("near", original, perturb_text),
        ("spam", spam, perturb_text),
    ):
        cases += [
            (lang, copy_fn(text), "junk" if text == spam else "good") for _ in range(30)
        ]
        cases += [(lang, generate_good_text(), "good") for _ in range(55)] + [
            (lang, generate_junk_text(), "junk") for _ in range(5)
        ]
    rows = [(-i, *case) for i, case in enumerate(cases)]
    docs = frame(rows, "doc_id bigint, lang string, text string, kind string")
    classified = classify_quality(docs, docs.filter("kind = 'trusted'")).collect()
    rejected = Counter(
        (row.lang, cases[-row.doc_id][2]) for row in classified if not row.kept
    )
    assert len(classified) == len(cases)
    assert rejected == {("exact", "junk"): 5, ("near", "junk"): 5, ("spam", "junk"): 35}


def test_keeps_all_documents_without_trusted_text(odd_docs, no_docs, texts):
    rows = classify_quality(odd_docs, no_docs).collect()
    assert sorted((row.doc_id, row.perplexity, row.kept) for row in rows) == [
        (doc_id, 1, True) for doc_id in sorted(texts)
    ]
    assert classify_quality(no_docs, odd_docs).isEmpty()


def test_maxent_base_scores_match_add_one_unigram_model(as_if_huge, odd_docs, texts):
    model = train_maxent(
        odd_docs.filter("doc_id < 38"), replace(SMALL_NETWORK, steps=1)
    )
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id < 38
        for token in [*lowercase_words(text), END]
    )
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))

    def build_expected_row(doc_id: int) -> tuple:
        token_counts = [
            counts[token] for token in [*lowercase_words(texts[doc_id]), END]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), base_score

    scored = score_maxent(odd_docs, model).collect()
    assert_same_rows([row[:4] for row in scored], map(build_expected_row, texts))
    assert all(-math.inf < row.score < 0 for row in scored)


def test_maxent_learns_skip_grams_and_stays_normalised(spark):
    # Every fourth word repeats the letter from three positions earlier, which only a skip-gram feature can capture.
    rng = random.Random(2)
    phrases = [
        f"{letter}1 {second} {third} {letter}2"
        for letter in "abcdefgh"
        for second in "uvw"
        for third in "xyz"
    ]
    corpus = {doc_id: " ".join(rng.choices(phrases, k=25)) for doc_id in range(220)}
    docs = documents(spark, corpus)
    model = train_maxent(docs.filter("doc_id >= 20"), SMALL_NETWORK)
    held_out = score_maxent(docs.filter("doc_id < 20"), model).collect()
    optimal_ppl = (8 * 3 * 3) ** 0.25
    no_skip_ppl = (8 * 3 * 3 * 8) ** 0.25
    assert all(
        optimal_ppl < row.perplexity < no_skip_ppl and row.score > row.base_score
        for row in held_out
    )

    network = model.network
    num_slots = SMALL_NETWORK.width**2
    assert network.slot_counts.sum() == model.train_tokens + num_slots
    continuations = np.array([[3, 1, 4, slot] for slot in range(num_slots)]).ravel()
    tokens = Tokens(
        continuations.astype(np.uint64),
        continuations,
        np.arange(0, len(continuations) + 1, 4),
    )
    log_probs = network.log10_slot_probabilities(continuations, tokens)
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_maxent_distinguishes_rare_words_with_same_suffix(spark):
    # The first word of each pair determines the second. Suffixes alone leave 20 candidates for each word.
    rng = random.Random(4)
    pairs = [f"{i}-ab {i}-cd" for i in range(20)]
    docs = documents(
        spark, {doc_id: " ".join(rng.choices(pairs, k=50)) for doc_id in range(220)}
    )
    model = train_maxent(
        docs.filter("doc_id >= 20"), replace(SMALL_NETWORK, own_slots=0)
    )
    assert all(
        20**0.5 < row.perplexity < 8
        for row in score_maxent(docs.filter("doc_id < 20"), model).collect()
    )

    slots = np.flatnonzero(model.network.slot_counts)
    assert len(slots) == model.vocabulary_size + SMALL_NETWORK.width**2
    first_words = Tokens(slots.astype(np.uint64), slots, np.arange(len(slots) + 1))
    assert (
        10 ** model.network.log10_slot_probabilities(slots, first_words)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_word_probabilities_are_preserved_when_vocabulary_exceeds_tree_capacity(
    as_if_huge, odd_docs
):
    model = train_maxent(
        odd_docs.filter("doc_id < 38"), replace(SMALL_NETWORK, steps=0)
    )
    slot_counts = model.network.slot_counts
    assert (
        np.count_nonzero(slot_counts)
        <= 40 + SMALL_NETWORK.width**2
        < model.vocabulary_size
    )
    # With zero weights the model reduces to add-one smoothing, except that every group has one unseen word.
    per_token_offset = math.log10(
        (model.train_tokens + model.vocabulary_size + 1) / slot_counts.sum()
    )
    scored = score_maxent(odd_docs, model).collect()
    expected = [row.base_score + row.n_tokens * per_token_offset for row in scored]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-5)


def test_untrained_maxent_model_is_uniform_over_slots(spark, no_docs):
    model = train_maxent(no_docs, replace(SMALL_NETWORK, steps=1))
    assert score_maxent(no_docs, model).isEmpty()
    row = score_maxent(documents(spark, {1: "two words"}), model).first()
    assert tuple(row) == (
        1,
        3,
        0,
        0.0,
        pytest.approx(-3 * math.log10(64)),
        pytest.approx(64, rel=1e-5),
    )


def generate_skewed_tokens(num_tokens: int) -> Tokens:
    """Generate synthetic tokens with Zipf-distributed frequencies."""
    keys = np.random.default_rng(6).zipf(1.3, num_tokens).astype(np.uint64)
    return Tokens(keys, keys.astype(np.uint16), np.array([0, num_tokens]))


@pytest.mark.parametrize("width", [7, 32])
def test_maxent_weights_exactly_match_row_wise_reference_update(odd_docs, width):
    untrained = train_maxent(
        odd_docs, MaxentSettings(width=width, own_slots=40, table_bits=12, steps=0)
    ).network
    network = untrained.working_copy()
    reference = untrained.working_copy()
    tokens = generate_skewed_tokens(5000)
    update_counts, reference_counts = np.zeros((2, len(network.weights)), np.int64)
    network.learn(tokens, update_counts)

    for rows, exp_logits, totals, target_indices in reference._softmaxes(
        *reference._paths(reference.slots(tokens)[0]), tokens
    ):
        gradient = exp_logits * (-1 / totals)[:, None]
        gradient.ravel()[target_indices] += 1
        batch_counts = np.bincount(rows.ravel(), minlength=len(update_counts))
        reference_counts += batch_counts
        rates = np.minimum(
            reference.settings.learning_rate / np.sqrt(reference_counts[rows]),
            1 / batch_counts[rows],
        )
        np.add.at(
            reference.weights, rows, gradient * rates.astype(np.float32)[:, :, None]
        )

    assert np.array_equal(network.weights, reference.weights) and np.array_equal(
        update_counts, reference_counts
    )
    assert network.weights.any() and not untrained.weights.any()
    assert network.weights.ctypes.data % 128 == network.priors.ctypes.data % 128 == 0


def test_maxent_materialises_row_indices_one_batch_at_a_time(odd_docs):
    settings = replace(SMALL_NETWORK, steps=0)
    network = train_maxent(odd_docs, settings).network
    tokens = generate_skewed_tokens(50_000)
    num_decisions = len(network._paths(network.slots(tokens)[0])[0])
    total_index_bytes = (
        8 * num_decisions * (len(settings.features) + len(settings.ending_features))
    )
    tracemalloc.start()
    try:
        network.learn(tokens, np.zeros(len(network.weights), np.int64))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * total_index_bytes
