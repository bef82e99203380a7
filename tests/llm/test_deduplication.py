"""Test the Jaccard join against a brute-force reference, and passage deduplication on injected duplicates."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from linkloom.llm import chunk_dedup
from linkloom.llm.chunk_dedup import ChunkingSettings, deduplicate_passages
from linkloom.llm.jaccard_join import SimilaritySettings, similar_components
from tests.llm.made_up import (
    documents,
    lowercase_words,
    generate_prose,
    add_input_noise,
    words,
)
from tests.test_plans import explain_plan


def brute_force_components(texts: dict, settings: SimilaritySettings) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens, width = lowercase_words(text), settings.shingle_words
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= settings.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in texts)


def generate_near_duplicates(rng: random.Random) -> dict[int, str]:
    """Generate texts with shuffled ids by chaining small edits, so many pairs are near the similarity threshold."""
    texts = []
    for num_words, num_variants in ((12, 20), (45, 60), (70, 90), (300, 30)):
        cluster = [words(generate_prose(rng, num_words))]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + num_words // 40)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = words(
                    generate_prose(rng, rng.randint(1, 3))
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return dict(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def test_components_match_brute_force_when_tiles_are_split(spark, as_if_huge, texts):
    corpus = texts | generate_near_duplicates(random.Random(8))
    settings = SimilaritySettings(4, 85)
    components_df = similar_components(
        add_input_noise(documents(spark, corpus)), settings, cell_rows=16
    )
    assert sorted(map(tuple, components_df.collect())) == brute_force_components(
        corpus, settings
    )


def test_pairs_at_exact_threshold_link_across_size_bands(spark):
    corpus = generate_near_duplicates(random.Random(9))
    settings = SimilaritySettings(5, 80)
    for size in range(5, 200, 5):
        for shortfall in (0, 1):
            tokens = [f"w{size}-{shortfall}-{i}" for i in range(size + 4)]
            prefix = tokens[: size * 4 // 5 + 4 - shortfall]
            corpus |= {
                20_000 + 10 * size + shortfall: " ".join(tokens),
                30_000 + 10 * size + shortfall: " ".join(prefix),
            }
    actual = sorted(
        map(tuple, similar_components(documents(spark, corpus), settings).collect())
    )
    assert actual == brute_force_components(corpus, settings)
    assert all(
        (component < 30_000) == (doc_id % 10 == 0)
        for doc_id, _, component in actual
        if doc_id >= 30_000
    )


def test_empty_input_has_no_duplicates(no_docs):
    assert (
        similar_components(no_docs).isEmpty()
        and deduplicate_passages(no_docs).collect() == []
    )
    with pytest.raises(ValueError, match="percent"):
        SimilaritySettings(percent=0)


def test_gear_hash_matches_rolling_definition():
    data = np.random.default_rng(0).integers(0, 256, 200).astype(np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(chunk_dedup.GEAR_TABLE[byte])
        ) & 0xFFFF
        expected.append(rolling_hash)
    assert chunk_dedup.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    text = generate_prose(random.Random(10), 400).encode()
    window = ChunkingSettings().max_chunk
    versions = text, text[:900] + b"new" + text[900:]
    before, after = (
        chunk_dedup.chunk_ends(np.frombuffer(data, np.uint8), window)
        for data in versions
    )
    assert np.diff(before).max() <= window
    affected_end = 900 + window + chunk_dedup.GEAR_BYTES
    assert (
        before[before < 900 - window].tolist() == after[after < 900 - window].tolist()
    )
    assert (before[before > affected_end] + 3).tolist() == after[
        after > affected_end + 3
    ].tolist()


def test_removes_only_later_occurrences_of_duplicate_passages(spark, as_if_huge, texts):
    rng = random.Random(11)
    passages = [generate_prose(rng, 51) for _ in range(30)] + [
        "".join(chr(0x4E00 + rng.randrange(999)) for _ in range(120))
    ]
    boilerplate = generate_prose(rng, 12)
    injected = {
        100 * (copy_index + 1)
        + i: f"{boilerplate}\n{generate_prose(rng, rng.randint(30, 60))} {passage} {generate_prose(rng, 30)}"
        for i, passage in enumerate(passages)
        for copy_index in range(3)
    }
    repeated = generate_prose(rng, 60)
    corpus = texts | injected | {50: f"{repeated} {generate_prose(rng, 20)} {repeated}"}
    rows = {
        row.doc_id: row
        for row in deduplicate_passages(
            add_input_noise(documents(spark, corpus)), "lang"
        ).collect()
    }
    assert rows.keys() == corpus.keys()
    assert {doc_id for doc_id, row in rows.items() if row.removed_chars} == {
        34,
        37,
        50,
        *(k for k in injected if k >= 200),
    }
    assert (
        rows[34].text == ""
        and rows[50].text.startswith(repeated)
        and rows[50].text.count(repeated) == 1
    )

    for doc_id, row in rows.items():
        original = corpus[doc_id] or ""
        removed = {
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        }
        assert row.text == "".join(
            char for pos, char in enumerate(original) if pos not in removed
        )
        assert row.removed_chars == len(removed)
        if doc_id in injected and removed:
            passage = passages[doc_id % 100]
            start = original.index(passage)
            assert (
                start - 8 <= min(removed)
                and max(removed) <= start + len(passage) + 8
                and 2 * len(removed) > len(passage)
            )
            assert " " not in passage or set(words(row.text)) <= set(words(original))


def test_deduplicates_passages_over_fifty_words_regardless_of_word_length(spark):
    rng = random.Random(12)
    corpus, expected = {}, {}
    for i, (num_words, bound) in enumerate(
        [(50, 10), (51, 10), (51, 100), (51, 1000), (70, 10)] * 4
    ):
        passage = " ".join(str(rng.randrange(bound)) for _ in range(num_words))
        for copy_index, template in enumerate(
            ["Ä{0}a {1} a{0}", "Ö{0}b {1} b{0}", "{1}\nc{0}", "{0}d\t{1}", "{1}"]
        ):
            doc_id = 100 * copy_index + i
            corpus[doc_id] = template.format(i, passage)
            expected[doc_id] = words(
                template.format(i, "" if copy_index and num_words > 50 else passage)
            )
    assert {
        row.doc_id: words(row.text)
        for row in deduplicate_passages(documents(spark, corpus)).collect()
    } == expected


def test_filter_on_deduplicated_text_evaluates_udf_once(odd_docs):
    filtered_df = deduplicate_passages(odd_docs).filter(
        "removed_chars = 0 OR text <> ''"
    )
    assert explain_plan(filtered_df).count("ArrowEvalPython") == 1
