"""Test token files, packed sequences and SentencePiece ids against the reference tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkloom.llm import encoding, queries
from linkloom.llm.encoding import ID_TYPE, Encoder, tokenizer_path
from linkloom.llm.lattice import decode_pieces, encode_pieces, segment_words
from linkloom.llm.packing import pack_documents
from linkloom.llm.pieces import MAX_WORD_BYTES, Vocabulary
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.session import session_settings
from tests.llm.made_up import documents, add_input_noise

OVERLONG_WORDS = " ".join(
    unit * (700 // len(unit)) for unit in ("=", " ", "the", "ation", "—", "сто", "ä")
)


def reference_token_ids(
    texts: dict, name: str = queries.WORD_VOCABULARY, end_id: int = 1
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        for doc_id in sorted(texts)
    }


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(tokenizer_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_VOCABULARY))


@pytest.mark.parametrize("memo_words", [0, 100, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, texts, memo_words):
    monkeypatch.setattr(encoding, "MEMO_WORDS", memo_words)
    alphabet = (
        encoding.LATIN_LETTERS + 5 * encoding.CLOSING_MARKS + "'1\u0301" + 90 * " "
    )
    texts = texts | {100: "".join(random.Random(0).choices(alphabet, k=50_000))}
    encoder = queries.default_encoder()
    column = pa.array([texts[doc_id] or "" for doc_id in sorted(texts)])
    actual = [
        unpack_token_ids(ids.as_py())
        for i in range(0, len(column), 3)
        for ids in encoder.encode(column[i : i + 3])
    ]
    assert actual == list(reference_token_ids(texts).values())


@pytest.mark.parametrize(
    "name, end_id, token_type",
    [("word_bpe_49k.json", 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_store_all_ids_in_document_order(
    spark, tmp_path, odd_docs, texts, name, end_id, token_type
):
    path = tmp_path / "a corpus"
    expected = reference_token_ids(texts, name, end_id)
    encoder = Encoder(
        tokenizer_path(name), end_id, by_word=name == queries.WORD_VOCABULARY
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = sorted(write_token_files(odd_docs, str(path), encoder).collect())
    memmaps = [
        np.memmap(path / "shards" / f"{shard.name}.tokens", token_type, "r")
        for shard in shards
    ]
    assert (
        len(shards) > 1
        and [shard.base for shard in shards]
        == np.cumsum([0, *map(len, memmaps)])[:-1].tolist()
    )
    token_stream = np.concatenate(memmaps).tolist()
    assert token_stream == [token for ids in expected.values() for token in ids]

    # An orphaned shard from a failed task attempt is ignored because it is not in the manifest.
    (path / "shards" / "000000-lost.tokens").write_bytes(b"half")
    rows = sorted(read_token_files(spark, str(path)).collect())
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == list(
        expected.items()
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()


def test_detects_truncated_token_file(spark, tmp_path):
    path = str(tmp_path / "corpus")
    write_token_files(
        documents(spark, {1: "some words"}), path, queries.default_encoder()
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, {1: "other words"}), path, queries.default_encoder()
        )
    next(Path(path).glob("shards/*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="does not have the size"):
        read_token_files(spark, path).collect()


def test_packing_splits_documents_into_power_of_two_lengths(tmp_path, odd_docs, texts):
    rows = sorted(
        pack_documents(
            odd_docs, str(tmp_path / "packed"), queries.default_encoder(), 256
        ).collect()
    )
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (len(row.ids) // 4 for row in rows), reverse=True
    )
    pieces = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        pieces[row.doc_id].append(row)
    expected = reference_token_ids(texts)
    assert pieces.keys() == expected.keys()
    for doc_id, ids in expected.items():
        expected_lengths = [256] * (len(ids) // 256) + [
            1 << bit for bit in reversed(range(8)) if len(ids) >> bit & 1
        ]
        assert [row.length for row in pieces[doc_id]] == expected_lengths
        assert [row.start for row in pieces[doc_id]] == np.cumsum(
            [0, *expected_lengths]
        )[:-1].tolist()
        assert unpack_token_ids(b"".join(row.ids for row in pieces[doc_id])) == ids
        assert {row.doc_tokens for row in pieces[doc_id]} == {len(ids)}


def test_empty_input_produces_no_tokens(spark, tmp_path, no_docs, vocabulary):
    encoder = queries.default_encoder()
    assert write_token_files(no_docs, str(tmp_path / "tokens"), encoder).isEmpty()
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    assert pack_documents(no_docs, str(tmp_path / "packed"), encoder).isEmpty()
    assert decode_pieces(encode_pieces(no_docs, vocabulary), vocabulary).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(no_docs, str(tmp_path / "uneven"), encoder, max_length=1000)


def test_sample_corpus_checksums_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    ids = {
        doc_id: np.array(tokens, "<u4")
        for doc_id, tokens in reference_token_ids(
            dict(zip(table["doc_id"], table["text"]))
        ).items()
    }
    index = queries.token_file_index(spark, data_dir).collect()
    assert {row.doc_id: row.ids_crc32 for row in index} == {
        doc_id: zlib.crc32(tokens) for doc_id, tokens in ids.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids.values()))


def test_lattice_encoding_matches_sentencepiece(
    spark, as_if_huge, texts, vocabulary, library
):
    # Randomly concatenated pieces cover far more boundary combinations than real text.
    rng = random.Random(3)
    surfaces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.get_piece_size())
    ]
    random_texts = {
        1000 * i: "".join(rng.choices(surfaces[: 3000 * i], k=1500))
        for i in range(1, 12)
    }
    char_runs = {
        100: "".join(
            f"x{char * count}y\n{char * count}"
            for char in " =-.*"
            for count in range(1, 40)
        )
    }
    corpus = texts | random_texts | char_runs | {101: OVERLONG_WORDS}
    rows = decode_pieces(
        encode_pieces(add_input_noise(documents(spark, corpus)), vocabulary, "lang"),
        vocabulary,
    ).collect()
    assert sorted((row.doc_id, row.decoded) for row in rows) == [
        (doc_id, corpus[doc_id] or "") for doc_id in sorted(corpus)
    ]
    for row in rows:
        assert row.ids == library.encode(corpus[row.doc_id] or "")


def test_overlong_words_are_split_into_bounded_parts(vocabulary):
    parts = vocabulary.words(pa.array([OVERLONG_WORDS]))[0].to_pylist()
    assert "".join(parts) == f" {OVERLONG_WORDS}"
    assert max(len(part.encode()) for part in parts) <= MAX_WORD_BYTES + max(
        map(len, vocabulary.surfaces)
    )


def test_viterbi_finds_the_best_scoring_segmentation(frame, library):
    scored_vocab = Vocabulary(tokenizer_path(queries.PIECE_VOCABULARY), by_merges=False)
    scores = dict(
        zip(*scored_vocab.piece_table().select(["piece", "score"]).to_pydict().values())
    )

    def best_score(word: str) -> float:
        split_points = (end for end in range(1, len(word) + 1) if word[:end] in scores)
        return max(
            (scores[word[:end]] + best_score(word[end:]) for end in split_points),
            default=0.0,
        )

    words = [" international", "unbelievable", " thetheing", "straße", "a", " nation"]
    for word, ids in segment_words(
        frame([(word,) for word in words], "word string"), scored_vocab
    ).collect():
        assert "".join(library.id_to_piece(ids)).replace("▁", " ") == word
        assert sum(library.get_score(ids)) == best_score(word)


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 3 + 0xC3],
        [*hello_ids, None, -1, 10**6],
    ]
    expected = [None, "", "hello", "hello�", library.decode([*hello_ids, 0, 0, 0])]
    encoded_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    assert [
        row.decoded for row in decode_pieces(encoded_df, vocabulary).collect()
    ] == expected
