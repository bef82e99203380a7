"""Encode texts as token ids using a vocabulary from the `tokenizers` library.

In DataFrames, each text's ids are stored as one binary value of little-endian unsigned 32-bit integers.
Spark transfers it as a single value, and `numpy.frombuffer(ids, ID_TYPE)` reads it without copying.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkloom.llm.batches import concat_ranges

ID_TYPE = np.dtype("<u4")
# Larger blocks contain more repeated words, so they benefit more from deduplication.
ENCODING_BLOCK_BYTES = 4 << 20
# Each worker's cache uses about 150 bytes per word. Once it is full, uncached words are encoded on every lookup.
MEMO_WORDS = 650_000
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
CLOSING_MARKS = ".,;:!?)#$%&*"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts without special tokens, and appends `end_id` to each.

    The tokenizer is loaded once and serialised with the encoder. Set `by_word` if the tokenizer discards
    whitespace: texts are then encoded word by word, and each worker caches the ids of distinct words.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_limit = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self._end = _pack_ids([end_id])
        self._memo = _WordIdCache(self._tokenizer) if by_word else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._memo is None:
            ids = pa.array(
                [_encode_to_bytes(self._tokenizer, text) for text in texts.to_pylist()],
                pa.binary(),
            )
        else:
            word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
            words = word_lists.flatten().dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            ids_per_word = pa.array(
                [*map(self._memo.__getitem__, distinct_words)], pa.binary()
            )
            ids = concat_ranges(
                ids_per_word.take(words.indices), word_lists.offsets.to_numpy()
            )
        return pc.binary_join_element_wise(ids, b"", self._end)


class _WordIdCache(dict):
    """A lazily populated cache mapping words to packed token ids.

    Normalising and pre-tokenizing a word costs several times more than the subword lookup. Each letter's
    normalised form is therefore precomputed, and words made of those letters go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spelling = {}
        for letter in LATIN_LETTERS:
            if (parts := self._parts(letter)) and self._parts(f"a{letter}a") == [
                f"a{parts[0]}a"
            ]:
                self._spelling[ord(letter)] = parts[0]
        letters = "".join(map(chr, self._spelling))
        punctuation = "".join(
            mark for mark in CLOSING_MARKS if self._parts(f"a{mark}") == ["a", mark]
        )
        # Added tokens are matched first, so disable the fast path if one could occur inside an eligible word.
        added_token_chars = (
            set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_safe = (
            letters
            and punctuation
            and not any(
                chars <= set(letters + punctuation) for chars in added_token_chars
            )
        )
        self._plain_word = re.compile(
            f"([{letters}]+)([{punctuation}]*)" if is_safe else "(?!)"
        )

    def __missing__(self, word: str) -> bytes:
        match = self._plain_word.fullmatch(word)
        if not match:
            ids = _encode_to_bytes(self._tokenizer, word)
        elif match[2]:
            ids = self[match[1]] + self[match[2]]
        elif word != (normalised := word.translate(self._spelling)) == word.lower():
            ids = self[normalised]
        else:
            ids = _pack_ids(
                [token.id for token in self._tokenizer.model.tokenize(normalised)]
            )
        if len(self) < MEMO_WORDS:
            self[word] = ids
        return ids

    def _parts(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
