"""Tokenize text with a `tokenizers` file, caching per word to avoid encoding every text in full.

Common BPE tokenizers never merge across word boundaries, so a text's token ids are the
concatenation of its words' ids. Each worker encodes a distinct word once and caches the result.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.texts import NEWLINE, SPACE, Texts, bytes_between

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 2048

# Normalizers and pre-tokenizers known to split wherever `_split_into_words` does.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_LEVEL_STEPS = (
    [{**BYTE_LEVEL, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**BYTE_LEVEL, "use_regex": False},
    ],
)

# UTF-8 lead bytes of characters that are neither Unicode whitespace nor a special token's "<".
STARTS_WORD = np.isin(
    np.arange(256),
    [*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)],
)


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"]
    steps = [
        *(normalizer.get("normalizers", [normalizer]) if normalizer else []),
        *(pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []),
    ]
    return steps in WORD_LEVEL_STEPS and all(
        re.fullmatch(r"<[^\s.,]+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )


def _split_into_words(texts: Texts) -> Texts:
    """Split texts into words.

    Splits before the space or newline that precedes a word, also after it if it is a newline, and
    before a period or comma that follows an ASCII letter.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    whitespace = np.flatnonzero(
        ((data == SPACE) | (data == NEWLINE)) & ~is_boundary[1:]
    )
    leading_whitespace = whitespace[STARTS_WORD[data[whitespace + 1]]]
    is_boundary[leading_whitespace] = True
    is_boundary[leading_whitespace[data[leading_whitespace] == NEWLINE] + 1] = True
    after_letter = bytes_between(data[:-1] | 0x20, *b"az")
    is_boundary[1:-1] |= after_letter & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return Texts(data, np.flatnonzero(is_boundary))


class _GrowableRaggedArray:
    """A ragged array with over-allocated buffers, so most appends do not copy existing values."""

    def __init__(self, dtype: type) -> None:
        self.values = np.empty(0, dtype)
        self.bounds = np.zeros(1, np.int32)
        self.count = 0

    @property
    def n_bytes(self) -> int:
        return (
            self.values[: self.bounds[self.count]].nbytes
            + self.bounds[: self.count].nbytes
        )

    def add(self, values: np.ndarray, offsets: np.ndarray) -> None:
        used = self.bounds[self.count]
        self.values = self._written(self.values, used, values)
        self.bounds = self._written(self.bounds, self.count, offsets + used)
        self.count += len(offsets) - 1

    @staticmethod
    def _written(array: np.ndarray, at: int, part: np.ndarray) -> np.ndarray:
        if at + len(part) > len(array):
            array, old_array = np.empty(2 * (at + len(part)), array.dtype), array
            array[:at] = old_array[:at]
        array[at : at + len(part)] = part
        return array


class _CachingEncoder:
    """A per-worker tokenizer with a cache of token ids by word."""

    def __init__(self, definition: str) -> None:
        self.wordwise = _supports_word_level_encoding(json.loads(definition))
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = _GrowableRaggedArray(np.uint8)
        self.ids = _GrowableRaggedArray(np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        words = _split_into_words(texts) if self.wordwise else texts
        dict_encoded = words.to_arrow().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(words.bounds, texts.bounds)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words, ids = self.words, self.ids
        while words.n_bytes + ids.n_bytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            words.count = ids.count = words.count * 3 // 4
        buffers = [None, pa.py_buffer(words.bounds), pa.py_buffer(words.values)]
        cached_words = pa.Array.from_buffers(pa.binary(), words.count, buffers)
        match_indices = (
            pc.index_in(cached_words, distinct_words.cast(pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = words.count + np.arange(len(new_words))
        for start in range(0, len(new_words), WORDS_PER_CALL):
            self._learn(new_words[start : start + WORDS_PER_CALL])
        return pa.ListArray.from_arrays(ids.bounds[: ids.count + 1], ids.values).take(
            cache_indices
        )

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        word_texts = Texts.of(words)
        self.ids.add(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(token_counts)
        )
        self.words.add(word_texts.data, word_texts.bounds)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer's JSON definition, serialized with each task, and its end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Tokenizer:
        """Load the tokenizer file `name` from `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        ids, offsets = _get_encoder(self.definition).encode(Texts.of(column))
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            ID_DTYPE, copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))
