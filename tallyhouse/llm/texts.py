"""Batches of texts stored in one contiguous byte buffer, with words and lines located by offset."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    lengths_to_parent_indices,
    spans_to_mask,
)

# Words are delimited by ASCII whitespace. These regexes apply the same rule in Spark SQL functions.
WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Typical word length including its separator. Only affects the number of buckets.
BYTES_PER_WORD = 6

SPACE, TAB, NEWLINE, RETURN = b" \t\n\r"

LONG_WORD_BYTES = 64
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def bytes_between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes in the inclusive range [low, high]."""
    return data - np.uint8(low) <= high - low


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text i is `data[bounds[i] : bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self, like: pa.Array) -> pa.Array:
        """Return the texts as an Arrow string column with the same null mask as `like`."""
        return pc.if_else(
            like.is_valid(), self.to_arrow().cast(pa.large_string()), None
        )

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + bytes_between(self.data, *b"AZ") * np.uint8(0x20), self.bounds
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each byte range as a separate text."""
        data = memoryview(self.data)
        joined = b"".join(
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return Texts(np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        removed = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(
            self.data[~spans_to_mask(starts, ends, len(self.data))],
            self.bounds - removed,
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the texts, giving each distinct value a code below `len(self)`."""
        return self.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    @cached_property
    def words(self) -> Words:
        """The whitespace-delimited words of all texts."""
        in_word = ~((self.data == SPACE) | bytes_between(self.data, TAB, RETURN))
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return Words(
            self.data, in_word, starts, ends, np.searchsorted(starts, self.bounds)
        )

    def lines(self) -> tuple[Texts, np.ndarray]:
        """Split on newlines into (lines, per-text line offsets). Each text has at least one line."""
        is_newline = self.data == NEWLINE
        newlines = np.flatnonzero(is_newline)
        newlines_before = np.searchsorted(newlines, self.bounds)
        offsets = np.concatenate(
            (self.bounds - newlines_before, newlines - np.arange(len(newlines)))
        )
        return Texts(
            self.data[~is_newline], np.sort(offsets)
        ), newlines_before + np.arange(len(newlines_before))


@dataclass(frozen=True)
class Words:
    """The byte ranges of words, where text i contains words `bounds[i] : bounds[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def as_texts(self) -> Texts:
        """Return each word as a separate text."""
        return Texts(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = u64_view[self.starts] & PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        hashes = hash_pairs(lengths.astype(np.uint64), prefixes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = u64_view[self.starts[pending] + offset] & PREFIX_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = hash_pairs(hashes[pending], block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes
