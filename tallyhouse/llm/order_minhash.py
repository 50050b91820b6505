"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    count_prior_occurrences,
    hash_pairs,
    match_lengths,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    segment_sums,
    hash_window_halves,
)
from tallyhouse.llm.texts import Texts

UPPER_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
TAKEN_SENTINEL = ~np.uint64(0)
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ShingledTexts:
    """Word hashes for a batch of ASCII-lowercased texts, each padded to at least k words."""

    words: np.ndarray
    bounds: np.ndarray
    k: int

    @classmethod
    def of(cls, column: pa.Array, k: int) -> ShingledTexts:
        """Tokenize and hash the texts in an Arrow column."""
        words = Texts.of(column).lowered().words
        pad_counts = np.maximum(k - words.counts, 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        return cls(padded, lengths_to_offsets(words.counts + pad_counts), k)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of k-mers in each text."""
        return self.lengths - self.k + 1

    @cached_property
    def positions(self) -> np.ndarray:
        """The start index of each k-mer in `words`."""
        return concat_ranges(self.bounds[:-1], self.counts)

    @cached_property
    def kmers(self) -> np.ndarray:
        """The hash of each k-mer (k consecutive words), in text order."""
        return hash_pairs(*hash_window_halves(self.words, self.k))[self.positions]

    @cached_property
    def kmers_by_text(self) -> np.ndarray:
        """The k-mer hashes salted with the text index, so they only match at the same index."""
        return hash_pairs(
            lengths_to_parent_indices(self.counts).astype(np.uint64), self.kmers
        )

    def covered_by(self, other: ShingledTexts) -> np.ndarray:
        """Return a mask of the words covered by a k-mer shared with the paired text in `other`."""
        is_shared = pc.is_in(self.kmers_by_text, pa.array(other.kmers_by_text))
        starts = self.positions[is_shared.to_numpy(zero_copy_only=False)]
        covered = np.zeros(len(self.words), bool)
        for offset in range(self.k):
            covered[starts + offset] = True
        return covered


def compute_sketches(
    texts: ShingledTexts, num_sketches: int, num_minima: int, seed: int
) -> np.ndarray:
    """Return one signature per text and sketch, hashing the lowest-ranked k-mers in text order.

    Each k-mer is tagged with its occurrence number within the text, so repeats are distinct.
    """
    tagged_kmers = hash_pairs(
        texts.kmers, count_prior_occurrences(texts.kmers_by_text).astype(np.uint64)
    )
    kmer_indices = np.arange(len(tagged_kmers), dtype=np.uint64)
    text_starts = lengths_to_offsets(texts.counts)[:-1]
    permutations = (
        mix64(np.arange(num_sketches, dtype=np.uint64) + (seed * num_sketches + 1)) | 1
    )
    selected = np.empty((len(text_starts), num_sketches, num_minima), np.int64)
    for sketch_index, permutation in enumerate(permutations):
        keys = np.append(
            tagged_kmers * permutation & UPPER_32_BITS_MASK | kmer_indices,
            TAKEN_SENTINEL,
        )
        for rank in range(num_minima):
            # A short text that has run out of k-mers selects the trailing sentinel slot.
            min_indices = np.minimum(
                np.minimum.reduceat(keys, text_starts) & ~UPPER_32_BITS_MASK,
                len(tagged_kmers),
            )
            selected[:, sketch_index, rank], keys[min_indices] = (
                min_indices,
                TAKEN_SENTINEL,
            )
    ordered_kmers = np.append(tagged_kmers, np.uint64(0))[np.sort(selected, axis=2)]
    signatures = permutations
    for rank in range(num_minima):
        signatures = hash_pairs(signatures, ordered_kmers[:, :, rank])
    return signatures


def within_edit_distance(
    left: ShingledTexts, right: ShingledTexts, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's word-level edit distance is at most its `max_edits`.

    Each edit widens the band by one diagonal on either side, and only the furthest position on
    each diagonal is kept (Ukkonen, 1985). The band is thus bounded by the distance and `max_edits`.
    """
    symbols = np.concatenate((left.words, right.words))
    is_within = np.zeros(len(max_edits), bool)
    active = np.flatnonzero(max_edits >= 0)
    edits = 0
    furthest = np.zeros((len(active), 1), np.int64)
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        left_lengths = left.lengths[active, None]
        right_lengths = right.lengths[active, None]
        limits = np.minimum(left_lengths, right_lengths - diagonals)
        furthest = np.minimum(furthest, limits)
        left_pos = left.bounds[active, None] + furthest
        right_pos = len(left.words) + right.bounds[active, None] + furthest + diagonals
        extensions = match_lengths(
            symbols, left_pos.ravel(), right_pos.ravel(), (limits - furthest).ravel()
        )
        furthest += extensions.reshape(furthest.shape)
        is_within[active] = (
            (furthest == left_lengths) & (diagonals == right_lengths - left_lengths)
        ).any(axis=1)
        still_active = ~is_within[active] & (max_edits[active] > edits)
        band = np.pad(furthest[still_active], ((0, 0), (2, 2)), constant_values=-1)
        furthest = np.maximum(band[:, :-2], np.maximum(band[:, 1:-1], band[:, 2:]) + 1)
        active, edits = active[still_active], edits + 1
    return is_within


def are_similar(
    left: ShingledTexts, right: ShingledTexts, threshold: float
) -> np.ndarray:
    """Return whether 1 - edit distance / longer word count meets the threshold for each pair.

    Only words covered by a shared k-mer can match, so isolated common words do not count.
    """
    max_lengths = np.maximum(left.lengths, right.lengths)
    min_matches = np.ceil(threshold * max_lengths - ROUNDING_TOLERANCE).astype(np.int64)
    max_edits, masked = max_lengths - min_matches, []
    for sentinel, (texts, other) in enumerate([(left, right), (right, left)], start=1):
        covered = texts.covered_by(other)
        max_edits[segment_sums(covered, texts.bounds) < min_matches] = -1
        masked.append(
            ShingledTexts(
                np.where(covered, texts.words, np.uint64(sentinel)),
                texts.bounds,
                texts.k,
            )
        )
    return within_edit_distance(*masked, max_edits)
