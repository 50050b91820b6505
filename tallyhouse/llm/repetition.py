"""Quality filters for repetition within a document, measured with a word-level suffix array.

In the suffix array, the occurrences of a repeated phrase form an interval whose longest common
prefix (LCP) values are all at least the phrase length. The deepest interval containing a suffix
gives the longest repeat starting at that position. That repeat is maximal unless it is contained
in the one starting a word earlier. Documents are evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    match_lengths,
    merge_spans,
    lengths_to_parent_indices,
    find_run_offsets,
    spans_to_list_array,
    spans_to_mask,
    segment_sums,
)
from tallyhouse.llm.corpus import SPANS_TYPE, Corpus
from tallyhouse.llm.tasks import Columns
from tallyhouse.llm.texts import Texts, bytes_between

# Characters that are common in markup and rare in prose.
SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, repeat_fraction double, longest_repeat long,"
    f" repeat_spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the filter. Lengths are in words.

    The base rules require at least `min_words` words, with at most `max_window_percent` of them
    inside a duplicated window of `window_words`. In addition, maximal repeats of `min_repeat` words
    or more may cover at most `max_repeat_fraction` of the word characters, and no repeat may be
    longer than `max_repeat`.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_repeat_fraction: float = 0.3
    max_repeat: int = 500


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        group_offsets = find_run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        rank[suffix_array[tied]] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = rank[suffix_array[tied]] * size + rank[suffix_array[tied] + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` with its predecessor.

    Only adjacent suffixes preceded by different symbols (irreducible LCP values) are compared.
    Every other value is one less than that of the suffix starting one symbol earlier
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    bwt = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(bwt[1:] != bwt[:-1])
    curr = suffix_array[irreducible + 1]
    prev = suffix_array[irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[curr] += match_lengths(
        symbols, curr, prev, len(symbols) - np.maximum(curr, prev)
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated substring not contained in a longer repeat."""
    symbols = np.append(symbols, -1)
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(suffix_array)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of the same text."""
    lines, offsets = texts.lines()
    is_duplicate = lines.words.counts > 0
    line_keys = lengths_to_parent_indices(np.diff(offsets)) * len(lines) + lines.codes()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return segment_sums(is_duplicate, offsets)


def _compute_metrics(rules: RepetitionRules, chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words
    text_indices = texts.words.owners
    word_texts = words.as_texts()
    is_continuation = bytes_between(word_texts.data, 0x80, 0xBF)
    char_counts = np.diff(word_texts.bounds) - segment_sums(
        is_continuation, word_texts.bounds
    )
    # Give each text a disjoint alphabet so they can share a suffix array without cross-text matches.
    starts, lengths = find_maximal_repeats(
        text_indices * len(words) + word_texts.codes()
    )

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        is_long = lengths >= min_length
        return merge_spans(
            starts[is_long], starts[is_long] + lengths[is_long], words.bounds
        )

    n_repeat_words = segment_sums(
        spans_to_mask(*merge_repeats(rules.window_words), len(words)), words.bounds
    )
    too_repetitive = 100 * n_repeat_words > rules.max_window_percent * words.counts
    base_failed = (words.counts < rules.min_words) | too_repetitive

    spans = merge_repeats(rules.min_repeat)
    word_chars = segment_sums(char_counts, words.bounds)
    repeat_chars = segment_sums(
        char_counts * spans_to_mask(*spans, len(words)), words.bounds
    )
    fraction = repeat_chars / np.maximum(word_chars, 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_indices[starts], lengths)
    within_limits = (fraction <= rules.max_repeat_fraction) & (
        longest <= rules.max_repeat
    )
    is_symbol = np.any([texts.data == symbol for symbol in SYMBOLS], axis=0)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": segment_sums(is_symbol, texts.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "repeat_fraction": fraction,
        "longest_repeat": longest,
        "repeat_spans": spans_to_list_array(*spans, words.bounds),
    }


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add the METRICS_SCHEMA columns to `docs`, with `kept` marking rows that pass the filter.

    `repeat_spans` is the union of the maximal repeats, as word offsets. Occurrences may overlap,
    and the first occurrence is included. A null or empty text scores 0 on every metric and fails
    the minimum length rule. Document IDs are ignored, and duplicate rows get the same result.
    """
    return Corpus(docs).annotate(partial(_compute_metrics, rules), METRICS_SCHEMA)
