"""Tests for the repetition filter."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.repetition import evaluate_repetition, find_maximal_repeats
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_overlapping_documents,
    generate_text,
    split_words,
)
from tests.rows import to_multiset


def find_repeated_window_starts(symbols, width):
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    window_counts = Counter(windows)
    return [start for start, window in enumerate(windows) if window_counts[window] > 1]


@given(st.lists(st.integers(0, 2), max_size=30))
def test_maximal_repeats_match_brute_force(symbols):
    repeats = {
        (start, n)
        for n in range(1, len(symbols))
        for start in find_repeated_window_starts(symbols, n)
    }
    maximal = {
        (start, n)
        for start, n in repeats
        if not {(start, n + 1), (start - 1, n + 1)} & repeats
    }
    assert set(zip(*find_maximal_repeats(np.array(symbols, np.int64)))) == maximal


def brute_force_repetition_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_5gram_positions, dup_8gram_positions = (
        {
            start + offset
            for start in find_repeated_window_starts(words, width)
            for offset in range(width)
        }
        for width in (5, 8)
    )
    word_chars = sum(map(len, words))
    repeat_fraction = sum(len(words[i]) for i in dup_5gram_positions) / max(
        word_chars, 1
    )
    base_failed = len(words) < 20 or 100 * len(dup_8gram_positions) > 30 * len(words)
    counts = len(words), word_chars, sum(c in "#*$%&|<>" for c in text or "")
    repeat_metrics = (
        len(lines) - len(set(lines)),
        len(dup_8gram_positions),
        repeat_fraction,
    )
    return (
        doc_id,
        text,
        *counts,
        *repeat_metrics,
        base_failed,
        not base_failed and repeat_fraction <= 0.3,
    )


def test_metrics_match_brute_force(documents):
    rows = [
        *generate_overlapping_documents(1, 80),
        *EDGE_CASE_ROWS,
        (7, LONG_TEXT),
        (8, "a b\n\n \n \na b\na b\r\na b"),
    ]
    columns = "doc_id text n_words word_chars n_symbols n_dup_lines n_repeat_words repeat_fraction"
    result_df = evaluate_repetition(documents(rows)).select(
        *columns.split(), "base_failed", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_repetition_metrics(*row) for row in rows
    )


def test_repeat_fraction_and_length_limits_reject_documents_passing_base_rules(
    documents,
):
    short_repeats = " ".join(f"{generate_text(0, 6)} verse{n} {n}" for n in range(20))
    long_repeat = " ".join(
        [generate_text(1, 501), generate_text(2, 4000), generate_text(1, 501)]
    )
    result_df = evaluate_repetition(
        documents([(1, short_repeats), (2, long_repeat), (3, long_repeat[1:])])
    )
    assert to_multiset(
        result_df, "doc_id", "longest_repeat", "base_failed", "kept"
    ) == to_multiset(
        [(1, 6, False, False), (2, 501, False, False), (3, 500, False, True)]
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT 1 AS DOC_ID, CAST(X'61FF2062' AS string) AS Text")
    assert to_multiset(
        evaluate_repetition(docs_df), "Text", "word_chars"
    ) == to_multiset([("a� b", 3)])
