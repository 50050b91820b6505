"""Tests for the log-frequency Bloom filter and the n-gram language model built on it."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.bloom import Codebook, ShardedBloomFilter, build_shard
from tallyhouse.llm.language_model import score_documents, train_language_model
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_overlapping_documents,
    split_words,
)
from tests.rows import to_multiset


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    levels = Codebook().levels(rng.zipf(1.5, len(keys)) - 1)
    bits = build_shard(keys, levels)
    bloom_filter = ShardedBloomFilter.of({9: 1, 3: len(bits)}, b"\xff" + bits)
    estimates = bloom_filter.levels(keys, np.full(len(keys), 3, np.uint64))
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.015
    assert not bloom_filter.levels(keys, np.full(len(keys), 4, np.uint64)).any()


def tokenize(text):
    return [None, *(word.encode().lower() for word in split_words(text)), None]


def brute_force_scores(training_texts, texts, order, prior):
    """Compute reference scores from quantised counts and baseline scores from exact counts."""

    def get_ngrams(text):
        tokens = tokenize(text)
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[e - n : e]) for n in range(1, min(order, e) + 1)]
            for e in ends
        ]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in get_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram):
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def compute_probability(ngrams):
        prob = (get_quantised_count(ngrams[0]) + 0.5) / smoothed_total
        for ngram in ngrams[1:]:
            prob = (get_quantised_count(ngram) + prior * prob) / (
                get_quantised_count(ngram[:-1]) + prior
            )
        return prob

    for text in texts:
        token_counts = [counts[ngrams[0]] for ngrams in get_ngrams(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        score = sum(
            math.log10(compute_probability(ngrams)) for ngrams in get_ngrams(text)
        )
        yield len(token_counts), np.count_nonzero(token_counts), base_score, score


def test_scores_match_brute_force_with_and_without_broadcast(documents, tiny_buckets):
    training_rows = [
        *generate_overlapping_documents(4, 40),
        *EDGE_CASE_ROWS,
        (8, "Word WORD É é"),
    ]
    model = train_language_model(documents(training_rows), order=3, prior=5)
    docs = documents(
        [*training_rows, *generate_overlapping_documents(5, 10), (7, LONG_TEXT)]
    )
    scored = score_documents(docs, model).collect()
    assert to_multiset(
        score_documents(docs, model, max_broadcast_bytes=0)
    ) == to_multiset(scored)

    texts = [row.text for row in scored]
    expected = np.array(
        list(brute_force_scores([text for _, text in training_rows], texts, 3, 5))
    )
    actual = np.array(
        [(row.n_tokens, row.n_known, row.base_score, row.score) for row in scored]
    )
    np.testing.assert_allclose(actual[:, :3], expected[:, :3], rtol=1e-9)
    np.testing.assert_allclose(actual[:, 3], expected[:, 3], rtol=0.03, atol=1)
    assert np.isclose(actual[:, 3], expected[:, 3]).mean() > 0.3


def test_empty_model_gives_zero_log_probability(documents):
    scored = score_documents(
        documents([(1, "two words")]), train_language_model(documents([]))
    )
    assert tuple(
        scored.select("n_tokens", "n_known", "score").first()
    ) == pytest.approx((3, 0, 0))
