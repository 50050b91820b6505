"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are a text's words, with ASCII letters lowercased, plus an end-of-text token that also
precedes the first word. Each order is smoothed using the next lower order as a Dirichlet prior
(MacKay and Peto, 1995):

    P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)
    P(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))

Exact unigram counts are stored alongside the filter to provide a baseline score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    hash_pairs,
    lengths_to_parent_indices,
    find_run_offsets,
    segment_sums,
)
from tallyhouse.llm.bloom import Codebook, ShardedBloomFilter, build_shard
from tallyhouse.llm.corpus import CORPUS_COLUMNS, Corpus
from tallyhouse.llm.packets import PACKETS_SCHEMA, Buckets
from tallyhouse.llm.tasks import Columns, map_cogroups, map_groups, store
from tallyhouse.llm.texts import BYTES_PER_WORD, Texts

END = GOLDEN_GAMMA
MAX_BROADCAST_BYTES = 256 << 20
SCORING_BYTES = 2 << 20

SHARDS_SCHEMA = "bucket long, bits binary, words binary, counts binary, n_tokens long, n_distinct long"
SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Maps sorted keys to their Bloom filter levels and exact counts (0 for anything but unigrams).
LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _Ngrams(NamedTuple):
    """`keys[n]` hashes the (n + 1)-gram ending at each token; `depths` is its index in its text."""

    keys: np.ndarray
    depths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, order: int) -> _Ngrams:
        words = Texts.of(column).lowered().words
        keys = [np.insert(words.hashes(), np.repeat(words.bounds, 2)[1:-1], END)]
        while len(keys) < order:
            keys.append(hash_pairs(np.roll(keys[-1], 1), keys[0]))
        bounds = words.bounds + 2 * np.arange(len(words.bounds))
        positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        return cls(np.array(keys), positions, bounds)


@dataclass(frozen=True)
class _NgramCounts:
    """In-memory n-gram counts for some or all shards of a model."""

    buckets: Buckets
    filter: ShardedBloomFilter
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, buckets: Buckets, shards: Iterable[Columns]) -> _NgramCounts:
        sizes = {}
        buffers = {name: bytearray() for name in ("bits", "words", "counts")}
        for shard in shards:
            sizes[shard["bucket"]] = len(shard["bits"])
            for name, buffer in buffers.items():
                buffer += shard[name]
        words = np.frombuffer(buffers["words"], np.uint64)
        counts = np.frombuffer(buffers["counts"], np.int64)[np.argsort(words)]
        words.sort()
        return cls(
            buckets, ShardedBloomFilter.of(sizes, buffers["bits"]), words, counts
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self.words):
            indices = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
            exact_counts = self.counts[indices] * (self.words[indices] == keys)
        return self.filter.levels(keys, self.buckets.of(keys)), exact_counts


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting counts to probabilities; `n_tokens` is N and `n_distinct` is V."""

    order: int
    prior: float
    codebook: Codebook
    n_tokens: int
    n_distinct: int

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def score(self, column: pa.Array, lookup_fn: LookupFn) -> Columns:
        """Compute the SCORES_SCHEMA columns for a column of texts."""
        keys, positions, bounds = _Ngrams.of(column, self.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels, exact_counts = lookup_fn(unique_keys)
        exact_counts = exact_counts[inverse[0]]
        is_predicted = positions > 0
        estimates = np.minimum(self.codebook.counts(levels), self.n_tokens)[inverse]
        counts = estimates[0]
        probability = self._unigram(estimates[0])
        for context_length in range(1, self.order):
            context_counts = np.roll(counts, 1) * (positions >= context_length)
            # An n-gram is no more frequent than its prefix or suffix; this removes most false positives.
            counts = np.minimum(
                estimates[context_length], np.minimum(context_counts, counts)
            )
            probability = (counts + self.prior * probability) / (
                context_counts + self.prior
            )

        def sum_log_probs(probabilities: np.ndarray) -> np.ndarray:
            return np.bincount(
                lengths_to_parent_indices(np.diff(bounds)),
                np.log10(probabilities) * is_predicted,
            )

        return {
            "n_tokens": np.diff(bounds) - 1,
            "n_known": segment_sums((exact_counts > 0) & is_predicted, bounds),
            "base_score": sum_log_probs(self._unigram(exact_counts)),
            "score": sum_log_probs(probability),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A materialised SHARDS_SCHEMA table, its size in bytes, and the parameters to query it."""

    shards: DataFrame
    n_bytes: int
    buckets: Buckets
    smoothing: Smoothing


def _emit_ngram_entries(
    buckets: Buckets, order: int, chunk: pa.RecordBatch
) -> np.ndarray:
    keys, positions, _ = _Ngrams.of(chunk["text"], order)
    context_lengths, token_indices = np.nonzero(
        positions >= np.maximum(np.arange(order), 1)[:, None]
    )
    keys = keys[context_lengths, token_indices]
    return buckets.entries(
        buckets.of(keys), key=keys, count=1, is_token=context_lengths == 0
    )


def _sum_counts_by_key(entries: np.ndarray) -> np.ndarray:
    """Sum the counts by key, returning one entry per key in sorted order."""
    order = np.argsort(entries["key"])
    group_starts = find_run_offsets(entries["key"][order])[:-1]
    totals = entries.take(order[group_starts])
    totals["count"] = np.add.reduceat(entries["count"][order], group_starts)
    return totals


def _build_model_shard(
    buckets: Buckets, codebook: Codebook, packets: pa.Table
) -> Columns:
    totals = _sum_counts_by_key(buckets.unpack(packets))
    unigrams = totals[totals["is_token"]]
    return {
        "bucket": packets["bucket"][:1],
        "bits": [build_shard(totals["key"], codebook.levels(totals["count"]))],
        "words": [unigrams["key"].tobytes()],
        "counts": [unigrams["count"].tobytes()],
        "n_tokens": [unigrams["count"].sum()],
        "n_distinct": [len(unigrams)],
    }


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    *,
    prior: float = 2000.0,
    codebook: Codebook = Codebook(),
) -> LanguageModel:
    """Train a model by counting all n-grams up to `order`, without pruning.

    N-grams are identified by a 64-bit hash. A null text contributes only the end-of-text token, and
    duplicate rows are each counted. A model trained on no rows gives every text probability 1.
    """
    corpus = Corpus(docs)
    expected_ngrams = order * corpus.n_bytes / BYTES_PER_WORD
    buckets = Buckets.holding(expected_ngrams, key="u8", count="i8", is_token="?")
    emit_entries = partial(_emit_ngram_entries, buckets, order)
    packets_df = buckets.send(
        corpus.rows.select("text"), emit_entries, _sum_counts_by_key
    )
    shards = store(
        map_groups(
            packets_df,
            ["bucket"],
            partial(_build_model_shard, buckets, codebook),
            SHARDS_SCHEMA,
        ),
        n_bytes="coalesce(sum(length(bits) + length(words) + length(counts)), 0)",
        n_tokens="coalesce(sum(n_tokens), 0)",
        n_distinct="coalesce(sum(n_distinct), 0)",
    )
    stats = shards.figures
    smoothing = Smoothing(
        order, prior, codebook, stats["n_tokens"], stats["n_distinct"]
    )
    return LanguageModel(shards.rows, stats["n_bytes"], buckets, smoothing)


def _score_by_broadcast(corpus: Corpus, model: LanguageModel) -> DataFrame:
    shards = model.shards.toLocalIterator()
    smoothing = model.smoothing
    broadcast_counts = corpus.spark.sparkContext.broadcast(
        _NgramCounts.of(model.buckets, shards)
    )

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return smoothing.score(chunk["text"], broadcast_counts.value.look_up)

    return corpus.annotate(score_chunk, SCORES_SCHEMA, chunk_bytes=SCORING_BYTES)


def _score_by_shuffle(corpus: Corpus, model: LanguageModel) -> DataFrame:
    """Score documents by shuffling each group's distinct n-grams to the model shards for lookup."""
    docs_df, num_groups = corpus.in_groups(SCORING_BYTES)
    buckets = model.buckets
    smoothing = model.smoothing
    request_buckets = Buckets.numbering(buckets.count, key="u8", group="u4")
    response_buckets = Buckets.numbering(num_groups, key="u8", level="i2", exact="i8")

    def build_requests(group: pa.Table) -> Columns:
        keys = np.unique(
            _Ngrams.of(group["text"].combine_chunks(), smoothing.order).keys
        )
        group_id = group["group"][0].as_py()
        return request_buckets.pack(
            request_buckets.entries(request_buckets.of(keys), key=keys, group=group_id)
        )

    def look_up_counts(packets: pa.Table, shard: pa.Table) -> Columns:
        requests = request_buckets.unpack(packets)
        levels, exact_counts = _NgramCounts.of(buckets, shard.to_pylist()).look_up(
            requests["key"]
        )
        responses = response_buckets.entries(
            requests["group"], key=requests["key"], level=levels, exact=exact_counts
        )
        return response_buckets.pack(responses)

    def score_group(group: pa.Table, packets: pa.Table) -> Columns:
        responses = response_buckets.unpack(packets)
        responses = responses.take(np.argsort(responses["key"]))
        scores = smoothing.score(
            group["text"].combine_chunks(),
            lambda keys: (responses["level"], responses["exact"]),
        )
        return {**{name: group[name] for name in CORPUS_COLUMNS}, **scores}

    requests_df = request_buckets.deliver(
        map_groups(
            docs_df.select("group", "text"), ["group"], build_requests, PACKETS_SCHEMA
        )
    )
    responses_df = response_buckets.deliver(
        map_cogroups(
            requests_df, model.shards, "bucket", look_up_counts, PACKETS_SCHEMA
        )
    )
    schema = corpus.widened(SCORES_SCHEMA)
    group_responses_df = responses_df.withColumnRenamed("bucket", "group")
    scored_df = map_cogroups(docs_df, group_responses_df, "group", score_group, schema)
    return corpus.restore(scored_df, schema.names[len(CORPUS_COLUMNS) :])


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the SCORES_SCHEMA columns to `docs`. Scores are log10 probabilities of the whole text.

    `score` comes from the n-gram model, `base_score` from exact unigram counts, and `n_known` counts
    the tokens seen in training. The model is broadcast if it fits in `max_broadcast_bytes`;
    otherwise lookups are shuffled to its shards, with the same result. A null text is scored as
    just the end-of-text token. Document ids do not affect the scores.
    """
    can_broadcast = model.n_bytes <= max_broadcast_bytes
    return (_score_by_broadcast if can_broadcast else _score_by_shuffle)(
        Corpus(docs), model
    )
