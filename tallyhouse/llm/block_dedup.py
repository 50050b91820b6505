"""Deduplicate passages across documents using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum passage length, so every
duplicate passage contains a full block of the earlier (reference) document.

1. Index and probe: join the block fingerprints with the fingerprints of all sliding windows.
2. Extend: for each hit, shuffle the words around the block to the probe document and extend the
   match left and right until the first mismatch. This yields a maximal exact repeat.
3. Handle skew: a high-frequency block would produce too many pairs, so its hits are extended in
   bulk by comparing digests of the surrounding passages.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    match_lengths,
    merge_spans,
    lengths_to_parent_indices,
    concat_ranges,
    spans_to_list_array,
    hash_window_halves,
)
from tallyhouse.llm.corpus import KEY_COLUMNS, SPANS_TYPE, Corpus, join_collected_items
from tallyhouse.llm.fingerprints import (
    RUNS_SCHEMA,
    AfterFirstDocumentRule,
    OccurrenceGroups,
    MoreThanRule,
    Occurrences,
    merge_into_runs,
    match_fingerprints,
    find_repeated_windows,
    runs_to_spans,
)
from tallyhouse.llm.tasks import Columns, map_chunks, concat_rows, store, unnest
from tallyhouse.llm.texts import BYTES_PER_WORD, Texts
from tallyhouse.operators.merge import union_all

MAX_OCCURRENCES = 6
# Hits in the same bucket of this many words share one excerpt of their reference document.
EXCERPT_WORDS = 1024

HITS_SCHEMA = f"{RUNS_SCHEMA}, reference_id long, reference_tie long, shift long"


def _fingerprint_windows(block: int, chunk: pa.RecordBatch) -> Occurrences:
    """Fingerprint each window of `block` words. Block-aligned windows are the reference blocks."""
    words = Texts.of(chunk["text"]).words
    window_counts = np.maximum(words.counts - block + 1, 0)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    rows = lengths_to_parent_indices(window_counts)
    hashes = hash_pairs(*hash_window_halves(words.hashes(), block))[positions]
    return Occurrences(
        rows, positions - words.bounds[rows], hashes, hashes.astype(np.uint32)
    )


def _probe_blocks(
    block: int, limit: int, crowded: np.ndarray, groups: OccurrenceGroups
) -> Columns:
    """Match windows to blocks of earlier documents, returning `HITS_SCHEMA` rows.

    High-frequency (`crowded`) occurrences are returned as runs with no reference document.
    """
    locations = groups.places
    probe_indices = np.flatnonzero(groups.sizes <= limit)
    block_indices = probe_indices[locations["start"][probe_indices] % block == 0]
    block_keys = groups.firsts[block_indices]
    probe_keys = groups.firsts[probe_indices]
    match_starts = np.searchsorted(block_keys, probe_keys)
    counts = np.searchsorted(block_keys, probe_keys, "right") - match_starts
    windows, blocks = (
        locations[np.repeat(probe_indices, counts)],
        locations[block_indices[concat_ranges(match_starts, counts)]],
    )
    is_later = windows["id"] > blocks["id"]
    windows, blocks = windows[is_later], blocks[is_later]
    hits = {
        **{name: windows[name] for name in KEY_COLUMNS},
        **{f"reference_{name}": blocks[name] for name in KEY_COLUMNS},
        "first": windows["start"],
        "last": windows["start"],
        "shift": blocks["start"] - windows["start"],
    }
    return concat_rows(hits, merge_into_runs(crowded))


def _extract_excerpts(min_words: int, block: int, chunk: pa.RecordBatch) -> Columns:
    """Extract the reference document words that a passage containing a matched block could cover.

    The first word of each excerpt aligns with word index `at` in the probe document.
    """
    texts = Texts.of(chunk["text"])
    words, (rows, requests) = texts.words, unnest(chunk["wanted"])
    first, last, shift = (
        requests.field(name).to_numpy() for name in ("first", "last", "shift")
    )
    start = np.maximum(first + shift - (min_words - block), 0)
    end = np.minimum(last + shift + min_words, words.counts[rows])
    doc_offsets = words.bounds[rows]
    excerpts = texts.excerpts(
        words.starts[doc_offsets + start], words.ends[doc_offsets + end - 1]
    )
    return {
        **{name: requests.field(f"probe_{name}") for name in KEY_COLUMNS},
        "hits": requests.field("hits"),
        "at": start - shift,
        "excerpt": excerpts.to_arrow(),
    }


def _extend_hits(
    texts: Texts, excerpts: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each hit in both directions and return the matching spans of at least `min_words`."""
    rows, flat_excerpts = unnest(excerpts)
    excerpt_indices, hits = unnest(flat_excerpts.field("hits"))
    probe_words = texts.words
    ref_words = Texts.of(flat_excerpts.field("excerpt")).words
    all_words = pa.concat_arrays(
        [probe_words.as_texts().to_arrow(), ref_words.as_texts().to_arrow()]
    )
    codes = Texts.of(all_words).codes()

    rows = rows[excerpt_indices]
    probe_offsets = hits.to_numpy()
    ref_offsets = probe_offsets - flat_excerpts.field("at").to_numpy()[excerpt_indices]
    probe_pos = probe_words.bounds[rows] + probe_offsets
    ref_pos = len(probe_words) + ref_words.bounds[excerpt_indices] + ref_offsets
    forward_limits = np.minimum(
        probe_words.counts[rows] - probe_offsets,
        ref_words.counts[excerpt_indices] - ref_offsets,
    )
    starts = probe_pos - match_lengths(
        codes, probe_pos - 1, ref_pos - 1, np.minimum(probe_offsets, ref_offsets), -1
    )
    ends = probe_pos + match_lengths(codes, probe_pos, ref_pos, forward_limits)
    meets_min_length = ends - starts >= min_words
    return starts[meets_min_length], ends[meets_min_length]


def _remove_passages(min_words: int, chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words
    extended_spans = _extend_hits(texts, chunk["excerpts"], min_words)
    frequent_spans = runs_to_spans(chunk["runs"], min_words, words.bounds)
    starts, ends = merge_spans(
        *map(np.concatenate, zip(extended_spans, frequent_spans)), words.bounds
    )
    deduped_texts = texts.without(words.starts[starts], words.ends[ends - 1])
    return {
        "text": deduped_texts.to_strings(like=chunk["text"]),
        "n_words": words.counts,
        "n_removed": np.diff(
            lengths_to_offsets(ends - starts)[np.searchsorted(starts, words.bounds)]
        ),
        "removed_spans": spans_to_list_array(starts, ends, words.bounds),
    }


def _get_word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.words.hashes(), texts.words.bounds


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = 50, *, max_occurrences: int = MAX_OCCURRENCES
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`, all measured in words.
    Passages are matched against the original input, ignoring whitespace differences; surrounding
    whitespace is preserved. `max_occurrences` only selects how hits are extended and never affects
    the result.

    Null text stays null. A null id is unordered, so its text is unchanged and never used as a
    reference. Rows with the same id are not deduplicated against each other.
    """
    corpus = Corpus(docs_df)
    block = (min_words + 1) // 2
    texts_df = corpus.keyed.filter("doc_id IS NOT NULL").select(*KEY_COLUMNS, "text")
    if not corpus.has_unique_ids:
        texts_df = texts_df.dropDuplicates(KEY_COLUMNS)

    matches_df = match_fingerprints(
        texts_df,
        partial(_fingerprint_windows, block),
        corpus.n_bytes / BYTES_PER_WORD,
        MoreThanRule(max_occurrences),
        partial(_probe_blocks, block, max_occurrences),
        HITS_SCHEMA,
        print="u4",
    )
    excerpt_keys = [
        "reference_id",
        "reference_tie",
        "shift",
        *named(lane=f"first div {EXCERPT_WORDS}"),
    ]
    hits_agg = "collect_list(first) FILTER (WHERE shift IS NOT NULL)"
    hits = store(
        matches_df.groupBy(*KEY_COLUMNS, *excerpt_keys).agg(
            *named(first="min(first)", last="max(last)", hits=hits_agg)
        ),
        crowded=f"coalesce(sum(if(shift IS NULL, last - first + {block + 1}, 0)), 0)",
    )

    requests_df = hits.rows.filter("shift IS NOT NULL").select(
        *named(id="reference_id", tie="reference_tie", probe_id="id", probe_tie="tie"),
        *("first", "last", "shift", "hits"),
    )
    excerpts_df = map_chunks(
        join_collected_items(texts_df, requests_df, "wanted"),
        partial(_extract_excerpts, min_words, block),
        "id long, tie long, hits array<bigint>, at long, excerpt binary",
    )
    candidates_df = hits.rows.filter("shift IS NULL").select(
        *KEY_COLUMNS, *named(first=f"first - {min_words - block}"), "last"
    )
    runs_df = find_repeated_windows(
        texts_df,
        candidates_df,
        hits.figures["crowded"],
        min_words,
        _get_word_hashes,
        AfterFirstDocumentRule(),
    )
    list_aggs = named(
        excerpts="collect_list(struct(hits, at, excerpt)) FILTER (WHERE at IS NOT NULL)",
        runs="collect_list(struct(first, last)) FILTER (WHERE at IS NULL)",
    )
    doc_matches = store(
        union_all([excerpts_df, runs_df]).groupBy(KEY_COLUMNS).agg(*list_aggs)
    )
    hits.discard()
    schema = f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    return corpus.annotate(
        partial(_remove_passages, min_words), schema, findings=doc_matches.rows
    )
