"""Exact substring deduplication: remove all occurrences of long repeats using suffix sorting.

Column-wise Burrows-Wheeler transform (BWT) construction takes one pass per byte of the longest
string, so it works best on many short strings, and a task can sort only part of the corpus.
Splitting the texts at minimizers addresses both constraints:

1. A window's anchor (minimizer) is its fixed-length substring with the lowest hash, so equal
   windows have equal anchors. Consecutive windows that share an anchor form a piece shorter than
   twice the window length.
2. A piece with a unique anchor cannot contain a repeat. The other pieces are sharded by anchor.
3. Identical pieces are counted and deduplicated. For those that still share an anchor, windows
   containing a unique landmark (a more densely sampled anchor) are pruned. Each shard builds the
   BWT and longest common prefix (LCP) array of the rest. A window is a repeat if its suffix shares
   the whole window with an adjacent suffix, or if its piece has a duplicate.
4. For hot anchors, which are too frequent for one shard, windows are compared by digest instead.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.llm.arrays import (
    FIRST_MULTIPLIER,
    hash_pairs,
    merge_spans,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    spans_to_list_array,
)
from tallyhouse.llm.bwt import build_transform, compute_suffix_ranks
from tallyhouse.llm.corpus import KEY_COLUMNS, SPANS_TYPE, Corpus, join_collected_items
from tallyhouse.llm.fingerprints import (
    RUNS_SCHEMA,
    OccurrenceGroups,
    MoreThanRule,
    Occurrences,
    merge_into_runs,
    match_fingerprints,
    find_repeated_windows,
    runs_to_spans,
)
from tallyhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    concat_rows,
    store,
    unnest,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.scratch import get_shared_dir

MAX_OCCURRENCES = 256
SHARD_BYTES = 4 << 20
# On average, one in this many substrings is sampled as a landmark.
LANDMARK_SPACING = 8

POSITION_BITS = 32
PIECES_SCHEMA = "id long, tie long, firsts array<bigint>, anchor long, piece binary"


def _hash_substrings(texts: Texts, min_bytes: int) -> tuple[np.ndarray, int]:
    """Return the hash of every anchor-length substring, along with the anchor length."""
    hashes, length = texts.data.astype(np.uint64), 1
    while 6 * length <= min_bytes:
        hashes = (
            hashes[:-length] ^ hashes[:-length] >> 29
        ) * FIRST_MULTIPLIER + hashes[length:]
        length *= 2
    return mix64(hashes), length


def _find_anchor_runs(min_bytes: int, chunk: pa.RecordBatch) -> Occurrences:
    """Find runs of windows that share an anchor. Anchor ties go to the leftmost substring."""
    texts = Texts.of(chunk["text"])
    hashes, anchor_len = _hash_substrings(texts, min_bytes)
    minimizers = hashes << POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_candidates = min_bytes - anchor_len + 1
    while step := min(covered, num_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    start_limits = np.maximum(texts.bounds[1:] - min_bytes + 1, texts.bounds[:-1])
    offsets = np.unique(
        np.concatenate((find_run_offsets(minimizers), texts.bounds, start_limits))
    )
    rows = np.searchsorted(texts.bounds, offsets[:-1], "right") - 1
    in_bounds = offsets[:-1] < start_limits[rows]
    starts = offsets[:-1][in_bounds]
    rows = rows[in_bounds]
    anchors = hashes[minimizers[starts].astype(np.uint32)]
    # Anchors are biased toward low hashes, so rehash them to distribute evenly across buckets.
    anchors = hash_pairs(anchors, anchors)
    extra_cols = {"windows": np.diff(offsets)[in_bounds]}
    return Occurrences(
        rows,
        starts - texts.bounds[rows],
        anchors,
        anchors.astype(np.uint32),
        extra_cols,
    )


def _emit_shared_pieces(
    limit: int, crowded: np.ndarray, groups: OccurrenceGroups
) -> Columns:
    """Return RUNS_SCHEMA rows plus an `anchor` column, which is null for hot (`crowded`) anchors."""
    occurrences = groups.places[groups.sizes <= limit]
    pieces = {
        **{name: occurrences[name] for name in KEY_COLUMNS},
        "first": occurrences["start"],
        "last": occurrences["start"] + occurrences["windows"] - 1,
        "anchor": occurrences["print"],
    }
    return concat_rows(pieces, merge_into_runs(crowded, crowded["windows"]))


def _extract_pieces(min_bytes: int, chunk: pa.RecordBatch) -> Columns:
    """Return one PIECES_SCHEMA row per distinct piece of a document, with all its start offsets."""
    texts = Texts.of(chunk["text"])
    rows, runs = unnest(chunk["runs"])
    first, last, anchor = (
        runs.field(name).to_numpy() for name in ("first", "last", "anchor")
    )
    pieces = texts.excerpts(
        texts.bounds[rows] + first, texts.bounds[rows] + last + min_bytes
    )
    dedup_keys = rows * len(pieces) + pieces.codes()
    order = np.argsort(dedup_keys)
    group_offsets = find_run_offsets(dedup_keys[order])
    unique_indices = order[group_offsets[:-1]]
    return {
        **{name: chunk[name].take(rows[unique_indices]) for name in KEY_COLUMNS},
        "firsts": pa.ListArray.from_arrays(group_offsets, first[order]),
        "anchor": anchor[unique_indices],
        "piece": pieces.to_arrow().take(unique_indices),
    }


def _find_candidate_ranges(
    pieces: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of the runs of windows that contain no unique landmark."""
    hashes, length = _hash_substrings(pieces, min_bytes)
    landmarks = np.flatnonzero(hashes % LANDMARK_SPACING == 0)
    _, first_indices, counts = np.unique(
        hashes[landmarks], return_index=True, return_counts=True
    )
    singletons = np.sort(landmarks[first_indices[counts == 1]])
    singletons = singletons[
        singletons + length
        <= pieces.bounds[np.searchsorted(pieces.bounds, singletons, "right")]
    ]
    starts = np.sort(np.append(pieces.bounds[:-1], singletons + 1))
    ends = np.sort(np.append(pieces.bounds[1:], singletons + length - 1))
    has_window = ends - starts >= min_bytes
    return starts[has_window], ends[has_window]


def _find_repeated_starts(pieces: Texts, min_bytes: int, folder: str) -> np.ndarray:
    """Return the start offsets of the windows that occur more than once in `pieces`."""
    starts, ends = _find_candidate_ranges(pieces, min_bytes)
    candidates = pieces.excerpts(starts, ends)
    bwt = build_transform(candidates, min_bytes, folder)
    matches_prev = np.append(bwt.prefixes >= min_bytes, False)
    is_repeated = (matches_prev[:-1] | matches_prev[1:])[
        compute_suffix_ranks(candidates, bwt)
    ]
    return concat_ranges(starts, ends - starts)[is_repeated]


def _find_shard_repeats(min_bytes: int, folder: str, shard: pa.Table) -> Columns:
    """Return RUNS_SCHEMA rows for the windows that occur more than once in a shard's pieces."""
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    rows, doc_offsets = unnest(shard["firsts"].combine_chunks())
    pieces = Texts.of(encoded.dictionary)
    piece_ids = encoded.indices.to_numpy()[rows]
    _, first_indices, piece_counts = np.unique(
        piece_ids, return_index=True, return_counts=True
    )
    _, anchor_ids = np.unique(
        shard["anchor"].to_numpy()[rows[first_indices]], return_inverse=True
    )
    candidate_ids = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)

    lengths = np.diff(pieces.bounds)
    candidates = pieces.excerpts(
        pieces.bounds[candidate_ids], pieces.bounds[candidate_ids + 1]
    )
    local_starts = _find_repeated_starts(candidates, min_bytes, folder)
    repeat_starts = concat_ranges(pieces.bounds[candidate_ids], lengths[candidate_ids])[
        local_starts
    ]
    starts, ends = merge_spans(
        np.append(repeat_starts, pieces.bounds[:-1][piece_counts > 1]),
        np.append(repeat_starts, pieces.bounds[1:][piece_counts > 1] - min_bytes) + 1,
        pieces.bounds,
    )
    run_offsets = np.searchsorted(starts, pieces.bounds)
    run_counts = np.diff(run_offsets)[piece_ids]
    occurrence_idx = lengths_to_parent_indices(run_counts)
    run_idx = concat_ranges(run_offsets[piece_ids], run_counts)
    shift = (doc_offsets.to_numpy() - pieces.bounds[piece_ids])[occurrence_idx]
    key_cols = {name: shard[name].take(rows[occurrence_idx]) for name in KEY_COLUMNS}
    return {
        **key_cols,
        "first": starts[run_idx] + shift,
        "last": ends[run_idx] - 1 + shift,
    }


def _remove_spans(min_bytes: int, chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    starts, ends = runs_to_spans(chunk["runs"], min_bytes, texts.bounds)
    return {
        "kept": texts.without(starts, ends).to_arrow(),
        "n_bytes": np.diff(texts.bounds),
        "removed_spans": spans_to_list_array(starts, ends, texts.bounds),
    }


def _get_text_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.bounds


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    max_occurrences: int = MAX_OCCURRENCES,
    shard_bytes: int = SHARD_BYTES,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every occurrence of each repeated substring of at least `min_bytes` bytes.

    Returns `docs` with the remaining text in `kept`, the original length in `n_bytes` and the
    maximal `removed_spans`. A repeat may occur within one document and overlap itself, but never
    crosses a document boundary. `kept` is binary because a removal may split a multi-byte
    character. The other parameters do not affect the result. The BWT passes write many small files
    under `work_folder` (default: the shared directory), so it should be on low-latency storage.

    A null text is treated as empty. Document IDs are ignored, so two identical rows count as
    repeats of each other.
    """
    corpus = Corpus(docs)
    texts = corpus.keyed.select(*KEY_COLUMNS, "text")
    matches = store(
        match_fingerprints(
            texts,
            partial(_find_anchor_runs, min_bytes),
            corpus.n_bytes * min(1, 6 / min_bytes),
            MoreThanRule(max_occurrences),
            partial(_emit_shared_pieces, max_occurrences),
            f"{RUNS_SCHEMA}, anchor long",
            print="u4",
            windows="i4",
        ).transform(lambda df: df if corpus.has_unique_ids else df.distinct()),
        crowded="coalesce(sum(if(anchor IS NULL, last - first + 1, 0)), 0)",
        piece_bytes=f"coalesce(sum(if(anchor IS NULL, 0, last - first + {min_bytes})), 0)",
    )

    num_shards = max(1, math.ceil(matches.figures["piece_bytes"] / shard_bytes))
    candidates_df = join_collected_items(
        texts, matches.rows.filter("anchor IS NOT NULL"), "runs"
    )
    pieces_df = map_chunks(
        candidates_df, partial(_extract_pieces, min_bytes), PIECES_SCHEMA
    )
    pieces_df = pieces_df.select("*", *named(shard=f"anchor % {num_shards}"))
    find_repeats = partial(
        _find_shard_repeats, min_bytes, work_folder or get_shared_dir(corpus.spark)
    )
    hot_runs_df = matches.rows.filter("anchor IS NULL").drop("anchor")
    runs_df = map_groups(pieces_df, ["shard"], find_repeats, RUNS_SCHEMA).unionByName(
        find_repeated_windows(
            texts,
            hot_runs_df,
            matches.figures["crowded"],
            min_bytes,
            _get_text_bytes,
            MoreThanRule(1),
        )
    )
    runs_by_doc = store(
        runs_df.groupBy(KEY_COLUMNS).agg(
            *named(runs="collect_list(struct(first, last))")
        )
    )
    matches.discard()
    schema = f"kept binary, n_bytes long, removed_spans {SPANS_TYPE}"
    return corpus.annotate(
        partial(_remove_spans, min_bytes), schema, findings=runs_by_doc.rows
    )
