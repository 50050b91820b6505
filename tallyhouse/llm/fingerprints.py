"""Skew-resistant matching of the occurrences in a corpus that share a fingerprint.

Once a task has seen a fingerprint often enough, it can resolve further occurrences on the map side.
These are flagged as `settled` and partitioned by document instead, so a hot fingerprint's bucket
receives only a few occurrences from each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    hash_pairs,
    merge_spans,
    concat_ranges,
    find_run_offsets,
    hash_window_halves,
)
from tallyhouse.llm.corpus import KEY_COLUMNS, join_collected_items
from tallyhouse.llm.packets import PACKETS_SCHEMA, Buckets
from tallyhouse.llm.tasks import Columns, map_groups, unnest
from tallyhouse.llm.texts import Texts

# A run is the consecutive windows of a document with start positions `first` to `last`, inclusive.
RUNS_SCHEMA = "id long, tie long, first long, last long"
SECTION_POSITIONS = 1 << 14


class Occurrences(NamedTuple):
    """Positions in a chunk's rows. `routes` (the bucket hash) and `prints` form the fingerprint."""

    rows: np.ndarray
    starts: np.ndarray
    routes: np.ndarray
    prints: np.ndarray
    extras: Columns = {}


class OccurrenceGroups(NamedTuple):
    """Occurrences sorted by shared fingerprint and `id`, each with its group's offset and size."""

    places: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray


class MatchRule(Protocol):
    """Selects which occurrences in a fingerprint group count as matches."""

    def holds(self, groups: OccurrenceGroups) -> np.ndarray:
        """Return a mask of the matching occurrences in complete groups."""

    def settles(self, groups: OccurrenceGroups) -> np.ndarray:
        """Return a mask of the matches in partial groups that are not needed to resolve the rest."""


@dataclass(frozen=True)
class MoreThanRule:
    """Matches every occurrence of a fingerprint whose count exceeds `times`."""

    times: int

    def holds(self, groups: OccurrenceGroups) -> np.ndarray:
        return groups.sizes > self.times

    def settles(self, groups: OccurrenceGroups) -> np.ndarray:
        return np.arange(len(groups.places)) - groups.firsts > self.times


class AfterFirstDocumentRule:
    """Matches occurrences whose fingerprint also appears in a document with a smaller `id`."""

    def holds(self, groups: OccurrenceGroups) -> np.ndarray:
        return groups.places["id"] > groups.places["id"][groups.firsts]

    settles = holds


def _find_duplicate_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the fingerprints that occur more than once."""
    order = np.argsort(fingerprints)
    fingerprints, equals_previous = fingerprints[order], np.zeros(
        len(fingerprints) + 1, bool
    )
    equals_previous[1:-1] = fingerprints[1:] == fingerprints[:-1]
    return np.sort(order[equals_previous[:-1] | equals_previous[1:]])


def _group_by_fingerprint(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, OccurrenceGroups]:
    """Return the indices and groups of the unsettled occurrences with a duplicate fingerprint."""
    order = _find_duplicate_indices(occurrences["print"][~occurrences["settled"]])
    order = np.flatnonzero(~occurrences["settled"])[order]
    order = order[
        np.lexsort([occurrences[name][order] for name in ("id", "print", "bucket")])
    ]
    duplicates = occurrences.take(order)
    bounds = find_run_offsets(duplicates["print"], duplicates["bucket"])
    sizes = np.diff(bounds)
    return order, OccurrenceGroups(
        duplicates, np.repeat(bounds[:-1], sizes), np.repeat(sizes, sizes)
    )


def _hash_sections(occurrences: np.ndarray) -> np.ndarray:
    """Hash each occurrence by document key and section, so long documents are split up."""
    doc_hashes = hash_pairs(
        *(occurrences[name].astype(np.uint64) for name in KEY_COLUMNS)
    )
    return hash_pairs(
        doc_hashes, (occurrences["start"] // SECTION_POSITIONS).astype(np.uint64)
    )


def match_fingerprints(
    df: DataFrame,
    find_occurrences: Callable[[pa.RecordBatch], Occurrences],
    expected_count: float,
    rule: MatchRule,
    report: Callable[[np.ndarray, OccurrenceGroups], Columns],
    schema: str,
    **field_dtypes: str,
) -> DataFrame:
    """Group the occurrences that `find_occurrences` extracts from keyed texts by fingerprint.

    `expected_count` estimates the total number of occurrences. For each bucket, `report` receives
    the occurrences that match `rule`, and the groups. Groups with no match are guaranteed to be
    complete. `field_dtypes` gives the NumPy dtypes of `print` and any extra fields.
    """
    buckets = Buckets.holding(
        expected_count, settled="?", id="i8", tie="i8", start="i4", **field_dtypes
    )

    def emit_entries(chunk: pa.RecordBatch) -> np.ndarray:
        occurrences = find_occurrences(chunk)
        keys = {name: chunk[name].to_numpy()[occurrences.rows] for name in KEY_COLUMNS}
        return buckets.entries(
            buckets.of(occurrences.routes),
            print=occurrences.prints,
            start=occurrences.starts,
            **keys,
            **occurrences.extras,
        )

    def resolve_map_side(occurrences: np.ndarray) -> np.ndarray:
        order, groups = _group_by_fingerprint(occurrences)
        settled = order[rule.settles(groups)]
        occurrences["bucket"][settled] = buckets.of(
            _hash_sections(occurrences.take(settled))
        )
        occurrences["settled"][settled], occurrences["print"][settled] = True, 0
        return occurrences

    def match_bucket(packets: pa.Table) -> Columns:
        occurrences = buckets.unpack(packets)
        _, groups = _group_by_fingerprint(occurrences)
        matches = np.concatenate(
            (occurrences[occurrences["settled"]], groups.places[rule.holds(groups)])
        )
        return report(matches, groups)

    # Sort so that a retried task settles the same occurrences as the first attempt.
    packets_df = buckets.send(
        df.sortWithinPartitions(KEY_COLUMNS), emit_entries, resolve_map_side
    )
    return map_groups(packets_df, ["bucket"], match_bucket, schema)


def merge_into_runs(
    occurrences: np.ndarray, window_counts: np.ndarray | int = 1
) -> Columns:
    """Merge occurrences, each spanning `window_counts` windows, into RUNS_SCHEMA rows."""
    order = np.lexsort([occurrences[name] for name in ("start", "tie", "id")])
    ends, occurrences = (occurrences["start"] + window_counts)[order], occurrences.take(
        order
    )
    is_boundary = np.zeros(len(occurrences) + 1, bool)
    is_boundary[1:-1] = occurrences["start"][1:] > ends[:-1]
    is_boundary[find_run_offsets(occurrences["id"], occurrences["tie"])] = True
    run_heads = occurrences[is_boundary[:-1]]
    last_starts = ends[is_boundary[1:]] - 1
    return {
        "id": run_heads["id"],
        "tie": run_heads["tie"],
        "first": run_heads["start"],
        "last": last_starts,
    }


def runs_to_spans(
    runs: pa.Array, width: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a chunk's lists of runs to the disjoint spans covered by their windows of `width`."""
    rows, flat_runs = unnest(runs)
    first, last = (flat_runs.field(name).to_numpy() for name in ("first", "last"))
    return merge_spans(bounds[rows] + first, bounds[rows] + last + width, bounds)


def find_repeated_windows(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    expected_count: float,
    width: int,
    extract_symbols: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    rule: MatchRule,
) -> DataFrame:
    """Return the runs of windows within `candidates_df` that repeat according to `rule`.

    Both the candidates and the result follow RUNS_SCHEMA. This is the fallback for anchors with too
    many occurrences to compare. Windows of `width` symbols are treated as equal if they agree on a
    64-bit hash and on the bucket chosen by a second hash, so the cost is linear in the number of
    windows. `extract_symbols` returns the concatenated symbols and each text's offsets into them.
    """

    def fingerprint_windows(chunk: pa.RecordBatch) -> Occurrences:
        symbols, bounds = extract_symbols(Texts.of(chunk["text"]))
        rows, runs = unnest(chunk["runs"])
        firsts = bounds[rows] + np.maximum(runs.field("first").to_numpy(), 0)
        lasts = np.minimum(
            bounds[rows] + runs.field("last").to_numpy(), bounds[rows + 1] - width
        )
        firsts, ends = merge_spans(
            firsts[firsts <= lasts], lasts[firsts <= lasts] + 1, bounds
        )
        counts = ends - firsts
        run_symbols = symbols[concat_ranges(firsts, counts + width - 1)].astype(
            np.uint64
        )
        valid_starts = concat_ranges(
            np.cumsum(counts + width - 1) - (counts + width - 1), counts
        )
        head, tail = (
            half[valid_starts] for half in hash_window_halves(run_symbols, width)
        )
        rows = np.repeat(np.searchsorted(bounds, firsts, "right") - 1, counts)
        starts = concat_ranges(firsts, counts) - bounds[rows]
        return Occurrences(
            rows, starts, hash_pairs(~tail, head), hash_pairs(head, tail)
        )

    section_buckets = Buckets.holding(expected_count, id="i8", tie="i8", start="i4")

    def partition_by_section(matches: np.ndarray, _: OccurrenceGroups) -> Columns:
        fields = {name: matches[name] for name in (*KEY_COLUMNS, "start")}
        return section_buckets.pack(
            section_buckets.entries(
                section_buckets.of(_hash_sections(matches)), **fields
            )
        )

    def merge_matches(packets: pa.Table) -> Columns:
        return merge_into_runs(section_buckets.unpack(packets))

    df = join_collected_items(texts_df, candidates_df, "runs")
    matches_df = match_fingerprints(
        df,
        fingerprint_windows,
        expected_count,
        rule,
        partition_by_section,
        PACKETS_SCHEMA,
        print="u8",
    )
    return map_groups(
        section_buckets.deliver(matches_df), ["bucket"], merge_matches, RUNS_SCHEMA
    )
