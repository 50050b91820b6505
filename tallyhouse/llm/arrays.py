"""Vectorised building blocks for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

COMPARISON_BATCH_SIZE = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values in which each bit affects all others."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix64(left * GOLDEN_GAMMA + right)


def hash_window_halves(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of `width` hashes, those of a head and a tail that together cover it."""
    count = max(len(hashes) - width + 1, 0)
    covered = 1
    while 2 * covered < width:
        hashes = hash_pairs(hashes[:-covered], hashes[covered:])
        covered *= 2
    return hashes[:count], hashes[width - covered :]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive items of these lengths, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all of these ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags from each bound up to the next."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), bounds))
    return np.diff(lengths_to_offsets(values)[bounds])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which no column changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changes)


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """How many times each value has occurred before."""
    order = np.argsort(values, kind="stable")
    bounds = find_run_offsets(values[order])
    counts = np.empty(len(values), np.int64)
    counts[order] = np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
    return counts


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unite the half-open spans that overlap or touch, though never across one of `bounds`."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(starts) + 1, bool)
    breaks[1:-1] = starts[1:] + np.isin(starts[1:], bounds) > reach[:-1]
    return starts[breaks[:-1]], reach[breaks[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in these ordered, disjoint spans."""
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def spans_to_list_array(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Ordered spans as one list of (`start`, `length`) per item, counted from the item's bound."""
    offsets = np.searchsorted(starts, bounds)
    fields = [starts - np.repeat(bounds[:-1], np.diff(offsets)), ends - starts]
    spans = pa.StructArray.from_arrays(fields, ["start", "length"])
    return pa.ListArray.from_arrays(offsets, spans)


def match_lengths(
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    step: int = 1,
) -> np.ndarray:
    """For how many steps, up to its limit, the symbols from each pair of positions on agree."""
    lengths = np.zeros(len(left), np.int64)
    active, width = np.flatnonzero(limits > 0), 2
    while len(active):
        ahead = lengths[active, None] + np.arange(width)
        moved = ahead * step
        own = symbols.take(left[active, None] + moved, mode="clip")
        other = symbols.take(right[active, None] + moved, mode="clip")
        agree = (own == other) & (ahead < limits[active, None])
        unbroken = agree.all(axis=1)
        lengths[active] += np.where(unbroken, width, agree.argmin(axis=1))
        active = active[unbroken]
        width = min(8 * width, 1 + COMPARISON_BATCH_SIZE // (1 + len(active)))
    return lengths
