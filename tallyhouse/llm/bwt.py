"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

Each round inserts the next longer suffix of every string, which adds one symbol per string to the
transform (Bauer, Cox, Rosone and Sciortino, 2012). A round reads the previous round's file and
writes the next one, both sequentially, so it holds only one position per string and one block of
cells in memory. A cell packs a symbol into its low byte and a longest common prefix (LCP) length
into the remaining bits.

Strings are left-aligned. Short strings therefore enter in later rounds and all strings finish in
the same round, so no round has to copy the cells of a completed string.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.llm.tasks import resolve_file_system
from tallyhouse.llm.texts import Texts

SYMBOL_BITS = 8
ALPHABET = np.arange(1 << SYMBOL_BITS).astype(np.uint8)
# Sentinel that precedes the first byte of each string. UTF-8 never uses this value.
START_SYMBOL = 0xFF
CELLS_PER_BLOCK = 1 << 18


class SuffixColumn(NamedTuple):
    """The insertions and LCP updates of one round.

    `positions` holds the ascending positions of the new suffixes and `strings` their string ids.
    `prefixes` holds the new LCP values for the positions in `changed`.
    """

    positions: np.ndarray
    strings: np.ndarray
    changed: np.ndarray
    prefixes: np.ndarray


class BurrowsWheelerTransform(NamedTuple):
    """For each suffix in sorted order, its preceding symbol and its LCP with the previous suffix."""

    symbols: np.ndarray
    prefixes: np.ndarray


class _RoundFiles:
    """Manages the latest round's file in a temporary directory that `close` deletes."""

    def __init__(self, folder: str) -> None:
        self._system, parent = resolve_file_system(folder)
        self._folder = f"{parent}/columns-{uuid4().hex}"
        self._round = 0
        self._system.create_dir(self._folder)
        self._system.open_output_stream(f"{self._folder}/0").close()

    def read(self) -> pa.NativeFile:
        return self._system.open_input_stream(f"{self._folder}/{self._round}")

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        next_path = f"{self._folder}/{self._round + 1}"
        with self.read() as reader, self._system.open_output_stream(
            next_path
        ) as writer:
            yield reader, writer
        self._system.delete_file(f"{self._folder}/{self._round}")
        self._round += 1

    def close(self) -> None:
        self._system.delete_dir(self._folder)


def _range_minima(
    cells: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each inclusive range of cells from `starts` to `ends`."""
    minima = cells[starts].astype(np.int64)
    long_ranges = np.flatnonzero(ends - starts > 1)
    # In descending order the gaps between ranges are empty, so reduceat does not scan them.
    order = long_ranges[np.argsort(-ends[long_ranges])]
    boundaries = np.column_stack((starts[order], ends[order])).ravel()
    minima[order] = np.minimum.reduceat(cells, boundaries)[::2]
    return np.minimum(minima, cells[ends]) >> SYMBOL_BITS


class _ColumnScanner:
    """Computes the next column incrementally from a round's blocks as they are written.

    Uses the LF mapping: if a suffix follows the k-th occurrence of a symbol, extending it by that
    symbol gives the k-th suffix starting with the symbol. The extended suffix's LCP is one more
    than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, max_lcp: int) -> None:
        self._cap = max_lcp
        self._counts = np.zeros(len(ALPHABET), np.int64)
        self._shortest_since = np.full(len(ALPHABET), -1)
        self._last_was_new = np.zeros(len(ALPHABET), bool)
        self._found = [(ALPHABET[:0], *np.empty((3, 0), np.int64))]

    def add(
        self, cells: np.ndarray, new_positions: np.ndarray, string_ids: np.ndarray
    ) -> None:
        """Scan a block in which this round's suffixes of `string_ids` are at `new_positions`."""
        symbols = cells.astype(np.uint8)
        is_new = np.zeros(len(cells), bool)
        is_new[new_positions] = True
        # For single bytes, a stable sort is one counting-sort pass on any CPU.
        order = np.argsort(symbols, kind="stable")
        starts = np.searchsorted(symbols, ALPHABET, sorter=order)
        ends = np.append(starts[1:], len(cells))
        present = np.flatnonzero(starts < ends)
        new_indices = np.flatnonzero(is_new.take(order))
        new_symbols = symbols[order[new_indices]]
        is_last = new_indices + 1 == ends[new_symbols]

        # An occurrence needs an LCP update if it, or the symbol's previous occurrence, is new.
        after_new = (
            new_indices[~is_last] + 1,
            starts[present[self._last_was_new[present]]],
        )
        affected = np.sort(np.concatenate((new_indices, *after_new)), kind="stable")
        affected = affected[find_run_offsets(affected)[:-1]]
        owner_ids = np.full(len(affected), -1)
        positions = order[affected]
        owner_ids[is_new[positions]] = string_ids[
            np.argsort(symbols[new_positions], kind="stable")
        ]
        active = slice(np.searchsorted(affected, starts[START_SYMBOL]))
        affected = affected[active]
        owner_ids = owner_ids[active]
        positions = positions[active]
        symbol = symbols[positions]
        rank = affected - starts[symbol]
        min_lcp = _range_minima(
            cells, np.where(rank > 0, order[affected - 1] + 1, 0), positions
        )
        np.minimum(min_lcp, self._shortest_since[symbol], out=min_lcp, where=rank == 0)
        self._found.append(
            (symbol, rank + self._counts[symbol], min_lcp + 1, owner_ids)
        )

        last_positions = np.sort(order[ends[present] - 1])
        segment_minima = (
            np.minimum.reduceat(cells, np.append(0, last_positions[:-1] + 1))
            >> SYMBOL_BITS
        )
        tail_minima = np.minimum.accumulate(segment_minima[::-1])[::-1]
        np.minimum(self._shortest_since, int(tail_minima[0]), out=self._shortest_since)
        self._shortest_since[symbols[last_positions]] = np.append(
            tail_minima[1:], self._cap
        )
        self._last_was_new[symbols[last_positions]] = is_new[last_positions]
        self._counts += ends - starts

    def next_column(self, active_ids: np.ndarray, new_ids: np.ndarray) -> SuffixColumn:
        """Compute the positions of the extended suffixes and of the empty suffixes of `new_ids`.

        The empty suffixes of `active_ids`, which include `new_ids`, sort before all other suffixes.
        """
        symbol, rank, lcp, owner_ids = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbol, kind="stable")
        offsets = len(active_ids) + np.cumsum(self._counts) - self._counts
        changed = np.append(
            np.searchsorted(active_ids, new_ids), (offsets[symbol] + rank)[order]
        )
        owner_ids = np.append(new_ids, owner_ids[order])
        lcps = np.append(np.zeros_like(new_ids), np.minimum(lcp[order], self._cap))
        inserted = np.flatnonzero(owner_ids >= 0)
        return SuffixColumn(changed[inserted], owner_ids[inserted], changed, lcps)


def _insert_column(
    files: _RoundFiles,
    column: SuffixColumn,
    cells: np.ndarray,
    size: int,
    block_size: int,
    scanner: _ColumnScanner,
) -> None:
    """Merge the column's `cells` with the previous round's file into a new file of `size` cells."""
    with files.rewrite() as (reader, writer):
        for offset in range(0, size, block_size):
            bounds = (offset, min(offset + block_size, size))
            inserted = slice(*np.searchsorted(column.positions, bounds))
            changed = slice(*np.searchsorted(column.changed, bounds))
            new_positions, length = (
                column.positions[inserted] - offset,
                bounds[1] - offset,
            )
            merged, is_old = np.empty(length, cells.dtype), np.ones(length, bool)
            merged[new_positions], is_old[new_positions] = cells[inserted], False
            old_bytes = reader.read((length - len(new_positions)) * cells.itemsize)
            merged[is_old] = np.frombuffer(old_bytes, cells.dtype)
            lcp_positions, lcps = (
                column.changed[changed] - offset,
                column.prefixes[changed],
            )
            merged[lcp_positions] = (
                merged[lcp_positions].astype(np.uint8) | lcps << SYMBOL_BITS
            )
            writer.write(merged)
            scanner.add(merged, new_positions, column.strings[inserted])


def build_transform(
    strings: Texts, max_lcp: int, folder: str, block_size: int = CELLS_PER_BLOCK
) -> BurrowsWheelerTransform:
    """Build the BWT of UTF-8 `strings`, with LCP values capped at `max_lcp`.

    Equal suffixes are ordered by string index. Intermediate files are written to a temporary
    directory under `folder`, which is deleted afterwards.
    """
    cell_dtype = np.min_scalar_type(max_lcp << SYMBOL_BITS | START_SYMBOL)
    lengths = np.diff(strings.bounds)
    scanner = _ColumnScanner(max_lcp)
    size = 0
    files = _RoundFiles(folder)
    try:
        for start in range(lengths.max(initial=-1), -1, -1):
            active_ids = np.flatnonzero(lengths >= start)
            column = scanner.next_column(
                active_ids, active_ids[lengths[active_ids] == start]
            )
            symbols = np.full(len(active_ids), START_SYMBOL, cell_dtype)
            if start:
                symbols[:] = strings.data[strings.bounds[column.strings] + start - 1]
            size, scanner = size + len(symbols), _ColumnScanner(max_lcp)
            _insert_column(files, column, symbols, size, block_size, scanner)
        with files.read() as reader:
            cells = np.frombuffer(reader.read(), cell_dtype)
    finally:
        files.close()
    return BurrowsWheelerTransform(cells.astype(np.uint8), cells >> SYMBOL_BITS)


def compute_suffix_ranks(
    strings: Texts, transform: BurrowsWheelerTransform
) -> np.ndarray:
    """Return the rank in the transform of the suffix starting at each byte of `strings`."""
    lf_mapping = np.empty(len(transform.symbols), np.int64)
    lf_mapping[np.argsort(transform.symbols, kind="stable")] = np.arange(
        len(lf_mapping)
    )
    ranks = np.empty(len(strings.data), np.int64)
    rank = np.arange(len(strings))
    start = strings.bounds[:-1]
    position = strings.bounds[1:]
    while (active := position > start).any():
        rank = lf_mapping[rank[active]] + len(strings)
        start = start[active]
        position = position[active] - 1
        ranks[position] = rank
    return ranks
