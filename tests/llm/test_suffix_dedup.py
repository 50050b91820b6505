"""Tests for the column-wise Burrows-Wheeler transform (BWT) and byte-level substring deduplication."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import bwt
from tallyhouse.llm.bwt import START_SYMBOL, build_transform, compute_suffix_ranks
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.texts import Texts
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_overlapping_documents,
    generate_text,
)
from tests.rows import to_multiset


@given(
    st.lists(st.text("ab\0é", max_size=9), max_size=6),
    st.integers(1, 300),
    st.integers(2, 40),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, max_lcp, block_size):
    temp_dir = tmp_path_factory.mktemp("rounds")
    encoded = [string.encode() for string in strings]
    suffixes = sorted(
        (s[start:], n, start)
        for n, s in enumerate(encoded)
        for start in range(len(s) + 1)
    )
    texts = Texts.of(pa.array(strings, pa.string()))
    transform = build_transform(texts, max_lcp, str(temp_dir), block_size)

    expected_symbols = [
        encoded[n][start - 1] if start else START_SYMBOL for _, n, start in suffixes
    ]
    lcp_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip([(b"",), *suffixes], suffixes)
    ]
    assert transform.symbols.tolist() == expected_symbols
    assert transform.prefixes.tolist() == [
        min(length, max_lcp) for length in lcp_lengths
    ]
    positions = [suffixes[rank][1:] for rank in compute_suffix_ranks(texts, transform)]
    assert positions == [
        (n, start) for n, s in enumerate(encoded) for start in range(len(s))
    ]
    assert not list(temp_dir.iterdir())


def test_bwt_rounds_do_not_rescan_finished_strings(tmp_path, monkeypatch):
    cell_counts = []
    original_add = bwt._ColumnScanner.add

    def counting_add(scanner, cells, *args):
        cell_counts.append(len(cells))
        original_add(scanner, cells, *args)

    monkeypatch.setattr(bwt._ColumnScanner, "add", counting_add)
    strings = ["ab" * 50, *["abc"] * 200]
    build_transform(Texts.of(pa.array(strings)), 200, str(tmp_path))
    assert sum(cell_counts) == sum((len(s) + 1) * (len(s) + 2) // 2 for s in strings)


def brute_force_suffix_dedup(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + width] for _, text in encoded for start in range(len(text))
    )
    for doc_id, text in encoded:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        yield doc_id, len(text), (b"\0" + removed_mask).count(b"\0\1"), kept_bytes


def outcome(deduped_df):
    return to_multiset(
        deduped_df.selectExpr("doc_id", "n_bytes", "size(removed_spans)", "kept")
    )


@pytest.mark.parametrize("width, max_occurrences", [(60, 10**6), (41, 8)])
def test_overlapping_repeats_match_brute_force(
    documents, tiny_buckets, width, max_occurrences
):
    rows = generate_overlapping_documents(width, 40)
    options = {"max_occurrences": max_occurrences, "shard_bytes": 3000}
    deduped_df = remove_repeated_bytes(documents(rows), width, **options)
    assert outcome(deduped_df) == to_multiset(brute_force_suffix_dedup(rows, width))


def test_dedup_handles_edge_cases_self_overlaps_and_document_boundaries(documents):
    boundary_rows = [(10, "a" * 200), (11, "b" * 201), (12, "c" * 150), (13, "c" * 150)]
    duplicate_rows = [(100 + n % 150, generate_text(8, 60)) for n in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *duplicate_rows,
        (7, LONG_TEXT + LONG_TEXT[:999]),
    ]
    assert outcome(remove_repeated_bytes(documents(rows))) == to_multiset(
        brute_force_suffix_dedup(rows, 200)
    )
