"""Tests for packing documents into token sequences."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    SEQUENCES_PER_GROUP,
    first_fit_decreasing,
    pack_sequences,
)
from tallyhouse.llm.tokenizer import Tokenizer
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, generate_overlapping_documents
from tests.llm.test_token_files import encode_with_reference_tokenizer
from tests.rows import to_multiset


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        if all(sum(items) + size > 20 for items in bins):
            bins.append([])
        next(items for items in bins if sum(items) + size <= 20).append(size)
    assert [
        [sizes[item] for item in items] for items in first_fit_decreasing(sizes, 20)
    ] == bins


def test_every_token_is_packed_exactly_once(documents):
    tokenizer = Tokenizer.load("byte_bpe_50k.json", 0)
    rows = [*EDGE_CASE_ROWS, *generate_overlapping_documents(3, 60), (7, LONG_TEXT)]
    sequences = pack_sequences(
        documents(rows), tokenizer, 200, pad_id=7, group_bytes=50_000
    ).collect()
    actual = []
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.tokens, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == position
            actual.append(
                (doc_id, start, doc_tokens, *ids[position : position + length])
            )
            position += length
        assert position == sequence.n_tokens
        assert ids[position:] == (
            [] if position.bit_count() == 1 else [7] * (200 - position)
        )
    encoded = [
        (doc_id, encode_with_reference_tokenizer(tokenizer, text))
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, start, len(ids), *ids[start : start + 200])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 200)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_duplicate_rows_are_distributed_across_groups(documents):
    tokenizer = Tokenizer.load("byte_bpe_50k.json", 0)
    sequences_df = pack_sequences(
        documents([(1, "ten bytes.")] * 400), tokenizer, group_bytes=500
    )
    pieces_df = sequences_df.selectExpr(
        f"sequence_id div {SEQUENCES_PER_GROUP} AS lot", "inline(pieces)"
    )
    group_sizes = to_multiset(pieces_df, "lot")
    assert len(group_sizes) == 8 and max(group_sizes.values()) < 100
