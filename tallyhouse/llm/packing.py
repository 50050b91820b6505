"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into size-bounded groups, which is the only shuffle. Each group
is tokenized and packed independently. This costs little packing efficiency because each group is
a representative sample of the document lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.tasks import Columns, map_groups, iter_text_chunks
from tallyhouse.llm.tokenizer import ENCODE_BATCH_BYTES, ID_DTYPE, Tokenizer

GROUP_BYTES = 7 << 20
SEQUENCES_PER_GROUP = 1 << 32

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, tokens binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A slice of token `ids` at offset `start` in a document that has `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class TournamentTree:
    """Track the remaining capacity of each bin. Inner nodes hold the maximum of their children."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate `size` in the first bin with enough capacity and return the bin's index."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        bin_idx = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices assigned to each bin. Equal-sized items are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = []
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_idx = tree.place(sizes[item_idx])
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
    return bins


def _tokenize_into_pieces(
    group: pa.Table, tokenizer: Tokenizer, capacity: int
) -> Iterator[Piece]:
    sorted_docs = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    for chunk in iter_text_chunks(sorted_docs.to_batches(), ENCODE_BATCH_BYTES):
        ids, offsets = tokenizer.encode(chunk["text"])
        for doc_id, (doc_start, doc_end) in zip(
            chunk["doc_id"].to_pylist(), pairwise(offsets)
        ):
            token_ids = ids[doc_start:doc_end]
            for start in range(0, len(token_ids), capacity):
                yield Piece(
                    doc_id, start, len(token_ids), token_ids[start : start + capacity]
                )


def _pack_group(
    tokenizer: Tokenizer, capacity: int, pad_id: int, group: pa.Table
) -> Columns:
    pieces = list(_tokenize_into_pieces(group, tokenizer, capacity))
    lengths, tokens, layouts = [], [], []
    for piece_indices in first_fit_decreasing(
        [len(piece.ids) for piece in pieces], capacity
    ):
        sequence = np.full(capacity, pad_id, ID_DTYPE)
        offset = 0
        layout = []
        for doc_id, start, doc_tokens, ids in (pieces[i] for i in piece_indices):
            sequence[offset : offset + len(ids)] = ids
            layout.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        lengths.append(offset)
        tokens.append(
            sequence[: offset if offset.bit_count() == 1 else capacity].tobytes()
        )
        layouts.append(layout)
    sequence_ids = group["group"][0].as_py() * SEQUENCES_PER_GROUP + np.arange(
        len(tokens)
    )
    return {
        "sequence_id": sequence_ids,
        "n_tokens": lengths,
        "tokens": tokens,
        "pieces": layouts,
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    *,
    pad_id: int = 0,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one SEQUENCES_SCHEMA row per packed sequence of at most `capacity` tokens.

    `tokens` holds the token IDs as little-endian uint32 values. It is padded to `capacity` unless
    `n_tokens` is a power of two, in which case it can be batched without padding. `pieces` records
    which slice of which document is stored at each `offset`. Only documents longer than `capacity`
    are split, into full sequences plus a remainder.

    A null or empty text encodes to just the end-of-document token. Every row is packed, even if
    its `doc_id` is null or duplicated. With unique IDs, the result depends only on the input rows
    and `seed`.
    """
    grouped_df, _ = Corpus(docs).in_groups(group_bytes, seed)
    pack_fn = partial(_pack_group, tokenizer, capacity, pad_id)
    return map_groups(grouped_df.drop("others"), ["group"], pack_fn, SEQUENCES_SCHEMA)
