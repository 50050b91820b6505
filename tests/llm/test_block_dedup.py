"""Tests for removing passages that already appear in earlier documents."""

from __future__ import annotations

import pytest

from tallyhouse.llm.block_dedup import remove_repeated_passages
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_overlapping_documents,
    generate_text,
    split_words,
)
from tests.rows import to_multiset


def brute_force_block_dedup(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else get_ngrams(text)
        duplicate_starts = [
            pos for pos, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(width)
        }
        remaining_words = tuple(
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        )
        yield doc_id, len(split_words(text)), len(
            removed_positions
        ), remaining_words, text is None


def outcome(deduped_df):
    return to_multiset(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_words(row.text)),
            row.text is None,
        )
        for row in deduped_df.collect()
    )


@pytest.mark.parametrize("width, max_occurrences", [(10, 10_000), (11, 12)])
def test_overlapping_passages_match_brute_force(
    documents, tiny_buckets, width, max_occurrences
):
    rows = generate_overlapping_documents(width, 70)
    deduped_df = remove_repeated_passages(
        documents(rows), width, max_occurrences=max_occurrences
    )
    assert outcome(deduped_df) == to_multiset(brute_force_block_dedup(rows, width))


def test_removes_50_word_passages_at_any_offset_but_keeps_49_word_passages(documents):
    source_words = split_words(generate_text(7, 6000, vocabulary=10**9))
    excerpts = [source_words[101 * n :][: 49 + n // 25] for n in range(50)]
    rows = [
        (n, f"before\t{' '.join(words)}\nafter") for n, words in enumerate(excerpts)
    ]
    docs = documents([(-1, " ".join(source_words)), *rows])
    modified_df = remove_repeated_passages(docs).filter("n_removed > 0")
    assert to_multiset(
        modified_df.selectExpr("doc_id", "text", "inline(removed_spans)", "tie")
    ) == to_multiset((n, "before\t\nafter", 1, 50, "extra") for n in range(25, 50))


def test_edge_cases_and_many_duplicates_match_brute_force(documents):
    duplicates = [(100 + n % 150, generate_text(8, 60)) for n in range(300)]
    rows = [*EDGE_CASE_ROWS, *duplicates, (7, LONG_TEXT), (8, f"start {LONG_TEXT}")]
    assert outcome(remove_repeated_passages(documents(rows))) == to_multiset(
        brute_force_block_dedup(rows, 50)
    )
