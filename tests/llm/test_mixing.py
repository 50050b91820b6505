"""Tests for weighted mixing of corpus sources."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import cycle_weights, apply_mix, plan_mix
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, split_words
from tests.rows import to_multiset

# Sorted by code point with nulls last, so the cycled weights are 5, 2, 1, 5 and 2.
SOURCE_SIZES = {"B": 100, "a": 900, "￿": 6000, "😀": 2000, None: 3000}
# With an 18,000-word budget, B, a and then the emoji source hit the epoch cap, leaving 12,000.
# The null source is also capped, at 6,000 words of its 8,000-word share.
TARGET_SIZES = {"B": 200, "a": 1800, "￿": 6000, "😀": 4000, None: 6000}


def make_sample_rows():
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 50)
    ]
    return [
        (n, generate_text(n, 30 + 40 * (n % 2)), source)
        for n, source in enumerate(sources)
    ]


def test_quotas_match_sequential_block_allocation(documents, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_WORDS", 300)
    options = {"share": 1.5, "max_epochs": 2, "block_words": 70, "shard_blocks": 16}
    mix = plan_mix(documents(make_sample_rows()), cycle_weights(5, 2, 1), **options)
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        TARGET_SIZES
    )

    block_counts = Counter()
    expected_quotas = Counter()
    for block_index in range(round(18_000 / 70)):
        next_source = max(
            TARGET_SIZES,
            key=lambda source: TARGET_SIZES[source] / (2 * block_counts[source] + 1),
        )
        block_counts[next_source] += 1
        expected_quotas[block_index // 16, next_source] += 1
    assert to_multiset(mix.quotas) == to_multiset(
        (*key, blocks) for key, blocks in expected_quotas.items()
    )

    spans = mix.pieces.collect()
    words = [
        (s.source, s.epoch, s.doc_id, s.start + offset)
        for s in spans
        for offset in range(s.length)
    ]
    assert len(set(words)) == len(words)
    assert Counter(word[0] for word in words) == {
        s: min(70 * block_counts[s], 2 * SOURCE_SIZES[s]) for s in SOURCE_SIZES
    }
    assert Counter(word[0] for word in words if word[1] == 0) == SOURCE_SIZES


def test_sampling_depends_on_seed_but_not_partitioning(documents):
    def sample_documents(docs, seed):
        mix = plan_mix(
            docs, expr("if(source = 'a', 0, sqrt(source_size))"), share=0.4, seed=seed
        )
        return to_multiset(
            mix.documents.filter("taken > 0"), "source", "doc_id", "taken"
        )

    docs = documents(make_sample_rows())
    baseline = sample_documents(docs, 1)
    assert (
        baseline
        == sample_documents(docs.repartition(7), 1)
        != sample_documents(docs, 2)
    )
    assert sum(num_words for _, _, num_words in baseline) == 4800
    assert {source for source, _, _ in baseline} == SOURCE_SIZES.keys() - {"a"}


def test_mixes_edge_case_rows_without_python_workers(documents):
    rows = [
        *EDGE_CASE_ROWS,
        *[(9, "one and\tthe same", "copies")] * 300,
        (10, None, "wordless"),
    ]
    docs = documents(rows)
    mix = plan_mix(docs, lit(1), share=1.5, max_epochs=2)
    planned_docs = mix.documents.collect()
    assert to_multiset((r.doc_id, r.size) for r in planned_docs) == to_multiset(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in planned_docs)

    mixed_df = apply_mix(docs, mix)
    word_counts = Counter(
        row.doc_id for row in mixed_df.collect() for _ in split_words(row.text)
    )
    assert word_counts == Counter(
        row.doc_id for row in planned_docs for _ in range(row.taken)
    )
    assert word_counts.total() == round(1.5 * sum(row.size for row in planned_docs))
    assert mixed_df.columns == docs.columns
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan
