"""Tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallyhouse.llm.tasks import store
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.rows import to_multiset


def test_each_stage_processes_previous_stage_output(spark, documents, tmp_path):
    rows = [
        (1, generate_text(1, 300), "a"),
        (2, apply_random_edits(generate_text(1, 300), 0, 5), "a"),
        (3, "spam " * 100, "b"),
        (4, f"{generate_text(4, 100)} {generate_text(1, 60)}", "b"),
        (5, generate_text(1, 70), "b"),
        (6, generate_text(6, 200), "c"),
    ]
    docs_df, results = documents(rows), {}
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, str(tmp_path))).rows
        assert docs_df.columns == corpus_pipeline.COLUMNS
        results[name] = sorted(
            (row.doc_id, len(split_words(row.text))) for row in docs_df.collect()
        )
    assert results == {
        "quality_rules": [(n, len(split_words(text))) for n, text, _ in rows if n != 3],
        "near_dedup": [(1, 300), (4, 160), (5, 70), (6, 200)],
        "substring_dedup": [(1, 300), (4, 100), (6, 200)],
        # Source b can supply only 200 of the 900 words. The other 700 are split 5:1 between a and c.
        "mix_sources": [(1, 283), (1, 300), (4, 100), (4, 100), (6, 117)],
    }
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(pieces_df.filter("start = 0"), "doc_id") == {
        (1,): 2,
        (4,): 2,
        (6,): 1,
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, documents, name, stage):
    assert stage(spark, documents([]), "").collect() == []
    assert {None, 6} <= {
        row.doc_id for row in stage(spark, documents(EDGE_CASE_ROWS), "").collect()
    }
