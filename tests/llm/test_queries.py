"""Tests for the predefined corpus queries on sample and empty tables."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.expected import load_expected_sql
from tallyhouse.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.test_neighbours import recall_at_k

QUERIES = (
    queries.unrepeated_words,
    queries.unrepeated_bytes,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.quality_scores,
    queries.language_scores,
    queries.stored_tokens,
    queries.repetition_verdicts,
    queries.packed_pieces,
    queries.source_mix,
)


@pytest.fixture
def samples(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", [queries.unrepeated_words, queries.unrepeated_bytes])
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    assert (
        assert_matches_sql(
            query(spark, data_dir), load_expected_sql(query.__name__), data_dir
        )
        > 0
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, samples, tmp_path, query):
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{samples}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_model_predicts_held_out_labels(spark, samples):
    labels_df = queries.read_table(spark, samples, "labels")
    held_out_df = (
        queries.quality_scores(spark, samples)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.2


def test_language_model_beats_baseline_on_held_out_documents(spark, samples):
    held_out_df = queries.language_scores(spark, samples).filter("held_out")
    baseline_score, model_score = (
        held_out_df.groupBy().sum("base_score", "score").first()
    )
    assert baseline_score < model_score < 0


def test_nearest_vectors_has_high_recall_on_sample_data(spark, samples):
    table = pq.read_table(f"{samples}/embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_vectors(spark, samples).collect()
    assert recall_at_k(results, np.array(table["embedding"].to_pylist()), 5) >= 0.9


def test_packing_has_low_padding_overhead_on_sample_data(spark, samples):
    pieces_df = queries.packed_pieces(spark, samples)
    assert (
        pieces_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 1024"
        ).first()[0]
        > 0.99
    )
