"""Tests for the Vamana graph and sharded approximate nearest neighbour search."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import neighbours
from tallyhouse.llm.neighbours import build_index, measure_recall, search_index
from tallyhouse.llm.vamana import NO_NODE, GraphSettings, build_graph, robust_prune

VECTOR_SCHEMA = "vec_id long, embedding array<double>, part string"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_at_k(results, vectors, k):
    """Assert that the result scores are exact cosine similarities and return recall@k."""
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    assert [row.score for row in results] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in results], abs=1e-12
    )
    kth_scores = np.sort(cosines, axis=1)[:, -k]
    return np.mean([row.score >= kth_scores[row.query_id] - 1e-12 for row in results])


def test_robust_prune_prefers_diverse_neighbours_unless_alpha_is_relaxed():
    angles = np.radians([0, 10, 25, -40])
    vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    args = vectors, np.array([0]), np.array([[3, 0, 2, 1, 1, NO_NODE]]), 3
    assert robust_prune(*args, alpha=1).tolist() == [[1, 3, NO_NODE]]
    assert robust_prune(*args, alpha=3).tolist() == [[1, 2, 3]]


def test_all_nodes_are_reachable_in_tight_clusters():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(
        rng.normal(size=(30, 16)).repeat(10, 0) + rng.normal(0, 1e-4, (300, 16))
    )
    node_ids, _ = build_graph(vectors, GraphSettings(degree=3, build_beam=4)).search(
        vectors[:1], 300
    )
    assert sorted(node_ids[0]) == list(range(300))


def test_recall_stays_high_with_skewed_vectors(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    vectors = np.random.default_rng(1).normal(size=(3000, 48))
    vectors[::3] = vectors[0] + 1e-3 * vectors[::3]
    df = frame(
        VECTOR_SCHEMA,
        *((n, vector, "extra") for n, vector in enumerate(vectors.tolist())),
    )
    index = build_index(df, shard_rows=1000)
    assert index.selectExpr("count(*)", "sum(size(vec_ids))").first() == (3, 3000)
    results = search_index(index, df.filter("vec_id % 25 = 0"), 5).collect()
    assert len(results) == 120 * 5 and recall_at_k(results, vectors, 5) >= 0.97


def test_measure_recall_matches_brute_force_on_low_recall_graph(frame):
    vectors = np.random.default_rng(2).normal(size=(300, 32))
    df = frame(
        VECTOR_SCHEMA,
        *((n, vector, "extra") for n, vector in enumerate(vectors.tolist())),
    )
    index = build_index(df, GraphSettings(degree=3, build_beam=3))
    expected = recall_at_k(search_index(index, df, 3, beam=4).collect(), vectors, 3)
    assert (
        measure_recall(index, df, 3, beam=4) == pytest.approx(expected)
        and expected < 0.9
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        *((100 + n, vector) for n, vector in enumerate(invalid_vectors)),
        *((n, [1.0, 0.0]) for n in (0, 9, 8, 7, 7, None)),
        (3, [1e300, 0.0]),
        (3, [0.0, 1.0]),
        (50, [1.0, 2.0, 3.0]),
        (51, [-1e-300, -2e-300, -3e-300]),
    ]
    df = frame(VECTOR_SCHEMA, *((*row, "extra") for row in rows))
    results_df = search_index(
        build_index(df), df.filter("vec_id IN (0, 50) OR vec_id > 99"), 3
    )
    assert sorted(results_df.collect()) == [
        (0, 1, 3, 1),
        (0, 2, 7, 1),
        (0, 3, 8, 1),
        (50, 1, 51, pytest.approx(-1)),
    ]
