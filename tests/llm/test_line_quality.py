"""Tests for the linear-chain CRF and quality scoring, using synthetic good and bad lines."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.crf import LinearChainCRF, add_neighbour_features
from tallyhouse.llm.line_quality import score_quality, train_line_model
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.rows import to_multiset

LABEL_SCHEMA = "doc_id long, quality int, label string"


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 2))
    parameters = rng.normal(size=10)
    bounds = np.array([0, 5, 6, 9])
    labels = rng.integers(0, 2, 9)
    expanded_features = add_neighbour_features(features, bounds)
    model = LinearChainCRF.from_parameters(parameters)

    def compute_potential(labelling):
        transitions = (
            pair
            for start, end in pairwise(bounds)
            for pair in pairwise(labelling[start:end])
        )
        return np.exp(
            expanded_features @ model.weights @ labelling
            + sum(model.transitions[t] for t in transitions)
        )

    labellings = np.array(list(product((0, 1), repeat=9)))
    potentials = np.array([compute_potential(labelling) for labelling in labellings])
    assert model.marginals(features, bounds) == pytest.approx(
        potentials @ labellings / potentials.sum()
    )
    loss, gradient = model.loss(expanded_features, bounds, labels)
    assert loss == pytest.approx(-np.log(compute_potential(labels) / potentials.sum()))
    perturbed_models = (
        LinearChainCRF.from_parameters(parameters + delta)
        for delta in 1e-7 * np.eye(10)
    )
    numerical_gradient = [
        (crf.loss(expanded_features, bounds, labels)[0] - loss) / 1e-7
        for crf in perturbed_models
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def lines(seed, num_lines, is_good):
    sentences = (
        generate_text(100 * seed + n, 5 + (seed + n) % 20) for n in range(num_lines)
    )
    return "\n".join(
        f"The {s}." if is_good else s.replace(" ", "### ") for s in sentences
    )


def test_classifies_lines_and_weights_scores_by_line_length(documents, frame):
    rows = [(n, lines(n, 1 + n % 40, n % 3 > 0)) for n in range(100, 300)]
    invalid_labels = [
        (None, 0, ""),
        (4, None, ""),
        (5, 7, ""),
        (6, 0, ""),
        (6, 1, ""),
        (999, 0, ""),
    ]
    labels = frame(
        LABEL_SCHEMA, *((n, int(n % 3 > 0), "") for n, _ in rows), *invalid_labels
    )
    model = train_line_model(documents(rows + EDGE_CASE_ROWS), labels, max_examples=150)

    mixed_text = f"{lines(1, 6, True)}\n{lines(2, 3, False)}"
    test_rows = [
        (20, mixed_text),
        (21, lines(3, 3000, True)),
        (22, lines(4, 1, False)),
        *EDGE_CASE_ROWS,
    ]
    scored = score_quality(documents(test_rows), model).collect()
    assert len(scored) == len(test_rows) and all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert by_id[21].score > 0.9 > 0.1 > by_id[22].score
    assert [round(score) for score in by_id[20].line_scores] == [1] * 6 + [0] * 3
    lengths = [len(line) for line in mixed_text.split("\n")]
    assert by_id[20].score == pytest.approx(
        np.average(by_id[20].line_scores, weights=lengths)
    )


def test_model_trained_without_labels_gives_neutral_scores(documents, frame):
    docs = documents(EDGE_CASE_ROWS)
    scored = score_quality(docs, train_line_model(docs, frame(LABEL_SCHEMA)))
    assert to_multiset(scored, "score") == {(0.5,): len(EDGE_CASE_ROWS)}
