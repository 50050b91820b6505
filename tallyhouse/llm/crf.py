"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

Sequence i spans the items `bounds[i]:bounds[i + 1]` and must not be empty.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 20
TOLERANCE = 1e-6
SUFFICIENT_DECREASE = 1e-4


def add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next item's features to each item, zero-padded at sequence ends."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[bounds[:-1]], next_features[bounds[1:] - 1] = 0, 0
    return np.hstack((features, prev_features, next_features))


def _pass_messages(
    scores: np.ndarray,
    transitions: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute each item's incoming message as the log-odds of label 1.

    Messages start at `positions` and propagate forward (`step` = 1) or backward (`step` = -1).
    """
    messages = np.zeros(len(scores))
    while (active := lengths > 1).any():
        positions = positions[active]
        lengths = lengths[active] - 1
        log_odds = messages[positions] + scores[positions]
        label_scores = np.logaddexp(transitions[0], log_odds[:, None] + transitions[1])
        positions = positions + step
        messages[positions] = label_scores[:, 1] - label_scores[:, 0]
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF with labels 0 and 1.

    `weights` score label 1 from the output of `add_neighbour_features`, and `transitions[a, b]`
    scores label b following label a.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_parameters(cls, parameters: np.ndarray) -> LinearChainCRF:
        """Build a model from a flat vector of weights followed by the four transition scores."""
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def _forward_backward(
        self, context_features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = context_features @ self.weights
        lengths = np.diff(bounds)
        forward = _pass_messages(scores, self.transitions, bounds[:-1], lengths, 1)
        return (
            forward,
            scores,
            _pass_messages(scores, self.transitions.T, bounds[1:] - 1, lengths, -1),
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its whole sequence."""
        return _sigmoid(
            sum(
                self._forward_backward(add_neighbour_features(features, bounds), bounds)
            )
        )

    def loss(
        self, context_features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `labels` and its gradient w.r.t. the parameters."""
        forward, scores, backward = self._forward_backward(context_features, bounds)
        pair_starts = np.delete(np.arange(len(scores)), bounds[1:] - 1)
        left = (forward + scores)[pair_starts]
        right = (scores + backward)[pair_starts + 1]
        log_normalisers = np.logaddexp(
            self.transitions[0, 0], left + self.transitions[1, 0]
        )
        log_partition = (
            log_normalisers.sum()
            + np.logaddexp(0, (forward + scores)[bounds[1:] - 1]).sum()
        )

        pair_scores = np.stack((np.zeros_like(right), right, left, left + right))
        pair_scores += self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        transition_counts = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        )
        gradient = (
            (_sigmoid(forward + scores + backward) - labels) @ context_features,
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - transition_counts,
        )
        gold_score = scores @ labels + transition_counts @ self.transitions.ravel()
        return log_partition - gold_score, np.concatenate(gradient)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            step = step / max(1.0, np.linalg.norm(step))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        if -gradient @ step <= TOLERANCE * max(1.0, value):
            break
        while (trial := objective(point + step))[
            0
        ] > value + SUFFICIENT_DECREASE * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def fit_crf(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with an L2 `penalty`. Empty input gives zero parameters."""
    context_features = add_neighbour_features(features, bounds)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = LinearChainCRF.from_parameters(parameters).loss(
            context_features, bounds, labels
        )
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    return LinearChainCRF.from_parameters(
        _minimise_lbfgs(objective, np.zeros(context_features.shape[1] + 4))
    )
