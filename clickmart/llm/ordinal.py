"""Cumulative-link (proportional odds) regression on a bounded sample of sparse rows.

Each row's score is the weighted sum of its features. The probability that its grade is at least
g is sigmoid(score - thresholds[g - 1]).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clickmart.llm.arrays import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4
# Weak L2 regularization keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 0.01


class SparseRows(NamedTuple):
    """CSR-style matrix: row i has the next ``counts[i]`` entries of ``features`` and ``values``."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.counts))
        is_nonempty = self.counts > 0
        starts = lengths_to_offsets(self.counts)[:-1][is_nonempty]
        scores[is_nonempty] = np.add.reduceat(
            weights.take(self.features) * self.values, starts
        )
        return scores

    def only(self, feature_mask: np.ndarray) -> "SparseRows":
        """Return the rows restricted to the features in ``feature_mask``, reindexed from 0."""
        entry_mask = feature_mask[self.features]
        counts = np.diff(
            lengths_to_offsets(entry_mask)[lengths_to_offsets(self.counts)]
        )
        return SparseRows(
            counts,
            lengths_to_offsets(feature_mask)[self.features[entry_mask]],
            self.values[entry_mask],
        )

    def feature_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Sum each feature's values over all rows, weighted by ``row_weights``."""
        return np.bincount(
            self.features, np.repeat(row_weights, self.counts) * self.values, n_features
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def ordinal_loss(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[grades] - scores
    upper = edges[grades + 1] - scores
    # Factor sigmoid(upper) - sigmoid(lower) into three terms to avoid catastrophic cancellation.
    gap_factor = -np.expm1(edges[grades] - edges[grades + 1])
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_lower = sigmoid(lower) + (1 / gap_factor - 1)
    grad_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
    grad_edges = np.bincount(grades, grad_lower, len(edges))
    grad_edges += np.bincount(grades + 1, grad_upper, len(edges))
    return loss.sum(), -(grad_lower + grad_upper), grad_edges[1:-1]


def fit_ordinal(
    batches: list[tuple[SparseRows, np.ndarray]], n_levels: int, spread: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds to batches of rows with grades below ``n_levels``.

    Each weight has a zero-mean normal prior whose standard deviation is given by ``spread``. The
    thresholds are parameterized as the top threshold and the log gaps below it, so they cannot
    cross. With no training data, the top grade is the most likely.
    """
    active = np.flatnonzero(spread)
    all_weights = np.zeros(len(spread))
    batches, spread = [
        (rows.only(spread > 0), grades) for rows, grades in batches
    ], spread[active]
    prior_mean = np.concatenate([np.zeros(len(active)), [-1.0], np.zeros(n_levels - 2)])
    penalty = np.concatenate(
        [np.ones(len(active)), np.full(n_levels - 1, _THRESHOLD_PENALTY)]
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = params[: len(active)] * spread
        gaps = np.exp(params[len(active) + 1 :])
        return weights, (params[len(active)] - np.cumsum([0, *gaps]))[::-1], gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        total_loss = 0.0
        grad_weights = np.zeros(len(spread))
        grad_thresholds = np.zeros(n_levels - 1)
        for rows, grades in batches:
            loss, grad_scores, grad_edges = ordinal_loss(
                rows.scores(weights), grades, thresholds
            )
            total_loss += loss
            grad_weights += rows.feature_sums(grad_scores, len(spread))
            grad_thresholds += grad_edges
        grad_threshold_params = np.cumsum(grad_thresholds)[::-1] * [1, *-gaps]
        grad_penalty = penalty * (params - prior_mean)
        gradient = np.concatenate([grad_weights * spread, grad_threshold_params])
        return (
            total_loss + grad_penalty @ (params - prior_mean) / 2,
            gradient + grad_penalty,
        )

    all_weights[active], thresholds, _ = unpack_params(minimize(objective, prior_mean))
    return all_weights, thresholds


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss plateaus over several steps."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any() and losses[0] - loss > _TOLERANCE * len(losses) * max(loss, 1):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        losses.append(loss)
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
