"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one score, ``features . weights``. The probability of a grade above ``k`` is
``sigmoid(score - thresholds[k])``, with thresholds that increase with ``k``.
"""

from collections import deque
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from matchledger.llm.arrays import parent_indices

# The additive smoothing pseudocount, and the occurrence count at which a feature is common.
_SMOOTHING, _COMMON = 3, 100
# Features below this relevance would be regularised to almost zero, so they get no weight.
_MIN_RELEVANCE = 0.05

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_ordinal(
    offsets: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to the rows of a CSR matrix and their ``levels``.

    Levels are numbered from 0, and each must occur. The better a feature separates the levels on
    its own, the weaker its L2 penalty. This lets a few discriminative words outweigh the many
    that would only overfit a small training set.
    """
    scales = _feature_relevance(offsets, columns, values, levels)
    n_thresholds = levels.max()
    is_used = scales >= _MIN_RELEVANCE
    n_features = is_used.sum()
    entries = np.flatnonzero(is_used[columns])
    rows, columns = parent_indices(entries.searchsorted(offsets)), columns[entries]
    values, columns = (
        values[entries] * scales[columns],
        (np.cumsum(is_used) - 1)[columns],
    )

    def to_thresholds(raw: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw[0], np.logaddexp(0, raw[1:])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        raw = params[n_features:]
        scores = np.bincount(rows, values * weights[columns], len(levels))
        bounds = np.concatenate([[-np.inf], to_thresholds(raw), [np.inf]])
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        # This is -log(sigmoid(upper) - sigmoid(lower)), in a form that cannot underflow.
        factor = np.maximum(-np.expm1(lower - upper), 1e-12)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(factor)
        d_upper = -sigmoid(-upper) - (1 / factor - 1)
        d_lower = sigmoid(lower) + (1 / factor - 1)
        d_weights = np.bincount(
            columns, values * -(d_upper + d_lower)[rows], n_features
        )
        d_thresholds = (
            np.bincount(levels, d_upper)[:-1] + np.bincount(levels, d_lower)[1:]
        )
        d_raw = np.cumsum(d_thresholds[::-1])[::-1] * np.append(1, sigmoid(raw[1:]))
        grad = np.concatenate([d_weights + penalty * weights, d_raw])
        return loss.sum() + penalty / 2 * weights @ weights, grad

    solution = minimize(objective, np.zeros(n_features + n_thresholds))
    weights = np.zeros(len(scales))
    weights[is_used] = solution[:n_features] * scales[is_used]
    return weights, to_thresholds(solution[n_features:])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, params: np.ndarray, max_iter: int = 200
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS; ``objective`` returns its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, grad = objective(params)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(grad)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for _ in range(30):
            new_value, new_grad = objective(params + direction)
            if new_value <= value + 1e-4 * grad @ direction:
                break
            direction /= 2
        if value - new_value <= 1e-6 * abs(value):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((direction, new_grad - grad))
        params = params + direction
        value = new_value
        grad = new_grad
    return params


def _feature_relevance(
    offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Score each feature by its largest over-representation in any level, as a squared log ratio.

    Rare features are scored by occurrence counts. Common features occur at every level, so they
    are scored by their squared values instead.
    """
    counts, masses = np.zeros((2, columns.max(initial=-1) + 1, levels.max() + 1))
    for level, (start, end) in zip(levels, pairwise(offsets)):
        counts[columns[start:end], level] += 1
        masses[columns[start:end], level] += values[start:end].astype(float) ** 2
    occurrences = counts.sum(axis=1, keepdims=True)
    masses *= occurrences / np.maximum(masses.sum(axis=1, keepdims=True), 1e-300)
    observed = np.where(occurrences < _COMMON, counts, masses)
    base_rates = (counts.sum(axis=0) + 1) / (len(columns) + counts.shape[1])
    lift = (observed + _SMOOTHING) / (occurrences * base_rates + _SMOOTHING)
    return np.log(lift).max(axis=1, initial=0) ** 2
