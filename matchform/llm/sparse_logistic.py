"""Logistic regression on a bounded sample of sparse rows.

A classifier chain needs one fit per category and fold. Running these as Spark jobs would take
hundreds of passes over a few megabytes of data, so they run on the driver instead.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_ITERATIONS, _REMEMBERED_STEPS = 60, 8
# The L1 penalty becomes quadratic for weights below this magnitude, which keeps the loss smooth.
_SMOOTHING = 0.01
_PAIRS_PER_BATCH = 1 << 16


class DesignMatrix(NamedTuple):
    """A design matrix with many sparse binary features and a few dense features."""

    rows: np.ndarray
    features: np.ndarray
    """Together with ``rows``, the COO indices of the non-zero binary features."""

    dense: np.ndarray

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. ``weights`` is ordered as binary, dense, then intercept."""
        n_rows, n_dense = self.dense.shape
        sparse_term = _scatter_add(self.rows, weights, self.features, n_rows)
        return sparse_term + self.dense @ weights[-1 - n_dense : -1] + weights[-1]

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.log_odds(weights)))


def fit_weights(
    design: DesignMatrix, labels: np.ndarray, scales: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus an elastic net penalty on each weight divided by its scale.

    Rows with a NaN label are ignored. The intercept is not penalised.
    """
    has_label, scales = ~np.isnan(labels), np.append(scales, 1.0)
    row_weights, labels = has_label / has_label.sum(), np.nan_to_num(labels)
    penalties = np.append(np.full(len(scales) - 1, penalty / 2), 0)
    n_binary = len(scales) - design.dense.shape[1] - 1

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design.log_odds(params * scales)
        smooth_l1 = np.hypot(params, _SMOOTHING)
        softplus = np.logaddexp(0, log_odds)
        errors = row_weights * (np.exp(log_odds - softplus) - labels)
        sparse_grad = _scatter_add(design.features, errors, design.rows, n_binary)
        grad = (
            np.concatenate([sparse_grad, errors @ design.dense, [errors.sum()]])
            * scales
        )
        loss = row_weights @ (softplus - labels * log_odds) + penalties @ (
            smooth_l1 + params**2 / 2
        )
        return loss, grad + penalties * (params / smooth_l1 + params)

    return _minimise_lbfgs(loss_and_grad, np.zeros(len(scales))) * scales


def _scatter_add(
    targets: np.ndarray, values: np.ndarray, sources: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``values[sources]`` by target index, in batches to avoid copying all pairs at once."""
    totals = np.zeros(size)
    for start in range(0, len(targets), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        totals += np.bincount(targets[batch], values.take(sources[batch]), size)
    return totals


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search (Liu and Nocedal 1989)."""
    (loss, grad), history = loss_and_grad(params), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_ITERATIONS):
        update, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ update / (step @ grad_diff))
            update = update - alphas[-1] * grad_diff
        if history:
            update *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for step, grad_diff in history:
            update += step * (alphas.pop() - grad_diff @ update / (step @ grad_diff))

        while (trial := loss_and_grad(params + update))[0] > loss + 1e-4 * (
            grad @ update
        ):
            update /= 2
        grad_diff = trial[1] - grad
        if update @ grad_diff <= 1e-14:
            break
        history.append((update, grad_diff))
        params, (loss, grad) = params + update, trial
    return params
