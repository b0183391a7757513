"""Fitting the cumulative-link model ``P(grade >= k) = sigmoid(weights . x - thresholds[k])`` (McCullagh, 1980)."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_ENTRIES_PER_BATCH = 1 << 19
_MAX_STEPS = 5_000
_TOLERANCE = 1e-6
# Chi-squared critical value at p = 0.001: about one feature in a thousand passes by chance.
_MIN_CHI_SQUARED = 10.8


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, computed in batches to keep intermediate arrays small."""
        total = np.zeros(self.width)
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            total += np.bincount(
                self.columns[batch],
                row_weights[self.rows[batch]] * self.values[batch],
                self.width,
            )
        return total

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        return SparseRows(
            self.rows[entry_mask].astype(np.intp),
            columns,
            self.values[entry_mask],
            self.height,
            column_mask.sum(),
        )


def fit_cumulative_link(
    examples: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ascending thresholds for ``levels`` 0, 1, ..., all of which must be present.

    To keep thousands of noisy features from outweighing a few informative ones, features are selected by a univariate
    test against the levels. The stronger a feature's correlation, the lower its ridge penalty.
    """
    weights = np.zeros(examples.width)
    n_thresholds = int(levels.max())
    if not n_thresholds:
        return weights, np.zeros(0)
    r_squared = np.max(
        [
            _squared_correlations(examples, levels > level)
            for level in range(n_thresholds)
        ],
        axis=0,
    )
    is_selected = r_squared * len(levels) > _MIN_CHI_SQUARED
    features = examples.only(is_selected)
    scales = np.sqrt(r_squared[is_selected])

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_thresholds:] * scales, np.cumsum(
            [params[0], *np.exp(params[1:n_thresholds])]
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        feature_weights, thresholds = unpack(params)
        loss, score_grad, threshold_grad = _log_loss(
            features.times(feature_weights), thresholds, levels
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.exp(params[1:n_thresholds]),
        ]
        raw_weights = params[n_thresholds:]
        grad = np.concatenate(
            [
                gap_grad,
                features.weighted_sum(score_grad) * scales + penalty * raw_weights,
            ]
        )
        return loss + penalty / 2 * raw_weights @ raw_weights, grad

    # Parameterize the thresholds by the log of their gaps to keep them ordered.
    weights[is_selected], thresholds = unpack(
        _minimize(loss_and_grad, np.zeros(n_thresholds + features.width))
    )
    return weights, thresholds


def _squared_correlations(features: SparseRows, target: np.ndarray) -> np.ndarray:
    row_weights = np.full(len(target), 1 / len(target))
    variances = (
        features._replace(values=features.values**2).weighted_sum(row_weights)
        - features.weighted_sum(row_weights) ** 2
    )
    covariances = features.weighted_sum((target - target.mean()) * row_weights)
    return covariances**2 / (np.maximum(variances, 1e-9) * target.var())


def _log_loss(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean negative log-likelihood and its gradients with respect to the scores and thresholds."""
    bounds = np.array([-np.inf, *thresholds, np.inf])
    lower, upper = bounds[levels], bounds[levels + 1]
    # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)), which avoids catastrophic cancellation.
    lower_loss = np.logaddexp(0, lower - scores)
    upper_loss = np.logaddexp(0, scores - upper)
    gap_factor = -np.expm1(lower - upper)
    p_below = -np.expm1(-lower_loss)
    p_above = -np.expm1(-upper_loss)
    gap_term = (1 - gap_factor) / gap_factor
    bound_grad = np.bincount(levels, p_below + gap_term, len(bounds)) - np.bincount(
        levels + 1, p_above + gap_term, len(bounds)
    )
    return (
        np.mean(lower_loss + upper_loss - np.log(gap_factor)),
        (p_above - p_below) / len(levels),
        bound_grad[1:-1] / len(levels),
    )


def _minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the predicted decrease in loss is within tolerance."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(_MAX_STEPS):
        step = -_lbfgs_direction(grad, history)
        while -(grad @ step) > _TOLERANCE:
            with np.errstate(all="ignore"):
                next_loss, next_grad = loss_and_grad(params + step)
            if next_loss <= loss + 1e-4 * (grad @ step):
                break
            step /= 2
        else:
            return params
        if step @ (next_grad - grad) > 0:
            history.append((step, next_grad - grad))
        params = params + step
        loss = next_loss
        grad = next_grad
    raise RuntimeError(
        f"the grade model did not converge in {_MAX_STEPS} steps; raise the penalty"
    )


def _lbfgs_direction(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
