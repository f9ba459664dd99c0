"""Cumulative-link ordinal regression on sparse rows (McCullagh, "Regression Models for Ordinal Data").

All grades share one weight vector: P(grade > k) = sigmoid(weights . x - thresholds[k]), with increasing thresholds.
"""

import numpy as np

from barhouse.llm.arrays import segment_sums
from barhouse.llm.training import Adam, sigmoid

_STEPS, _RATE = 400, 0.3


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score, for k from -1 (always 1) to the highest grade (always 0)."""
    return sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


def _params_to_thresholds(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to thresholds: the first is the lowest, and softplus of the rest gives the gaps."""
    return np.cumsum(np.append(params[0], np.logaddexp(0, params[1:])))


def fit_ordinal(
    columns: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    grades: np.ndarray,
    shape: tuple[int, int],
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the L2-penalised likelihood.

    Row i consists of the next ``counts[i]`` entries of ``columns`` and ``values``. ``shape`` is (n_features, n_grades).
    With no training rows, the model always predicts the lowest grade.
    """
    weights = np.zeros(shape[0])
    threshold_params = np.full(shape[1] - 1, 3.0)
    optimiser = Adam([weights, threshold_params])
    for step in range(_STEPS if len(grades) else 0):
        bounds = np.concatenate(
            [[-np.inf], _params_to_thresholds(threshold_params), [np.inf]]
        )
        scores = segment_sums(weights[columns] * values, counts)
        lower, upper = bounds[grades], bounds[grades + 1]
        # The likelihood is sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
        lower_term = sigmoid(lower - scores)
        upper_term = sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower + 1e-9)
        grad_weights = (
            np.bincount(
                columns,
                np.repeat(upper_term - lower_term, counts) * values,
                len(weights),
            )
            + ridge * weights
        )
        grad_bounds = np.bincount(grades, lower_term + gap_term, len(bounds))
        grad_bounds -= np.bincount(grades + 1, upper_term + gap_term, len(bounds))
        grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, sigmoid(threshold_params[1:])
        )
        optimiser.step(
            [grad_weights, grad_threshold_params], _RATE * (1 - step / _STEPS)
        )
    return weights, _params_to_thresholds(threshold_params)
