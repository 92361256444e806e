"""Logistic regression on a bounded sample."""

import numpy as np

from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_weights(
    examples: np.ndarray, prior: np.ndarray, l2_strength: float = 1.0
) -> np.ndarray:
    """Minimise logistic loss with Newton's method, treating every row of ``examples`` as positive.

    An L2 penalty scaled by ``l2_strength`` shrinks the weights towards ``prior``. With no examples,
    the result equals ``prior``.
    """

    def compute_loss(weights: np.ndarray) -> float:
        penalty = l2_strength * np.sum((weights - prior) ** 2) / 2
        return np.logaddexp(0, -examples @ weights).sum() + penalty

    weights = prior.astype(float)
    for _ in range(100):
        residuals = sigmoid(-examples @ weights)
        gradient = l2_strength * (weights - prior) - residuals @ examples
        hessian = (
            examples.T * (residuals * (1 - residuals))
        ) @ examples + l2_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
