"""In-memory logistic regression for the small models fitted by corpus operators."""

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit L2-regularised logistic regression using a damped Newton method.

    Returns the weights that minimise logistic loss plus `ridge` / 2 times their squared distance
    to `prior`. Targets are probabilities, and `counts[i]` is the sample weight of row i.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = ridge / 2 * np.sum((weights - prior) ** 2)
        return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (weights - prior)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        current_loss = compute_loss(weights)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError("logistic regression did not converge")
