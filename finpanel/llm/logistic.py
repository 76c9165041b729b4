"""Logistic regression for datasets that fit in memory."""

import numpy as np

_TOLERANCE = 1e-10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, pos_counts: np.ndarray, neg_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method.

    The regularization term is ``penalty / 2`` times the sum of squared weights. Each row of
    ``features`` represents ``pos_counts`` samples with label 1 and ``neg_counts`` with label 0.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = pos_counts @ np.logaddexp(0, -logits) + neg_counts @ np.logaddexp(
            0, logits
        )
        return log_loss + penalty / 2 * weights @ weights

    weights, trials = np.zeros(features.shape[1]), pos_counts + neg_counts
    while True:
        probs = sigmoid(features @ weights)
        prev_loss = compute_loss(weights)
        gradient = features.T @ (trials * probs - pos_counts) + penalty * weights
        hessian = (features.T * (trials * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if not prev_loss - compute_loss(weights) > _TOLERANCE * (1 + prev_loss):
            return weights


def fit_log_odds(
    scores: np.ndarray, pos_counts: np.ndarray, neg_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate roughly unit-scale scores to log-odds."""
    features = np.column_stack([scores, np.ones(len(scores))])
    slope, intercept = fit_logistic(features, pos_counts, neg_counts, penalty=0.1)
    return float(slope), float(intercept)
