"""Logistic regression on an in-memory feature matrix of bounded size."""

import numpy as np

MIN_PROBABILITY = 1e-9
MAX_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logit(probability: float) -> float:
    probability = np.clip(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return np.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by Newton's method. A small penalty on the bias ensures convergence on single-class data."""
    feature_means = features.sum(axis=0) / max(len(features), 1)
    design = np.column_stack((features - feature_means, np.ones(len(features))))
    penalty = np.append(np.full(features.shape[1], l2_penalty), 1e-3)
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            np.logaddexp(0, margins).sum()
            - labels @ margins
            + penalty @ candidate**2 / 2
        )

    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty * weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-6:
            break
    return weights[:-1], float(weights[-1] - feature_means @ weights[:-1])
