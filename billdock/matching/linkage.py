"""Probabilistic record linkage: score row pairs by field comparisons, with weights learned from reviewed pairs.

Each comparison has one of a few outcomes, and each outcome adds its weight to the log-odds that the rows refer to
the same entity. A conflict therefore counts against a match just as an agreement counts for it. Training needs only
the number of reviewed pairs per outcome pattern, so all reviews are used regardless of volume.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 100
# Regularization strength: the precision of a normal prior centered on each initial weight.
_PRIOR_PRECISION = 1.0

Weights = Mapping[str, Mapping[str, float]]


def log_odds(weights: Weights) -> Column:
    """Return the match score for a row with one column per comparison. Outcomes without a weight contribute 0."""
    terms = (
        F.when(F.col(comparison) == outcome, weight).otherwise(0.0)
        for comparison, outcomes in weights.items()
        for outcome, weight in outcomes.items()
    )
    return sum(terms, F.lit(0.0))


def fit_weights(
    reviewed_pairs: DataFrame, label_col: str, initial_weights: Weights
) -> Weights:
    """Fit a logistic regression of 0/1 labels on the comparisons. Few or noisy labels barely move `initial_weights`."""
    comparisons = list(initial_weights)
    patterns = reviewed_pairs.groupBy(*comparisons).agg(
        F.count(label_col).alias("n"), F.count_if(F.col(label_col) == 1).alias("same")
    )
    patterns = patterns.orderBy(*comparisons).collect()
    terms = [
        (name, outcome) for name in comparisons for outcome in initial_weights[name]
    ]
    design = np.array(
        [[row[name] == outcome for name, outcome in terms] for row in patterns], float
    )
    design = design.reshape(-1, len(terms))
    n_pairs, n_matches = (
        np.array([(row.n, row.same) for row in patterns]).reshape(-1, 2).T
    )

    weights = prior = np.array(
        [initial_weights[name][outcome] for name, outcome in terms]
    )
    for _ in range(_NEWTON_STEPS):
        match_prob = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (n_pairs * match_prob - n_matches) + _PRIOR_PRECISION * (
            weights - prior
        )
        hessian = (
            design.T * (n_pairs * match_prob * (1 - match_prob))
        ) @ design + _PRIOR_PRECISION * np.eye(len(terms))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    fitted = dict(zip(terms, weights.round(4).tolist()))
    return {
        name: {outcome: fitted[name, outcome] for outcome in initial_weights[name]}
        for name in comparisons
    }
