"""SetSketch: a mergeable, locality-sensitive sketch for set similarity, with two bytes per register.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021). Each element draws an
exponentially distributed value per register. A register stores the minimum, quantized to a power of `BASE`.
"""

import numpy as np

from billdock.llm.arrays import GOLDEN_RATIO_64, mix64, group_indices

# With this base, disjoint sets of equal size collide in one register out of 200, so whole LSH bands do not collide
# by chance even among billions of documents. The rate keeps the registers of a single-element set above zero.
BASE = 1.02
RATE = 20.0
REGISTER = np.dtype(np.uint16)
# Search grid for the maximum-likelihood similarity estimate.
SIMILARITIES = np.linspace(0, 1, 101)


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers for each group of distinct 64-bit hashes. An empty set yields all zeros.

    An element's values are drawn in ascending order, with exponential spacings, each for a random register.
    Sampling stops once the value exceeds all of the set's minima, so a large set needs few draws per element.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = group_indices(offsets)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        batch_size = n_drawn // 2 + 1
        bits = mix64(
            np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + elements
        )
        values = last_values - np.cumsum(
            np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40), axis=0
        )
        register_ids = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        n_drawn = n_drawn + batch_size
    exponents = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(exponents, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def min_collision_probability(similarity: float) -> float:
    """Return a lower bound on the register collision probability for sets with this Jaccard similarity."""
    return float(np.log1p(similarity * (BASE - 1)) / np.log(BASE))


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for pairs of non-empty sets, one pair per row.

    The joint estimator uses the counts of greater, smaller and equal registers, and the sizes of both sets.
    """
    n_greater = (left > right).sum(axis=1)[:, None]
    n_less = (left < right).sum(axis=1)[:, None]
    left_fraction = (left_size / (left_size + right_size))[:, None]
    candidates = SIMILARITIES * np.minimum(
        left_fraction / (1 - left_fraction), (1 - left_fraction) / left_fraction
    )

    def compute_p_greater(size_fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = np.maximum(
            size_fraction - (1 - size_fraction) * candidates, 1e-12
        )
        return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

    p_greater = compute_p_greater(left_fraction)
    p_less = compute_p_greater(1 - left_fraction)
    n_equal = left.shape[1] - n_greater - n_less
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + n_equal * np.log1p(-p_greater - p_less)
    )
    return candidates[np.arange(len(candidates)), log_likelihood.argmax(axis=1)]
