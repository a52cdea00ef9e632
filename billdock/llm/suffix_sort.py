"""Suffix sorting by bucket-pointer refinement.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007). Suffixes are
bucketed by their first q symbols, and each has a pointer to its bucket. A bucket whose suffixes share a prefix of
`offset` symbols is sorted by the pointers found `offset` positions later. Pointers are updated in place, so each
bucket benefits from all earlier refinement. Buckets are processed in batches for vectorization and cache locality.
"""

import numpy as np

from billdock.llm.arrays import is_run_start, distinct

BATCH_SUFFIXES = 2**15


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions, sorted by at least their first `depth` symbols. Symbols must be non-negative."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    grams, offset = _q_grams(symbols)
    order = np.argsort(grams)
    pointers = np.zeros(n + 1, np.int64)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers of the suffixes in `slots`; return the slots that still share a bucket."""
        is_bucket_start = is_run_start(sorted_keys)
        pointers[order[slots]] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    def refine_buckets(slots: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        suffixes = order[slots]
        keys = buckets << 32 | pointers[np.minimum(suffixes + offset, n)]
        key_order = np.argsort(keys)
        order[slots] = suffixes[key_order]
        return split_buckets(slots, keys[key_order])

    tied = split_buckets(np.arange(n), grams[order])
    while len(tied) and offset < depth:
        buckets = pointers[order[tied]]
        split_points = distinct(np.searchsorted(buckets, buckets[::BATCH_SUFFIXES]))[1:]
        tied = np.concatenate(
            list(
                map(
                    refine_buckets,
                    np.split(tied, split_points),
                    np.split(buckets, split_points),
                )
            )
        )
        offset *= 2
    return order


def _q_grams(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each position's q-gram packed into an int64, and q, the most that fit. End of input sorts first."""
    bits_per_symbol = (int(symbols.max()) + 1).bit_length()
    q = 63 // bits_per_symbol
    padded = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(q, np.int64)))
    grams = np.zeros(len(symbols), np.int64)
    for shift in range(q):
        grams <<= bits_per_symbol
        grams |= padded[shift : shift + len(symbols)]
    return grams, q
