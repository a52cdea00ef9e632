"""A priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

import numpy as np

WORD_BITS = 64


class RankQueue:
    """Bucket queue in which leaf bits mark non-empty buckets and higher bits mark nonzero words one level down."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = -(-n_ranks // WORD_BITS)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            rank, bit = divmod(rank, WORD_BITS)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all positions in its bucket, using one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
