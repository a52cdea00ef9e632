"""Word shingle sets for documents, and exact set comparisons. Each shingle is represented by a 64-bit hash."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from billdock.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    sizes_to_offsets,
    distinct,
    from_binary,
    mix64,
    group_indices,
    concat_ranges,
)
from billdock.llm.texts import NOT_SPACE, Texts

MATRIX_COLUMNS = 2048
# Counting one pair individually costs about as much as this many cells of a matrix product.
CELLS_PER_PAIR = 256
PAIRS_AT_ONCE = 2**20


@dataclass(frozen=True)
class ShingleSets:
    """Sorted shingle sets stored in a flat array. Set `i` is `elements[bounds[i]:bounds[i + 1]]`."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build each text's shingle set. A text shorter than `n_words` has one shingle, or none if it has no words."""
        words, word_offsets = Texts.of(texts).lower().words(NOT_SPACE)
        word_counts = np.diff(word_offsets)
        padded = np.insert(words.hashes(), np.repeat(word_offsets[1:], n_words - 1), 0)
        shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
        starts = concat_ranges(
            word_offsets[:-1] + (n_words - 1) * np.arange(len(word_counts)),
            shingle_counts,
        )
        shingles = padded[starts]
        for offset in range(1, n_words):
            shingles = mix64(shingles * GOLDEN_RATIO_64 + padded[starts + offset])
        sets = [
            distinct(hashes)
            for hashes in np.split(shingles, sizes_to_offsets(shingle_counts)[1:-1])
        ]
        return cls(
            np.concatenate(sets),
            sizes_to_offsets(np.array([len(hashes) for hashes in sets])),
        )

    @classmethod
    def of_cells(cls, column: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        return cls(*from_binary(column, np.uint64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return np.split(self.elements, self.bounds[1:-1])

    def majority(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        shingles, counts = np.unique(self.elements, return_counts=True)
        return shingles[2 * counts > len(self.sizes)]

    def paired_overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the intersection size of each set and the set at the same index in `other`."""
        pairs = zip(self.each(), other.each())
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )

    def paired_differences(self, other: "ShingleSets") -> "ShingleSets":
        """Return the symmetric difference of each set and the set at the same index in `other`."""
        sets = [
            np.setxor1d(left, right, assume_unique=True)
            for left, right in zip(self.each(), other.each())
        ]
        return ShingleSets(
            np.concatenate(sets),
            sizes_to_offsets(np.array([len(hashes) for hashes in sets])),
        )

    def overlap_matrix(self, other: "ShingleSets") -> np.ndarray:
        """Return the intersection size of every set with every set in `other`.

        Frequent shingles are counted by a product of incidence matrices. The many rare ones would each add an
        almost empty column to it, so they are counted pair by pair.
        """
        common = np.intersect1d(
            distinct(self.elements), distinct(other.elements), assume_unique=True
        )
        left_index = _Holders.of(self, common)
        right_index = _Holders.of(other, common)
        overlaps = np.zeros((left_index.n_sets, right_index.n_sets), np.int64)
        n_pairs = left_index.counts * right_index.counts
        is_frequent = n_pairs * CELLS_PER_PAIR > overlaps.size
        frequent = np.flatnonzero(is_frequent)
        rare = np.flatnonzero(~is_frequent)
        for start in range(0, len(frequent), MATRIX_COLUMNS):
            batch = frequent[start : start + MATRIX_COLUMNS]
            overlaps += (
                left_index.incidence(batch) @ right_index.incidence(batch).T
            ).astype(np.int32)
        for batch in np.split(
            rare,
            np.flatnonzero(is_run_start(np.cumsum(n_pairs[rare]) // PAIRS_AT_ONCE))[1:],
        ):
            probe_indices = np.repeat(batch, left_index.counts[batch])
            rows = np.repeat(
                left_index.sets_with(batch), right_index.counts[probe_indices]
            )
            np.add.at(
                overlaps.ravel(),
                rows * right_index.n_sets + right_index.sets_with(probe_indices),
                1,
            )
        return overlaps


@dataclass(frozen=True)
class _Holders:
    """Inverted index over a list of shingles. Shingle `i` occurs in `sets[starts[i]:starts[i] + counts[i]]`."""

    sets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    n_sets: int

    @classmethod
    def of(cls, sets: ShingleSets, shingles: np.ndarray) -> "_Holders":
        order = np.argsort(sets.elements)
        starts, ends = (
            np.searchsorted(sets.elements[order], shingles, side)
            for side in ("left", "right")
        )
        return cls(
            group_indices(sets.bounds)[order], starts, ends - starts, len(sets.sizes)
        )

    def sets_with(self, shingle_indices: np.ndarray) -> np.ndarray:
        return self.sets[
            concat_ranges(self.starts[shingle_indices], self.counts[shingle_indices])
        ]

    def incidence(self, shingle_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_sets, len(shingle_indices)), np.float32)
        matrix[
            self.sets_with(shingle_indices),
            group_indices(sizes_to_offsets(self.counts[shingle_indices])),
        ] = 1
        return matrix


def are_similar(overlap, left_size, right_size, threshold: Fraction):
    """Check whether Jaccard similarity is at least `threshold`, using integer math. Accepts arrays or Spark columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (left_size + right_size) * threshold.numerator
    )
