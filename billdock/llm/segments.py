"""Split text into overlapping segments so that equal windows can be shuffled to the same task.

A *window* is a fixed number of consecutive bytes of one document. Its *anchor* (a minimizer) is a substring
chosen by content alone, so equal windows have equal anchors. Consecutive windows usually share an anchor, and
each such run forms a *segment*. Every window belongs to exactly one segment.
"""

from dataclasses import dataclass

import numpy as np

from billdock.llm.arrays import GOLDEN_RATIO_64, is_run_start, distinct, concat_ranges
from billdock.llm.texts import Slices, Texts, sliding_uint64

# Anchors are selected by hashing their first eight bytes, in chunks of 2**CHUNK_BITS windows.
MIN_WINDOW_BYTES = 8
CHUNK_BITS = 16


@dataclass(frozen=True)
class Segments:
    data: bytes
    window: int
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    anchor_bytes: int

    @classmethod
    def of(cls, texts: Texts, window: int) -> "Segments":
        anchor_bytes = anchor_size(window)
        change_points, anchors = _anchor_moves(
            texts.data, window, window - anchor_bytes + 1
        )
        start_limits = np.maximum(texts.bounds[1:] - window + 1, texts.bounds[:-1])
        split_points = distinct(
            np.concatenate((change_points, texts.bounds, start_limits))
        )
        starts = split_points[:-1]
        n_windows = np.diff(split_points)
        in_bounds = (
            starts < start_limits[np.searchsorted(texts.bounds, starts, "right") - 1]
        )
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        return cls(texts.data, window, starts, n_windows, anchors, anchor_bytes)

    def take(self, selection: np.ndarray) -> "Segments":
        arrays = (
            self.starts[selection],
            self.n_windows[selection],
            self.anchors[selection],
        )
        return Segments(self.data, self.window, *arrays, self.anchor_bytes)

    def contents(self) -> Slices:
        return Slices(
            self.data, self.starts, self.starts + self.n_windows + self.window - 1
        )

    def anchor_keys(self) -> np.ndarray:
        return Slices(
            self.data, self.anchors, self.anchors + self.anchor_bytes
        ).hashes()

    def single_windows(self) -> "Segments":
        """Return one segment per window, using the whole window as its anchor."""
        starts = concat_ranges(self.starts, self.n_windows)
        return Segments(
            self.data, self.window, starts, np.ones_like(starts), starts, self.window
        )

    def firsts_and_copies(self) -> tuple["Segments", "Segments"]:
        """Split the segments into first occurrences and exact duplicates."""
        contents, first_seen = self.contents(), {}
        spans = zip(memoryview(contents.starts), memoryview(contents.ends))
        is_first = np.fromiter(
            (
                first_seen.setdefault(self.data[pos:end], pos) == pos
                for pos, end in spans
            ),
            bool,
        )
        return self.take(is_first), self.take(~is_first)


def anchor_size(window: int) -> int:
    """Return the anchor length: long enough to be rare in unique text, short enough for many windows to share."""
    return max(MIN_WINDOW_BYTES, window // 3 // 8 * 8)


def _anchor_moves(
    data: bytes, window: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor positions.

    A window's anchor is the position with the minimum hash among its first `n_candidates`, leftmost on ties.
    """
    values = sliding_uint64(data)
    chunk_size = 2**CHUNK_BITS
    index_mask = np.uint64(2 ** (chunk_size + n_candidates).bit_length() - 1)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - window + 1, chunk_size):
        minima = (
            values[start : start + chunk_size + n_candidates - 1] + GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64 & ~index_mask
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        run_starts = np.flatnonzero(is_run_start(minima))
        change_points.append(start + run_starts)
        anchors.append(start + (minima[run_starts] & index_mask).view(np.int64))
    return np.concatenate(change_points), np.concatenate(anchors)
