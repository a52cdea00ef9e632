"""Vectorized tokenization and hashing of texts stored in a single UTF-8 buffer."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from billdock.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    from_binary,
    group_sums,
    mix64,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte value to 1 if it matches `pattern` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Byte classes for tokenization. Both include all non-ASCII bytes, so text can be tokenized without decoding it.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Slices:
    """Byte slices of a shared buffer. Slice `i` is `data[starts[i]:ends[i]]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def _octets(self) -> np.ndarray:
        return sliding_uint64(self.data)

    def take(self, selection: np.ndarray) -> "Slices":
        return Slices(self.data, self.starts[selection], self.ends[selection])

    def octet(self, offset: int = 0) -> np.ndarray:
        """Read up to eight bytes of each slice, starting at `offset`, as a uint64."""
        n_bytes = np.clip(self.lengths - offset, 0, 8)
        return (
            self._octets[np.minimum(self.starts + offset, self.ends)]
            & LOW_BYTE_MASKS[n_bytes]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each slice's full contents."""
        sums = mix64(self.octet())
        long_slices = np.flatnonzero(self.lengths > 8)
        n_tail = (self.lengths[long_slices] - 1) >> 3
        chunk_ids = concat_ranges(np.ones(len(long_slices), np.int64), n_tail)
        pos = np.repeat(self.starts[long_slices], n_tail) + 8 * chunk_ids
        tail = (
            self._octets[pos]
            & LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.ends[long_slices], n_tail) - pos, 8)
            ]
        )
        sums[long_slices] += group_sums(
            mix64(mix64(tail) + chunk_ids.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_tail),
        )
        return mix64(sums + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    def to_list(self) -> list[bytes]:
        data = self.data
        return [
            data[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the slices to an Arrow array. They must be sorted by position and must not overlap."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        ).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), 2 * len(self), buffers).take(
            np.arange(0, 2 * len(self), 2)
        )


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous buffer. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        data, offsets = from_binary(column, np.uint8)
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def words(self, word_bytes: bytes) -> tuple[Slices, np.ndarray]:
        """Tokenize into maximal runs of a byte class. Return the words and each text's offsets into them."""
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Slices(self.data, starts, ends), np.searchsorted(starts, self.bounds)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
