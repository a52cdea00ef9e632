"""Shared NumPy and Arrow helpers for Spark tasks."""

import io

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    nonempty_groups = np.flatnonzero(np.diff(offsets))
    sums[nonempty_groups] = np.add.reduceat(
        values, offsets[nonempty_groups], dtype=sums.dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For large integer arrays, sorting is faster than hash-based `np.unique`."""
    values = np.sort(values)
    return values[is_run_start(values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build one list of `(start, end)` structs per group."""
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts.astype(np.int64), ends.astype(np.int64)], ["start", "end"]
        ),
        offsets,
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each group as one binary value, which Spark can transfer without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.ravel())],
    )


def from_binary(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat values and the element offsets of each group."""
    binary_array = binary_array.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    _, byte_offsets, data = binary_array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays into one compressed blob, grouping bytes by significance for better compression."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array[:0])
        np.save(
            stream,
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(-1, array.itemsize)
            .T.copy(),
        )
    return zstandard.compress(stream.getvalue(), 1)


def unpack(blob: bytes) -> list[np.ndarray]:
    content = zstandard.decompress(blob)
    stream, arrays = io.BytesIO(content), []
    while stream.tell() < len(content):
        dtype = np.load(stream).dtype
        arrays.append(np.load(stream).T.copy().view(dtype).ravel())
    return arrays
