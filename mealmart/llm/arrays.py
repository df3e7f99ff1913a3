"""NumPy helpers for ragged arrays, stored as flat values plus group offsets (``bounds``)."""

from __future__ import annotations

import ctypes
import platform

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_bounds(counts: ArrayLike) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Sum each group, returning 0 for empty groups."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=dtype
    )
    return sums


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges. ``starts`` must be sorted."""
    running_max_end = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > running_max_end[:-1]
    return starts[is_boundary[:-1]], running_max_end[is_boundary[1:]]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys. Key and index must fit together in 64 bits.

    Sorting keys packed with their index is several times faster than ``np.argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).view(np.int64)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each group as one element of an Arrow binary array.

    Spark transfers binary values much faster than numeric arrays.
    """
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_binary_array` back into values and bounds."""
    buffers = binary_array.to_pylist()
    values = np.frombuffer(b"".join(buffers), dtype)
    return (
        values,
        counts_to_bounds([len(buffer) for buffer in buffers]) // values.itemsize,
    )


def release_memory() -> None:
    """Release unused memory that Arrow and glibc retain after heavy work such as model fitting."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
