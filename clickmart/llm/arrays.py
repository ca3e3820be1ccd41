"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_single_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive items into slices that exceed ``budget`` by less than their last item."""
    firsts = np.unique(lengths_to_offsets(sizes)[:-1] // budget, return_index=True)[1]
    return (slice(*edges) for edges in pairwise([*firsts.tolist(), len(sizes)]))


def index_chunks(count: int, size: int) -> Iterator[np.ndarray]:
    """The numbers below ``count``, at most ``size`` at a time."""
    return (
        np.arange(first, min(first + size, count)) for first in range(0, count, size)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A list column with one list for each row of a matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
