"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance"."""

import math
from collections.abc import Iterator

import numpy as np

from clickmart.llm.arrays import index_chunks
from clickmart.llm.vectors import normalize_rows

_ROTATION_ROUNDS = 3
_MIN_DIMENSION = 16
_SCORES_PER_BATCH = 2**20


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, -1) / math.sqrt(size)


class CrossPolytopeHash:
    """LSH tables with ``2 ** bits`` buckets each. A *cell* is a bucket id unique across all tables.

    Each hash function rotates a unit vector with three rounds of random sign flips and a Hadamard
    transform, then returns the nearest signed axis. A table concatenates enough hashes to fill
    ``bits``; the last hash uses fewer axes to cover any remaining bits.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int = 0):
        self.dimension = dimension
        self.tables = tables
        self.buckets = 2**bits
        self._padded = max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())
        num_full_hashes, extra_bits = divmod(bits, self._padded.bit_length())
        self._axes = [self._padded] * num_full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._padded, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def cells(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the top ``num_probes`` cells per vector and table, the vector's own cell first."""
        columns = np.zeros((self._padded, len(vectors)), np.float32)
        columns[: self.dimension] = normalize_rows(vectors).T
        return np.stack(
            [self._probe(columns, table, num_probes) for table in range(self.tables)], 1
        )

    def in_turns(self, vectors: np.ndarray, num_probes: int) -> Iterator[np.ndarray]:
        """Yield ``cells`` in batches, sized to keep memory bounded as ``num_probes`` grows."""
        batch_size = max(1, _SCORES_PER_BATCH // (num_probes * self._padded * 2))
        return (
            self.cells(vectors[rows], num_probes)
            for rows in index_chunks(len(vectors), batch_size)
        )

    def _probe(self, columns: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return a table's top cells, scored by the vector's summed projections onto their axes."""
        num_vectors = columns.shape[1]
        cells = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for num_axes, rotation_signs in zip(
            self._axes, self._signs[table], strict=True
        ):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard(rotated * signs)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                num_vectors, -1
            )
            if num_probes == 1:
                top_idx = scores.argmax(axis=1)[:, None]
            else:
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            prefix, axis = np.divmod(top_idx, 2 * num_axes)
            cells = np.take_along_axis(cells, prefix, axis=1) * 2 * num_axes + axis
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return cells
