"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NeurIPS 2015).

Each vector is rotated and hashed to the nearest signed axis. Three rounds of random sign flips and
a fast Hadamard transform approximate a random rotation in ``O(d log d)`` instead of ``O(d^2)``.
A table's bucket id concatenates several such hashes, the last of which may use a subset of axes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ROTATION_STEPS = 3


class CrossPolytopeHash:
    """Angular LSH with ``tables`` independent hash functions of ``2 ** bits`` buckets each."""

    def __init__(self, dimension: int, bits: int, tables: int, seed: int = 0) -> None:
        self.bits, self.tables = bits, tables
        self._width = padded_width(dimension)
        num_full_hashes, remaining_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * num_full_hashes + [2**remaining_bits // 2] * (
            remaining_bits > 0
        )
        shape = tables, len(self._axes), _ROTATION_STEPS, self._width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape ``(vectors, tables)``. Ids never collide across tables."""
        return self.probes(vectors, 1)[:, :, 0]

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets for each vector and table, nearest first."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        table_probes = []
        for table in range(self.tables):
            scores = np.zeros((len(vectors), 1))
            buckets = np.full((len(vectors), 1), table)
            for coordinates in self._signed_coordinates(unit_vectors, table):
                axes = _top_k_indices(coordinates, num_probes)
                # Ranks i and j (1-based) of two sorted lists give a top-k sum only if i * j <= k.
                ranks = np.arange(1, buckets.shape[1] + 1), np.arange(
                    1, axes.shape[1] + 1
                )
                bucket_idx, axis_idx = np.nonzero(np.outer(*ranks) <= num_probes)
                sums = (
                    scores[:, bucket_idx]
                    + np.take_along_axis(coordinates, axes, 1)[:, axis_idx]
                )
                candidates = (
                    buckets[:, bucket_idx] * coordinates.shape[1] + axes[:, axis_idx]
                )
                top_k = _top_k_indices(sums, num_probes)
                scores, buckets = (
                    np.take_along_axis(arr, top_k, 1) for arr in (sums, candidates)
                )
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _signed_coordinates(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes for each rotation of a table."""
        for rotation_signs, num_axes in zip(self._signs[table], self._axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T


def padded_width(dimension: int) -> int:
    """Return the padded vector width: ``dimension`` rounded up to a power of two."""
    return 1 << (dimension - 1).bit_length()


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column."""
    width, stride = len(matrix), 1
    while stride < width:
        halves = matrix.reshape(width // (2 * stride), 2, -1)
        butterflies = [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]]
        matrix = np.stack(butterflies, axis=1).reshape(matrix.shape)
        stride = 2 * stride
    return matrix / np.float32(width**0.5)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` largest values in each row, largest first."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
