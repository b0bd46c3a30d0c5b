"""Multiprobe cross-polytope LSH with fast Hadamard pseudo-rotations.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", 2015. Each hash function rotates a unit vector and returns the nearest signed axis. A
table's bucket id combines one or more such hashes, the last of which may use a subset of the axes.
"""

from collections.abc import Iterator

import numpy as np

_SIGN_FLIPS_PER_ROTATION = 3


class CrossPolytopeTables:
    """Hash functions for ``n_tables`` LSH tables, each with at least ``min_buckets`` buckets."""

    def __init__(self, dimensions: int, min_buckets: int, n_tables: int, seed: int):
        self.width = 1 << (dimensions - 1).bit_length()
        self.n_tables = n_tables
        self.n_buckets = 2 * self.width
        self._axes = [self.width]
        while self.n_buckets < min_buckets:
            max_axis_idx = (min_buckets - 1) // (2 * self.n_buckets)
            self._axes.append(min(self.width, 1 << max_axis_idx.bit_length()))
            self.n_buckets *= 2 * self._axes[-1]
        shape = (n_tables, len(self._axes), _SIGN_FLIPS_PER_ROTATION, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probe(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest buckets per table, its own bucket first.

        Bucket ids are unique across tables. ``vectors`` must have ``width`` columns and no
        all-zero rows.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        columns = np.ascontiguousarray(unit_vectors.T, np.float32)
        buckets_per_table = []
        for table_idx in range(self.n_tables):
            buckets = np.full((len(vectors), 1), table_idx)
            scores = np.zeros((len(vectors), 1), np.float32)
            for vertex_scores in self._closeness_to_corners(columns, table_idx):
                vertex_idx, vertex_scores = _top_n_per_row(vertex_scores, n_probes)
                total_scores = scores[:, :, None] + vertex_scores[:, None, :]
                candidates = (
                    buckets[:, :, None] * 2 * self.width + vertex_idx[:, None, :]
                )
                top_idx, scores = _top_n_per_row(
                    total_scores.reshape(len(vectors), -1), n_probes
                )
                buckets = np.take_along_axis(
                    candidates.reshape(len(vectors), -1), top_idx, axis=1
                )
            buckets_per_table.append(buckets)
        return np.stack(buckets_per_table, axis=1)

    def _closeness_to_corners(
        self, columns: np.ndarray, table_idx: int
    ) -> Iterator[np.ndarray]:
        for n_axes, sign_flips in zip(self._axes, self._signs[table_idx]):
            rotated = columns
            for signs in sign_flips:
                rotated = hadamard(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(d log d) time."""
    result = columns * len(columns) ** -0.5
    for level in range(len(columns).bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


def _top_n_per_row(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``n`` largest elements, in descending order."""
    if n == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :n]
    return indices, np.take_along_axis(values, indices, axis=1)
