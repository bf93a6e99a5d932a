"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (NeurIPS 2015). A vector is rotated pseudo-randomly and hashed to the nearest signed
axis. A bucket ID concatenates several such hashes, and the last one uses fewer axes to match the
requested number of bits.
"""

from collections.abc import Iterator

import numpy as np

_HADAMARD_PASSES = 3
# Sized so that a block stays in the CPU cache across all passes.
_NUMBERS_PER_BLOCK = 1 << 15


class CrossPolytopeHash:
    """The hash function for one LSH table with ``2 ** bits`` buckets."""

    def __init__(self, dimension: int, bits: int, seed: int):
        self._width = 1 << (dimension - 1).bit_length()
        n_full_parts, extra_bits = divmod(bits, self._width.bit_length())
        self._part_bits = [self._width.bit_length()] * n_full_parts + [
            extra_bits
        ] * bool(extra_bits)
        shape = (len(self._part_bits), _HADAMARD_PASSES, self._width, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each row."""
        buckets = np.zeros(len(vectors), np.int64)
        for bits, similarities in self._vertices(vectors):
            buckets = buckets << bits | similarities.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets most likely to hold each row's neighbours, best first."""
        buckets, scores = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for bits, similarities in self._vertices(vectors):
            vertices = np.argsort(-similarities, axis=1, kind="stable")[:, :n_probes]
            # Weight parts with more axes higher: their nearest axis is closer and more informative.
            vertex_scores = np.sqrt(bits) * np.take_along_axis(
                similarities, vertices, axis=1
            )
            # The i-th best prefix with the j-th best vertex is dominated by i * j - 1 other pairs.
            ranks = np.outer(
                np.arange(scores.shape[1]) + 1, np.arange(vertex_scores.shape[1]) + 1
            )
            prefix_idx, vertex_idx = np.nonzero(ranks <= n_probes)
            scores = scores[:, prefix_idx] + vertex_scores[:, vertex_idx]
            buckets = buckets[:, prefix_idx] << bits | vertices[:, vertex_idx]
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            scores, buckets = (
                np.take_along_axis(x, top_idx, axis=1) for x in (scores, buckets)
            )
        return buckets

    def _vertices(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each part's bit width and the rotated rows' inner products with the signed axes."""
        block_size = _NUMBERS_PER_BLOCK // self._width or 1
        for bits, pass_signs in zip(self._part_bits, self._signs):
            similarities = np.empty((len(vectors), 1 << bits))
            for start in range(0, len(vectors), block_size):
                rotated = self._rotate(vectors[start : start + block_size], pass_signs)[
                    :, : 1 << (bits - 1)
                ]
                similarities[start : start + block_size] = np.hstack(
                    [rotated, -rotated]
                )
            yield bits, similarities

    def _rotate(self, vectors: np.ndarray, pass_signs: np.ndarray) -> np.ndarray:
        columns = np.zeros((self._width, len(vectors)))
        columns[: vectors.shape[1]] = vectors.T
        for signs in pass_signs:
            columns = hadamard_transform(columns * signs)
        return columns.T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    n_rows, n_cols = columns.shape
    result = np.ascontiguousarray(columns / np.sqrt(n_rows))
    buffer = np.empty_like(result)
    for level in range(n_rows.bit_length() - 1):
        shape = (n_rows >> (level + 1), 2, n_cols << level)
        src = result.reshape(shape)
        dst = buffer.reshape(shape)
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        result, buffer = buffer, result
    return result
