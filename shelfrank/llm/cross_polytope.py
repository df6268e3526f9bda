"""Cross-polytope LSH for angular distance (Andoni et al., NeurIPS 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of random sign flips and a fast Hadamard transform, in O(d log d) instead of O(d^2).
"""

import math

import numpy as np

ROUNDS = 3
# Below this width, sign flips and Hadamard transforms produce too few distinct rotations.
MIN_WIDTH = 16


class CrossPolytopeHash:
    """Hashes vectors into `n_tables` independent tables of 2**`bits` buckets each.

    A cross-polytope in d dimensions has 2d vertices. To get more buckets, a table combines several
    polytopes, the last of which may use only some of its axes. Bucket ids are unique across tables.
    """

    def __init__(self, dimensions: int, bits: int, n_tables: int, seed: int):
        self.width = max(MIN_WIDTH, 2 ** math.ceil(math.log2(dimensions)))
        self.n_tables, self.n_buckets = n_tables, 2**bits
        polytope_bits = self.width.bit_length()
        self.corners = [
            2 ** min(polytope_bits, remaining)
            for remaining in range(bits, 0, -polytope_bits)
        ]
        shape = (ROUNDS, n_tables, len(self.corners), self.width)
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply every rotation and return an array indexed by (vector, table, polytope, axis)."""
        rotated = np.pad(vectors, [(0, 0), (0, self.width - vectors.shape[1])])[
            :, None, None
        ]
        for signs in self.signs:
            rotated = hadamard_transform(rotated * signs)
        return rotated

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` nearest buckets per vector and table, the vector's own first."""
        rotated = self.rotate(vectors)
        scores = np.zeros((len(vectors), self.n_tables, 1))
        buckets = np.broadcast_to(np.arange(self.n_tables)[:, None], scores.shape)
        for polytope, n_vertices in enumerate(self.corners):
            coords = rotated[:, :, polytope, : n_vertices // 2]
            vertex_scores, vertices = _top_k(
                np.concatenate([coords, -coords], axis=-1), count
            )
            combined = scores[..., None] + vertex_scores[..., None, :]
            scores, top_indices = _top_k(
                combined.reshape(len(vectors), self.n_tables, -1), count
            )
            bucket_indices, vertex_indices = np.divmod(top_indices, vertices.shape[-1])
            buckets = np.take_along_axis(buckets, bucket_indices, -1) * n_vertices
            buckets += np.take_along_axis(vertices, vertex_indices, -1)
        return buckets

    def numbers_per_vector(self, count: int) -> int:
        """Estimate the peak number of array elements that `probes` holds per vector."""
        n_combinations = count * min(count, self.corners[0])
        return self.n_tables * max(len(self.corners) * self.width, n_combinations)


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the last axis.

    The length of that axis must be a power of two.
    """
    width = vectors.shape[-1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[..., 0::2], vectors[..., 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=-1)
    return vectors / math.sqrt(width)


def _top_k(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(-values, axis=-1, kind="stable")[..., :count]
    return np.take_along_axis(values, indices, -1), indices
