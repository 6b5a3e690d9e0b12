"""A forest of random-projection spill trees that each task can evaluate independently.

Every node splits on a random hyperplane through the origin, and vectors close to it spill into both
children. No training is involved, so the probability that two vectors share a leaf depends only on
the angle between them, not on the data distribution.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist, fmean
from typing import Self

import numpy as np

from callyield.llm.words import mix64

# In standard deviations of a unit vector's projection. About 8% of vectors spill at each split.
_SPILL_MARGIN = 0.1
_NUM_DIRECTIONS = 2048
_LEAST_DEPTH, _LEAST_TREES = 2, 4
_NORMAL = NormalDist()


@lru_cache(maxsize=2)
def _random_directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal(
        (_NUM_DIRECTIONS, dimensions), np.float32
    )


def _split_collision_probability(cosine: float) -> float:
    """Return the probability that two vectors with this cosine share a child after one split."""
    std_dev = math.sqrt(max(1 - cosine**2, 1e-12))
    n_steps = 1000
    tail_prob = _NORMAL.cdf(-_SPILL_MARGIN)
    projections = (
        _NORMAL.inv_cdf(tail_prob * (n + 0.5) / n_steps) for n in range(n_steps)
    )
    opposite_prob = fmean(
        _NORMAL.cdf((cosine * x - _SPILL_MARGIN) / std_dev) for x in projections
    )
    return 1 - 2 * tail_prob * opposite_prob


@dataclass(frozen=True)
class Forest:
    trees: int
    depth: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, leaf_size: int, cosine: float, recall: float
    ) -> Self:
        """Create a forest with leaves of about `leaf_size` and enough trees to reach `recall`."""
        child_fraction = _NORMAL.cdf(_SPILL_MARGIN)
        depth = max(
            math.ceil(math.log(leaf_size / max(n_vectors, 1), child_fraction)),
            _LEAST_DEPTH,
        )
        tree_miss_prob = max(1 - _split_collision_probability(cosine) ** depth, 1e-9)
        return cls(
            max(math.ceil(math.log(1 - recall, tree_miss_prob)), _LEAST_TREES), depth
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign unit `vectors` to leaves. Return (row indices, leaf ids), sorted by both."""
        n_vectors, dimensions = vectors.shape
        vectors = vectors.astype(np.float32)
        directions = _random_directions(dimensions)
        assignments = []
        for root in mix64(np.arange(self.trees, dtype=np.uint64) + (dimensions << 32)):
            rows = np.arange(n_vectors)
            nodes = np.full(n_vectors, root)
            for _ in range(self.depth):
                projections = np.einsum(
                    "ij,ij->i", vectors[rows], directions[nodes % _NUM_DIRECTIONS]
                )
                left = projections < _SPILL_MARGIN
                right = projections > -_SPILL_MARGIN
                rows = np.concatenate([rows[left], rows[right]])
                nodes = mix64(np.concatenate([nodes[left], nodes[right] + 1]))
            assignments.append(np.stack([rows, nodes.view(np.int64)]))
        rows, leaf_ids = np.hstack(assignments)
        order = np.lexsort((leaf_ids, rows))
        return rows[order], leaf_ids[order]
