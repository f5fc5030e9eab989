"""A forest of random-projection trees over a bounded number of vectors."""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from changeflow.llm.arrays import lengths_to_offsets

_SPLIT_SAMPLE_SIZE = 128
_POWER_ITERATIONS = 2


@dataclass(frozen=True)
class RandomProjectionForest:
    """Trees that recursively bisect the points with hyperplanes until each leaf is small enough.

    Node ids are shared across all trees. A negative child or root id refers to leaf `~id`.
    """

    roots: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> RandomProjectionForest:
        """Build a forest using median splits, which keep the trees balanced for any input."""
        normals = []
        thresholds = []
        children = []
        leaves = []

        def build_subtree(indices: np.ndarray) -> int:
            if len(indices) <= leaf_size:
                leaves.append(indices)
                return -len(leaves)
            node_points = points[indices]
            normal = _choose_split_direction(node_points, rng)
            projections = node_points @ normal
            mid = len(indices) // 2
            order = np.argpartition(projections, mid)
            children.append(
                (
                    build_subtree(indices[order[:mid]]),
                    build_subtree(indices[order[mid:]]),
                )
            )
            normals.append(normal)
            thresholds.append(
                (projections[order[:mid]].max() + projections[order[mid]]) / 2
            )
            return len(normals) - 1

        roots = [build_subtree(np.arange(len(points))) for _ in range(num_trees)]
        return cls(
            np.array(roots),
            np.array(normals, np.float32).reshape(-1, points.shape[1]),
            np.array(thresholds),
            np.array(children, np.int32).reshape(-1, 2),
            lengths_to_offsets([len(leaf) for leaf in leaves]),
            np.concatenate(leaves).astype(np.min_scalar_type(len(points))),
        )

    def members_of(self, leaf: int) -> np.ndarray:
        return self.members[self.leaf_offsets[leaf] : self.leaf_offsets[leaf + 1]]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf in the first tree."""
        node = np.full(len(points), self.roots[0])
        while len(active := np.flatnonzero(node >= 0)):
            is_above = (
                np.einsum("ij,ij->i", points[active], self.normals[node[active]])
                > self.thresholds[node[active]]
            )
            node[active] = self.children[node[active], is_above.astype(int)]
        return ~node

    def ranked_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf in best-first order for `query`.

        All trees share one priority queue. A branch's cost is the sum of squared distances from the query to the
        hyperplanes crossed to reach it, so the search favors whichever tree best fits the query.
        """
        queue = [(0.0, root) for root in sorted(self.roots.tolist())]
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node].dot(query) - self.thresholds[node])
                below, above = self.children[node].tolist()
                node, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield ~node

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> RandomProjectionForest:
        return cls(**np.load(io.BytesIO(data)))


def _choose_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector, biased by power iteration toward a sample's direction of greatest spread."""
    sample = points[
        rng.integers(len(points), size=min(len(points), _SPLIT_SAMPLE_SIZE))
    ]
    sample = sample - sample.mean(axis=0)
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_POWER_ITERATIONS):
        next_direction = np.sign(sample @ direction) @ sample
        direction = (
            next_direction
            if 0 < next_direction.dot(next_direction) < math.inf
            else direction
        )
    return (direction / math.sqrt(direction.dot(direction))).astype(np.float32)
