"""A cover tree and dual-tree traversal for cosine similarity search over bounded sets of vectors.

On the unit sphere, a cosine threshold corresponds to a Euclidean distance, ``max_distance``. Each
node is a ball centred on one of its points. Its children cover it with balls of half the scale,
whose centres are more than that half scale apart. See Beygelzimer, Kakade and Langford,
"Cover Trees for Nearest Neighbor" (2006).
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Safety margin for distance bounds, chosen to exceed their floating-point rounding error.
MARGIN = 1e-6

_NODE_BATCH_SIZE = 512


def cosine_to_distance(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so its norm cannot overflow. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Points are stored in depth-first order with their ``ids`` and ``weights``; nodes are stored root
    first. A node contains ``size`` points beginning at ``start``. The first is its centre, and all
    lie within ``radius`` of it. Its first child has the same centre. A leaf (single-point node) is
    its own only child.
    """

    vectors: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        ids: np.ndarray,
        weights: np.ndarray,
        max_distance: float,
    ) -> "CoverTree":
        """Build a tree whose scales are ``max_distance`` times powers of two."""
        vectors = rescale_vectors(vectors)
        base_scale = max(max_distance, MARGIN)
        points = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        ranges, nodes = [(0, len(order))], []
        while len(nodes) < len(ranges):
            start, size = ranges[len(nodes)]
            if size == 1:
                nodes.append((start, size, 0.0, len(nodes), 1))
                continue
            members = order[start : start + size]
            radius = np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            centres = np.arange(size)
            if radius > MARGIN:
                scale = base_scale * 2.0 ** math.floor(
                    math.log2(0.99 * radius / base_scale)
                )
                centres = _greedy_cover(points[members], scale)
            members[:] = members[np.argsort(centres, kind="stable")]
            sizes = np.unique(centres, return_counts=True)[1]
            nodes.append((start, size, radius, len(ranges), len(sizes)))
            ranges.extend(
                zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist())
            )
        return cls(
            vectors[order], ids[order], weights[order], *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(**arrays | {"vectors": arrays["vectors"].astype(np.float64)})

    def to_bytes(self) -> bytes:
        """Serialize the tree, storing the vectors as float32 if the conversion is lossless."""
        arrays = {name: getattr(self, name) for name in self.__dataclass_fields__}
        if np.array_equal(
            float32_vectors := self.vectors.astype(np.float32), self.vectors
        ):
            arrays["vectors"] = float32_vectors
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        return buffer.getvalue()

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.vectors[self.start[nodes]] / self.norms[self.start[nodes], None]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])

    @cached_property
    def node_weights(self) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(self.weights))
        return prefix_sums[self.start + self.size] - prefix_sums[self.start]


def find_similar_node_pairs(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every point pair has cosine similarity of at least ``threshold``.

    Each matching point pair appears in exactly one node pair. Each node of ``left_tree`` is
    traversed with its remaining candidates from ``right_tree``. A pair is pruned if its centres are
    further apart than both radii plus ``max_distance``, and emitted without descending further if
    even the upper bound on its point distances is within ``max_distance``.
    """
    max_distance = cosine_to_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left, right = stack.pop()
        left, right, cosines = _prune_node_pairs(
            left_tree, left, right_tree, right, max_distance
        )
        radius_sum = left_tree.radius[left] + right_tree.radius[right]
        is_match = (
            np.sqrt(np.maximum(2 - 2 * cosines, 0)) + radius_sum
            <= max_distance - MARGIN
        )
        is_leaf_pair = (left_tree.size[left] == 1) & (right_tree.size[right] == 1)
        to_verify = np.flatnonzero(is_leaf_pair & ~is_match)
        is_match[to_verify] = (
            _cosine_similarities(
                left_tree, left[to_verify], right_tree, right[to_verify]
            )
            >= threshold
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        to_expand = ~is_match & ~is_leaf_pair
        nodes, group_starts = np.unique(left[to_expand], return_index=True)
        for node, candidates in zip(
            nodes[:, None], np.split(right[to_expand], group_starts[1:])
        ):
            left_children = left_tree.children(node)
            right_children = right_tree.children(candidates)
            for offset in range(0, len(left_children), _NODE_BATCH_SIZE):
                stack.append(
                    (left_children[offset : offset + _NODE_BATCH_SIZE], right_children)
                )


def _prune_node_pairs(
    left_tree: CoverTree,
    left: np.ndarray,
    right_tree: CoverTree,
    right: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs not ruled out by their radii, with the cosine similarity of their centres.

    For unit vectors, ``distance <= a + b`` is equivalent to ``cosine + ab + a^2/2 + b^2/2 >= 1``.
    Appending three coordinates lets a single matrix multiplication test all pairs.
    """
    a = left_tree.radius[left] + max_distance + MARGIN
    b = right_tree.radius[right]
    left_augmented = np.column_stack(
        [left_tree.centres(left), a, a * a / 2, np.ones_like(a)]
    )
    right_augmented = np.column_stack(
        [right_tree.centres(right), b, np.ones_like(b), b * b / 2]
    )
    scores = left_augmented @ right_augmented.T
    row, column = np.divmod(np.flatnonzero(scores >= 1), len(right))
    return left[row], right[column], scores[row, column] - (a[row] + b[column]) ** 2 / 2


def _cosine_similarities(
    left_tree: CoverTree, left: np.ndarray, right_tree: CoverTree, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of leaf pairs directly from the unnormalized vectors."""
    cosines = np.empty(len(left))
    for offset in range(0, len(left), _NODE_BATCH_SIZE):
        batch = slice(offset, offset + _NODE_BATCH_SIZE)
        x = left_tree.vectors[left_tree.start[left[batch]]]
        y = right_tree.vectors[right_tree.start[right[batch]]]
        cosines[batch] = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return cosines


def _greedy_cover(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to the first centre within ``scale`` and return the centre indices."""
    adjacency = points @ points.T >= 1 - scale * scale / 2
    centres = np.arange(len(points))
    uncovered = np.ones(len(points), bool)
    for point in np.flatnonzero(np.count_nonzero(adjacency, axis=1) > 1):
        if uncovered[point]:
            covered = adjacency[point] & uncovered
            covered[:point] = False
            centres[covered], uncovered[covered] = point, False
    return centres
