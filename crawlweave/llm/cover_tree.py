"""In-memory cover tree for the vectors of a single task (the lower levels of the full tree).

Vectors are points on the unit sphere, where a cosine similarity of at least ``t`` is equivalent to
a distance of at most ``sqrt(2 - 2t)``. Based on Beygelzimer, Kakade and Langford, "Cover Trees for
Nearest Neighbor" (2006): a node shares its centre with its first child, its children cover it at
half its scale, and their centres are separated by more than that distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from crawlweave.llm.workers import lengths_to_offsets, concat_ranges

# No further levels are built to separate points closer than this.
FINEST_SCALE = 2.0**-20
# Any two balls of twice this radius intersect on the unit sphere, so a coarser level cannot prune.
_COARSEST_SCALE = 0.5
# Margin by which bounds must clear the threshold to decide a pair; well above rounding error.
DISTANCE_TOLERANCE = 1e-9

NODE_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("end", "i4"),
        ("first_child", "i4"),
        ("children", "i4"),
        ("radius", "f8"),
    ]
)
_BUCKET_POINTS = 8
_BATCH_PAIRS = 1 << 13
_TILE_NODES = 512

NodePairs = tuple[np.ndarray, np.ndarray]


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def covering_scale(radius: float) -> float:
    """Return the smallest power of two that is at least ``radius`` and ``FINEST_SCALE``."""
    return 2.0 ** math.ceil(math.log2(max(radius, FINEST_SCALE)))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def greedy_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to a centre within ``scale`` and return the centre index per point.

    Centres are more than ``scale`` apart, and point 0 is always a centre.
    """
    min_cosine = 1 - scale**2 / 2
    assignments = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        batch = unassigned[:256]
        earlier_neighbours = np.tril(points[batch] @ points[batch].T >= min_cosine, -1)
        is_centre = np.ones(len(batch), bool)
        for i in np.flatnonzero(earlier_neighbours.any(axis=1)):
            is_centre[i] = not (earlier_neighbours[i] & is_centre).any()
        centres = batch[is_centre]
        cosines = points[unassigned] @ points[centres].T
        covered = cosines.max(axis=1) >= min_cosine
        assignments[unassigned[covered]] = centres[cosines[covered].argmax(axis=1)]
        assignments[centres] = centres
    return assignments


def build_cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the vector ordering and the nodes in breadth-first order.

    Each node spans a contiguous range of the ordering and is centred on the first point of that
    range. A single-point node is its own only child.
    """
    points = l2_normalize(vectors)
    order = np.arange(len(vectors))
    queue = [(0, len(points), 2 * _COARSEST_SCALE)]
    nodes = []
    for start, end, scale in queue:
        if end - start == 1:
            nodes.append((start, end, len(nodes), 1, 0))
            continue
        members = points[order[start:end]]
        radius = np.linalg.norm(members - members[0], axis=1).max()
        scale = min(scale, covering_scale(radius)) / 2
        indices = assignments = np.arange(len(members))
        if len(members) > _BUCKET_POINTS and scale >= FINEST_SCALE:
            assignments = greedy_net(members, scale)
        order[start:end] = order[start:end][
            np.lexsort([assignments != indices, assignments])
        ]
        bounds = (
            start + lengths_to_offsets(np.unique(assignments, return_counts=True)[1])
        ).tolist()
        nodes.append((start, end, len(queue), len(bounds) - 1, radius))
        queue += [(lo, hi, scale) for lo, hi in zip(bounds, bounds[1:])]
    return order, np.array(nodes, NODE_DTYPE)


@dataclass(frozen=True)
class CoverTree:
    """The nodes returned by ``build_cover_tree``, with the vectors in tree order."""

    vectors: np.ndarray
    nodes: np.ndarray

    @cached_property
    def centres(self) -> np.ndarray:
        return l2_normalize(self.vectors)[self.nodes["start"]]


@dataclass(frozen=True)
class DualTraversal:
    """Dual-tree traversal of two cover trees, or of one tree against itself."""

    left: CoverTree
    right: CoverTree
    min_cosine: float

    def linked_nodes(self) -> Iterator[NodePairs]:
        """Yield batches of node pairs in which every point pair meets ``min_cosine``.

        Each linked point pair is covered exactly once. In a self-traversal a node may be paired
        with itself, so every point also matches itself.
        """
        return self._visit(np.array([0]), np.array([0]))

    def _visit(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> Iterator[NodePairs]:
        if self.left is self.right:
            ordered = (
                self.left.nodes["start"][left_ids]
                <= self.left.nodes["start"][right_ids]
            )
            left_ids = left_ids[ordered]
            right_ids = right_ids[ordered]
        left_nodes = self.left.nodes.take(left_ids)
        right_nodes = self.right.nodes.take(right_ids)
        delta = self.left.centres[left_ids] - self.right.centres[right_ids]
        distance = np.sqrt(np.vecdot(delta, delta))
        radius_sum = left_nodes["radius"] + right_nodes["radius"] + DISTANCE_TOLERANCE
        max_distance = cosine_to_distance(self.min_cosine)
        linked = distance + radius_sum <= max_distance
        undecided = ~linked & (distance - radius_sum <= max_distance)

        undecided_leaves = (
            undecided
            & (left_nodes["first_child"] == left_ids)
            & (right_nodes["first_child"] == right_ids)
        )
        x = self.left.vectors[left_nodes["start"][undecided_leaves]]
        y = self.right.vectors[right_nodes["start"][undecided_leaves]]
        norm_products = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        linked[undecided_leaves] = np.vecdot(x, y) / norm_products >= self.min_cosine
        if linked.any():
            yield left_ids[linked], right_ids[linked]

        undecided &= ~undecided_leaves
        for child_pairs in self._children(
            left_nodes[undecided], right_nodes[undecided]
        ):
            for start in range(0, len(child_pairs[0]), _BATCH_PAIRS):
                yield from self._visit(
                    *(ids[start : start + _BATCH_PAIRS] for ids in child_pairs)
                )

    def _children(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[NodePairs]:
        pair_counts = left_nodes["children"].astype(np.int64) * right_nodes["children"]
        high_fanout = pair_counts > 256
        for left, right in zip(left_nodes[high_fanout], right_nodes[high_fanout]):
            yield from self._unpruned_children(left, right)
        parents = np.repeat(np.flatnonzero(~high_fanout), pair_counts[~high_fanout])
        rows, cols = np.divmod(
            concat_ranges(0, pair_counts[~high_fanout]),
            right_nodes["children"][parents],
        )
        yield left_nodes["first_child"][parents] + rows, right_nodes["first_child"][
            parents
        ] + cols

    def _unpruned_children(self, left: np.void, right: np.void) -> Iterator[NodePairs]:
        """Yield candidate child pairs of two high-fanout nodes, pruning with matrix products.

        Let ``u`` and ``v`` be the radii plus half the distance threshold. ``distance <= u + v`` is
        equivalent to ``cosine + uv + u^2/2 + v^2/2 - 1 >= 0``, which is an inner product. The test
        is only used for pruning, so single precision with a rounding tolerance is sufficient.
        """
        margin = cosine_to_distance(self.min_cosine) / 2
        left_ids = left["first_child"] + np.arange(left["children"])
        right_ids = right["first_child"] + np.arange(right["children"])
        u = self.left.nodes["radius"][left_ids] + margin
        v = self.right.nodes["radius"][right_ids] + margin
        x = np.column_stack(
            [self.left.centres[left_ids], u, u * u / 2 - 1, np.ones_like(u)]
        )
        y = np.column_stack(
            [self.right.centres[right_ids], v, np.ones_like(v), v * v / 2]
        )
        x, y, tolerance = x.astype(np.float32), y.astype(np.float32), 4e-6 * x.shape[1]
        is_self_pair = self.left is self.right and left == right
        for row_start in range(0, len(x), _TILE_NODES):
            candidates = []
            for col_start in range(
                row_start if is_self_pair else 0, len(y), _TILE_NODES
            ):
                tile = (
                    x[row_start : row_start + _TILE_NODES]
                    @ y[col_start : col_start + _TILE_NODES].T
                )
                rows, cols = np.divmod(
                    np.flatnonzero(tile >= -tolerance), tile.shape[1]
                )
                candidates.append(
                    (left_ids[row_start + rows], right_ids[col_start + cols])
                )
            yield tuple(np.hstack(candidates))
