"""Cover trees over one block of vectors, and dual-tree maximum inner product search (MIPS)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np

from tillstream.llm import batches

# The factor by which the covering radius shrinks from one level to the next.
_BASE = 1.3
# Bounds are computed in floating point, so they are relaxed by this fraction of the maximum possible score.
ROUNDING_TOLERANCE = 1e-5


class CoverTree:
    """A tree whose nodes are balls centred on input points. Node 0 is the root, and leaves have radius 0.

    A node's first child has the same centre. Its children cover its points at the next smaller scale, and their
    centres are separated by more than that scale.
    """

    def __init__(self, points: np.ndarray):
        self._order = np.arange(len(points))
        nodes, queue = [], deque([(0, len(points))])
        while queue:
            start, size = queue.popleft()
            radius, groups = _split_ball(points, self._order[start : start + size])
            nodes.append(
                (radius, start, size, len(nodes) + len(queue) + 1, len(groups))
            )
            for group in groups:
                self._order[start : start + len(group)] = group
                queue.append((start, len(group)))
                start += len(group)
        (
            self.radii,
            self._firsts,
            self._sizes,
            self._first_children,
            self._child_counts,
        ) = map(np.array, zip(*nodes))
        self.centres = points[self._order[self._firsts]]
        self.norms = np.linalg.norm(self.centres, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the direct children of `nodes`."""
        return batches.concat_ranges(
            self._first_children[nodes], self._child_counts[nodes]
        )

    def points_in(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points covered by `nodes`."""
        return self._order[
            batches.concat_ranges(self._firsts[nodes], self._sizes[nodes])
        ]


def _split_ball(
    points: np.ndarray, members: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the radius of `members` around the first one, and their partition into smaller balls, each centre first."""
    if len(members) == 1:
        return 0.0, []
    offsets = points[members] - points[members[0]]
    squared_norms = np.einsum("ij,ij->i", offsets, offsets)
    radius = float(np.sqrt(squared_norms.max()))
    groups = []
    uncovered = np.ones(len(members), bool)
    while radius and uncovered.any():
        centre = uncovered.argmax()
        squared_distances = (
            squared_norms[centre:]
            + squared_norms[centre]
            - 2 * (offsets[centre:] @ offsets[centre])
        )
        neighbours = centre + np.flatnonzero(
            uncovered[centre:] & (squared_distances <= (radius / _BASE) ** 2)
        )
        groups.append(members[neighbours])
        uncovered[neighbours] = False
    return radius, groups


def dual_tree_search(
    query_tree: CoverTree, data_tree: CoverTree, k: int, lower_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the point indices of each query leaf and of its top-`k` candidate data points, including ties.

    `lower_bounds` holds the minimum score each query accepts. Both trees are traversed together, always expanding the
    node with the larger radius. A data node is pruned when the upper bound on its score with any query in the group is
    below the group's smallest lower bound. The lower bounds tighten as data node centres are scored.
    """
    lower_bounds = lower_bounds.copy()
    tolerance = ROUNDING_TOLERANCE * query_tree.norms.max() * data_tree.norms.max()
    stack = [(0, np.array([0]))]
    while stack:
        node, candidates = stack.pop()
        query_ids = query_tree.points_in(np.array([node]))
        radius = query_tree.radii[node]
        while True:
            scores = (
                data_tree.centres.take(candidates, axis=0) @ query_tree.centres[node]
            )
            margins = radius * data_tree.norms[candidates]
            if len(candidates) >= k:
                lower_bounds[query_ids] = np.maximum(
                    lower_bounds[query_ids], np.partition(scores - margins, -k)[-k]
                )
            upper_bounds = (
                scores
                + margins
                + data_tree.radii[candidates] * (query_tree.norms[node] + radius)
            )
            candidates = candidates[
                upper_bounds + tolerance >= lower_bounds[query_ids].min()
            ]
            should_expand = data_tree.radii[candidates] > radius
            if not should_expand.any():
                break
            candidates = np.concatenate(
                [
                    candidates[~should_expand],
                    data_tree.children(candidates[should_expand]),
                ]
            )
        if len(candidates) and radius:
            stack.extend(
                (child, candidates) for child in query_tree.children(np.array([node]))
            )
        elif len(candidates):
            yield query_ids, data_tree.points_in(candidates)
