"""An R-tree over count vectors that bounds the Jaccard similarity of sets.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
The overlap of two sets is at most the sum of their element-wise minima. The same sum with the upper
corner of a node's bounding box bounds every set in that subtree (Zhang et al., "An Efficient
Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import Ragged
from cartilha.llm.rare_tokens import meets_jaccard_threshold

_FANOUT = 8
# The bound is tight at about one token per group, so the group count scales with the mean set size.
_LEAST_GROUPS, _MOST_GROUPS = 16, 4096


class _Level(NamedTuple):
    """One tree level: each node's upper corner and its minimum and maximum set sizes."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A bulk-loaded tree of non-empty sets of token hashes, for one Jaccard threshold."""

    def __init__(self, sets: Ragged, percent: int):
        self._percent = percent
        self._n_groups = min(
            max(len(sets.values) // len(sets), _LEAST_GROUPS), _MOST_GROUPS
        )
        flat_indices = sets.owners() * self._n_groups + sets.values % self._n_groups
        points = np.bincount(flat_indices, minlength=len(sets) * self._n_groups).astype(
            np.int32
        )
        points = points.reshape(len(sets), -1)

        self._order = _packing_order(np.column_stack([sets.lengths, points]))
        sizes = sets.lengths[self._order]
        self._levels = [_Level(points[self._order], sizes, sizes)]
        while len((child_level := self._levels[0]).corners) > _FANOUT:
            child_starts = np.arange(0, len(child_level.corners), _FANOUT)
            parent_level = _Level(
                np.maximum.reduceat(child_level.corners, child_starts),
                np.minimum.reduceat(child_level.smallest, child_starts),
                np.maximum.reduceat(child_level.largest, child_starts),
            )
            self._levels.insert(0, parent_level)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of sets that may match `query`, by descending overlap bound."""
        point = np.bincount(query % self._n_groups, minlength=self._n_groups).astype(
            np.int32
        )
        nodes = np.zeros(1, np.int64)
        for level in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(level.corners)]
            bounds = (
                np.minimum(level.corners[nodes], point)
                .sum(1)
                .clip(max=level.largest[nodes])
            )
            is_candidate = meets_jaccard_threshold(
                bounds, level.smallest[nodes] + len(query), self._percent
            )
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
        return self._order[nodes[np.argsort(-bounds)]]


def _packing_order(points: np.ndarray) -> np.ndarray:
    """Return the bulk-load order, recursively splitting points along their widest dimension."""
    if len(points) <= _FANOUT:
        return np.arange(len(points))
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(points):
        subtree_size *= _FANOUT
    order = np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    subtrees = np.split(order, range(subtree_size, len(points), subtree_size))
    return np.concatenate([rows[_packing_order(points[rows])] for rows in subtrees])
