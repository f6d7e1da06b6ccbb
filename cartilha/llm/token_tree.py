"""Per-class hierarchical softmax trees, which reduce predicting an entry to a few binary decisions.

These are Huffman trees, so frequent entries have short paths (Mikolov et al., "Distributed
Representations of Words and Phrases and their Compositionality", 2013).
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import Ragged
from cartilha.llm.short_rows import gather


class TokenTree(NamedTuple):
    """Each entry's path and each internal node's log-odds of taking branch 1.

    A path is a sequence of edges, each encoded as 2 * node + branch.
    """

    paths: Ragged
    log_odds: np.ndarray


class PathLevels:
    """The edges of a batch of paths by level: all first edges, then all second edges, and so on.

    `forks`, `sides` and `owners` hold each edge's internal node, branch and path index. Longer
    paths come first in every level, so per-path sums can be computed by adding slices.
    """

    def __init__(self, all_edges: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        # Lengths fit in uint8: paths in a Huffman tree over 64-bit counts have under 256 edges.
        self._order = (~lengths.astype(np.uint8)).argsort(kind="stable")
        self._widths = (
            len(lengths) - np.bincount(lengths, minlength=1).cumsum()
        ).tolist()
        self.owners = np.concatenate([self._order[:width] for width in self._widths])
        positions = gather(starts, self.owners)
        positions += np.arange(len(self._widths)).repeat(self._widths)
        edges = gather(all_edges, positions)
        self.forks = (edges >> 1).astype(np.intp)
        self.sides = (edges & 1).astype(np.float32)

    def sums(self, edge_rows: np.ndarray) -> np.ndarray:
        """Sum the per-edge rows for each path."""
        sorted_sums = np.zeros((len(self._order), edge_rows.shape[1]), edge_rows.dtype)
        start = 0
        for width in self._widths:
            level = sorted_sums[:width]
            level += edge_rows[start : start + width]
            start += width
        ranks = np.empty_like(self._order)
        ranks[self._order] = np.arange(len(ranks))
        return gather(sorted_sums, ranks)


def build_tree(counts: np.ndarray, classes: np.ndarray) -> TokenTree:
    """Build a Huffman tree for each class.

    The branch probabilities along a path multiply to the entry's relative frequency in its class.
    """
    parent_edge = np.full(2 * len(counts), -1, np.int32)
    log_odds = []
    for class_id in np.unique(classes):
        members = np.flatnonzero(classes == class_id)
        heap = sorted(zip(counts[members].tolist(), members.tolist(), strict=True))
        while len(heap) > 1:
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            node = len(log_odds)
            parent_edge[left], parent_edge[right] = 2 * node, 2 * node + 1
            log_odds.append(math.log(right_count / left_count))
            heapq.heappush(heap, (left_count + right_count, len(counts) + node))

    levels = [parent_edge[: len(counts)]]
    while (prev_level := levels[-1]).max() >= 0:
        levels.append(
            np.where(prev_level < 0, -1, parent_edge[len(counts) + prev_level // 2])
        )
    edges = np.column_stack(levels)
    paths = Ragged.of_lengths(edges[edges >= 0], (edges >= 0).sum(1))
    return TokenTree(paths, np.array(log_odds, np.float32))
