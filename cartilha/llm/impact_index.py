"""An impact-ordered index of integer vectors with exact score-at-a-time top-k search.

Each dimension's postings are grouped into segments by quantized value. A query processes segments
from all dimensions in descending order of impact, adding each segment's maximum contribution to its
rows' accumulators. A row's accumulator plus the maximum contribution of the unread segments is an
upper bound on its score, so rows whose bound is below k exact scores can be safely pruned.
"""

import numpy as np

from cartilha.llm.arrays import concat_ranges, find_runs

_IMPACT_LEVELS = 64
# Fractions of the postings after which to check for early termination.
_BOUND_CHECK_POINTS = (0.1, 0.4, 0.6, 0.7, 0.8, 0.9, 1.0)
# Stop once rescoring the remaining candidates is cheaper than reading more postings.
_RESCORED_SHARE = 0.125
# Upper bounds are summed as floats; this relative margin covers any rounding error.
_ROUNDING_MARGIN = 2.0**-40


class ImpactIndex:
    """An inverted index over a block of vectors. Zero components have no postings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings_read = 0
        sorted_rows = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, sorted_rows, axis=1)
        dimensions, _ = np.nonzero(values)
        self._postings = sorted_rows[values != 0]
        values = values[values != 0]
        step = np.abs(values).max(initial=0) // _IMPACT_LEVELS + 1
        self._starts, self._lengths = find_runs(dimensions, values // step)
        self._dimensions = dimensions[self._starts]
        self._lowest = values[self._starts].astype(np.float64)
        self._highest = values[self._starts + self._lengths - 1].astype(np.float64)

    def top(
        self, query: np.ndarray, k: int, barred: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and inner products of the top `k` rows, with ties broken by smallest ID.

        Rows flagged in the `barred` mask are excluded.
        """
        candidates = self._possible_members(query, k, barred)
        scores = self.vectors[candidates] @ query
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, barred: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows left after pruning those that cannot reach the top `k`."""
        candidates = np.flatnonzero(~barred)
        if len(candidates) <= k:
            return candidates
        weights = query[self._dimensions]
        impacts = np.maximum(weights * self._lowest, weights * self._highest)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_postings = np.cumsum(self._lengths[order])
        margin = np.abs(impacts).sum() * _ROUNDING_MARGIN

        accumulators = np.where(barred, -np.inf, 0.0)
        start = 0
        for fraction in _BOUND_CHECK_POINTS if len(order) else ():
            stop = (
                np.searchsorted(cumulative_postings, fraction * cumulative_postings[-1])
                + 1
            )
            segments = order[start:stop]
            unread = order[stop:]
            start = stop
            lengths = self._lengths[segments]
            rows = self._postings[concat_ranges(self._starts[segments], lengths)]
            accumulators += np.bincount(
                rows, np.repeat(impacts[segments], lengths), len(self.ids)
            )
            self.postings_read += len(rows)

            # A row is in at most one segment of each dimension.
            max_remaining = np.zeros(len(query))
            np.maximum.at(max_remaining, self._dimensions[unread], impacts[unread])
            top_rows = np.argpartition(accumulators, -k)[-k:]
            threshold = (self.vectors[top_rows] @ query).min()
            candidates = np.flatnonzero(
                accumulators + (max_remaining.sum() + margin) >= threshold
            )
            if len(candidates) <= max(k, _RESCORED_SHARE * len(self.ids)):
                break
        return candidates
