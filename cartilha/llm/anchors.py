"""Anchors, also known as minimizers: the substring with the lowest hash in each window.

Identical windows have the same anchor at the same offset, and adjacent windows usually share one.
A small set of anchors thus covers all windows, and partitioning by anchor co-locates duplicates.
"""

from typing import NamedTuple, Self

import numpy as np

from cartilha.llm.arrays import Ragged, span_coverage_mask, find_runs
from cartilha.llm.hashing import PrefixHashes, mix

_HIGH_BITS = np.uint64(0xFFFFFFFF_00000000)
_NO_ANCHOR = -1


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: start position, window count, anchor position and hash."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Self:
        """Select runs by index array, boolean mask or slice."""
        return type(self)(*(field[indexer] for field in self))


class ByteWindows:
    """All sliding windows of `length` bytes that don't cross a text boundary."""

    def __init__(self, texts: Ragged, length: int):
        self._texts, self._length = texts, length
        self._hashes = PrefixHashes(texts.values)

    def anchored(
        self, anchor_length: int, within: AnchorRuns | None = None
    ) -> AnchorRuns:
        """Return anchor runs for all windows, or those `within` given runs. Ties break leftmost."""
        n_positions = len(self._texts.values) - self._length + 1
        if within is None:
            long_enough = self._texts.lengths >= self._length
            starts = self._texts.starts[long_enough]
            counts = self._texts.lengths[long_enough] - self._length + 1
        else:
            starts, counts = within.firsts, within.counts
        if not len(starts):
            return AnchorRuns(*np.empty((4, 0), np.int64))

        hashes = self._hashes.windows(anchor_length)
        # Pack the position into the low bits so each window's minimum also gives its argmin.
        minima = hashes & _HIGH_BITS
        minima |= np.arange(len(hashes), dtype=np.uint64)
        while len(minima) > n_positions:
            step = min(len(hashes) - len(minima) + 1, len(minima) - n_positions)
            minima = np.minimum(minima[:-step], minima[step:])
        anchors = minima.astype(np.int32)
        anchors[~span_coverage_mask(n_positions, starts, starts + counts)] = _NO_ANCHOR

        starts, counts = find_runs(anchors)
        anchors = anchors[starts].astype(np.int64)
        return AnchorRuns(starts, counts, anchors, mix(hashes[anchors])).take(
            anchors != _NO_ANCHOR
        )
