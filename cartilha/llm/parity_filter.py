"""Cheap, exact bounds that prune most dissimilar pairs of sets before verification."""

import numpy as np

from cartilha.llm.arrays import Ragged

_BITS = 2048
# For this many sets or fewer, direct verification is cheaper than building bitmaps.
_SMALL_SET_COUNT = 6


class ParityFilter:
    """Prunes candidate sets by size and by parity bitmaps, in which each token flips one bit.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """

    def __init__(self, sets: Ragged, percent: int):
        self._sizes = sets.lengths.tolist()
        self._percent = percent
        use_bitmaps = len(sets) > _SMALL_SET_COUNT
        self._bitmaps = (
            [_bitmap(sets[i]) for i in range(len(sets))] if use_bitmaps else []
        )

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the sets that may be similar to `query`."""
        query_size, percent = len(query), self._percent
        min_size = -(-query_size * percent // 100)
        max_size = query_size * 100 // percent
        indices = [
            i for i, size in enumerate(self._sizes) if min_size <= size <= max_size
        ]
        if self._bitmaps:
            query_bitmap = _bitmap(query)
            indices = [
                i
                for i in indices
                if (query_bitmap ^ self._bitmaps[i]).bit_count() * (100 + percent)
                <= (query_size + self._sizes[i]) * (100 - percent)
            ]
        return np.array(indices, np.int64)


def _bitmap(tokens: np.ndarray) -> int:
    flip_counts = np.bincount(tokens & (_BITS - 1), minlength=_BITS).astype(np.uint8)
    return int.from_bytes(np.packbits(flip_counts & 1))
