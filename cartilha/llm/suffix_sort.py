"""Suffix array construction by merge sort, comparing suffixes with polynomial prefix hashes.

A binary search over hashes finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order, so a comparison takes logarithmic time. Suffixes are compared up to a fixed
depth. The result is verified against the raw bytes, and the sort is retried with another base if a
hash collision made it incorrect.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import concat_ranges
from cartilha.llm.hashing import BASE, PrefixHashes

_HASH_BASES = tuple(pow(BASE, exponent, 2**64) for exponent in (1, 3, 5, 7))
_VERIFY_BATCH_SIZE = 8192


class SortedSuffixes(NamedTuple):
    """The result of a suffix sort, with each suffix identified by its index in the input."""

    # Each group's distinct suffixes in ascending order, keeping the first of any duplicates.
    suffix_array: np.ndarray
    # For each suffix, the index of an earlier equal suffix, or its own index if there is none.
    originals: np.ndarray


class SuffixComparator:
    """Vectorised comparison of the first `depth` bytes of pairs of suffixes."""

    def __init__(self, text: np.ndarray, depth: int, base: int = BASE):
        self._text = text
        self._depth = depth
        self._hashes = PrefixHashes(text, base)

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffix positions, capped at the depth."""
        lcp_lengths = np.full(len(left), self._depth)
        mismatches = np.flatnonzero(~self._agree(left, right, self._depth))
        left = left[mismatches]
        right = right[mismatches]
        matched_len = np.zeros_like(mismatches)
        for bit in reversed(
            range((self._depth - 1).bit_length() if len(mismatches) else 0)
        ):
            probe_len = np.minimum(matched_len + (1 << bit), self._depth - 1)
            matched_len = np.where(
                self._agree(left, right, probe_len), probe_len, matched_len
            )
        lcp_lengths[mismatches] = matched_len
        return lcp_lengths

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs: negative if the left is smaller, zero if equal, else positive."""
        offsets = np.minimum(self.common_extensions(left, right), self._depth - 1)
        return self._text[left + offsets].astype(np.int16) - self._text[right + offsets]

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        return self._hashes.of(left, length) == self._hashes.of(right, length)


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    bases: Sequence[int] = _HASH_BASES,
) -> SortedSuffixes:
    """Sort each group of consecutive `starts` by the `depth` bytes of `text` at each offset."""
    ranks = concat_ranges(0, group_sizes)
    for base in bases:
        comparator = SuffixComparator(text, depth, base)
        result = _merge_sort(
            comparator, starts, ranks, np.repeat(group_sizes, group_sizes)
        )
        if _is_correctly_sorted(result, text, starts, ranks, depth):
            return result
    raise RuntimeError("hashes collided under every base")


def _merge_sort(
    comparator: SuffixComparator,
    starts: np.ndarray,
    ranks: np.ndarray,
    group_sizes: np.ndarray,
) -> SortedSuffixes:
    """Run a bottom-up merge sort on all groups at once, doubling the run width in each pass.

    Each suffix in a right run finds its insertion point in the left run by binary search. If an
    equal suffix is found, it is dropped from the sort, so each duplicate is matched only once.
    """
    pending = np.arange(len(starts))
    originals = pending.copy()
    finished = [pending[:0]]
    width = 1
    while len(pending):
        is_done = group_sizes[pending] <= width
        finished.append(pending[is_done])
        pending = pending[~is_done]
        merge_offsets = ranks[pending] & (2 * width - 1)
        merge_ids = pending - merge_offsets
        is_right = merge_offsets >= width
        left = pending[~is_right]
        right = pending[is_right]
        left_merge_ids, right_merge_ids = merge_ids[~is_right], merge_ids[is_right]
        low, high = (
            left_merge_ids.searchsorted(right_merge_ids, side)
            for side in ("left", "right")
        )

        active = np.arange(len(right))
        while len(active):
            mid = (low[active] + high[active]) >> 1
            comparison = comparator.compare(starts[right[active]], starts[left[mid]])
            is_equal = comparison == 0
            is_greater = comparison > 0
            is_less = comparison < 0
            originals[right[active[is_equal]]] = left[mid[is_equal]]
            low[active[is_greater]] = mid[is_greater] + 1
            high[active[is_less]] = mid[is_less]
            active = active[~is_equal]
            active = active[low[active] < high[active]]
        is_distinct = originals[right] == right
        pending = np.insert(left, low[is_distinct], right[is_distinct])
        width *= 2
    order = np.concatenate(finished)
    return SortedSuffixes(
        order[np.argsort(order - ranks[order], kind="stable")], originals
    )


def _is_correctly_sorted(
    result: SortedSuffixes,
    text: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    depth: int,
) -> bool:
    """Check bytewise that duplicates equal their originals and groups are strictly ascending."""
    strings = np.ndarray(max(len(text) - depth + 1, 0), f"S{depth}", text, strides=(1,))

    def check_pairs(predicate: np.ufunc, left: np.ndarray, right: np.ndarray) -> bool:
        splits = range(_VERIFY_BATCH_SIZE, len(left), _VERIFY_BATCH_SIZE)
        batches = zip(
            np.split(starts[left], splits), np.split(starts[right], splits), strict=True
        )
        return all(predicate(strings[lhs], strings[rhs]).all() for lhs, rhs in batches)

    order, originals = result
    duplicates = np.flatnonzero(originals != np.arange(len(originals)))
    adjacent = np.flatnonzero(np.diff(order - ranks[order]) == 0)
    is_ascending = check_pairs(np.less, order[adjacent], order[adjacent + 1])
    return is_ascending and check_pairs(np.equal, duplicates, originals[duplicates])
