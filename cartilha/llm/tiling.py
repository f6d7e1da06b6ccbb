"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest common substrings of two token sequences are marked as tiles, and the search repeats on
the unmarked tokens. Tiles may appear in any order, so reordered passages are still detected.
"""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import lengths_to_offsets
from cartilha.llm.hashing import PrefixHashes


class Tile(NamedTuple):
    """A matching span of tokens, given by its start offset in each sequence and its length."""

    in_pattern: int
    in_text: int
    length: int


class _Sequence:
    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = PrefixHashes(tokens)

    def unmarked_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and Karp-Rabin hash of each window of `length` unmarked tokens."""
        marked_before = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self._hashes.windows(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is still unmarked after marking tiles of the same length."""
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Return the tiles of at least `min_length` tokens, longest first, then leftmost first."""
    sequences = _Sequence(pattern), _Sequence(text)
    tiles, length = [], min(len(pattern), len(text))
    while (
        length := _longest_match_length(*sequences, min_length, length)
    ) >= min_length:
        tiles += _mark_tiles(*sequences, length)
        length = min(length - 1, int((~sequences[0].marked).sum()))
    return tiles


def _longest_match_length(
    pattern: _Sequence, text: _Sequence, min_len: int, max_len: int
) -> int:
    """Binary search for the length of the longest unmarked match, or `min_len` - 1 if none."""
    best_len, length = min_len - 1, max_len
    while best_len < max_len:
        if np.isin(
            text.unmarked_windows(length)[1], pattern.unmarked_windows(length)[1]
        ).any():
            best_len = length
        else:
            max_len = length - 1
        length = (best_len + max_len + 1) // 2
    return best_len


def _mark_tiles(pattern: _Sequence, text: _Sequence, length: int) -> list[Tile]:
    """Mark non-overlapping matches of `length`, comparing tokens to rule out hash collisions."""
    starts, hashes = pattern.unmarked_windows(length)
    text_starts, text_hashes = text.unmarked_windows(length)
    has_match = np.isin(text_hashes, hashes)
    text_starts_by_hash = defaultdict(deque)
    for start, key in zip(
        text_starts[has_match].tolist(), text_hashes[has_match], strict=True
    ):
        text_starts_by_hash[key].append(start)

    tiles = []
    for start, key in zip(starts.tolist(), hashes, strict=True):
        while text_starts_by_hash[key] and pattern.is_free(start, length):
            text_start = text_starts_by_hash[key].popleft()
            span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[span] == text.tokens[text_span]).all()
            ):
                pattern.marked[span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
