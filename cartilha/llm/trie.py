"""A double-array trie over byte strings, with vectorised matching from many start positions."""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

from cartilha.llm.arrays import Ragged

ABSENT = -1

_ALPHABET_SIZE = 256
# For nodes with multiple children, only search this far back from the arrays' end for free slots.
_SEARCH_SPAN = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State s transitions on byte b to t = `base[s] + b` if `check[t]` is s. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> Self:
        """Build a trie from non-empty keys breadth-first, allocating child slots by first fit."""
        labels_by_prefix: dict[bytes, set[int]] = defaultdict(set)
        for key in values:
            for depth, byte in enumerate(key):
                labels_by_prefix[key[:depth]].add(byte)

        occupied = bytearray(b"\x01")
        states, bases, end = {b"": 0}, {}, 1
        queue = deque([b""] if values else [])
        while queue:
            prefix = queue.popleft()
            labels = sorted(labels_by_prefix[prefix])
            occupied.extend(bytes(end + 2 * _ALPHABET_SIZE - len(occupied)))
            slot = occupied.find(
                0, max(labels[0], end - _SEARCH_SPAN if labels[1:] else 0)
            )
            while any(occupied[slot - labels[0] + label] for label in labels[1:]):
                slot = occupied.find(0, slot + 1)
            bases[prefix] = slot - labels[0]
            for label in labels:
                child = prefix + bytes([label])
                states[child] = bases[prefix] + label
                occupied[states[child]] = 1
                end = max(end, states[child] + 1)
                if child in labels_by_prefix:
                    queue.append(child)

        base = np.zeros(end + _ALPHABET_SIZE, np.int32)
        check = np.full_like(base, ABSENT)
        value = np.full_like(base, ABSENT)
        slots = list(states.values())
        base[slots] = [bases.get(prefix, 0) for prefix in states]
        check[slots] = [states[prefix[:-1]] if prefix else ABSENT for prefix in states]
        value[slots] = [values.get(prefix, ABSENT) for prefix in states]
        return cls(base, check, value)

    def matches(self, rows: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the last-byte positions and values of matched keys, for lengths 1, 2 and so on.

        Matches never cross row boundaries.
        """
        is_row_end = np.zeros(len(rows.values), bool)
        is_row_end[rows.offsets[1:][rows.lengths > 0] - 1] = True
        positions = np.arange(len(rows.values))
        states = np.zeros(len(positions), np.int32)
        while len(positions):
            next_states = self.base[states] + rows.values[positions]
            active = np.flatnonzero(self.check[next_states] == states)
            positions = positions[active]
            states = next_states[active]
            values = self.value[states]
            yield positions[values != ABSENT], values[values != ABSENT]
            has_next = ~is_row_end[positions]
            positions = positions[has_next] + 1
            states = states[has_next]
