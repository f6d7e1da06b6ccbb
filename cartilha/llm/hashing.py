"""Polynomial hashing modulo 2**64 for arbitrary spans of a sequence and for token shingles."""

import numpy as np

from cartilha.llm.arrays import Ragged, span_coverage_mask

# The increment and the two multipliers of the SplitMix64 generator. All are odd.
BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Beyond this length, some patterns collide modulo 2**64 regardless of the base.
MAX_SAFE_SPAN_LENGTH = 512

_MODULUS = 2**64
_POWERS_PER_ROW = 1024
_MIX_BATCH_SIZE = 16 * 1024


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche. Returns int64."""
    mixed = values.astype(np.uint64)
    for start in range(0, len(mixed), _MIX_BATCH_SIZE):
        batch = mixed[start : start + _MIX_BATCH_SIZE]
        batch ^= batch >> 30
        batch *= _MIXERS[0]
        batch ^= batch >> 27
        batch *= _MIXERS[1]
        batch ^= batch >> 31
    return mixed.view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` modulo 2**64, starting at exponent 0.

    Uses an outer product, which is much faster than a single cumulative product.
    """

    def cumulative_powers(factor: int, length: int) -> np.ndarray:
        factors = np.full(length, factor, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    row_powers = cumulative_powers(
        pow(base, _POWERS_PER_ROW, _MODULUS), count // _POWERS_PER_ROW + 1
    )
    return np.multiply.outer(
        row_powers, cumulative_powers(base, min(count + 1, _POWERS_PER_ROW))
    ).ravel()[:count]


class PrefixHashes:
    """Prefix hashes of a sequence, for computing the hash of any span in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self._sums = _powers(base, len(values) + 1)
        self._sums[0] = 0
        self._sums[1:] *= values.view(np.uint64) if values.dtype == np.int64 else values
        np.cumsum(self._sums, out=self._sums)
        self._unshift = _powers(pow(base, -1, _MODULUS), len(values) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span. Only hashes of equal-length spans are comparable."""
        hashes = self._sums[starts + lengths]
        hashes -= self._sums[starts]
        hashes *= self._unshift[starts]
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of the given length, in order."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._unshift[: len(hashes)]
        return hashes

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return well-distributed int64 hashes that also distinguish spans of different lengths."""
        return mix(self.of(starts, lengths).view(np.int64) + lengths)


def shingles(tokens: Ragged, width: int) -> Ragged:
    """Hash every window of `width` consecutive tokens in each row, in order.

    A row shorter than `width` produces one shingle, and an empty row produces none.
    """
    starts, lengths = tokens.starts, tokens.lengths
    is_short = (lengths > 0) & (lengths < width)
    counts = np.maximum(lengths - width + 1, is_short)
    padded = np.zeros(len(tokens.values) + width - 1, np.uint64)
    padded[: len(tokens.values)] = tokens.values
    # For windows this small, Horner's rule is faster than prefix hashes.
    hashes = padded[width - 1 :] * BASE
    for offset in reversed(range(width - 1)):
        hashes += padded[offset:][: len(hashes)]
        hashes *= BASE
    if is_short.any():
        rows = tokens.take(np.flatnonzero(is_short))
        hashes[starts[is_short]] = PrefixHashes(rows.values).fingerprints(
            rows.starts, rows.lengths
        )
    return Ragged.of_lengths(
        mix(hashes[span_coverage_mask(len(hashes), starts, starts + counts)]), counts
    )
