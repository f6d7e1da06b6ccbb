"""MinHash signatures and LSH band keys for character shingles.

Each bin of a signature holds the minimum of its hash function over all shingles. The functions are
evaluated together, smallest values first: in every round, each shingle hashes to one bin and to a
value greater than those of all earlier rounds. A signature is complete once no bin is empty, so a
long text costs one hash per shingle instead of one per shingle per bin (Dahlgaard, Knudsen and
Thorup, "Fast Similarity Sketching", 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartilha.llm.arrays import Ragged
from cartilha.llm.hashing import mix, shingles
from cartilha.llm.words import decode_code_points

# Each value packs the round number into the high bits, followed by this many hash bits.
_HASH_BITS = 23
_EMPTY = 2**32 - 1
_ROUNDS = np.arange(_EMPTY >> _HASH_BITS, dtype=np.uint32)
# Multiplying by an odd number permutes the 32-bit hashes.
_MULTIPLIERS = mix(_ROUNDS + 1).astype(np.uint32) | 1
# After each of these rounds, texts with complete signatures are dropped from the active set.
_ROUND_BOUNDARIES = [1, 2, 3, 4, 6, 9, 14, 24, 48, 96, 192, 352]


@dataclass(frozen=True)
class MinHash:
    """MinHash locality-sensitive hashing (LSH) over character shingles.

    Two texts with Jaccard similarity s collide in a band with probability about s ** `band_rows`.
    With the defaults, a pair at 0.8 collides in at least one band 99.93% of the time.
    """

    shingle_chars: int = 5
    bands: int = 24
    band_rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted hashes.

        A text shorter than `shingle_chars` forms a single shingle.
        """
        return shingles(decode_code_points(texts), self.shingle_chars).as_sets()

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the signature matrix, with one row per hash function and one column per text.

        For very short texts, bins that no shingle hashes to keep the maximum value, `_EMPTY`.
        """
        shingle_hashes = shingles(decode_code_points(texts), self.shingle_chars)
        values = shingle_hashes.values.astype(np.uint32)
        lengths = shingle_hashes.lengths
        n_bins = self.bands * self.band_rows
        min_hashes = np.full((len(shingle_hashes), n_bins), _EMPTY, np.uint32)
        active_rows = np.arange(len(shingle_hashes), dtype=np.uint32)
        for rounds in np.split(_ROUNDS[:, None], _ROUND_BOUNDARIES):
            hashes = values * _MULTIPLIERS[rounds]
            bins = hashes >> 16
            bins *= n_bins
            bins >>= 16
            bins += np.repeat(active_rows * n_bins, lengths)
            hashes &= 2**_HASH_BITS - 1
            hashes |= rounds << _HASH_BITS
            np.minimum.at(min_hashes.ravel(), bins.ravel(), hashes.ravel())
            has_empty_bins = min_hashes.take(active_rows, axis=0).max(axis=1) == _EMPTY
            values = values[np.repeat(has_empty_bins, lengths)]
            active_rows = active_rows[has_empty_bins]
            lengths = lengths[has_empty_bins]
        return min_hashes.T

    def band_keys(self, texts: pa.Array) -> Ragged:
        """Return one hash per signature band for each text."""
        shape = (self.bands, self.band_rows)
        weights = mix(np.arange(-self.bands * self.band_rows, 0)).reshape(shape) | 1
        keys = np.einsum(
            "tbr,br->tb", self.signatures(texts).T.reshape(-1, *shape), weights
        )
        return Ragged.of_lengths(mix(keys.ravel()), np.full(len(texts), self.bands))
