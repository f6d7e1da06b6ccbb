"""A size-bounded Bloom filter, built with Spark and queried with NumPy."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

# One 64-bit word per hash, capped at 32 MB.
_MAX_WORDS = 4 * 1024 * 1024
# Three 6-bit fields of a hash select the bits to set, and the remaining bits select the word.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12), 18


@dataclass(frozen=True)
class SeedFilter:
    """A Bloom filter with no false negatives and, until it saturates, few false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, max_words: int = _MAX_WORDS) -> Self:
        """Build a filter from the uniformly distributed 64-bit hashes in the `seed` column."""
        words = np.zeros(min(seeds.count() + 1, max_words), np.int64)

        def build_mask(offset: int) -> Column:
            bit_index = shiftright("seed", offset).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("long"), bit_index)

        word_index = pmod(shiftright("seed", _WORD_FIELD), lit(len(words))).alias(
            "word"
        )
        bits = bit_or(reduce(Column.bitwiseOR, map(build_mask, _BIT_FIELDS))).alias(
            "bits"
        )
        bits_by_word = seeds.groupBy(word_index).agg(bits).toArrow()
        words[bits_by_word["word"].to_numpy()] = bits_by_word["bits"].to_numpy()
        return cls(words)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        bits = reduce(
            np.bitwise_or, (1 << (seeds >> offset & 63) for offset in _BIT_FIELDS)
        )
        return self.words[(seeds >> _WORD_FIELD) % len(self.words)] & bits == bits
