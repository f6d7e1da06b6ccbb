"""Count all tokens in a corpus and group them into classes.

The most frequent tokens (the head) are sent to every task. The rest (the tail) stay in a DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, pmod

from cartilha.llm.arrays import Ragged, iter_chunks
from cartilha.llm.corpus import checkpoint_stage
from cartilha.llm.short_rows import gather
from cartilha.llm.token_tree import TokenTree, build_tree
from cartilha.llm.words import tokenize_words_and_punctuation

# The most frequent tokens each get their own class. The rest are grouped by first byte, which
# separates capitals, digits, punctuation and scripts. The rarer first bytes share one class.
_TOKEN_CLASSES, _INITIAL_CLASSES = 48, 32
N_CLASSES = _TOKEN_CLASSES + _INITIAL_CLASSES

# An entry's context vector is its own embedding plus a symbol embedding. This many tokens get their
# own symbol; the rest use their class's symbol, a fallback until their own embeddings are trained.
_N_TOKEN_SYMBOLS = 2048
N_SYMBOLS = 1 + N_CLASSES + _N_TOKEN_SYMBOLS

# Number of hash buckets that represent tail tokens in the network.
_TAIL_BUCKETS = 65_536

# Most tokens are looked up by their low hash bits, in a table small enough to stay in CPU cache.
_GUESS_MASK = 2**17 - 1

# Number of text chunks that a task pre-aggregates before returning their counts to Spark.
_CHUNKS_PER_AGGREGATION = 128


@dataclass(frozen=True)
class Vocabulary:
    """Entries for head tokens by descending count, then tail buckets, then one for unknown tokens.

    `log_share_of_entry` is 0 for a head token, which has a dedicated entry. For a bucket, it is the
    log share of a single occurrence; a tail token's share is that share multiplied by its count.
    """

    hashes: pd.Index
    bucket_entries: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    log_share_of_entry: np.ndarray
    class_shares: np.ndarray
    tree: TokenTree

    def look_up(self, tokens: Ragged) -> Ragged:
        """Map each token hash to its vocabulary entry."""
        if self.hashes.empty:
            return Ragged(self._search(tokens.values), tokens.offsets)
        entries = gather(self._guesses, tokens.values & _GUESS_MASK).astype(np.int32)
        misses = np.flatnonzero(
            gather(self.hashes.to_numpy(), entries) != tokens.values
        )
        entries[misses] = self._search(gather(tokens.values, misses))
        return Ragged(entries, tokens.offsets)

    def _search(self, tokens: np.ndarray) -> np.ndarray:
        entries = self.hashes.get_indexer(tokens)
        unmatched = np.flatnonzero(entries < 0)
        entries[unmatched] = self.bucket_entries[tokens[unmatched] % _TAIL_BUCKETS]
        return entries

    @cached_property
    def _guesses(self) -> np.ndarray:
        """Map low hash bits to the most frequent matching entry, or an arbitrary one if none."""
        slots = self.hashes.to_numpy()[: np.iinfo(np.uint16).max] & _GUESS_MASK
        lookup_table = np.full(_GUESS_MASK + 1, len(slots) - 1, np.uint16)
        np.minimum.at(lookup_table, slots, np.arange(len(slots), dtype=np.uint16))
        return lookup_table


def build_vocabulary(documents: DataFrame, size: int) -> tuple[Vocabulary, DataFrame]:
    """Count the tokens in `text` and return a vocabulary of the `size` most frequent, and the tail.

    The tail holds each remaining `token` with its count `n`. Unseen tokens get a count of 1.
    """
    partial_df = documents.select("text").mapInArrow(
        _count_tokens, "token long, initial int, n long"
    )
    agg_exprs = F.min("initial").alias("initial"), F.sum("n").alias("n")
    counts_df = checkpoint_stage(partial_df.groupBy("token").agg(*agg_exprs))
    # Bin counts by bit length (at most 64 bins), so only tokens in the top bins need sorting.
    bit_length = length(F.bin("n"))
    n_distinct = min_bits = 0
    for n_bits, n_tokens in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        min_bits = n_bits if n_distinct < size else min_bits
        n_distinct += n_tokens
    head = (
        counts_df.where(bit_length >= min_bits).orderBy(desc("n"), "token").limit(size)
    )
    head = head.toArrow().to_pandas()
    tail = counts_df.select("token", "n")
    if len(head):
        min_count = int(head["n"].iloc[-1])
        last_token = int(head["token"].iloc[-1])
        tail = tail.where(
            (col("n") < min_count)
            | (col("n") == min_count) & (col("token") > last_token)
        )
    buckets = tail.groupBy(pmod("token", lit(_TAIL_BUCKETS)).alias("bucket"))
    buckets = buckets.agg(F.sum("n").alias("n")).toArrow().sort_by("bucket").to_pandas()
    return _vocabulary_from_counts(head, buckets), tail


def _vocabulary_from_counts(head: pd.DataFrame, buckets: pd.DataFrame) -> Vocabulary:
    counts = np.concatenate([head["n"], buckets["n"], [1]]).astype(np.float64)
    bucket_entries = np.full(_TAIL_BUCKETS, len(counts) - 1)
    bucket_entries[buckets["bucket"].to_numpy(np.int64)] = len(head) + np.arange(
        len(buckets)
    )

    ranks = np.arange(len(head))
    first_bytes = head["initial"].to_numpy(np.int64)
    byte_counts = np.bincount(
        first_bytes[_TOKEN_CLASSES:], counts[_TOKEN_CLASSES : len(head)], 256
    )
    byte_ranks = np.argsort(np.argsort(-byte_counts, kind="stable"))
    shared_classes = np.minimum(_TOKEN_CLASSES + byte_ranks[first_bytes], N_CLASSES - 2)
    classes = np.full(len(counts), N_CLASSES - 1)
    classes[ranks] = np.where(ranks < _TOKEN_CLASSES, ranks, shared_classes)
    symbols = 1 + classes
    symbols[ranks[:_N_TOKEN_SYMBOLS]] = 1 + N_CLASSES + ranks[:_N_TOKEN_SYMBOLS]

    class_counts = np.bincount(classes, counts, N_CLASSES)
    log_shares = -np.log(counts)
    log_shares[ranks] = 0
    class_shares = np.maximum(
        class_counts / class_counts.sum(), np.finfo(np.float32).eps
    )
    hashes = pd.Index(head["token"].to_numpy(np.int64))
    tree = build_tree(counts, classes)
    symbols = symbols.astype(np.int16)
    classes = classes.astype(np.uint8)
    return Vocabulary(
        hashes, bucket_entries, symbols, classes, log_shares, class_shares, tree
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts in batched(
        map(_count_chunk, iter_chunks(batches, "text")), _CHUNKS_PER_AGGREGATION
    ):
        tokens, first_bytes, counts = _aggregate_token_counts(
            *map(np.concatenate, zip(*parts, strict=True))
        )
        columns = [tokens, first_bytes.astype(np.int32), counts.astype(np.int64)]
        yield pa.record_batch(columns, ["token", "initial", "n"])


def _count_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    texts = Ragged.of_bytes(chunk["text"])
    tokens = tokenize_words_and_punctuation(texts)
    return _aggregate_token_counts(
        tokens.hashes.values, gather(texts.values, tokens.starts)
    )


def _aggregate_token_counts(
    tokens: np.ndarray, first_bytes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct tokens with their first bytes and total counts."""
    codes, distinct_tokens = pd.factorize(tokens, size_hint=len(tokens) // 3)
    first_byte_by_code = np.zeros(len(distinct_tokens), first_bytes.dtype)
    first_byte_by_code[codes] = first_bytes
    return distinct_tokens, first_byte_by_code, np.bincount(codes, counts)
