"""Find hashed features that are shared by more than one owner.

Most features in a corpus, such as shingles or MinHash bands, occur once and cannot produce a match.
There are too many to shuffle as rows, so (feature, owner) pairs are packed, 16 bytes each, into one
binary value per bucket and batch. Only shared features are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from cartilha.llm.arrays import (
    Ragged,
    iter_chunks,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from cartilha.llm.corpus import checkpoint_stage
from cartilha.llm.hashing import mix

_PAIRS_PER_BATCH = 500_000
_PAIRS_PER_BUCKET = 100_000
_MIN_BUCKETS = 16
_PAIR_BYTES = 16


def find_shared_features(
    df: DataFrame, extract_features: Callable[[pa.Array], Ragged], estimated_count: int
) -> DataFrame:
    """Return each (`feature`, `owner`) pair, at least once, for features with two or more owners.

    `df` has a `text` and a numeric `owner` id unique to that text. `extract_features` returns
    uniformly distributed int64 hashes for each text in a batch. `estimated_count` is the
    approximate total number of features and determines the number of buckets.
    """
    n_buckets = max(_MIN_BUCKETS, estimated_count // _PAIRS_PER_BUCKET)

    def partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        deduplicated = (
            batch.filter(run_start_mask(batch["owner"].to_numpy())) for batch in batches
        )
        for chunk in iter_chunks(deduplicated, "text"):
            features = extract_features(chunk["text"])
            buffer.append(
                (
                    features.values,
                    np.repeat(chunk["owner"].to_numpy(), features.lengths),
                )
            )
            n_buffered += len(features.values) + 1
            if n_buffered >= _PAIRS_PER_BATCH:
                yield _pack_into_buckets(*np.hstack(buffer), n_buckets)
                buffer, n_buffered = [], 0
        if buffer:
            yield _pack_into_buckets(*np.hstack(buffer), n_buckets)

    # A pair's bucket depends on its batch, so batches must be deterministic across task retries.
    sorted_df = df.select("owner", "text").sortWithinPartitions("owner")
    packed = sorted_df.mapInArrow(partition_features, "bucket long, pairs binary")
    return packed.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "feature long, owner long"
    )


def count_owners(df: DataFrame) -> DataFrame:
    """Return the row count (`copies`) and text size (`n_bytes`) for each `owner`."""
    n_bytes = F.max(octet_length("text")).alias("n_bytes")
    return checkpoint_stage(
        df.groupBy("owner").agg(count("*").alias("copies"), n_bytes)
    )


def _sort_and_deduplicate(
    features: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Sorting keys with their index packed into the low bits is several times faster than
    # `argsort`. Pairs that tie in the high bits are then sorted by their full values.
    index_bits = len(features).bit_length()
    keys = features >> index_bits << index_bits | np.arange(len(features))
    keys.sort()
    order = keys & (2**index_bits - 1)
    is_run_start = run_start_mask(keys >> index_bits)
    tied_positions = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    tied_rows = order[tied_positions]
    order[tied_positions] = tied_rows[
        np.lexsort((owners[tied_rows], features[tied_rows]))
    ]
    features, owners = features[order], owners[order]
    is_first = run_start_mask(features, owners)
    return features[is_first], owners[is_first]


def _pack_into_buckets(
    features: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition a batch into buckets, salting frequent features to avoid skew.

    Two owners of a frequent feature go to its unsalted bucket to match owners from other batches.
    The rest are salted in groups of two or three, enough to be detected as shared in any bucket.
    """
    features, owners = _sort_and_deduplicate(features, owners)
    run_starts, n_owners = find_runs(features)
    salted_starts = run_starts[n_owners > 3] + 2
    n_salted = n_owners[n_owners > 3] - 2
    salted_rows = concat_ranges(salted_starts, n_salted)
    rank = concat_ranges(0, n_salted)
    group_starts = (
        salted_rows
        - rank
        + 2 * np.minimum(rank // 2, np.repeat(n_salted // 2 - 1, n_salted))
    )
    partition_keys = features.copy()
    partition_keys[salted_rows] = mix(features[salted_rows] ^ owners[group_starts])

    # Buckets are derived from the high bits, so the pairs are already nearly sorted by bucket.
    buckets = ((partition_keys >> 32) + 2**31) * n_buckets >> 32
    order = np.argsort(buckets, kind="stable")
    run_starts, counts = find_runs(buckets[order])
    pairs = np.column_stack([features[order], owners[order]]).ravel().view(np.uint8)
    payloads = Ragged.of_lengths(pairs, counts * _PAIR_BYTES).to_binary()
    return pa.record_batch([buckets[order[run_starts]], payloads], ["bucket", "pairs"])


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    pairs = (
        Ragged.of_bytes(bucket["pairs"].combine_chunks()).values.copy().view(np.int64)
    )
    features, owners = _sort_and_deduplicate(*pairs.reshape(-1, 2).T)
    _, n_owners = find_runs(features)
    is_shared = np.repeat(n_owners > 1, n_owners)
    return pa.table({"feature": features[is_shared], "owner": owners[is_shared]})
