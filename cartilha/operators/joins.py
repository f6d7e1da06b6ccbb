"""Joins that handle skewed keys.

If the right side is small enough to broadcast, there is no shuffle and skew doesn't matter.
Otherwise, hot keys are split by Spark's adaptive (AQE) skew join. Unlike a salt derived from the
row, this also distributes exact duplicates, and it gives the same split when a task is retried.
It only applies to certain query plans, so these functions structure their joins to qualify.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit

from cartilha.functions.columns import all_of, filled
from cartilha.operators.broadcasts import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    find_hot_keys,
)

HOT_KEY_THRESHOLD = 100_000


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `rows`."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `rows` to `keys` on all columns of `keys`, using null-safe equality.

    If `keys` is small enough to broadcast, `rows` is scanned without a shuffle.
    """
    keys_df = broadcast(keys) if fits_broadcast(keys) else keys
    return join_null_safe(rows, keys_df, keys.columns, "semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a lookup table aggregated to one row per key. Null keys never match.

    Spark would reuse the partitioning of the aggregation that produced `lookup`, and can't split a
    hot key of `rows` in such a plan. Also joining on the key's hash forces a shuffle of `lookup`.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return rows.join(broadcast(lookup), list(keys), "left")
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], "left")
        .drop("_key_hash")
    )


def left_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Left join DataFrames that may have duplicate or skewed keys on either side.

    Spark splits only the left side of a left join. Keys with more than `hot_key_rows` rows in
    `other` are guaranteed to match, so they use an inner join, where both sides can be split.
    """
    keys = list(keys)
    if fits_broadcast(other, broadcast_bytes):
        return rows.join(broadcast(other), keys, "left")
    hot_keys_df = find_hot_keys(other.filter(filled(*keys)), keys, hot_key_rows)
    if hot_keys_df is None:
        return rows.join(other, keys, "left")
    unskewed_df = rows.join(hot_keys_df, keys, "anti").join(
        other.join(hot_keys_df, keys, "anti"), keys, "left"
    )
    skewed_df = rows.join(hot_keys_df, keys, "semi").join(
        other.join(hot_keys_df, keys, "semi"), keys
    )
    return unskewed_df.unionByName(skewed_df)


def except_all_skew_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `rows` EXCEPT ALL `other`. The `keys` columns must never be null.

    `exceptAll` emits all duplicates of a row in one task, so it is applied only to keys present in
    `other`, where few rows usually remain. All other rows only go through a lookup join.
    """
    other_keys_df = other.select(*keys).distinct().withColumn("_is_known", lit(True))
    joined_df = lookup_join(rows, other_keys_df, keys)
    unmatched_df = joined_df.filter(isnull("_is_known")).select(*rows.columns)
    matched_df = joined_df.filter("_is_known").select(*rows.columns)
    return unmatched_df.union(matched_df.exceptAll(other.select(*rows.columns)))
