"""Checks for duplicate keys, hash collisions and unmatched keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartilha.functions.hashing import RECORD_HASH, record_hash


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return duplicate keys with their row count in `count_col`. Nulls compare as equal."""
    return df.groupBy(*keys).agg(count("*").alias(count_col)).filter(col(count_col) > 1)


def find_key_conflicts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return duplicate keys with `n_rows`, `n_variants` (distinct rows) and `value_col` min/max."""
    variants_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return (
        variants_df.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_variants"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )
        .filter(col("n_rows") > 1)
    )


def find_hash_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return record hashes shared by different keys, with their key and row counts."""
    return (
        df.groupBy(*keys)
        .count()
        .groupBy(record_hash(keys).alias(RECORD_HASH))
        .agg(count("*").alias("n_keys"), F.sum("count").alias("n_rows"))
        .filter(col("n_keys") > 1)
    )


def find_unmatched_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `df` missing from `other_df`. Keys with a null never match."""
    return (
        df.select(*keys)
        .distinct()
        .join(other_df.select(*keys).distinct(), list(keys), "anti")
    )
