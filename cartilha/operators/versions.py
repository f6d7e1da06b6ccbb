"""Deduplication and change detection across record versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, struct, when

from cartilha.operators.broadcasts import broadcast_if_small
from cartilha.operators.frames import union_labelled
from cartilha.operators.joins import join_null_safe


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns; nulls sort lowest.

    The remaining columns break ties, so the result never depends on partitioning or row order.
    Using an aggregate instead of a window means each task shuffles one row per key, even under
    skew. `aggregates` are additional aggregations over all rows of a key.
    """
    tiebreak_cols = [
        name for name in rows.columns if name not in (*key, *order_by, *aggregates)
    ]
    return (
        rows.groupBy(*key)
        .agg(
            F.max(struct(*order_by, *tiebreak_cols)).alias("_latest"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(*key, "_latest.*", *aggregates)
    )


def latest_batch_per_period(
    rows: DataFrame, period_col: str, batch_col: str
) -> DataFrame:
    """Return each period's rows from the latest batch containing it, including the null period."""
    latest_df = rows.groupBy(period_col).agg(F.max(batch_col).alias(batch_col))
    return join_null_safe(
        rows, broadcast_if_small(latest_df), [period_col, batch_col], "semi"
    )


def diff_values(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return keys that were ADDED, REMOVED or CHANGED, comparing the max `value_col` on each side.

    Key and value comparisons are null-safe. Uses a union and one aggregation instead of a join.
    """
    dfs_by_side = {
        "old": old_df.select(*key, value_col),
        "new": new_df.select(*key, value_col),
    }
    is_old = col("_side") == "old"
    change_type = (
        when(~bool_or(is_old), "ADDED")
        .when(bool_and(is_old), "REMOVED")
        .otherwise("CHANGED")
    )
    same_value = col("old_value").eqNullSafe(col("new_value"))
    return (
        union_labelled(dfs_by_side, "_side")
        .groupBy(*key)
        .agg(
            F.max(when(is_old, col(value_col))).alias("old_value"),
            F.max(when(~is_old, col(value_col))).alias("new_value"),
            change_type.alias("change_type"),
        )
        .filter((col("change_type") != "CHANGED") | ~same_value)
    )
