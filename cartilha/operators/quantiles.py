"""Exact quantiles without collecting a group's values in a single task.

Spark's `percentile` keeps all distinct values of a group in one task's memory. This module counts
each value, adds a running total of the preceding counts, and computes quantiles as ordinary
aggregates over these *cumulative counts*: the group columns, `value`, `n`, `before` and `total`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id, try_divide, when

from cartilha.functions.columns import row_weight
from cartilha.operators.joins import join_null_safe
from cartilha.scratch import materialize


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the frequency (`n`) of each non-null value in each group."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, col(value_col).alias("value"))
        .agg(F.sum(row_weight(weight)).alias("n"))
    )


def _preceding_count(group_cols: Sequence[str], order_by: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*group_cols).orderBy(order_by)) - col("n")


def cumulative_counts_low_cardinality(
    counts_df: DataFrame, group_cols: Sequence[str], order_by: str = "value"
) -> DataFrame:
    """Compute cumulative counts for values of bounded cardinality, such as two-decimal rates."""
    total = F.sum("n").over(Window.partitionBy(*group_cols))
    return counts_df.withColumns(
        {"before": _preceding_count(group_cols, order_by), "total": total}
    )


def cumulative_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative counts for values of any cardinality.

    Values are range-partitioned into slices of similar size. Each slice's running total is computed
    separately, then offset by the total of the preceding slices. The slices are materialized
    because Spark resamples the range boundaries on every evaluation.
    """
    partitioned_df = materialize(
        counts_df.repartitionByRange(*group_cols, "value").withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = [*group_cols, "_slice"]
    slice_totals_df = cumulative_counts_low_cardinality(
        partitioned_df.groupBy(*slice_key).agg(F.sum("n").alias("n")),
        group_cols,
        "_slice",
    )
    offsets_df = slice_totals_df.select(
        *slice_key, col("before").alias("_offset"), "total"
    )
    return (
        join_null_safe(partitioned_df, offsets_df, slice_key)
        .withColumn("before", col("_offset") + _preceding_count(slice_key, "value"))
        .drop("_slice", "_offset")
    )


def quantile(p: float) -> Column:
    """Aggregate cumulative counts to the value at position 1 + p(n-1), interpolated linearly."""
    position = (col("total") - 1) * p
    low = F.max(when(col("before") <= floor(position), col("value")))
    high = F.max(when(col("before") <= ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return when(low == high, low).otherwise(low + fraction * (high - low))


def quartiles() -> list[Column]:
    """Aggregate cumulative counts to `p25`, `p50` and `p75`."""
    return [quantile(percent / 100).alias(f"p{percent}") for percent in (25, 50, 75)]


def gini() -> Column:
    """Aggregate cumulative counts to the Gini coefficient, or null if the values sum to 0.

    In the sum of all pairwise differences, a value is added once per smaller value and subtracted
    once per larger one, so no self-join is needed.
    """
    weighted_value = col("value") * col("n")
    smaller_minus_larger = 2 * col("before") + col("n") - col("total")
    return try_divide(
        F.sum(weighted_value * smaller_minus_larger),
        F.max("total") * F.sum(weighted_value),
    )
