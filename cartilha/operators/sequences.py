"""Lag over series that may be too long for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, max_by

from cartilha.functions.columns import filled
from cartilha.operators.broadcasts import find_hot_keys
from cartilha.operators.frames import union_all
from cartilha.operators.joins import join_null_safe

SEGMENT_LENGTH = 100_000


def with_segmented_lag(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Add the previous row's `value_col` in each series, ordered by the unique integer `order_by`.

    This is equivalent to `lag(value_col)`, but no window holds much more than `segment_length`
    rows. Longer series are split into segments by `order_by`. The last value of each segment is
    prepended to the next as an extra row, which is dropped after the lag is computed.
    `df` is evaluated several times, so cache it if it is expensive to compute.
    """
    hot_keys_df = find_hot_keys(df, partition_by, segment_length)
    if hot_keys_df is None:
        return _with_lag(df, partition_by, order_by, value_col, output_col)

    segment_key = [*partition_by, f"{order_by}_stretch"]
    segmented_df = join_null_safe(df, hot_keys_df, partition_by, "semi").withColumn(
        segment_key[-1], expr(f"{order_by} div {segment_length}")
    )
    # Recurse, because the segments' last values form series that may also be too long.
    last_values_df = segmented_df.groupBy(*segment_key).agg(
        max_by(value_col, order_by).alias(value_col)
    )
    carryover_df = with_segmented_lag(
        last_values_df,
        partition_by,
        segment_key[-1],
        value_col,
        output_col,
        segment_length,
    )
    padded_df = union_all(
        [
            segmented_df,
            carryover_df.select(*segment_key, col(output_col).alias(value_col)),
        ]
    )
    long_series_df = _with_lag(
        padded_df, segment_key, order_by, value_col, output_col
    ).filter(filled(order_by))

    short_series_df = join_null_safe(df, hot_keys_df, partition_by, "anti")
    return _with_lag(
        short_series_df, partition_by, order_by, value_col, output_col
    ).unionByName(long_series_df.drop(segment_key[-1]))


def _with_lag(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(asc_nulls_first(order_by))
    return df.withColumn(output_col, lag(value_col).over(window))
