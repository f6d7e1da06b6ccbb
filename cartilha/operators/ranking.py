"""Ranking by a percentage without sorting the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    flatten,
    get,
    lag,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from cartilha.functions.numbers import to_hundredths, is_percent
from cartilha.operators.joins import join_null_safe

# A two-decimal percentage maps to a bucket from 0 to 10,000; the null bucket sorts last.
_MAX_PERCENT_BUCKET = 10_000
_NULL_BUCKET = _MAX_PERCENT_BUCKET + 1


def rank_by_percent(
    df: DataFrame,
    group_cols: Sequence[str],
    percent_col: str,
    output_col: str,
    highest_first: bool = True,
) -> DataFrame:
    """Add the SQL `rank()` of a two-decimal percentage within each group; nulls rank last.

    A window would sort a whole group in one task. Instead, rows are counted per bucket, the counts
    become one array of ranks per group, and each row looks up its rank without a shuffle.

    The arrays are broadcast. Each has at most 10,002 integers regardless of row count, so
    `group_cols` must have a small, fixed cardinality: 28 states by 11 years take at most 13 MB.
    """
    value = col(percent_col)
    bucket = to_hundredths(value).cast("int")
    bucketed_df = df.withColumn(
        "_step",
        when(value.isNull(), _NULL_BUCKET)
        .when(
            is_percent(value), _MAX_PERCENT_BUCKET - bucket if highest_first else bucket
        )
        .otherwise(raise_error(f"{percent_col} must lie within 0 to 100 to be ranked")),
    )

    window = Window.partitionBy(*group_cols).orderBy("_step")
    rank = (F.sum("count").over(window) - col("count") + 1).cast("int")
    run_length = col("_step") - lag("_step", default=-1).over(window)
    runs = sort_array(collect_list(struct("_step", "rank", "width")))
    rank_by_bucket = flatten(
        transform(runs, lambda run: array_repeat(run.rank, run.width))
    )
    ranks_df = (
        bucketed_df.groupBy(*group_cols, "_step")
        .count()
        .withColumns({"rank": rank, "width": run_length})
        .groupBy(*group_cols)
        .agg(rank_by_bucket.alias("_ranks"))
    )
    return (
        join_null_safe(bucketed_df, broadcast(ranks_df), group_cols)
        .withColumn(output_col, get("_ranks", "_step"))
        .drop("_step", "_ranks")
    )
