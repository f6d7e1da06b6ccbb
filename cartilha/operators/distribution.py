"""Statistics for summary tables, histograms, density curves and box plots.

The optional `weight` argument names a column of frequency weights.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cartilha.functions.columns import filled, row_weight
from cartilha.functions.numbers import (
    round_computed,
    rounded_mean,
    rounded_stddev,
    remove_float_noise,
)
from cartilha.operators.broadcasts import broadcast_if_small
from cartilha.operators.frames import create_local_df
from cartilha.operators.quantiles import cumulative_counts, quartiles, value_counts
from cartilha.scratch import materialize

_BIN_SCHEMA = {"bin_no": "int", "lower_edge": "double", "upper_edge": "double"}
_POINT_SCHEMA = {"point_no": "int", "value": "double"}

# Binning values into cells of 1/50 bandwidth and ignoring cells more than 9 bandwidths from a
# point keeps the density error within 0.5% of the peak, for up to 10^14 values.
_CELLS_PER_BANDWIDTH = 50
_KERNEL_RADIUS = 9

_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles per metric, to 2 decimals."""
    summaries = [
        struct(
            lit(name).alias("metric"),
            count(name).alias("n"),
            rounded_mean(name).alias("mean_value"),
            rounded_stddev(name).alias("std_value"),
            F.round(F.min(name), 2).alias("min_value"),
            F.round(F.max(name), 2).alias("max_value"),
        )
        for name in metrics
    ]
    stats_df = df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
    counts_df = value_counts(
        df.unpivot([], list(metrics), "metric", "value"), ["metric"], "value"
    )
    quartiles_df = (
        cumulative_counts(counts_df, ["metric"]).groupBy("metric").agg(*quartiles())
    )
    quartile_cols = [
        round_computed(col(name)).alias(name) for name in ("p25", "p50", "p75")
    ]
    return stats_df.join(quartiles_df, "metric", "left").select(
        "metric",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *quartile_cols,
        "max_value",
    )


def box_plot(
    df: DataFrame, group_col: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Return quartiles, whiskers and the outlier count (1.5 IQR rule) per non-null group."""
    counts_df = value_counts(
        df.filter(col(group_col).isNotNull()), [group_col], value_col, weight
    )
    cumulative_df = cumulative_counts(counts_df, [group_col])
    fence_margin = (col("p75") - col("p25")) * _IQR_MULTIPLIER
    fences = {
        "low_fence": least(remove_float_noise(col("p25") - fence_margin), "p25"),
        "high_fence": greatest(remove_float_noise(col("p75") + fence_margin), "p75"),
    }
    quartiles_df = (
        cumulative_df.groupBy(group_col).agg(*quartiles()).withColumns(fences)
    )
    within_fences = col("value").between(col("low_fence"), col("high_fence"))
    return (
        cumulative_df.join(broadcast_if_small(quartiles_df), group_col)
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n"),
            *[F.max(name).alias(name) for name in ("p25", "p50", "p75")],
            F.min(when(within_fences, col("value"))).alias("whisker_low"),
            F.max(when(within_fences, col("value"))).alias("whisker_high"),
            F.sum(when(within_fences, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def _linspace(low: Fraction, high: Fraction, steps: int) -> list[float]:
    return [float(low + (high - low) * step / steps) for step in range(steps + 1)]


def _to_decimal_fraction(value: float) -> Fraction:
    return Fraction(repr(value))


def histogram(
    df: DataFrame, value_col: str, bins: int = 40, weight: str | None = None
) -> DataFrame:
    """Count finite values in equal-width bins between their min and max, including empty bins.

    Edges are computed as exact fractions, so a value on an edge always falls into the upper bin;
    only the last bin includes its upper edge. A single distinct value gets a span of 1 around it.
    """
    values_df = (
        df.filter(filled(value_col))
        .select(value_col, row_weight(weight))
        .toDF("value", "n")
    )
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return create_local_df(df.sparkSession, [], {**_BIN_SCHEMA, "n": "bigint"})
    margin = Fraction(1, 2) if min_value == max_value else 0
    edges = _linspace(
        _to_decimal_fraction(min_value) - margin,
        _to_decimal_fraction(max_value) + margin,
        bins,
    )
    bin_ranges = list(zip(range(1, bins + 1), edges, edges[1:]))

    branches = " ".join(
        f"WHEN value < {upper!r}D THEN {bin_no}" for bin_no, _, upper in bin_ranges
    )
    binned = values_df.groupBy(
        F.expr(f"CASE {branches} ELSE {bins} END").alias("bin_no")
    )
    return (
        create_local_df(df.sparkSession, bin_ranges, _BIN_SCHEMA)
        .join(binned.agg(F.sum("n").alias("n")), "bin_no", "left")
        .select(*_BIN_SCHEMA, zeroifnull("n").alias("n"))
    )


def density_curve(
    df: DataFrame, value_col: str, n_points: int = 200, weight: str | None = None
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of finite values on a uniform min-to-max grid.

    The bandwidth follows Scott's rule. Values are first binned into narrow cells, so the kernel is
    evaluated per cell and nearby grid point instead of per row and grid point.
    """

    def weighted_mean(expr: Column) -> Column:
        return F.sum(expr * col("n")) / F.sum("n")

    counts_df = materialize(value_counts(df, [], value_col, weight))
    n, min_value, max_value, mean = counts_df.agg(
        F.sum("n"), F.min("value"), F.max("value"), weighted_mean(col("value"))
    ).first()
    if min_value == max_value:
        return create_local_df(
            df.sparkSession, [], {**_POINT_SCHEMA, "density": "double"}
        )
    (variance,) = counts_df.agg(weighted_mean((col("value") - mean) ** 2)).first()
    bandwidth = math.sqrt(variance * n / (n - 1)) * n**-0.2
    step = (max_value - min_value) / (n_points - 1)
    radius = _KERNEL_RADIUS * bandwidth

    offset = col("value") - min_value
    cells_df = counts_df.groupBy(
        floor(offset * (_CELLS_PER_BANDWIDTH / bandwidth))
    ).agg(F.sum("n").alias("n"), weighted_mean(offset).alias("centre"))
    first_point = greatest(floor((col("centre") - radius) / step) + 1, lit(1))
    last_point = least(ceil((col("centre") + radius) / step) + 1, lit(n_points))
    nearby_points = sequence(first_point.cast("int"), last_point.cast("int"))
    distance = ((col("point_no") - 1) * step - col("centre")) / bandwidth
    kernel_sums_df = (
        cells_df.withColumn("point_no", explode(nearby_points))
        .groupBy("point_no")
        .agg(F.sum(col("n") * exp(-0.5 * distance * distance)).alias("mass"))
    )
    grid = enumerate(
        _linspace(
            _to_decimal_fraction(min_value),
            _to_decimal_fraction(max_value),
            n_points - 1,
        ),
        start=1,
    )
    density = coalesce("mass", lit(0.0)) / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        create_local_df(df.sparkSession, grid, _POINT_SCHEMA)
        .join(kernel_sums_df, "point_no", "left")
        .select(*_POINT_SCHEMA, density.alias("density"))
    )
