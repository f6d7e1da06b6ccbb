"""Arithmetic with decimal rounding semantics for published metrics.

Rates are stored as doubles, but the mean of 55.01 and 55.02 must round to 55.02 regardless of how
the rows are partitioned. These expressions achieve that with double arithmetic, which is much
cheaper than Spark's decimal type and propagates NaN and infinity instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, rint, stddev_samp, try_divide, when

from cartilha.functions.columns import ColumnOrName, column, quoted, row_weight

# Digits beyond this decimal place are floating-point noise, not part of a published value.
SIGNIFICANT_PLACES = 10


def _round_to_hundredth(value_sql: str, fallback_sql: str) -> Column:
    """Round with `rint`, using `fallback_sql` only near ties because Spark's `round` converts each
    value to a decimal via a string. Adding zero turns -0.0 into 0.0."""
    hundredths_sql = f"rint({value_sql} * 100)"
    not_near_tie_sql = f"abs({value_sql} * 100 - {hundredths_sql}) < 0.499D"
    return expr(f"if({not_near_tie_sql}, {hundredths_sql} / 100 + 0D, {fallback_sql})")


def round_two_decimals(name: str) -> Column:
    """Round published values to 2 decimal places, ties away from zero: 1.005 becomes 1.01."""
    return _round_to_hundredth(quoted(name), f"round({quoted(name)}, 2)")


def difference(left_col: str, right_col: str) -> Column:
    """Return `left_col - right_col` to 2 decimals, ties away from zero; null if either is null."""
    diff_sql = f"({quoted(left_col)} - {quoted(right_col)})"
    return _round_to_hundredth(
        diff_sql, f"round(round({diff_sql}, {SIGNIFICANT_PLACES}), 2)"
    )


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale by 100 and round to the nearest integer, so that sums are exact in any order."""
    return rint(column(value) * 100)


def remove_float_noise(value: Column) -> Column:
    """Round off floating-point noise: 0.30000000000000004 becomes 0.3."""
    return F.round(value, SIGNIFICANT_PLACES)


def round_computed(value: Column, scale: int = 2) -> Column:
    """Round a computed value, ties away from zero, without floating-point noise affecting ties."""
    return F.round(remove_float_noise(value), scale)


def exact_mean(value: ColumnOrName, weight_col: str | None = None) -> Column:
    """Compute a group's mean of non-null values, independent of summation order.

    Whole hundredths and the scaled remainders are summed separately as integer values.
    """
    scale_factor = 10 ** (SIGNIFICANT_PLACES - 2)
    hundredths = to_hundredths(value)
    remainder = nanvl(rint((column(value) * 100 - hundredths) * scale_factor), lit(0.0))
    weight = row_weight(weight_col)
    count = (
        F.sum(when(column(value).isNotNull(), weight)) if weight_col else F.count(value)
    )
    return try_divide(
        F.sum(hundredths * weight) + F.sum(remainder * weight) / scale_factor,
        count * 100,
    )


def rounded_mean(value: ColumnOrName, weight_col: str | None = None) -> Column:
    """Compute a group's mean to 2 decimals; null if there are no values."""
    return round_computed(exact_mean(value, weight_col))


def rounded_stddev(value: ColumnOrName) -> Column:
    """Compute a group's sample standard deviation to 2 decimals; null for fewer than two values."""
    return round_computed(stddev_samp(value))


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `count` as a percentage of `total` to 1 decimal place; null if `total` is 0."""
    return F.round(try_divide(column(count) * 100.0, total), 1)


def is_percent(value: ColumnOrName) -> Column:
    """Whether a value lies within 0 to 100, limits included; null for null."""
    return column(value).between(0, 100)


def clamp_percent(value: Column) -> Column:
    """Clamp a value to the range [0, 100], preserving nulls."""
    return when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)
