import math
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartilha.functions import numbers
from cartilha.operators.frames import create_local_df
from tests.support import (
    make_single_column_df,
    collect_first_column,
    collect_sorted_rows,
)


def half_away(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_rounding_matches_decimal_for_all_three_decimal_rates(spark):
    exact_rates = [
        Decimal(thousandths) / 1000 for thousandths in range(-5_000, 105_001)
    ]
    rounded_df = make_single_column_df(spark, "double", map(float, exact_rates)).select(
        numbers.round_two_decimals("x")
    )
    assert collect_first_column(rounded_df) == list(map(half_away, exact_rates))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e9, 1e9), min_size=20))
def test_rounding_uses_shortest_decimal_representation_of_doubles(spark, values):
    rounded_df = make_single_column_df(spark, "double", values).select(
        numbers.round_two_decimals("x")
    )
    assert collect_first_column(rounded_df) == [
        half_away(Decimal(repr(value))) for value in values
    ]


def test_rounding_handles_special_values(spark):
    df = make_single_column_df(
        spark, "double", [None, math.nan, math.inf, -math.inf, -0.004, 1e308]
    )
    actual = collect_first_column(df.select(numbers.round_two_decimals("x")))
    assert list(map(str, actual)) == ["None", "nan", "inf", "-inf", "0.0", "1e+308"]


def test_rounded_difference_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        [Decimal(rng.randrange(100_000)) / 1000 for _ in "ab"] for _ in range(5_000)
    ]
    df = create_local_df(
        spark, [map(float, pair) for pair in pairs], {"a": "double", "b": "double"}
    )
    actual = collect_first_column(df.select(numbers.difference("a", "b")))
    assert actual == [half_away(a - b) for a, b in pairs]


def test_rounded_mean_matches_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(2)
    groups = [
        [
            Decimal(rng.randrange(-500, 10_000)) / rng.choice([100, 100, 1000])
            for _ in range(size)
        ]
        for size in [2, 2, 4, 10] * 500
    ]
    records = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    df = create_local_df(spark, records, {"no": "int", "x": "double"}).repartition(7)
    means = collect_sorted_rows(df.groupBy("no").agg(numbers.rounded_mean("x")))
    assert means == [
        (group_id, half_away(sum(group) / len(group)))
        for group_id, group in enumerate(groups)
    ]


def test_statistics_are_null_without_enough_values(spark):
    agg_exprs = [numbers.rounded_mean("x"), numbers.rounded_stddev("x")]
    assert collect_sorted_rows(
        make_single_column_df(spark, "double", [None]).agg(*agg_exprs)
    ) == [(None, None)]
    assert collect_sorted_rows(
        make_single_column_df(spark, "double", [None, 5.0]).agg(*agg_exprs)
    ) == [(5.0, None)]


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    counts_df = create_local_df(
        spark, [(1, 16), (23, 80), (0, 0)], {"part": "bigint", "whole": "bigint"}
    )
    assert collect_first_column(
        counts_df.select(numbers.percentage("part", "whole"))
    ) == [6.3, 28.8, None]


def test_clamp_percent_preserves_null(spark):
    df = make_single_column_df(spark, "double", [-3.0, 42.0, 180.0, None])
    assert collect_first_column(df.select(numbers.clamp_percent(col("x")))) == [
        0,
        42,
        100,
        None,
    ]
