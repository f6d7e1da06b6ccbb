import math

import numpy as np
import pytest

from cartilha.operators import distribution, quantiles
from cartilha.operators.frames import create_local_df
from tests.support import make_single_column_df, collect_sorted_rows, settings


def test_quantiles_and_gini_match_brute_force_across_partitions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "mostly one value": [*rng.uniform(0, 100, 300), *[50.0] * 400],
        "single": [7.0],
        None: list(rng.exponential(10, 500).round(1)),
    }
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(spark, records, {"group": "string", "x": "double"})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cumulative_df = quantiles.cumulative_counts(
            quantiles.value_counts(df, ["group"], "x"), ["group"]
        )
    probs = [0, 0.1, 0.5, 0.77, 1]
    stats_df = cumulative_df.groupBy("group").agg(
        quantiles.gini(), *map(quantiles.quantile, probs)
    )
    actual = {group: stats for group, *stats in stats_df.collect()}
    for group, values in groups.items():
        gini = np.abs(np.subtract.outer(values, values)).mean() / (2 * np.mean(values))
        assert actual[group] == pytest.approx([gini, *np.quantile(values, probs)])


def test_describe_handles_single_value_all_null_and_nan_columns(spark):
    records = [(1.005, None, 1.0), (None, None, 2.0), (None, None, math.nan)]
    df = create_local_df(
        spark, records, dict.fromkeys(["one", "none", "with_nan"], "double")
    )
    all_null, single_value, with_nan = collect_sorted_rows(
        distribution.describe(df, df.columns)
    )
    assert all_null == ("none", 0, *[None] * 7)
    assert single_value == ("one", 1, 1.01, None, *[1.01] * 5)
    assert with_nan[4:7] == (1.0, 1.5, 2.0) and math.isnan(with_nan[-1])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-0.11, -0.1, 0.2, 0.3, 0.3, 0.3, 0.4, 0.7, 0.71]
    df = create_local_df(
        spark, [(2, value) for value in values], {"grade": "int", "x": "double"}
    )
    box_plot_df = distribution.box_plot(df, "grade", "x")
    assert collect_sorted_rows(box_plot_df) == [(2, 9, 0.2, 0.3, 0.4, -0.1, 0.7, 2)]


def test_value_on_bin_edge_falls_into_upper_bin(spark):
    df = make_single_column_df(spark, "double", [tenths / 10 for tenths in range(1, 9)])
    bins = collect_sorted_rows(
        distribution.histogram(df, "x", bins=7), "lower_edge", "n"
    )
    assert bins == [
        (0.1, 1),
        (0.2, 1),
        (0.3, 1),
        (0.4, 1),
        (0.5, 1),
        (0.6, 1),
        (0.7, 2),
    ]


def test_constant_column_has_histogram_but_no_density_curve(spark):
    df = make_single_column_df(spark, "double", [5.0, 5.0, None])
    assert collect_sorted_rows(distribution.histogram(df, "x", bins=2)) == [
        (1, 4.5, 5, 0),
        (2, 5, 5.5, 2),
    ]
    assert distribution.density_curve(df, "x").isEmpty()


def test_density_is_accurate_for_narrow_peak_with_extreme_outliers(spark):
    values = np.array([0, 100, *np.random.default_rng(4).normal(50.1, 0.05, 20_000)])
    curve = collect_sorted_rows(
        distribution.density_curve(make_single_column_df(spark, "double", values), "x")
    )
    _, points, actual = map(np.array, zip(*curve))
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * (np.subtract.outer(points, values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert np.abs(actual - expected).max() <= 0.005 * expected.max()
