"""Test model invariants, and model accuracy on a held-out year of the larger sample."""

import pytest
from pyspark.sql.functions import expr, lit

from cartilha.analysis.yearly import get_yearly_rates
from cartilha.domain import GOALS
from cartilha.entities import CONTEXT_SCHEMA, MUNICIPAL_GOALS, MUNICIPAL_RESULTS
from cartilha.models import clusters, forecast, goal_risk, program_effect
from cartilha.operators.frames import create_local_df
from cartilha.plans.staging import trusted
from cartilha.scratch import materialize
from cartilha.sources.dataset import Dataset
from cartilha.streaming.payload import SERIES_KEY
from tests.models import brute_force
from tests.support import make_df, result, collect_sorted_rows, sample_folder

YEARLY_SCHEMA = {"id_municipio": "string", "ano": "int", "rate": "double"}


@pytest.fixture(scope="module")
def data(spark):
    return Dataset(spark, sample_folder("sf0.1"))


@pytest.fixture(scope="module")
def yearly(data):
    return materialize(get_yearly_rates(trusted(data, MUNICIPAL_RESULTS)))


@pytest.fixture(scope="module")
def other_future(yearly):
    """Return the yearly rates repartitioned and inverted from 2025 on, to detect data leakage."""
    return yearly.withColumn(
        "rate", expr("if(ano >= 2025, 100 - rate, rate)")
    ).repartition(3)


def test_forecast_beats_naive_baseline_without_leakage(data, yearly, other_future):
    backtest_df = forecast.backtest_forecast(yearly, data.context(), 2025)
    predictions = backtest_df.toPandas()
    model_rmse, baseline_rmse = brute_force.forecast_errors(predictions)
    assert len(predictions) > 1_000 and model_rmse < 0.95 * baseline_rmse

    rerun_df = forecast.backtest_forecast(other_future, data.context(), 2025)
    columns = ["id_municipio", "predicted_rate"]
    assert collect_sorted_rows(rerun_df, *columns) == collect_sorted_rows(
        backtest_df, *columns
    )


def test_goal_risk_meets_auc_threshold_without_leakage(data, yearly, other_future):
    goals_df = trusted(data, MUNICIPAL_GOALS)
    backtest_df = goal_risk.backtest_goal_risk(yearly, goals_df, data.context(), 2025)
    predictions = backtest_df.toPandas()
    auc = brute_force.area_under_roc(predictions.miss_probability, predictions.missed)
    assert len(predictions) > 1_000 and auc >= 0.75
    assert goal_risk.area_under_roc(
        backtest_df, "miss_probability", "missed"
    ) == pytest.approx(auc)

    goals_only_df = goals_df.select("id_municipio", "ano", *GOALS.values())
    rerun_df = goal_risk.backtest_goal_risk(
        other_future, goals_only_df, data.context(), 2025
    )
    columns = ["id_municipio", "miss_probability"]
    assert collect_sorted_rows(rerun_df, *columns) == collect_sorted_rows(
        backtest_df, *columns
    )


def test_critical_streamed_rate_increases_2030_risk(data, yearly):
    # Synthetic 2026 rates: very low for half of the municipalities, very high for the rest.
    streamed_df = data.context().selectExpr(
        "id_municipio", "2026", "2", "'3'", "if(hash(id_municipio) > 0, 25D, 98D)"
    )
    streamed_df = streamed_df.toDF(*SERIES_KEY, "taxa_alfabetizacao")
    goals_df = trusted(data, MUNICIPAL_GOALS)
    scores = goal_risk.final_goal_risk(
        yearly, streamed_df, goals_df, data.context()
    ).toPandas()
    risk = (
        scores[scores.origin == "STREAM"]
        .groupby("risco_alfabetizacao")
        .miss_probability.mean()
    )
    assert risk["CRITICO"] > risk["NORMAL"] + 0.3


def test_clusters_explain_most_variance_regardless_of_partitioning(data):
    points_df = clusters.build_vulnerability_points(
        data.rows(MUNICIPAL_RESULTS), data.rows(MUNICIPAL_GOALS)
    )
    clustered_df = clusters.cluster_points(points_df)
    quality = brute_force.cluster_quality(clustered_df.toPandas())
    assert quality.share_nearest_own >= 0.98 and quality.share_unexplained <= 0.35

    rerun_df = clusters.cluster_points(points_df.repartition(5))
    columns = ["id_municipio", "ano", "cluster_no"]
    assert collect_sorted_rows(rerun_df, *columns) == collect_sorted_rows(
        clustered_df, *columns
    )


def test_two_distinct_points_produce_two_clusters(spark):
    records = [("a", 2024, 80.0), ("b", 2024, 80.0), ("c", 2024, 20.0)]
    rates_df = create_local_df(spark, records, YEARLY_SCHEMA)
    points_df = rates_df.withColumns(dict.fromkeys(clusters.FEATURES[1:], lit(11.0)))
    profiles_df = clusters.cluster_profiles(clusters.cluster_points(points_df))
    assert collect_sorted_rows(profiles_df, "cluster_no", "n_points", "rate") == [
        (1, 1, 20.0),
        (2, 2, 80.0),
    ]


def test_models_fall_back_to_last_rate_with_one_year_of_history(spark):
    yearly = create_local_df(spark, [("3500001", 2024, 60.0)], YEARLY_SCHEMA)
    context_df = make_df(spark, CONTEXT_SCHEMA, [])
    assert collect_sorted_rows(forecast.forecast_rates(yearly, context_df, 2025)) == [
        ("3500001", 60.0, 60.0)
    ]
    goals_df = make_df(
        spark, MUNICIPAL_GOALS.schema, [result(meta_alfabetizacao_2025=90.0)]
    )
    risk_df = goal_risk.predict_miss_probabilities(
        goal_risk.mark_official(yearly), goals_df, context_df, 2025
    )
    assert risk_df.first().miss_probability > 0.99


@pytest.mark.parametrize(
    ("joined", "expected"),
    [
        pytest.param([None, 2022, 2023], [2.0, 4.0], id="staggered"),
        pytest.param([2022, 2022, 2022], [None, None], id="all at once"),
    ],
)
def test_recovers_synthetic_program_effect_when_identifiable(spark, joined, expected):
    def simulate_rate(i, year):
        years_treated = max(year - joined[i] + 1, 0) if joined[i] else 0
        return 10.0 * i + (year - 2020) ** 2 + 2 * years_treated

    rates = [
        (str(i), year, simulate_rate(i, year))
        for i in range(3)
        for year in range(2020, 2024)
    ]
    context = [
        {"id_municipio": str(i), "program_year": year} for i, year in enumerate(joined)
    ]
    effects_df = program_effect.estimate_program_effects(
        create_local_df(spark, rates[1:], YEARLY_SCHEMA),
        make_df(spark, CONTEXT_SCHEMA, context),
    )
    assert [effect for *_, effect in collect_sorted_rows(effects_df)] == pytest.approx(
        expected
    )
