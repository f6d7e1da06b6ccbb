"""Checks plans with no exact SQL equivalent using brute-force references or round trips."""

import json
import math
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartilha.domain import NETWORK_LABELS
from cartilha.entities import MUNICIPAL_RESULTS
from cartilha.plans import (
    insights,
    insights_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.models import brute_force
from tests.support import assert_matches_sql, run_sql, run_sql_to_pandas


@pytest.mark.parametrize("plan", [profiling.rate_density])
def test_density_error_is_within_one_percent_of_peak(outcome, data_dir):
    expected = run_sql_to_pandas(data_dir, profiling_sql.TRUE_RATE_DENSITY)
    actual = outcome.sort_by("point_no").to_pydict()
    tolerance = 0.01 * max(expected.density, default=0)
    assert actual["point_no"] == list(expected.point_no)
    assert actual["rate"] == pytest.approx(list(expected.rate))
    assert actual["density"] == pytest.approx(list(expected.density), abs=tolerance)


@pytest.mark.parametrize("plan", [profiling.exploratory_study])
def test_study_metrics_match_section_queries(outcome, data_dir):
    rows = outcome.to_pylist()
    metrics = {
        (row["section"], row["subject"], row["metric"]): row["value"] for row in rows
    }
    assert len(metrics) == len(rows)
    sections = [
        ("shape", profiling_sql.ENTITY_SHAPES, "entity", "n_rows"),
        ("territories", profiling_sql.TERRITORY_COUNTS, "entity", "n_distinct"),
        ("statistics", profiling_sql.RESULT_STATISTICS, "metric", "p50"),
        ("histogram", profiling_sql.RATE_HISTOGRAM, "bin_no", "n"),
        ("box_by_grade", profiling_sql.RATE_BOXES, "serie", "n_outliers"),
        ("risk_classes", profiling_sql.RISK_COUNTS, "risco", "n_rows"),
        ("state_changes", profiling_sql.STATE_CHANGES, "sigla_uf", "variacao_pp"),
        ("municipal_goals", profiling_sql.GOAL_ATTAINMENT, "ano", "pct_atingiu"),
    ]
    for section, sql, subject, metric in sections:
        expected = run_sql_to_pandas(data_dir, sql).dropna(subset=metric)
        actual = {
            key[1]: value
            for key, value in metrics.items()
            if key[::2] == (section, metric)
        }
        assert actual == dict(
            zip(map(str, expected[subject]), expected[metric])
        ), section


@pytest.mark.parametrize("plan", [streams.published_revisions])
def test_published_messages_round_trip_to_source_rows(outcome, data_dir):
    revisions = pq.read_table(f"{data_dir}/indicator_revisions.parquet").sort_by(
        "revision_id"
    )
    for row, message in zip(
        revisions.to_pylist(), outcome.sort_by("revision_id").to_pylist(), strict=True
    ):
        payload = json.loads(message["msg_value"])
        assert (message["revision_id"], message["msg_key"]) == (
            row["revision_id"],
            row["id_municipio"],
        )
        assert all(payload.get(name) == row[name] for name in MUNICIPAL_RESULTS.schema)
        assert payload.get("rede_desc") == NETWORK_LABELS.get(row["rede"], row["rede"])
        assert datetime.fromisoformat(payload["event_timestamp"]) == row["received_at"]
        assert payload["source"]


@pytest.mark.parametrize("plan", [streams.active_senders])
def test_distinct_sender_estimates_are_within_five_percent(outcome, data_dir):
    _, expected = run_sql(data_dir, streams_sql.EXACT_ACTIVE_SENDERS)
    actual = sorted(tuple(row.values()) for row in outcome.to_pylist())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@pytest.mark.parametrize("plan", [streams.heavy_senders])
def test_reports_all_heavy_hitters_and_no_infrequent_keys(outcome, data_dir):
    exact_counts = dict(run_sql(data_dir, streams_sql.EXACT_SENDER_COUNTS)[1])
    total = sum(exact_counts.values())
    heavy_hitters = {key for key, n in exact_counts.items() if n >= 0.01 * total}
    assert heavy_hitters <= set(outcome["msg_key"].to_pylist())
    for row in outcome.to_pylist():
        assert row["total_messages"] == total
        assert exact_counts[row["msg_key"]] >= 0.005 * total
        assert abs(row["approx_messages"] - exact_counts[row["msg_key"]]) <= max(
            0.002 * total, 1
        )


@pytest.mark.parametrize("plan", [streams.streamed_rate_quantiles])
def test_quantile_rank_error_is_within_one_percent(outcome, data_dir):
    rates_by_area = dict(run_sql(data_dir, streams_sql.SORTED_STREAMED_RATES)[1])
    assert sorted(outcome["area"].to_pylist()) == sorted(rates_by_area)
    for row in outcome.to_pylist():
        rates = rates_by_area[row["area"]]
        assert row["n"] == len(rates)
        for percentile in (10, 25, 50, 75, 90):
            min_rank = max(math.floor((percentile - 1) * len(rates) / 100), 1)
            max_rank = min(
                math.ceil((percentile + 1) * len(rates) / 100) + 1, len(rates)
            )
            assert rates[min_rank - 1] <= row[f"p{percentile}"] <= rates[max_rank - 1]


@pytest.mark.parametrize("plan", [insights.forecast_backtest])
def test_forecasts_every_municipality_with_both_years(outcome, data_dir):
    cases = outcome.drop_columns("predicted_rate")
    assert_matches_sql(cases, data_dir, insights_sql.FORECAST_CASES)
    predictions = outcome.to_pandas()
    assert predictions.predicted_rate.between(0, 100).all()
    if len(predictions) >= 100:
        model_error, baseline_error = brute_force.forecast_errors(predictions)
        assert model_error < baseline_error


@pytest.mark.parametrize("plan", [insights.goal_risk_backtest])
def test_scores_every_goal_with_known_outcome(outcome, data_dir):
    cases = outcome.drop_columns(["miss_probability", "at_risk"])
    assert_matches_sql(cases, data_dir, insights_sql.GOAL_RISK_CASES)
    for row in outcome.to_pylist():
        assert 0 <= row["miss_probability"] <= 1
        assert row["at_risk"] == (row["miss_probability"] >= 0.5)
    if outcome.num_rows >= 100:
        predictions = outcome.to_pandas()
        assert (
            brute_force.area_under_roc(predictions.miss_probability, predictions.missed)
            >= 0.65
        )


@pytest.mark.parametrize("plan", [insights.final_goal_risk])
def test_scores_every_municipality_with_rate_and_final_goal(outcome, data_dir):
    cases = outcome.drop_columns(["miss_probability", "at_risk"])
    assert_matches_sql(cases, data_dir, insights_sql.FINAL_GOAL_CASES)
    assert all(0 <= score <= 1 for score in outcome["miss_probability"].to_pylist())


@pytest.mark.parametrize("plan", [insights.vulnerability_profiles])
def test_points_are_assigned_to_nearest_cluster(outcome, data_dir):
    points = run_sql_to_pandas(data_dir, insights_sql.VULNERABILITY_POINTS)
    actual = outcome.sort_by(
        [("id_municipio", "ascending"), ("ano", "ascending")]
    ).to_pydict()
    assert actual["id_municipio"] == list(points.id_municipio)
    assert actual["gap"] == pytest.approx(list(points.gap))
    if len(points):
        points["cluster_no"] = actual["cluster_no"]
        assert list(points.groupby("cluster_no").rate.mean().sort_values().index) == [
            1,
            2,
            3,
            4,
        ]
        quality = brute_force.cluster_quality(points)
        assert quality.share_nearest_own >= 0.98
        assert quality.share_unexplained <= 0.35 or len(points) < 500


@pytest.mark.parametrize("plan", [insights.program_effects])
def test_program_effects_match_dummy_variable_ols(outcome, data_dir):
    expected = brute_force.program_effects(
        run_sql_to_pandas(data_dir, insights_sql.PROGRAM_OBSERVATIONS)
    )
    actual = [tuple(row.values()) for row in outcome.sort_by("years_since").to_pylist()]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), atol=1e-7
    )
