"""Tests for the goal analyses. All expected values were calculated by hand."""

from cartilha.analysis import goals
from cartilha.domain import GOALS
from cartilha.entities import MUNICIPAL_GOALS, STATE_GOALS, STATE_RESULTS
from tests.support import make_df, make_municipal_result, results, collect_sorted_rows


def make_agreement(year, goals_by_year, municipality_id="3500001", state="SP"):
    goal_columns = {GOALS[goal_year]: goal for goal_year, goal in goals_by_year.items()}
    return {
        "ano": year,
        "id_municipio": municipality_id,
        "sigla_uf": state,
        **goal_columns,
    }


def test_state_is_off_track_only_below_latest_agreed_goal(spark):
    rates = [
        ("SP", 2024, 60.0),
        ("SP", 2024, 58.0),
        ("SP", 2026, 66.5),
        ("SP", 2023, 1.0),
    ]
    rates += [("BA", 2025, 85.0), ("BA", 2026, None), ("RR", 2025, 40.0)]
    state_results = [
        make_municipal_result(rate, year, sigla_uf=state, rede="0")
        for state, year, rate in rates
    ]
    agreements = [
        make_agreement(2023, {2024: 60.0, 2026: 64.0, 2030: 80.0}),
        make_agreement(2024, {2026: 70.0}),
        make_agreement(2024, {2030: 80.0}, state="BA"),
    ]
    progress_df = goals.state_progress(
        make_df(spark, STATE_RESULTS.schema, state_results),
        make_df(spark, STATE_GOALS.schema, agreements),
    )
    assert collect_sorted_rows(progress_df) == [
        ("BA", 2025, 85.0, None, None, None, 80.0, 0.0),
        ("RR", 2025, 40.0, None, None, None, None, None),
        ("SP", 2024, 60.0, 60.0, 0.0, False, 80.0, 3.33),
        ("SP", 2026, 66.5, 70.0, -3.5, True, 80.0, 3.38),
    ]


def test_projection_handles_missing_years_and_clamps_to_percentage_range(spark):
    rate_histories = {
        "3500001": {2020: 50.0, 2021: 52.0, 2024: 58.0},
        "3500002": {2022: 70.0, 2023: 80.0, 2024: 90.0},
        "3500003": {2022: 60.0, 2023: 66.0, 2024: 57.0},
        "3500004": {2023: 10.0, 2024: 20.0},
    }
    rows = [
        make_municipal_result(rate, year, municipality_id)
        for municipality_id, history in rate_histories.items()
        for year, rate in history.items()
    ]
    agreements = [
        make_agreement(2024, {2030: 70.0}, municipality_id)
        for municipality_id in ("3500001", "3500003")
    ]
    projection_df = goals.project_rates_to_2030(
        results(spark, *rows, make_municipal_result(49.0, 2020)),
        make_df(spark, MUNICIPAL_GOALS.schema, agreements),
    )
    assert collect_sorted_rows(projection_df) == [
        ("3500001", 3, 2.0, 70.0, 70.0, False),
        ("3500002", 3, 10.0, 100.0, None, None),
        ("3500003", 3, -1.5, 50.5, 70.0, True),
    ]


def test_goal_revision_is_compared_with_previous_non_null_goal(spark):
    agreements = [
        make_agreement(2021, {2025: 60.0, 2030: 80.0}),
        make_agreement(2022, {2025: 60.0}),
        make_agreement(2024, {2025: 55.0, 2026: 70.0, 2030: 82.5}),
        make_agreement(2024, {2025: 58.25}),
        make_agreement(2025, {2025: 10.0}, "3500002"),
    ]
    assert collect_sorted_rows(
        goals.goal_revisions(make_df(spark, MUNICIPAL_GOALS.schema, agreements))
    ) == [
        ("3500001", 2024, 2025, 60.0, 58.25, -1.75),
        ("3500001", 2024, 2030, 80.0, 82.5, 2.5),
    ]
