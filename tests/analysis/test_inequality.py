"""Tests for the inequality analyses. All expected values were calculated by hand."""

from cartilha.analysis import inequality
from cartilha.sources.state_codes import official_state_codes
from tests.support import make_municipal_result, results, collect_sorted_rows


def test_networks_are_compared_only_within_a_municipality(spark):
    rows = [
        *(
            make_municipal_result(60.0),
            make_municipal_result(55.0),
            make_municipal_result(70.01, rede="2"),
            make_municipal_result(60.0, rede="5"),
        ),
        *(
            make_municipal_result(80.0, place="3500002"),
            make_municipal_result(75.0, place="3500002", rede="2"),
        ),
        make_municipal_result(99.0, place="3500003", rede="2"),
        *(
            make_municipal_result(10.0, serie=None),
            make_municipal_result(90.0, serie=None, rede="2"),
        ),
        *(
            make_municipal_result(50.0, place="9900001"),
            make_municipal_result(51.0, place="9900001", rede="5"),
        ),
    ]
    assert collect_sorted_rows(
        inequality.network_gaps(results(spark, *rows), official_state_codes(spark))
    ) == [
        ("SP", 2024, 2, "estadual", 2, 1, 2.51),
        ("SP", 2024, 2, "privada", 1, 0, 0.0),
        (None, 2024, 2, "privada", 1, 1, 1.0),
    ]


def test_ties_share_rank_and_missing_year_resets_critical_streak(spark):
    rate_histories = {
        "3500001": {2022: 50.0, 2023: 59.99, 2024: 40.0},
        "3500002": {2021: 30.0, 2022: 30.0, 2024: 40.0},
        "3500003": {2023: 60.0, 2024: 41.0},
        "3500004": {2024: 42.0},
        "2900001": {2023: 10.0, 2024: 60.0},
        "9900001": {2024: 1.0},
    }
    rows = [
        make_municipal_result(rate, year, municipality_id)
        for municipality_id, history in rate_histories.items()
        for year, rate in history.items()
    ]
    lowest_ranked_df = inequality.find_lowest_ranked_municipalities(
        results(spark, *rows), official_state_codes(spark), 3
    )
    assert collect_sorted_rows(lowest_ranked_df.filter("ano = 2024").drop("ano")) == [
        ("BA", "2900001", 60.0, 1, 0),
        ("SP", "3500001", 40.0, 1, 3),
        ("SP", "3500002", 40.0, 1, 1),
        ("SP", "3500003", 41.0, 3, 1),
    ]


def test_risk_transition_after_missing_year_starts_from_no_data(spark):
    rate_histories = {
        "3500001": {2023: 59.99, 2024: 60.0},
        "3500002": {2023: 10.0, 2024: 74.99},
        "3500003": {2023: 20.0, 2024: 75.0},
        "3500004": {2023: 30.0, 2024: 30.0},
        "3500005": {2022: 30.0, 2024: 90.0},
    }
    rows = [
        make_municipal_result(rate, year, municipality_id)
        for municipality_id, history in rate_histories.items()
        for year, rate in history.items()
    ]
    transitions_df = inequality.risk_transitions(
        results(spark, *rows, make_municipal_result(99.0, rede="5"))
    )
    assert collect_sorted_rows(transitions_df.filter("ano = 2024").drop("ano")) == [
        ("CRITICO", "ATENCAO", 2, 0.5),
        ("CRITICO", "CRITICO", 1, 0.25),
        ("CRITICO", "NORMAL", 1, 0.25),
        ("SEM_DADO", "NORMAL", 1, 1.0),
    ]
