"""Tests for the audits. Expected values are computed by hand, and invalid lines are synthetic."""

from datetime import timedelta

from cartilha.analysis import audits, current
from cartilha.analysis.delivery_faults import find_line_violations
from cartilha.entities import ENTITIES, MUNICIPAL_RESULTS, STATE_RESULTS
from cartilha.sources.state_codes import official_state_codes
from tests.support import (
    NOON,
    make_archive_df,
    make_df,
    make_municipal_result,
    results,
    collect_sorted_rows,
)


def test_reconcile_states_includes_states_missing_on_either_side(spark):
    municipal = [
        make_municipal_result(55.01),
        make_municipal_result(55.02, place="3500002"),
        make_municipal_result(40.0, 2023),
    ]
    municipal += [
        make_municipal_result(1.0, serie=None),
        make_municipal_result(1.0, place="9900001"),
        make_municipal_result(1.0, rede="5"),
    ]
    rates = [("SP", 56.0), ("SP", None), ("SP", 101.0), ("BA", 30.0), ("XX", 30.0)]
    published = make_df(
        spark,
        STATE_RESULTS.schema,
        [make_municipal_result(rate, sigla_uf=state) for state, rate in rates],
    )
    state_codes = official_state_codes(spark)
    assert collect_sorted_rows(
        audits.reconcile_states(results(spark, *municipal), published, state_codes)
    ) == [
        ("BA", 2024, 2, 0, None, 30.0, None),
        ("SP", 2023, 2, 1, 40.0, None, None),
        ("SP", 2024, 2, 2, 55.02, 56.0, 0.98),
    ]


def test_stream_deviation_uses_only_latest_measurement_per_official_rate(spark):
    official = [
        make_municipal_result(70.0),
        make_municipal_result(61.0, place="3500002", serie=None),
        make_municipal_result(5.0, place="3500003"),
    ]
    streamed = [
        make_municipal_result(10.0, event_ts=NOON - timedelta(hours=1), msg_id=9),
        make_municipal_result(20.0, event_ts=NOON, msg_id=1),
        make_municipal_result(72.0, event_ts=NOON, msg_id=2),
        make_municipal_result(
            55.99, place="3500002", serie=None, event_ts=NOON, msg_id=3
        ),
        make_municipal_result(99.0, 2026, event_ts=NOON, msg_id=4),
    ]
    schema = {**MUNICIPAL_RESULTS.schema, "event_ts": "timestamp", "msg_id": "bigint"}
    indicator = current.build_current_indicator(
        results(spark, *official), make_df(spark, schema, streamed)
    )
    deviations = current.compute_stream_deviation(
        indicator, official_state_codes(spark)
    )
    assert collect_sorted_rows(deviations) == [("SP", 2024, 2, 1, -1.51, 3.51)]


def test_reports_each_violation_with_line_column_and_text(spark):
    empty_cells = "," * 9
    lines = [
        f'2024,3500001,2,"a,""b""",100,750{empty_cells}',
        f'2025.0,"",2,3, 100.001 ,"7,5"{empty_cells}',
        "   ",
        "2024,3500001,2,3",
        f"2024,3500001,n/d,3,n/d,750{empty_cells},",
    ]
    violations = find_line_violations(
        make_archive_df(spark, MUNICIPAL_RESULTS, lines), ENTITIES
    )
    assert collect_sorted_rows(
        violations, "line_no", "column_name", "fault", "cell_text", "critical"
    ) == [
        (3, "ano", "UNREADABLE", "2025.0", True),
        (3, "id_municipio", "MISSING", None, True),
        (3, "media_portugues", "UNREADABLE", "7,5", False),
        (3, "taxa_alfabetizacao", "OUT_OF_RANGE", " 100.001 ", True),
        (5, "taxa_alfabetizacao", "MISSING", None, True),
        (5, None, "CELL_COUNT", None, False),
        (6, "serie", "UNREADABLE", "n/d", False),
        (6, "taxa_alfabetizacao", "UNREADABLE", "n/d", True),
        (6, None, "CELL_COUNT", None, False),
    ]
