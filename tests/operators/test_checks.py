import math

import pytest

from cartilha.operators import checks, rules
from cartilha.operators.checks import FAIL, WARN, Check, QualityError
from cartilha.operators.rules import Rule
from tests.support import make_single_column_df, collect_sorted_rows

RESULT_COLUMNS = ("check_type", "violations", "status")
RULES = (
    Rule("positive", "is_positive", "x > 0", "not positive"),
    Rule("even", "is_even", "x % 2 = 0", "odd"),
    Rule("small", "is_small", "x < 10"),
)


@pytest.fixture
def values(spark):
    return make_single_column_df(spark, "double", [None, 0.0, 100.0, 100.004, math.nan])


def test_null_violates_only_not_null_check(values):
    suite = [
        Check("not_null", "x", FAIL),
        Check("range", "x", WARN, (0, 100)),
        Check("in_set", "x", WARN, (0.0, 100.0, 100.004, math.nan)),
    ]
    report_df = checks.build_check_report(values, suite)
    expected = [("in_set", 0, "PASS"), ("not_null", 1, "FAIL"), ("range", 2, "WARN")]
    assert collect_sorted_rows(report_df, *RESULT_COLUMNS) == expected
    assert collect_sorted_rows(checks.check_score(report_df)) == [(3, 1, 1, 33.3)]


def test_invalid_check_fails_at_configured_severity(values):
    suite = [
        Check("unique", "x", WARN),
        Check("not_null", "missing", FAIL),
        Check("range", "x"),
    ]
    expected = [
        ("not_null", None, "FAIL"),
        ("range", None, "FAIL"),
        ("unique", None, "WARN"),
    ]
    assert (
        collect_sorted_rows(checks.build_check_report(values, suite), *RESULT_COLUMNS)
        == expected
    )


def test_table_without_checks_scores_100(values):
    assert collect_sorted_rows(
        checks.check_score(checks.build_check_report(values, []))
    ) == [(0, 0, 0, 100.0)]


def test_quality_gate_raises_on_failure_but_not_on_warning(values):
    checks.enforce_quality_gate(
        checks.build_check_report(values, [Check("not_null", "x", WARN)])
    )
    with pytest.raises(QualityError, match="not_null on x: 1 violations"):
        checks.enforce_quality_gate(
            checks.build_check_report(values, [Check("not_null", "x", FAIL)])
        )


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="severity"):
        Check("not_null", "x", "INFO")


def test_only_rules_with_reason_reject_rows(spark):
    flagged_df = rules.with_rule_flags(
        make_single_column_df(spark, "int", [-1, 3, 12, None]), RULES
    )
    assert collect_sorted_rows(
        flagged_df.select("x", "is_small", rules.PASSED_COLUMN, rules.reasons(RULES))
    ) == [
        (-1, True, False, "not positive, odd"),
        (3, True, False, "odd"),
        (12, False, True, ""),
        (None, False, False, "not positive, odd"),
    ]


def test_audit_counts_rows_rejected_solely_by_each_rule(spark):
    audit_df = rules.audit_rules(
        make_single_column_df(spark, "int", [-1, 3, 12, None]), RULES
    )
    assert collect_sorted_rows(audit_df) == [("even", 3, 1, 3), ("positive", 2, 0, 3)]
