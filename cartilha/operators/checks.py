"""Declarative table-level data quality checks, evaluated in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)

from cartilha.functions.numbers import percentage

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

_OUTCOMES_TYPE = "array<struct<column_name:string,check_type:string,severity:string,violations:bigint>>"


class QualityError(Exception):
    """Raised when data fails a check of severity FAIL."""


@dataclass(frozen=True)
class Check:
    """A constraint on one column that every row must satisfy.

    `kind` is 'not_null', 'range' (`values` holds the inclusive bounds) or 'in_set' (`values` holds
    the allowed values). Nulls violate only 'not_null'.
    """

    kind: str
    column: str
    severity: str = FAIL
    values: Sequence = ()

    def __post_init__(self) -> None:
        if self.severity not in (WARN, FAIL):
            raise ValueError(
                f"severity must be {WARN} or {FAIL}, not {self.severity!r}"
            )

    def violation(self, columns: Mapping[str, Column]) -> Column | None:
        """Return a predicate matching violating rows, or None if the check can't be evaluated."""
        if self.column not in columns:
            return None
        value = columns[self.column]
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "range" and len(self.values) == 2:
            return ~value.between(*self.values)
        if self.kind == "in_set":
            return ~value.isin(*self.values)
        return None


def count_violations(
    checks: Sequence[Check], columns: Mapping[str, Column], scope: Column
) -> Column:
    """Build an aggregate counting violations per check in `scope`, as an array for `explode_outcomes`."""
    outcomes = []
    for check in checks:
        violation = check.violation(columns)
        count = lit(None) if violation is None else count_if(scope & violation)
        outcomes.append(
            struct(*map(lit, (check.column, check.kind, check.severity)), count)
        )
    return array(*outcomes).cast(_OUTCOMES_TYPE)


def explode_outcomes(counts_df: DataFrame, outcomes_col: str) -> DataFrame:
    """Explode violation counts into one row per check, with its `violations` and `status`.

    A check of unknown kind or on a missing column has null violations and fails at its severity.
    If there are no checks, the input row is kept with null check columns.
    """
    status = when(col("violations") == 0, PASS).otherwise(col("severity"))
    return (
        counts_df.select("*", inline_outer(outcomes_col))
        .drop(outcomes_col)
        .withColumn("status", status)
    )


def build_check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one outcome row per check, each with the table's row count as `n_rows`."""
    columns = {
        check.column: col(check.column)
        for check in checks
        if check.column in df.columns
    }
    outcomes = count_violations(checks, columns, scope=lit(True))
    counts_df = df.agg(F.count("*").alias("n_rows"), outcomes.alias("outcomes"))
    return explode_outcomes(counts_df, "outcomes")


def check_score(report_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of checks passed per group; 100 if there are no checks."""
    return (
        report_df.groupBy(*group_cols)
        .agg(
            F.count("status").cast("int").alias("n_checks"),
            count_if(col("status") == PASS).cast("int").alias("n_passed"),
            count_if(col("status") == FAIL).cast("int").alias("n_critical"),
        )
        .withColumn("score", coalesce(percentage("n_passed", "n_checks"), lit(100.0)))
    )


def format_outcomes(outcomes: Iterable[Row]) -> str:
    """Format check report rows as a single line for logs and error messages."""
    return "; ".join(
        f"{outcome.status} {outcome.check_type} on {outcome.column_name}: "
        + (
            "not evaluable"
            if outcome.violations is None
            else f"{outcome.violations} violations"
        )
        for outcome in outcomes
    )


def enforce_quality_gate(report_df: DataFrame) -> None:
    """Raise QualityError if any check in the report has status FAIL."""
    failed_checks = report_df.filter(col("status") == FAIL).collect()
    if failed_checks:
        raise QualityError(format_outcomes(failed_checks))
