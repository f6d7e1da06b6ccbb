"""Post-load validation of the gold layer. Each check returns failing rows, or none if it passes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    when,
)

from cartilha.domain import GRADE, MUNICIPALITY, RATE, STATE, YEAR
from cartilha.functions.columns import any_of
from cartilha.functions.indicator import is_seven_digits
from cartilha.functions.numbers import is_percent
from cartilha.operators.broadcasts import broadcast_if_small
from cartilha.operators.frames import union_all, union_labelled
from cartilha.operators.joins import join_null_safe
from cartilha.operators.keys import find_duplicate_keys, find_unmatched_keys

MANDATORY_COLUMNS = (MUNICIPALITY, YEAR, RATE)


def _row_violation_conditions() -> dict[str, Column]:
    return {
        "missing_values": any_of(map(isnull, MANDATORY_COLUMNS)),
        "key_format": ~is_seven_digits(MUNICIPALITY),
        "rate_range": ~is_percent(RATE),
    }


def duplicate_keys(gaps: DataFrame) -> DataFrame:
    """Return duplicate (municipality, year, grade) keys in the gap view."""
    return find_duplicate_keys(gaps, [MUNICIPALITY, YEAR, GRADE], "ocorrencias")


def find_incomplete_rows(gaps: DataFrame) -> DataFrame:
    """Return gap view rows with a null in any mandatory column."""
    return gaps.filter(_row_violation_conditions()["missing_values"])


def find_malformed_ids(gaps: DataFrame) -> DataFrame:
    """Return the municipality id of each gap view row whose id isn't seven ASCII digits."""
    return gaps.filter(_row_violation_conditions()["key_format"]).select(MUNICIPALITY)


def find_out_of_range_rates(gaps: DataFrame) -> DataFrame:
    """Return gap view rows with a rate below 0 or above 100."""
    return gaps.filter(_row_violation_conditions()["rate_range"]).select(
        *MANDATORY_COLUMNS
    )


def find_states_missing_from_trend(ranking: DataFrame, trend: DataFrame) -> DataFrame:
    """Return states, including null, that are ranked in a year with no matching trend row."""
    return find_unmatched_keys(ranking, trend, [STATE, YEAR]).select(STATE).distinct()


def find_row_violations(
    gaps: DataFrame, ranking: DataFrame, trend: DataFrame
) -> DataFrame:
    """Return one row per stored row and failed check, identified by `check_name`.

    All rows with a duplicate key are listed, with their count in `ocorrencias`. Ranking rows whose
    state and year are missing from the trend view also include their state.
    """
    key_cols = [MUNICIPALITY, YEAR, GRADE]
    gaps = gaps.select(*key_cols, RATE)
    ranking = ranking.select(*key_cols, RATE, STATE)
    failed_checks = array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in _row_violation_conditions().items()
            ]
        )
    )
    trend_keys = broadcast_if_small(trend.select(STATE, YEAR).distinct())
    cross_row_violations = {
        "state_consistency": ranking.join(trend_keys, [STATE, YEAR], "anti"),
        "duplicate_keys": join_null_safe(gaps, duplicate_keys(gaps), key_cols),
    }
    row_violations = gaps.select(
        explode(failed_checks).alias("check_name"), *gaps.columns
    )
    return union_all(
        [row_violations, union_labelled(cross_row_violations, "check_name")]
    )


def count_rows_by_table(
    tables: dict[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per table, with its name in `label_col` and its row count in `count_col`."""
    counts = {name: df.agg(count("*").alias(count_col)) for name, df in tables.items()}
    return union_labelled(counts, label_col)


def build_validation_report(
    views: dict[str, DataFrame], gaps: DataFrame, ranking: DataFrame, trend: DataFrame
) -> DataFrame:
    """Report each check with its count `n`; `views` must be non-empty and violation counts zero."""
    row_counts = count_rows_by_table(
        {f"rows_{name}": df for name, df in views.items()}, "check_name", "n"
    )
    conditions = _row_violation_conditions()
    row_violation_counts = gaps.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    cross_row_violations = {
        "duplicate_keys": duplicate_keys(gaps),
        "state_consistency": find_states_missing_from_trend(ranking, trend),
    }
    violation_counts = union_all(
        [
            row_violation_counts.unpivot([], list(conditions), "check_name", "n"),
            count_rows_by_table(cross_row_violations, "check_name", "n"),
        ]
    )
    return union_all(
        [
            row_counts.withColumn("passed", col("n") > 0),
            violation_counts.withColumn("passed", col("n") == 0),
        ]
    )
