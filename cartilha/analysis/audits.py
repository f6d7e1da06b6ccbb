"""Data quality audits of the raw entities that supplement the declared checks and rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cartilha.analysis.states import with_state
from cartilha.domain import (
    GRADE,
    LEVEL_SHARES,
    MUNICIPALITY,
    NETWORK,
    NETWORK_LABELS,
    RATE,
    STATE,
    YEAR,
)
from cartilha.entities import Entity
from cartilha.functions.columns import any_of, filled
from cartilha.functions.indicator import in_network, is_seven_digits
from cartilha.functions.numbers import (
    difference,
    is_percent,
    rounded_mean,
    remove_float_noise,
)
from cartilha.operators import checks
from cartilha.operators.frames import union_labelled
from cartilha.sources.deliveries import is_data_line
from cartilha.sources.typed_csv import split_line, cast_cells


def compute_delivery_scores(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Compute the quality score per delivery and entity in a single scan of the CSV archive."""
    outcomes = []
    for entity in entities:
        matches_entity = col("entity") == entity.name
        cells = cast_cells("cells", entity.schema)
        counts = checks.count_violations(
            entity.checks, cells, scope=matches_entity & col("is_row")
        )
        outcomes.append(when(matches_entity, counts))
    max_columns = max(len(entity.schema) for entity in entities)
    group_cols = ["delivered_at", "entity"]
    violation_counts = (
        lines.filter(col("entity").isin([entity.name for entity in entities]))
        .withColumns(
            {"is_row": is_data_line(), "cells": split_line("line_text", max_columns)}
        )
        .groupBy(*group_cols)
        .agg(coalesce(*outcomes).alias("outcomes"))
    )
    return checks.check_score(
        checks.explode_outcomes(violation_counts, "outcomes"), group_cols
    )


def _explode_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]], label_col: str
) -> DataFrame:
    """Return one row per input row and violated rule, with `label_col` and the `bad_value`."""
    candidates = [
        struct(
            lit(label).alias(label_col),
            when(condition, col(value_col)).alias("bad_value"),
        )
        for label, (value_col, condition) in rules.items()
    ]
    return (
        df.filter(any_of(condition for _, condition in rules.values()))
        .select("*", inline(array(*candidates)))
        .filter(col("bad_value").isNotNull())
    )


def find_invalid_key_values(
    df: DataFrame, entity: Entity, state_codes: DataFrame
) -> DataFrame:
    """Return malformed ids, unknown states and unknown network codes with their row counts."""
    rules = {}
    if entity.territory == MUNICIPALITY:
        df = with_state(df, state_codes)
        rules["id_format"] = (MUNICIPALITY, ~is_seven_digits(MUNICIPALITY))
        rules["id_state"] = (
            MUNICIPALITY,
            isnull(STATE) & is_seven_digits(MUNICIPALITY),
        )
    if entity.territory == STATE:
        df = df.join(state_codes.groupBy(STATE).count(), STATE, "left")
        rules["state"] = (STATE, isnull("count"))
    if entity.coded_network:
        rules["network"] = (NETWORK, ~col(NETWORK).isin(*NETWORK_LABELS))
    violations = _explode_violations(df, rules, "rule_name")
    return violations.groupBy("rule_name", "bad_value").agg(count("*").alias("n_rows"))


def find_out_of_range_percentages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per value outside 0 to 100 in a municipal table, without rounding."""
    violations = _explode_violations(
        df, {name: (name, ~is_percent(name)) for name in columns}, "column_name"
    )
    return violations.select(YEAR, MUNICIPALITY, NETWORK, "column_name", "bad_value")


def is_share_sum_valid() -> Column:
    """Return whether the nine level shares sum to between 99 and 101, or null if any is null."""
    return remove_float_noise(expr(" + ".join(LEVEL_SHARES))).between(99, 101)


def count_level_share_statuses(results: DataFrame) -> DataFrame:
    """Count rows by year and level share status: ABSENT, INCOMPLETE, OUT_OF_RANGE, BAD_SUM, OK."""
    status = (
        when(coalesce(*LEVEL_SHARES).isNull(), "ABSENT")
        .when(any_of(map(isnull, LEVEL_SHARES)), "INCOMPLETE")
        .when(
            (least(*LEVEL_SHARES) < 0) | (greatest(*LEVEL_SHARES) > 100), "OUT_OF_RANGE"
        )
        .when(~is_share_sum_valid(), "BAD_SUM")
        .otherwise("OK")
    )
    return results.groupBy(YEAR, status.alias("verdict")).agg(
        count("*").alias("n_rows")
    )


def find_unmatched_years(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Find municipality-years with only municipal results (NO_GOAL) or only goals (NO_RESULT).

    `known_in_other_year` distinguishes a missing year from a municipality that is entirely absent
    from the other table. Both tables are counted in one aggregation to avoid join fan-out.
    """
    key_cols = [MUNICIPALITY, YEAR]
    sources = {
        "results": results.filter(in_network()).select(*key_cols),
        "goals": goals.select(*key_cols),
    }
    counts = (
        union_labelled(sources, "side")
        .filter(filled(*key_cols))
        .groupBy(*key_cols)
        .agg(*[count_if(col("side") == source).alias(source) for source in sources])
    )
    in_any_year = {
        source: F.max(source).over(Window.partitionBy(MUNICIPALITY)) > 0
        for source in sources
    }
    return (
        counts.withColumn(
            "known_in_other_year", in_any_year["results"] & in_any_year["goals"]
        )
        .filter(least(*sources) == 0)
        .select(
            *key_cols,
            when(col("goals") == 0, "NO_GOAL").otherwise("NO_RESULT").alias("problem"),
            greatest(*sources).alias("n_rows"),
            "known_in_other_year",
        )
    )


def reconcile_states(
    results: DataFrame, state_results: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compare each state's published municipal-network rate with the mean of its municipalities.

    Unlike the other audits, this expects rows that passed silver validation.
    """
    key_cols = [STATE, YEAR, GRADE]
    is_comparable = in_network() & col(GRADE).isNotNull() & is_percent(RATE)
    municipal_means = (
        with_state(results.filter(is_comparable), state_codes)
        .filter(filled(STATE))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_municipal_rows"),
            rounded_mean(RATE).alias("municipal_mean"),
        )
    )
    published_means = (
        state_results.filter(is_comparable)
        .join(state_codes, STATE, "semi")
        .groupBy(*key_cols)
        .agg(rounded_mean(RATE).alias("published_mean"))
    )
    return (
        municipal_means.join(published_means, key_cols, "full")
        .fillna({"n_municipal_rows": 0})
        .withColumn("difference", difference("published_mean", "municipal_mean"))
    )
