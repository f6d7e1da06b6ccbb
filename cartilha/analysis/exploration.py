"""Exploratory analysis of the raw entities. Invalid rows are kept so quality issues stay visible.

Goals are joined on territory only, because an agreement's year is the year it was signed, not the
year of the results it applies to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
)

from cartilha.analysis.yearly import is_goal_eligible, latest_year
from cartilha.domain import (
    FIRST_YEAR,
    GOALS,
    GRADE,
    LAST_YEAR,
    MUNICIPALITY,
    RATE,
    STATE,
    YEAR,
    YEARS,
)
from cartilha.functions.columns import row_weight
from cartilha.functions.indicator import goal_status, in_network, risk_class, state_code
from cartilha.functions.numbers import difference, exact_mean, percentage, rounded_mean
from cartilha.operators.frames import with_row_number
from cartilha.operators.joins import lookup_join
from cartilha.operators.versions import latest_per_key
from cartilha.scratch import materialize


def risk_counts(results: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count municipal-network results per risk class, using SEM_DADO for null rates."""
    grouped = results.filter(in_network()).groupBy(risk_class(RATE).alias("risco"))
    return grouped.agg(F.sum(row_weight(weight_col)).alias("n_rows"))


def state_means(
    results: DataFrame, state_codes: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Rank state codes (id prefixes), including unknown ones, by mean municipal-network rate."""
    means = (
        results.filter(in_network() & col(MUNICIPALITY).isNotNull())
        .groupBy(state_code(MUNICIPALITY).alias("cod_uf"))
        .agg(rounded_mean(RATE, weight_col).alias(RATE))
        .join(state_codes, "cod_uf", "left")
        .select("cod_uf", STATE, RATE)
    )
    ranked = with_row_number(means, desc_nulls_last(RATE), "cod_uf")
    return ranked.withColumn("in_top_ten", col("row_no") <= 10)


def state_changes(state_results: DataFrame) -> DataFrame:
    """Pivot each state's mean rate by year and rank the states by overall change.

    The change is measured between the earliest and latest years present across all states.
    """
    in_period = col(YEAR).between(FIRST_YEAR, LAST_YEAR)
    has_values = col(STATE).isNotNull() & col(RATE).isNotNull()
    eligible = state_results.filter(is_goal_eligible() & in_period & has_values)
    rate_cols = [f"taxa_{year}" for year in YEARS]
    means = (
        eligible.groupBy(STATE, YEAR)
        .agg(exact_mean(RATE).alias("mean"))
        .groupBy(STATE)
        .pivot(YEAR, list(YEARS))
        .max("mean")
        .toDF(STATE, *rate_cols)
    )
    min_year, max_year = eligible.agg(F.min(YEAR), F.max(YEAR)).first()
    change = (
        lit(None)
        if min_year == max_year
        else difference(f"taxa_{max_year}", f"taxa_{min_year}")
    )
    changes = means.withColumn("variacao_pp", change.cast("double"))
    return with_row_number(changes, desc_nulls_last("variacao_pp"), STATE)


def with_latest_agreement(
    results: DataFrame,
    agreements: DataFrame,
    territory_col: str,
    years: Sequence[int] = (2025,),
) -> DataFrame:
    """Add the goals for `years` from a territory's latest agreement, and its year as `goal_ano`.

    Ties within that year are broken by the highest goals, so the join never duplicates results.
    """
    order_cols = ["goal_ano", *(GOALS[year] for year in years)]
    candidates = agreements.withColumnRenamed(YEAR, "goal_ano").select(
        territory_col, *order_cols
    )
    return lookup_join(
        results,
        materialize(latest_per_key(candidates, [territory_col], order_cols)),
        [territory_col],
    )


def compare_results_to_goal(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare municipal-network results from all years with their current 2025 goal."""
    municipal_results = results.filter(in_network()).select(
        MUNICIPALITY, YEAR, GRADE, RATE
    )
    meets_goal = coalesce(col(RATE) >= col(GOALS[2025]), lit(False))
    return with_latest_agreement(municipal_results, goals, MUNICIPALITY).withColumn(
        "atingiu_2025", meets_goal
    )


def compare_states_to_goal(
    state_results: DataFrame, state_goals: DataFrame
) -> DataFrame:
    """Compare the latest year's state results with their 2025 goal and add a count per status."""
    in_latest_year = col(YEAR) == lit(latest_year(state_results))
    latest = state_results.filter(in_latest_year & is_goal_eligible()).select(
        STATE, YEAR, RATE
    )
    gap = difference(RATE, GOALS[2025])
    comparison = (
        with_latest_agreement(latest, state_goals, STATE, (2025, 2030))
        .drop("goal_ano")
        .withColumns({"gap_2025": gap, "status": goal_status(gap, lit(0))})
    )
    status_counts = comparison.groupBy("status").agg(count("*").alias("n_with_status"))
    return comparison.join(broadcast(status_counts), "status").select(
        *comparison.columns, "n_with_status"
    )


def compute_goal_attainment(
    results: DataFrame, goals: DataFrame, year: int | None
) -> DataFrame:
    """Summarize 2025 goal attainment in one row, over the year's municipal results with a goal."""
    target_year = lit(year).cast("int")
    comparison = compare_results_to_goal(
        results.filter(col(YEAR) == target_year), goals
    )
    n_with_goal = count(GOALS[2025])
    n_reached = count_if("atingiu_2025")
    return comparison.agg(
        target_year.alias(YEAR),
        n_with_goal.alias("com_meta"),
        n_reached.alias("atingiu"),
        (n_with_goal - n_reached).alias("abaixo"),
        percentage(n_reached, n_with_goal).alias("pct_atingiu"),
        percentage(n_with_goal - n_reached, n_with_goal).alias("pct_abaixo"),
    )
