"""One rate and one goal per territory and year, used by all time series studies.

Inputs are valid silver rows. Each input is aggregated to one row per territory in a single shuffle;
unpivoting the years, window functions and joining rates to goals all reuse that partitioning.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cartilha.domain import GOAL_GRADE, GOALS, GRADE, MUNICIPALITY, RATE, YEAR, YEARS
from cartilha.functions.columns import ColumnOrName
from cartilha.functions.indicator import in_network


def is_goal_eligible() -> Column:
    """Check whether a result is for the municipal network and the grade that goals apply to."""
    return in_network() & (col(GRADE) == GOAL_GRADE)


def pivot_rates_by_year(results: DataFrame, years: Iterable[int] = YEARS) -> DataFrame:
    """Pivot to one row per municipality, with the maximum goal-eligible rate in `rate_<year>`."""
    max_rates = [
        expr(f"max(if({YEAR} = {year}, {RATE}, NULL)) AS rate_{year}") for year in years
    ]
    return results.filter(is_goal_eligible()).groupBy(MUNICIPALITY).agg(*max_rates)


def get_yearly_rates(results: DataFrame) -> DataFrame:
    """Return the maximum goal-eligible `rate` per municipality and year, excluding null rates."""
    stack_args = ", ".join(f"{year}, rate_{year}" for year in YEARS)
    return (
        pivot_rates_by_year(results)
        .selectExpr(
            MUNICIPALITY, f"stack({len(YEARS)}, {stack_args}) AS ({YEAR}, rate)"
        )
        .filter(col("rate").isNotNull())
    )


def get_current_goals(
    goals: DataFrame, territory_col: str, years: Iterable[int] = GOALS
) -> DataFrame:
    """Return one row per territory, with each `goal_<year>` from the latest agreement that sets it.

    If several agreements share the latest year, the highest goal is used.
    """
    latest_goals = [
        expr(
            f"(max(struct({YEAR}, {GOALS[year]} AS goal)) FILTER (WHERE {GOALS[year]} IS NOT NULL))"
            f".goal AS goal_{year}"
        )
        for year in years
    ]
    return goals.groupBy(territory_col).agg(*latest_goals)


def latest_year(df: DataFrame) -> int | None:
    """Collect the maximum year to the driver, so later scans can use it for partition pruning."""
    return df.agg(F.max(YEAR)).first()[0]


def municipality_year_window() -> WindowSpec:
    """Return a window partitioned by municipality (at most 11 rows each) and ordered by year."""
    return Window.partitionBy(MUNICIPALITY).orderBy(YEAR)


def value_at_year_offset(value: ColumnOrName, offset: int) -> Column:
    """Return a municipality's value `offset` years later (earlier if negative); null if absent."""
    return F.max(value).over(municipality_year_window().rangeBetween(offset, offset))
