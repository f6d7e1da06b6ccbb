"""Municipal and state progress toward the 2030 goals. Inputs have passed silver validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnull,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from cartilha.analysis.yearly import (
    municipality_year_window,
    get_current_goals,
    pivot_rates_by_year,
    get_yearly_rates,
)
from cartilha.domain import (
    ALL_NETWORKS,
    GOAL_GRADE,
    GOALS,
    GRADE,
    LAST_YEAR,
    MUNICIPALITY,
    NO_DATA,
    RATE,
    STATE,
    YEAR,
)
from cartilha.functions.indicator import goal_status, in_network
from cartilha.functions.numbers import (
    difference,
    to_hundredths,
    round_computed,
    clamp_percent,
)


def goal_trajectory(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare each municipality's yearly goals with its rate for the same year, if available."""
    stack_args = ", ".join(f"{year}, goal_{year}, rate_{year}" for year in GOALS)
    status = when(isnull("rate"), NO_DATA).otherwise(goal_status("rate", "goal"))
    return (
        get_current_goals(goals, MUNICIPALITY)
        .join(pivot_rates_by_year(results, GOALS), MUNICIPALITY, "left")
        .selectExpr(
            MUNICIPALITY,
            f"stack({len(GOALS)}, {stack_args}) AS (goal_year, goal, rate)",
        )
        .filter(col("goal").isNotNull())
        .withColumns({"gap": difference("rate", "goal"), "status": status})
    )


def goal_revisions(goals: DataFrame) -> DataFrame:
    """Return municipal goals revised by a later agreement; a negative change is an easier goal.

    `previous_goal` is the last non-null value from earlier agreements. As elsewhere, the maximum
    goal is used when a year has multiple agreements.
    """
    preceding_window = municipality_year_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    versions = [
        struct(
            lit(year).alias("goal_year"),
            last(goal_col, ignorenulls=True)
            .over(preceding_window)
            .alias("previous_goal"),
            col(goal_col).alias("goal"),
        )
        for year, goal_col in GOALS.items()
    ]
    return (
        goals.groupBy(MUNICIPALITY, YEAR)
        .agg(*[F.max(goal_col).alias(goal_col) for goal_col in GOALS.values()])
        .withColumn("versions", array(*versions))
        .select(MUNICIPALITY, YEAR, inline("versions"))
        .filter(col("goal") != col("previous_goal"))
        .withColumn("change_pp", difference("goal", "previous_goal"))
    )


def state_progress(state_results: DataFrame, state_goals: DataFrame) -> DataFrame:
    """Compute each state's gap to its yearly goal and the annual gain needed for its 2030 goal."""
    years = [year for year in GOALS if year < LAST_YEAR]
    is_overall_rate = in_network(ALL_NETWORKS) & (col(GRADE) == GOAL_GRADE)
    rates = (
        state_results.filter(
            is_overall_rate & col(YEAR).isin(years) & col(RATE).between(0, 100)
        )
        .groupBy(STATE, YEAR)
        .agg(F.max(RATE).alias("rate"))
    )
    goal = get(array(*[f"goal_{year}" for year in years]), col(YEAR) - years[0])
    rates_with_goals = rates.join(get_current_goals(state_goals, STATE), STATE, "left")
    gap = difference("rate", "goal")
    required_gain = round_computed(
        (col("goal_2030") - col("rate")) / (LAST_YEAR - col(YEAR))
    )
    return rates_with_goals.withColumn("goal", goal).select(
        STATE,
        YEAR,
        "rate",
        "goal",
        gap.alias("gap"),
        (gap < 0).alias("off_track"),
        "goal_2030",
        when(required_gain < 0, 0.0).otherwise(required_gain).alias("needed_per_year"),
    )


def project_rates_to_2030(
    results: DataFrame, goals: DataFrame, min_years: int = 3
) -> DataFrame:
    """Project each municipality's rate to 2030 by least squares and flag those below the goal.

    Years are offset from 2030 and rates are scaled to hundredths, so the projection is the
    intercept and all sums are integers. Each coefficient then needs only one division, which
    avoids accumulating floating-point error.
    """
    x = col(YEAR) - LAST_YEAR
    y = to_hundredths("rate")
    n = count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    denominator = (n * sum_xx - sum_x * sum_x) * 100
    slope = try_divide(n * sum_xy - sum_x * sum_y, denominator)
    intercept = try_divide(sum_y * sum_xx - sum_x * sum_xy, denominator)
    return (
        get_yearly_rates(results)
        .groupBy(MUNICIPALITY)
        .agg(
            n.cast("int").alias("n_years"),
            F.round(slope, 4).alias("slope"),
            F.round(clamp_percent(intercept), 4).alias("projected_2030"),
        )
        .filter(col("n_years") >= min_years)
        .join(get_current_goals(goals, MUNICIPALITY, [LAST_YEAR]), MUNICIPALITY, "left")
        .withColumn("at_risk", col("projected_2030") < col("goal_2030"))
    )
