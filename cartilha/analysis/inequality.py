"""Municipal inequality and year-over-year change metrics. Inputs have passed silver validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide, when

from cartilha.analysis.states import explode_by_area, with_state
from cartilha.analysis.yearly import (
    municipality_year_window,
    get_yearly_rates,
    value_at_year_offset,
)
from cartilha.domain import (
    CRITICAL_BELOW,
    GRADE,
    MUNICIPAL_NETWORK,
    MUNICIPALITY,
    NETWORK,
    NETWORK_LABEL,
    NETWORK_LABELS,
    RATE,
    STATE,
    YEAR,
)
from cartilha.functions.columns import filled
from cartilha.functions.indicator import in_network, risk_class
from cartilha.functions.numbers import difference, rounded_mean
from cartilha.operators.quantiles import (
    gini,
    cumulative_counts_low_cardinality,
    quantile,
    value_counts,
)
from cartilha.operators.ranking import rank_by_percent


def dispersion(results: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute the yearly mean, stddev, p10, p90 and Gini of the rates, per state and nationwide."""
    group_cols = ["area", YEAR]
    counts = value_counts(
        explode_by_area(get_yearly_rates(results), state_codes), group_cols, "rate"
    )
    value, weight = col("value"), col("n")
    mean = F.sum(value * weight).over(Window.partitionBy(*group_cols)) / col("total")
    sum_of_squares = F.sum(weight * (value - col("mean")) ** 2)
    return (
        cumulative_counts_low_cardinality(counts, group_cols)
        .withColumn("mean", mean)
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("n"),
            F.max("mean").alias("mean_rate"),
            sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std_rate"),
            quantile(0.1).alias("p10"),
            quantile(0.9).alias("p90"),
            gini().alias("gini"),
        )
    )


def find_lowest_ranked_municipalities(
    results: DataFrame, state_codes: DataFrame, bottom_n: int = 10
) -> DataFrame:
    """Return the bottom N per state and year, including ties, with consecutive critical years."""
    is_critical = col("rate") < CRITICAL_BELOW
    was_critical = col("previous_rate") < CRITICAL_BELOW
    streak_start = F.max(when(was_critical, None).otherwise(col(YEAR))).over(
        municipality_year_window()
    )
    rates = (
        with_state(get_yearly_rates(results), state_codes)
        .filter(filled(STATE))
        .withColumn("previous_rate", value_at_year_offset("rate", -1))
        .withColumn(
            "critical_years",
            when(is_critical, col(YEAR) - streak_start + 1).otherwise(0),
        )
    )
    return (
        rank_by_percent(
            rates, [STATE, YEAR], "rate", "bottom_rank", highest_first=False
        )
        .filter(col("bottom_rank") <= bottom_n)
        .select(STATE, YEAR, MUNICIPALITY, "rate", "bottom_rank", "critical_years")
    )


def yearly_change(results: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return each municipality's rate and rank within its state, with year-over-year changes."""
    rates = with_state(get_yearly_rates(results), state_codes)
    ranked = rank_by_percent(rates, [STATE, YEAR], "rate", "state_rank")
    return ranked.withColumn("previous_rate", value_at_year_offset("rate", -1)).select(
        MUNICIPALITY,
        YEAR,
        STATE,
        "rate",
        "state_rank",
        "previous_rate",
        difference("rate", "previous_rate").alias("change_pp"),
        (value_at_year_offset("state_rank", -1) - col("state_rank")).alias(
            "places_gained"
        ),
    )


def risk_transitions(results: DataFrame) -> DataFrame:
    """Count municipalities per year and risk class transition, with their share of `from_class`."""
    transitions = (
        get_yearly_rates(results)
        .select(
            YEAR,
            risk_class(value_at_year_offset("rate", -1)).alias("from_class"),
            risk_class("rate").alias("to_class"),
        )
        .groupBy(YEAR, "from_class", "to_class")
        .agg(count("*").alias("n"))
    )
    from_class_window = Window.partitionBy(YEAR, "from_class")
    return transitions.withColumn(
        "share", col("n") / F.sum("n").over(from_class_window)
    )


def network_gaps(results: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compare state and private school rates with municipal ones, per state, year and grade.

    Networks are only compared within the same municipality, using each network's maximum rate.
    """
    other_networks = {code: NETWORK_LABELS[code] for code in ("2", "5")}
    max_rates = {
        c: F.max(when(in_network(c), col(RATE)))
        for c in (*other_networks, MUNICIPAL_NETWORK)
    }
    gaps = [
        (max_rates[code] - max_rates[MUNICIPAL_NETWORK]).alias(label)
        for code, label in other_networks.items()
    ]
    group_cols = [MUNICIPALITY, YEAR, GRADE]
    pairs = (
        results.filter(col(GRADE).isNotNull() & col(NETWORK).isin(*max_rates))
        .groupBy(*group_cols)
        .agg(*gaps)
        .unpivot(group_cols, list(other_networks.values()), NETWORK_LABEL, "gap")
        .filter(filled("gap"))
    )
    return (
        with_state(pairs, state_codes)
        .groupBy(STATE, YEAR, GRADE, NETWORK_LABEL)
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("gap") > 0).alias("n_ahead"),
            rounded_mean("gap").alias("mean_gap"),
        )
    )
