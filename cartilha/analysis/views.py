"""The four gold views. Inputs are valid silver rows, so metrics have 2 decimal places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartilha.analysis.states import with_state
from cartilha.domain import (
    ALL_NETWORKS,
    GOALS,
    GRADE,
    MUNICIPAL_NETWORK,
    MUNICIPALITY,
    NETWORK,
    NETWORK_LABEL,
    RATE,
    SCORE,
    STATE,
    YEAR,
)
from cartilha.functions.indicator import goal_status, in_network
from cartilha.functions.numbers import difference, rounded_mean, rounded_stddev
from cartilha.operators.joins import left_join
from cartilha.operators.ranking import rank_by_percent


def _filter_by_network(results: DataFrame, network: str) -> DataFrame:
    label = col(NETWORK_LABEL).alias(NETWORK)
    return results.filter(in_network(network)).select(
        MUNICIPALITY, YEAR, GRADE, label, RATE, SCORE
    )


def _select_prefixed_goals(
    goals: DataFrame, columns: list[str], prefix: str, *years: int
) -> DataFrame:
    return goals.select(
        *columns, *[col(GOALS[y]).alias(f"{prefix}_{y}") for y in years]
    )


def goal_gaps(
    results: DataFrame, goals: DataFrame, network: str = MUNICIPAL_NETWORK
) -> DataFrame:
    """Compare municipal results with the 2025 goal from the agreement signed in the same year.

    The left join yields one row per matching agreement, or one row with null goals if none match.
    Duplicates are kept on purpose so that validation can report them.
    """
    join_keys = [MUNICIPALITY, YEAR]
    goals_df = _select_prefixed_goals(
        goals, [*join_keys, "nivel_alfabetizacao"], "meta", 2025, 2030
    )
    return left_join(
        _filter_by_network(results, network), goals_df, join_keys
    ).withColumns(
        {
            "gap_meta_2025": difference(RATE, "meta_2025"),
            "status_meta_2025": goal_status(RATE, "meta_2025"),
        }
    )


def state_trend(
    state_results: DataFrame, network: str = MUNICIPAL_NETWORK
) -> DataFrame:
    """Aggregate the rate (mean, min, max, stddev) and mean score by state, year and grade."""
    aggregations = {
        "taxa_media": rounded_mean(RATE),
        "taxa_min": F.min(RATE),
        "taxa_max": F.max(RATE),
        "taxa_desvio": rounded_stddev(RATE),
        "media_portugues_media": rounded_mean(SCORE),
    }
    grouped = state_results.filter(in_network(network)).groupBy(STATE, YEAR, GRADE)
    return grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])


def municipal_ranking(
    results: DataFrame, state_codes: DataFrame, network: str = MUNICIPAL_NETWORK
) -> DataFrame:
    """Rank municipal results by rate within each state and year, across all grades.

    Ties share a rank and leave gaps. Results with an unknown state are ranked as a separate group.
    """
    with_state_df = with_state(_filter_by_network(results, network), state_codes)
    return rank_by_percent(with_state_df, [STATE, YEAR], RATE, "ranking_uf")


def goal_comparison(
    state_results: DataFrame,
    national_goals: DataFrame,
    state_goals: DataFrame,
    network: str = ALL_NETWORKS,
) -> DataFrame:
    """Compare each state's yearly mean rate with the national and state 2025 goals set that year.

    The status is based on the national goal. Multiple agreements in a year produce multiple rows.
    """
    rates_df = (
        state_results.filter(in_network(network))
        .groupBy(STATE, YEAR)
        .agg(rounded_mean(RATE).alias("taxa_uf"))
    )
    national_goals_df = _select_prefixed_goals(
        national_goals, [YEAR], "meta_nacional", 2025, 2030
    )
    state_goals_df = _select_prefixed_goals(state_goals, [STATE, YEAR], "meta_uf", 2025)
    return (
        rates_df.join(state_goals_df, [STATE, YEAR], "left")
        .join(national_goals_df, YEAR, "left")
        .withColumns(
            {
                "gap_meta_nacional": difference("taxa_uf", "meta_nacional_2025"),
                "gap_meta_uf": difference("taxa_uf", "meta_uf_2025"),
                "status_meta": goal_status("taxa_uf", "meta_nacional_2025"),
            }
        )
    )
