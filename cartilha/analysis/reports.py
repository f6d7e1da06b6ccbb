"""Standard reports, each built from a single gold view or from landed stream data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, rank

from cartilha.analysis.yearly import latest_year
from cartilha.domain import GRADE, MUNICIPALITY, RATE, RISK, STATE, YEAR
from cartilha.functions.numbers import rounded_mean
from cartilha.operators.frames import with_row_number


def top_municipalities(
    ranking: DataFrame, year: int | None = None, places: int = 10, max_lines: int = 300
) -> DataFrame:
    """Return the top `places` municipalities per state, including ties, up to `max_lines` rows.

    Filters to one `year` (default: the latest), so only that partition of a stored ranking is read.
    """
    year = year or latest_year(ranking)
    order_cols = [asc_nulls_last(STATE), "ranking_uf", MUNICIPALITY]
    columns = [STATE, MUNICIPALITY, RATE, "ranking_uf"]
    top_ranked = ranking.filter(
        (col(YEAR) == year) & (col("ranking_uf") <= places)
    ).select(*columns)
    return with_row_number(
        top_ranked.orderBy(*order_cols).limit(max_lines), *order_cols
    ).select("row_no", *columns)


def trend_report(trend: DataFrame) -> DataFrame:
    """Return each state's yearly rate statistics, numbered in order of state, year and grade."""
    key_cols = [STATE, YEAR, GRADE]
    metric_cols = ["taxa_media", "taxa_min", "taxa_max", "taxa_desvio"]
    return with_row_number(trend, *map(asc_nulls_last, key_cols)).select(
        "row_no", *key_cols, *metric_cols
    )


def goal_status_report(gaps: DataFrame) -> DataFrame:
    """Return the result count and mean gap per year and 2025 goal status."""
    return (
        gaps.groupBy(YEAR, "status_meta_2025")
        .agg(
            count("*").alias("municipios"),
            rounded_mean("gap_meta_2025").alias("gap_medio"),
        )
        .orderBy(YEAR, "status_meta_2025")
    )


def comparison_report(comparison: DataFrame) -> DataFrame:
    """Return state rates and goals, ranked by year and ascending rate; ties share a `place`.

    The unpartitioned window runs in one task, which is fine for a few rows per state and year.
    """
    rank_window = Window.orderBy(YEAR, asc_nulls_last("taxa_uf"))
    return comparison.select(
        rank().over(rank_window).alias("place"),
        STATE,
        YEAR,
        "taxa_uf",
        "meta_nacional_2025",
        "meta_uf_2025",
        "gap_meta_nacional",
        "gap_meta_uf",
        "status_meta",
    )


def stream_risk_report(landed_messages: DataFrame) -> DataFrame:
    """Return the landed message count and mean rate per risk class, most frequent first."""
    return (
        landed_messages.groupBy(RISK)
        .agg(count("*").alias("eventos"), rounded_mean(RATE).alias("taxa_media"))
        .orderBy(desc("eventos"), RISK)
    )
