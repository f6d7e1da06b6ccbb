"""Plans for data profiling and exploratory analysis of a dataset's raw entities."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.analysis import exploration, study
from cartilha.analysis.validation import MANDATORY_COLUMNS
from cartilha.analysis.yearly import latest_year
from cartilha.domain import GRADE, MUNICIPALITY, NETWORK, RATE, SCORE, YEAR
from cartilha.entities import (
    ENTITIES,
    MUNICIPAL_GOALS,
    MUNICIPAL_RESULTS,
    STATE_GOALS,
    STATE_RESULTS,
)
from cartilha.functions.numbers import is_percent
from cartilha.operators import distribution, profile
from cartilha.operators.frames import union_labelled
from cartilha.sources.dataset import Dataset


def _profile_entities(
    data: Dataset, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_labelled(
        {name: profile_fn(df) for name, df in data.entities().items()}, "entity"
    )


def _read_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).rows(MUNICIPAL_RESULTS)


def entity_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and columns of each entity."""
    return _profile_entities(Dataset(spark, data_dir), profile.shape)


def null_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's columns that contain nulls, highest null count first."""
    return _profile_entities(Dataset(spark, data_dir), profile.null_profile)


def covered_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years each entity covers, including out-of-range values."""
    return _profile_entities(
        Dataset(spark, data_dir), lambda df: profile.coverage(df, YEAR, "anos")
    )


def territory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of municipalities or states in each entity."""
    data = Dataset(spark, data_dir)
    territory_entities = [entity for entity in ENTITIES if entity.territory]
    count_dfs = {
        e.name: profile.distinct_count(data.rows(e), e.territory)
        for e in territory_entities
    }
    return union_labelled(count_dfs, "entity")


def missing_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values and rows missing a mandatory value in the municipal results."""
    return profile.count_nulls(
        _read_municipal_results(spark, data_dir),
        rows_without_rate=[RATE],
        rows_without_id=[MUNICIPALITY],
        linhas_com_nulos=MANDATORY_COLUMNS,
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for network, grade and year in the municipal results."""
    return profile.value_counts(
        _read_municipal_results(spark, data_dir), [NETWORK, GRADE, YEAR]
    )


def result_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for the municipal rate and test score."""
    return distribution.describe(
        _read_municipal_results(spark, data_dir), [RATE, SCORE]
    )


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 40-bin histogram of the municipal rates within 0 to 100."""
    return distribution.histogram(
        _read_municipal_results(spark, data_dir).filter(is_percent(RATE)), RATE
    )


def rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve to overlay on the rate histogram."""
    density_df = distribution.density_curve(
        _read_municipal_results(spark, data_dir).filter(is_percent(RATE)), RATE
    )
    return density_df.withColumnRenamed("value", "rate")


def rate_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the municipal rate by grade."""
    return distribution.box_plot(_read_municipal_results(spark, data_dir), GRADE, RATE)


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipal network results by risk class."""
    return exploration.risk_counts(_read_municipal_results(spark, data_dir))


def state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by the mean rate of their municipal networks."""
    data = Dataset(spark, data_dir)
    return exploration.state_means(data.rows(MUNICIPAL_RESULTS), data.state_codes())


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot state rates to one column per year, ordered by overall change."""
    return exploration.state_changes(Dataset(spark, data_dir).rows(STATE_RESULTS))


def states_against_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's latest result with its 2025 goal."""
    data = Dataset(spark, data_dir)
    return exploration.compare_states_to_goal(
        data.rows(STATE_RESULTS), data.rows(STATE_GOALS)
    )


def results_with_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join municipal results from all years to each municipality's current 2025 goal."""
    data = Dataset(spark, data_dir)
    return exploration.compare_results_to_goal(
        data.rows(MUNICIPAL_RESULTS), data.rows(MUNICIPAL_GOALS)
    )


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest year's municipal results that already meet their 2025 goal."""
    data = Dataset(spark, data_dir)
    results_df = data.rows(MUNICIPAL_RESULTS)
    goals_df = data.rows(MUNICIPAL_GOALS)
    year = latest_year(data.rows(STATE_RESULTS))
    return exploration.compute_goal_attainment(results_df, goals_df, year)


def exploratory_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory study and return (section, subject, metric, value) rows."""
    data = Dataset(spark, data_dir)
    return study.run_exploratory_study(data.entities(), data.state_codes())
