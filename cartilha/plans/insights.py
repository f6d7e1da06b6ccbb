"""Plans that run analyses and models on a dataset's validated rows."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analysis import goals, inequality
from cartilha.analysis.yearly import get_yearly_rates
from cartilha.domain import MUNICIPALITY, YEAR
from cartilha.entities import (
    MUNICIPAL_GOALS,
    MUNICIPAL_RESULTS,
    STATE_GOALS,
    STATE_RESULTS,
)
from cartilha.models import clusters, features, forecast, goal_risk, program_effect
from cartilha.plans.staging import trusted
from cartilha.scratch import new_scratch_path
from cartilha.sources.dataset import Dataset
from cartilha.sources.table import overwrite_year_partitions
from cartilha.streaming.payload import filter_valid_measurements

# Holdout year for backtesting: the latest year with official results.
TEST_YEAR = 2025


def _load_yearly_rates(data: Dataset) -> DataFrame:
    return get_yearly_rates(trusted(data, MUNICIPAL_RESULTS))


def yearly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's yearly goals with its results for the same years."""
    data = Dataset(spark, data_dir)
    return goals.goal_trajectory(
        trusted(data, MUNICIPAL_RESULTS), trusted(data, MUNICIPAL_GOALS)
    )


def revised_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal goals that a later agreement raised or lowered."""
    return goals.goal_revisions(trusted(Dataset(spark, data_dir), MUNICIPAL_GOALS))


def state_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states that are below their goals and compute the yearly gain needed through 2030."""
    data = Dataset(spark, data_dir)
    return goals.state_progress(
        trusted(data, STATE_RESULTS), trusted(data, STATE_GOALS)
    )


def trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each municipality's trend to 2030 and compare it with that year's goal."""
    data = Dataset(spark, data_dir)
    results_df = trusted(data, MUNICIPAL_RESULTS)
    goals_df = trusted(data, MUNICIPAL_GOALS)
    return goals.project_rates_to_2030(results_df, goals_df)


def rate_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly inequality metrics for municipal rates, per state and nationwide."""
    data = Dataset(spark, data_dir)
    return inequality.dispersion(trusted(data, MUNICIPAL_RESULTS), data.state_codes())


def weakest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten municipalities per state and year, with consecutive critical years."""
    data = Dataset(spark, data_dir)
    return inequality.find_lowest_ranked_municipalities(
        trusted(data, MUNICIPAL_RESULTS), data.state_codes()
    )


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each municipality's rate and rank."""
    data = Dataset(spark, data_dir)
    return inequality.yearly_change(
        trusted(data, MUNICIPAL_RESULTS), data.state_codes()
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipalities by year-over-year risk class transition."""
    return inequality.risk_transitions(
        trusted(Dataset(spark, data_dir), MUNICIPAL_RESULTS)
    )


def network_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state and private school rates with municipal ones in the same municipality."""
    data = Dataset(spark, data_dir)
    return inequality.network_gaps(trusted(data, MUNICIPAL_RESULTS), data.state_codes())


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, with one row per municipality and year."""
    data = Dataset(spark, data_dir)
    features_df = features.build_feature_table(
        _load_yearly_rates(data), data.context(), data.state_codes()
    )
    return overwrite_year_partitions(
        features_df, new_scratch_path(spark, "features")
    ).read(spark)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's 2025 rate from prior years and compare it with the actual."""
    data = Dataset(spark, data_dir)
    return forecast.backtest_forecast(
        _load_yearly_rates(data), data.context(), TEST_YEAR
    )


def goal_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's risk of missing its 2025 goal as of 2024, with the outcome."""
    data = Dataset(spark, data_dir)
    goals_df = trusted(data, MUNICIPAL_GOALS)
    return goal_risk.backtest_goal_risk(
        _load_yearly_rates(data), goals_df, data.context(), TEST_YEAR
    )


def final_goal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each municipality's risk of missing its 2030 goal from official and streamed rates."""
    data = Dataset(spark, data_dir)
    measurements_df = filter_valid_measurements(data.messages(spread=True))
    goals_df = trusted(data, MUNICIPAL_GOALS)
    return goal_risk.final_goal_risk(
        _load_yearly_rates(data), measurements_df, goals_df, data.context()
    )


def vulnerability_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign municipality-years to four vulnerability clusters and write the cluster profiles."""
    data = Dataset(spark, data_dir)
    points_df = clusters.build_vulnerability_points(
        data.rows(MUNICIPAL_RESULTS), data.rows(MUNICIPAL_GOALS)
    )
    clustered_df = clusters.cluster_points(points_df)
    clusters.cluster_profiles(clustered_df).write.parquet(
        new_scratch_path(spark, "cluster_profiles")
    )
    return clustered_df.select(MUNICIPALITY, YEAR, "rate", "gap", "cluster_no")


def program_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the support program's effect on rates for each year after joining."""
    data = Dataset(spark, data_dir)
    return program_effect.estimate_program_effects(
        _load_yearly_rates(data), data.context()
    )
