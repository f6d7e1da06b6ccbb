"""Gold-layer views, validation checks and reports for a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cartilha.analysis import reports, validation
from cartilha.domain import YEAR
from cartilha.jobs import gold
from cartilha.jobs.lake import prove_idempotent
from cartilha.operators.frames import union_labelled
from cartilha.plans.staging import (
    create_scratch_database,
    create_gold_lake,
    create_silver_lake,
)
from cartilha.run import Run
from cartilha.sources.dataset import Dataset


def _build_and_read_gold_views(
    spark: SparkSession, data_dir: str, *views: gold.View
) -> list[DataFrame]:
    lake = create_gold_lake(Dataset(spark, data_dir), Run("gold"), views)
    return [
        gold.gold_table(lake.gold, view).read(spark).select(*view.schema)
        for view in views
    ]


def _build_and_register_gold_views(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    lake = create_gold_lake(Dataset(spark, data_dir), Run("gold"))
    return gold.register_views(spark, lake.gold, create_scratch_database(spark, lake))


def goal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and read the view comparing each municipal network with its 2025 goal."""
    return _build_and_read_gold_views(spark, data_dir, gold.GOAL_GAPS)[0]


def state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and read the literacy rate time series per state, year and grade."""
    return _build_and_read_gold_views(spark, data_dir, gold.STATE_TREND)[0]


def municipal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and read the ranking of municipalities within each state and year."""
    return _build_and_read_gold_views(spark, data_dir, gold.RANKING)[0]


def goal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and read the view comparing state rates with national and state goals."""
    return _build_and_read_gold_views(spark, data_dir, gold.GOAL_COMPARISON)[0]


def gold_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on the silver tables and count the rows written per view and year."""
    dataset = Dataset(spark, data_dir)
    run = Run("gold")
    lake = create_silver_lake(dataset, run)
    gold.run_gold(spark, lake.silver, lake.gold, run, dataset.state_codes())
    years_by_view = {
        v.name: gold.gold_table(lake.gold, v).read(spark).select(YEAR)
        for v in gold.VIEWS
    }
    partitions = union_labelled(years_by_view, "view_name").groupBy("view_name", YEAR)
    return partitions.agg(count("*").alias("n_rows"))


def gold_rerun_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by comparing partitions across two gold runs on the same silver data."""
    dataset = Dataset(spark, data_dir)
    first_run = Run("gold")
    lake = create_silver_lake(dataset, first_run)
    state_codes_df = dataset.state_codes()

    def run_gold_job(run: Run) -> None:
        gold.run_gold(spark, lake.silver, lake.gold, run, state_codes_df)

    return prove_idempotent(spark, lake, "gold", run_gold_job, first_run)


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail result of every post-load check on the registered gold tables."""
    return gold.validate_views(_build_and_register_gold_views(spark, data_dir))


def view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each registered gold table."""
    return validation.count_rows_by_table(
        _build_and_register_gold_views(spark, data_dir), "visao", "linhas"
    )


def duplicate_gap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the gap view, caused by duplicate results or goals."""
    return validation.duplicate_keys(goal_gaps(spark, data_dir))


def incomplete_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gap view rows with nulls in required columns; silver should filter these out."""
    incomplete_df = validation.find_incomplete_rows(goal_gaps(spark, data_dir))
    return incomplete_df.agg(count("*").alias("linhas_com_nulos"))


def malformed_gap_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seven-character municipality IDs in the gap view that contain non-digits."""
    return validation.find_malformed_ids(goal_gaps(spark, data_dir))


def impossible_gap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gap view rows with a rate outside [0, 100]; silver should filter these out."""
    return validation.find_out_of_range_rates(goal_gaps(spark, data_dir))


def uncovered_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states in the ranking that are missing from the time series for the same year."""
    return validation.find_states_missing_from_trend(
        *_build_and_read_gold_views(spark, data_dir, gold.RANKING, gold.STATE_TREND)
    )


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities per state, reading only the 2024 partition."""
    return reports.top_municipalities(municipal_ranking(spark, data_dir), year=2024)


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted report of each state's literacy rate by year."""
    return reports.trend_report(state_trend(spark, data_dir))


def goal_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean gap of results that met or missed the 2025 goal, per year."""
    return reports.goal_status_report(goal_gaps(spark, data_dir))


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare states with their goals, ordered by ascending rate within each year."""
    return reports.comparison_report(goal_comparison(spark, data_dir))
