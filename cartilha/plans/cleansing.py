"""Silver layer plans that use a dataset's five entities as the bronze history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cartilha.domain import (
    GOALS,
    LEVEL_SHARES,
    NETWORK,
    NETWORK_LABEL,
    PARTICIPATION,
    RATE,
    SCORE,
    YEAR,
)
from cartilha.entities import (
    MUNICIPAL_GOALS,
    MUNICIPAL_RESULTS,
    NATIONAL_GOALS,
    STATE_GOALS,
    STATE_RESULTS,
    Entity,
)
from cartilha.functions.hashing import RECORD_HASH
from cartilha.functions.numbers import percentage
from cartilha.jobs import balance, reprocess, silver
from cartilha.jobs.lake import Lake, prove_idempotent
from cartilha.operators.frames import create_local_df, union_all, union_labelled
from cartilha.operators.rules import PASSED_COLUMN
from cartilha.plans.staging import (
    create_scratch_lake,
    create_bronze_lake,
    create_silver_lake,
    read_with_lineage,
)
from cartilha.run import Run
from cartilha.session import map_concurrently
from cartilha.sources.dataset import Dataset

_SUMMARY_SCHEMA = {
    "entity": "string",
    "rows_in": "bigint",
    "rows_pass": "bigint",
    "rows_quarantine": "bigint",
}

# A fixed morning timestamp keeps the quarantine partition name stable across idempotency checks.
_PROOF_TIME = datetime(2027, 1, 4, 9)


def _flag_columns(entity: Entity) -> list[str]:
    return [rule.flag for rule in entity.rules]


def _run_silver_and_read(
    data: Dataset, entity: Entity, lake: Lake, run: Run
) -> DataFrame:
    silver.route(read_with_lineage(data, entity, run), entity, lake.silver, run)
    table_getters = (silver.pass_table, silver.quarantine_table)
    return union_all(
        get_table(lake.silver, entity).read(data.spark) for get_table in table_getters
    )


def routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return the passed and quarantined row counts per entity."""
    run = Run("silver")
    lake = create_bronze_lake(Dataset(spark, data_dir), run)
    results = silver.run_silver(spark, lake.bronze, lake.silver, run)
    rows = [
        (result.entity, result.rows_in, result.rows_pass, result.rows_quarantine)
        for result in results
    ]
    pass_pct = coalesce(percentage("rows_pass", "rows_in"), lit(0.0))
    return create_local_df(spark, rows, _SUMMARY_SCHEMA).withColumn(
        "pass_pct", pass_pct
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and reconcile its stored row counts with bronze for each year."""
    run = Run("silver")
    lake = create_bronze_lake(Dataset(spark, data_dir), run)
    silver.run_silver(spark, lake.bronze, lake.silver, run)
    return balance.reconcile_row_counts(spark, lake, run.day)


def passed_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded and rounded municipal results that pass every rule."""
    lake = create_silver_lake(
        Dataset(spark, data_dir), Run("silver"), [MUNICIPAL_RESULTS]
    )
    columns = [
        *MUNICIPAL_RESULTS.key,
        NETWORK_LABEL,
        RATE,
        SCORE,
        *LEVEL_SHARES,
        RECORD_HASH,
    ]
    return (
        silver.pass_table(lake.silver, MUNICIPAL_RESULTS).read(spark).select(*columns)
    )


def quarantined_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal results that fail a rule, with their flags and quarantine reasons."""
    entity, run = MUNICIPAL_RESULTS, Run("silver")
    _, failed_df = silver.split(
        read_with_lineage(Dataset(spark, data_dir), entity, run), entity, run
    )
    quarantine = silver.quarantine_table(create_scratch_lake(spark).silver, entity)
    quarantine.replace_partition(failed_df, run.day)
    columns = [
        *entity.key,
        NETWORK_LABEL,
        RATE,
        SCORE,
        *_flag_columns(entity),
        silver.QUARANTINE_REASON,
    ]
    return quarantine.read(spark).select(*columns)


def flagged_state_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver state results. An invalid rate is flagged but doesn't quarantine a row."""
    entity = STATE_RESULTS
    df = _run_silver_and_read(
        Dataset(spark, data_dir), entity, create_scratch_lake(spark), Run("silver")
    )
    return df.select(
        *entity.key,
        NETWORK_LABEL,
        RATE,
        SCORE,
        *_flag_columns(entity),
        PASSED_COLUMN,
        silver.QUARANTINE_REASON
    )


def flagged_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver national, state and municipal goals, with flags and quarantine reasons."""
    data = Dataset(spark, data_dir)
    lake = create_scratch_lake(spark)
    run = Run("silver")
    entities = (NATIONAL_GOALS, STATE_GOALS, MUNICIPAL_GOALS)

    def process_entity(entity: Entity) -> DataFrame:
        territory = (
            col(entity.territory) if entity.territory else lit(None).cast("string")
        )
        metric_cols = [RATE, *GOALS.values(), PARTICIPATION]
        quality_cols = [*_flag_columns(entity), PASSED_COLUMN, silver.QUARANTINE_REASON]
        df = _run_silver_and_read(data, entity, lake, run)
        return df.select(
            YEAR, territory.alias("territory"), NETWORK, *metric_cols, *quality_cols
        )

    goal_dfs = map_concurrently(spark, process_entity, entities)
    return union_labelled(
        {entity.name: df for entity, df in zip(entities, goal_dfs)}, "entity"
    )


def silver_rerun_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by running silver twice on the same day and comparing every partition."""
    first_run = Run("silver", _PROOF_TIME)
    lake = create_bronze_lake(Dataset(spark, data_dir), first_run)

    def run_job(run: Run) -> None:
        silver.run_silver(spark, lake.bronze, lake.silver, run)

    return prove_idempotent(spark, lake, "silver", run_job, first_run)


def reprocessed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the IDs of quarantined municipal results and report which rows were released."""
    entity = MUNICIPAL_RESULTS
    lake = create_scratch_lake(spark)
    run = Run("silver")
    silver.route(
        read_with_lineage(Dataset(spark, data_dir), entity, run),
        entity,
        lake.silver,
        run,
    )
    outcomes_df = reprocess.reprocess_quarantine(
        spark, lake.silver, run.day, run.later()
    )
    original_id = col(reprocess.ORIGINAL_ID).alias("original_id")
    return outcomes_df.select(original_id, *entity.key, RATE, "outcome")
