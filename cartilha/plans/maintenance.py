"""Plans that apply revision batches to the data lake and report the resulting changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from cartilha.analysis import changes
from cartilha.domain import (
    GRADE,
    MUNICIPALITY,
    RATE,
    RECEIVED_AT,
    REVISION_ID,
    SCORE,
    STATE,
    YEAR,
)
from cartilha.entities import ENTITIES, MUNICIPAL_RESULTS, REVISIONS
from cartilha.jobs import bronze, gold, incremental, revisions, silver
from cartilha.operators.frames import create_local_df, union_all
from cartilha.operators.snapshot import snapshot
from cartilha.plans.staging import (
    create_scratch_database,
    create_scratch_lake,
    create_bronze_lake,
    create_gold_lake,
    read_with_lineage,
    trusted,
)
from cartilha.run import Run
from cartilha.scratch import new_scratch_path
from cartilha.sources import catalog
from cartilha.sources.dataset import Dataset
from cartilha.sources.deliveries import Arrival

_RUN_LOG_SCHEMA = {
    "run_no": "int",
    RECEIVED_AT: "timestamp",
    "rows_read": "bigint",
    "rows_pass": "bigint",
    "rows_quarantine": "bigint",
    "rows_stored": "bigint",
}


def reissued_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal history after each batch overwrites its year partitions."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "history")
    history_df, revisions_df = (
        data.rows(entity, spread=True) for entity in (MUNICIPAL_RESULTS, REVISIONS)
    )
    return revisions.overwrite_revised_years(
        history_df, revisions_df, output_path
    ).read(spark)


def quarantine_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table after one silver run per batch.

    Each run overwrites only the partition for its own run date.
    """
    quarantine_table = silver.quarantine_table(
        create_scratch_lake(spark).silver, REVISIONS
    )
    for received_at, batch_df in revisions.batches(
        Dataset(spark, data_dir).rows(REVISIONS)
    ):
        run = Run("silver", received_at)
        bronze_df = bronze.with_lineage(batch_df, REVISIONS, run, lit(run.stamp))
        _, invalid_df = silver.split(bronze_df, REVISIONS, run)
        quarantine_table.replace_partition(invalid_df, run.day)
    return quarantine_table.read(spark).select(
        REVISION_ID,
        silver.RUN_DAY,
        YEAR,
        MUNICIPALITY,
        silver.QUARANTINE_REASON,
        silver.QUARANTINED_AT,
    )


def newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate revisions by record hash, returning the latest version and a version count."""
    columns = [REVISION_ID, RECEIVED_AT, *REVISIONS.key, RATE, SCORE]
    return changes.get_latest_versions(
        Dataset(spark, data_dir).rows(REVISIONS).select(*columns)
    )


def incremental_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver incrementally with a bookmark and return the row counts for each run.

    Runs once on the history, once per batch, then once more with no new data.
    """
    data = Dataset(spark, data_dir)
    lake = create_scratch_lake(spark)
    inbox_path = new_scratch_path(spark, "inbox")
    batches = incremental.write_to_inbox(
        data.rows(REVISIONS, spread=True), RECEIVED_AT, inbox_path
    )
    run = Run("silver")
    initial_load_time = min([run.time, *(batch.time for batch in batches)]) - timedelta(
        days=1
    )
    arrivals = [Arrival(data.path(MUNICIPAL_RESULTS.name), initial_load_time), *batches]

    run_log = []
    for run_no, received_at in enumerate(
        [None, *(batch.time for batch in batches), None]
    ):
        metrics = incremental.route_new_batches(
            spark, arrivals[: run_no + 1], lake.silver, run
        )
        stored_count = (
            silver.pass_table(lake.silver, MUNICIPAL_RESULTS).read(spark).count()
        )
        run_log.append(
            (
                run_no,
                received_at,
                metrics.rows_in,
                metrics.rows_pass,
                metrics.rows_quarantine,
                stored_count,
            )
        )
        run = run.later()
    return create_local_df(spark, run_log, _RUN_LOG_SCHEMA)


def refreshed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking table after overwriting only the revised years, flagged as `refreshed`."""
    data = Dataset(spark, data_dir)
    initial_run = Run("gold")
    lake = create_gold_lake(data, initial_run, [gold.RANKING])
    refresh_run = initial_run.later()
    gold.refresh_ranking(
        trusted(data, REVISIONS), data.state_codes(), lake.gold, refresh_run
    )
    is_refreshed = (col(gold.PROCESSED_AT) == refresh_run.stamp).alias("refreshed")
    ranking_df = gold.gold_table(lake.gold, gold.RANKING).read(spark)
    return ranking_df.select(
        MUNICIPALITY, STATE, YEAR, GRADE, RATE, "ranking_uf", is_refreshed
    )


def discovered_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ranking table, add new year partitions from revisions, and re-register it."""
    data = Dataset(spark, data_dir)
    run = Run("gold")
    view = gold.RANKING
    lake = create_gold_lake(data, run, [view])
    database = create_scratch_database(spark, lake)
    table = gold.gold_table(lake.gold, view)
    table_name = catalog.register_table(spark, database, view.name, table)
    initial_years = [
        int(p.removeprefix(f"{YEAR}="))
        for p in catalog.list_partitions(spark, table_name)
    ]

    new_years_df = trusted(data, REVISIONS).filter(~col(YEAR).isin(initial_years))
    gold.refresh_ranking(new_years_df, data.state_codes(), lake.gold, run.later())
    catalog.register_table(spark, database, view.name, table)
    return (
        spark.table(table_name)
        .groupBy(YEAR)
        .count()
        .select(
            lit(view.name).alias("table_name"),
            format_string(f"{YEAR}=%d", YEAR).alias("partition_name"),
            when(col(YEAR).isin(initial_years), 1).otherwise(2).alias("found_in_pass"),
            col("count").alias("n_rows"),
        )
    )


def merged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every revision batch into the municipal history and return one row per key."""
    data = Dataset(spark, data_dir)
    lake = create_scratch_lake(spark)
    run = Run("merge")
    history_df = read_with_lineage(data, MUNICIPAL_RESULTS, run)
    revisions_df = data.rows(REVISIONS, spread=True)
    merged_df = revisions.merge_revisions(
        history_df, revisions_df, lake.silver, run
    ).read(spark)
    return revisions.with_action(merged_df).select(
        *REVISIONS.key, RATE, SCORE, REVISION_ID, "action"
    )


def revised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that were added, removed or changed rate in each year's latest batch."""
    data = Dataset(spark, data_dir)
    return changes.detect_rate_changes(
        data.rows(MUNICIPAL_RESULTS), data.rows(REVISIONS)
    )


def history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five entities to bronze, partitioned by year, and fingerprint each partition."""
    lake = create_bronze_lake(Dataset(spark, data_dir), Run("bronze"))
    return union_all(
        snapshot(
            bronze.bronze_table(lake.bronze, entity).read(spark), [YEAR], entity.name
        )
        for entity in ENTITIES
    )


def reissue_comparison(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compare each year's latest batch with the history. If `strict`, raise on any mismatch."""
    data = Dataset(spark, data_dir)
    comparison_df = changes.compare_years(
        data.rows(MUNICIPAL_RESULTS), data.rows(REVISIONS), strict
    )
    return comparison_df.drop("hash_negocio_exec1", "hash_negocio_exec2")
