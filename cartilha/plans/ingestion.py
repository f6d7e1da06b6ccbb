"""Plans that ingest archived CSV deliveries into the data lake."""

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, input_file_name, lag, lit

from cartilha.analysis.reports import goal_status_report
from cartilha.domain import REACHED, YEAR
from cartilha.entities import ENTITIES, MUNICIPAL_GOALS, MUNICIPAL_RESULTS, Entity
from cartilha.jobs import bronze, gold
from cartilha.jobs.lake import (
    LAYERS,
    Lake,
    LakeRun,
    prove_idempotent,
    run_lake,
    update_lake,
)
from cartilha.operators.frames import create_local_df, union_all
from cartilha.plans.staging import create_scratch_database, create_scratch_lake
from cartilha.run import Run
from cartilha.scratch import materialize, new_scratch_path
from cartilha.sources.dataset import Dataset
from cartilha.sources.deliveries import (
    list_deliveries,
    read_delivered,
    restore_deliveries,
)
from cartilha.sources.table import Table

_SUMMARY_SCHEMA = {
    "delivered_at": "timestamp",
    "entity": "string",
    "rows_read": "bigint",
    "critical_failed": "int",
    "status": "string",
}


def _create_raw_folder(data: Dataset, entities: Sequence[Entity] = ENTITIES) -> str:
    """Restore all archived deliveries of `entities` to a new raw folder and return its path."""
    raw_folder = new_scratch_path(data.spark, "raw")
    restore_deliveries(data.csv_lines(), raw_folder, entities)
    return raw_folder


def _run_all_layers(data: Dataset) -> LakeRun:
    spark = data.spark
    lake = create_scratch_lake(data.spark)
    database = create_scratch_database(spark, lake)
    return run_lake(
        spark,
        _create_raw_folder(data),
        lake.root,
        Run("lake"),
        database,
        data.state_codes(),
    )


def _summarise_year_partitions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the row count, goal-reached count and first file path of each year partition."""

    def read_partition_rows(table: Table) -> DataFrame:
        status_column = next(
            (name for name in table.schema if name.startswith("status_meta")), None
        )
        goal_reached = (
            col(status_column).eqNullSafe(REACHED) if status_column else lit(None)
        )
        return table.read(spark).select(
            concat(lit(f"{lake.name_of(table)}/{YEAR}="), YEAR).alias("particao"),
            goal_reached.cast("int").alias("reached"),
            input_file_name().alias("file"),
        )

    tables = [
        t for layer in LAYERS for t in lake.tables(layer) if t.partition_by == (YEAR,)
    ]
    by_partition = union_all(map(read_partition_rows, tables)).groupBy("particao")
    count_exprs = [count("*").alias("n_rows"), F.sum("reached").alias("n_reached")]
    return by_partition.agg(*count_exprs, F.min("file").alias("file"))


def typed_goal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered municipal goal files, applying the schema but no quality checks."""
    raw_folder = _create_raw_folder(Dataset(spark, data_dir), [MUNICIPAL_GOALS])
    schema = {
        "delivered_at": "timestamp",
        "file_name": "string",
        **MUNICIPAL_GOALS.schema,
    }
    delivery_dfs = [create_local_df(spark, [], schema)]
    for delivery in list_deliveries(spark, raw_folder):
        df = read_delivered(spark, delivery.folder, MUNICIPAL_GOALS)
        delivery_dfs.append(df.withColumn("delivered_at", lit(delivery.time)))
    return union_all(delivery_dfs)


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries and report which entities were written, rejected or skipped."""
    raw_folder = _create_raw_folder(Dataset(spark, data_dir))
    summary = bronze.run_bronze(
        spark, raw_folder, create_scratch_lake(spark).bronze, Run("bronze")
    )
    return create_local_df(
        spark, map(attrgetter(*_SUMMARY_SCHEMA), summary), _SUMMARY_SCHEMA
    )


def municipal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze municipal results, keeping the latest accepted delivery for each year."""
    raw_folder = _create_raw_folder(Dataset(spark, data_dir), [MUNICIPAL_RESULTS])
    lake = create_scratch_lake(spark)
    bronze.run_bronze(
        spark, raw_folder, lake.bronze, Run("bronze"), [MUNICIPAL_RESULTS]
    )
    return bronze.bronze_table(lake.bronze, MUNICIPAL_RESULTS).read(spark)


def bronze_rerun_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify idempotency by ingesting all deliveries twice and comparing the bronze partitions."""
    raw_folder = _create_raw_folder(Dataset(spark, data_dir))
    lake = create_scratch_lake(spark)

    def ingest_all(run: Run) -> None:
        for delivery in list_deliveries(spark, raw_folder):
            bronze.ingest(spark, delivery.folder, lake.bronze, run)

    return prove_idempotent(spark, lake, "bronze", ingest_all, Run("bronze"))


def goal_status_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and report the goal status from the catalog."""
    lake_run = _run_all_layers(Dataset(spark, data_dir))
    return goal_status_report(lake_run.tables[gold.GOAL_GAPS.name])


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and count the rows each layer wrote and excluded."""
    return _run_all_layers(Dataset(spark, data_dir)).summary(spark)


def bookmarked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a lake incrementally and summarise its partitions after every run.

    Runs once per delivery, then once more with no new data. A partition is flagged as
    `rewritten` if its files differ from those of the previous run.
    """
    data = Dataset(spark, data_dir)
    lake = create_scratch_lake(spark)
    raw_folder = _create_raw_folder(data)
    database = create_scratch_database(spark, lake)
    state_codes = data.state_codes()
    delivery_times = (
        data.csv_lines().select("delivered_at").distinct().toArrow().column(0)
    )
    runs = [Run("lake", time) for time in sorted(delivery_times.to_pylist())]
    summary_dfs = []
    for run_no, run in enumerate(
        [*runs, runs[-1].later() if runs else Run("lake")], start=1
    ):
        update_lake(spark, raw_folder, lake.root, run, database, state_codes)
        summary_dfs.append(
            materialize(
                _summarise_year_partitions(spark, lake).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
        )
    previous_file = lag("file").over(Window.partitionBy("particao").orderBy("run_no"))
    is_rewritten = ~col("file").eqNullSafe(previous_file)
    return union_all(summary_dfs).withColumn("rewritten", is_rewritten).drop("file")
