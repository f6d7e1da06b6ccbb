"""Helpers for staging a dataset's tables in a scratch lake at the layer a plan reads from."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartilha.entities import ENTITIES, Entity
from cartilha.jobs import bronze, gold, silver
from cartilha.jobs.lake import Lake
from cartilha.run import Run
from cartilha.scratch import new_scratch_path, unique_name
from cartilha.session import map_concurrently
from cartilha.sources import catalog
from cartilha.sources.dataset import Dataset


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(new_scratch_path(spark, "lake"))


def create_scratch_database(spark: SparkSession, lake: Lake) -> str:
    """Create a catalog database for a scratch lake and return its name."""
    database = unique_name("lake")
    catalog.create_database(spark, database, lake.root)
    return database


def trusted(data: Dataset, entity: Entity) -> DataFrame:
    """Read an entity directly from the dataset and return the rows that pass silver validation."""
    return silver.get_valid_rows(data.rows(entity), entity)


def read_with_lineage(data: Dataset, entity: Entity, run: Run) -> DataFrame:
    """Read an entity directly from the dataset and add the bronze lineage columns."""
    raw_df = data.rows(entity, spread=True)
    return bronze.with_lineage(raw_df, entity, run, lit(f"{entity.name}.parquet"))


def create_bronze_lake(data: Dataset, run: Run) -> Lake:
    """Create a scratch lake and load all five entities into bronze history without validation."""
    lake = create_scratch_lake(data.spark)

    def write_bronze_table(entity: Entity) -> None:
        bronze.bronze_table(lake.bronze, entity).replace_partitions(
            read_with_lineage(data, entity, run)
        )

    map_concurrently(data.spark, write_bronze_table, ENTITIES)
    return lake


def create_silver_lake(
    data: Dataset, run: Run, entities: Sequence[Entity] = ENTITIES
) -> Lake:
    """Create a scratch lake and load the given entities' valid rows into silver."""
    lake = create_scratch_lake(data.spark)

    def write_silver_table(entity: Entity) -> None:
        valid_df, _ = silver.split(read_with_lineage(data, entity, run), entity, run)
        silver.pass_table(lake.silver, entity).replace_partitions(valid_df)

    map_concurrently(data.spark, write_silver_table, entities)
    return lake


def create_gold_lake(
    data: Dataset, run: Run, views: Sequence[gold.View] = gold.VIEWS
) -> Lake:
    """Create a scratch lake containing only the given gold views."""
    lake = create_scratch_lake(data.spark)
    gold.build_views(partial(trusted, data), data.state_codes(), lake.gold, run, views)
    return lake
