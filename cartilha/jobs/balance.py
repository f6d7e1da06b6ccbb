"""Row count reconciliation: check that every bronze row is in silver as valid or quarantined.

Silver overwrites only the year partitions for which it has valid rows. If a year is reloaded and
all its rows fail validation, the stale rows remain and still appear in gold. No individual run
detects this, but the row counts for that year no longer reconcile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull

from cartilha.domain import YEAR
from cartilha.entities import ENTITIES, Entity
from cartilha.jobs import bronze, reprocess, silver
from cartilha.jobs.lake import Lake
from cartilha.operators.frames import union_labelled
from cartilha.sources import files

_ROW_COUNT_COLUMNS = ("rows_bronze", "rows_pass", "rows_quarantine")


def reconcile_row_counts(
    spark: SparkSession,
    lake: Lake,
    run_date: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Count bronze, valid and quarantined rows per entity and year, and add a `balanced` flag.

    `run_date` is the date of the last silver run. Reprocessed rows remain in the quarantine table
    and are counted only there.
    """
    files.require_folder(spark, lake.root)

    def read_row_years(entity: Entity) -> DataFrame:
        valid_df = reprocess.pass_table_with_origin(lake.silver, entity).read(spark)
        quarantined_df = silver.quarantine_table(lake.silver, entity).read(spark)
        source_dfs = (
            bronze.bronze_table(lake.bronze, entity).read(spark),
            valid_df.filter(isnull(reprocess.ORIGINAL_ID)),
            quarantined_df.filter(col(silver.RUN_DAY) == run_date),
        )
        dfs_by_label = {
            label: df.select(YEAR) for label, df in zip(_ROW_COUNT_COLUMNS, source_dfs)
        }
        return union_labelled(dfs_by_label, "side")

    return (
        union_labelled(
            {entity.name: read_row_years(entity) for entity in entities}, "entity"
        )
        .groupBy("entity", YEAR)
        .agg(
            *[
                count_if(col("side") == label).alias(label)
                for label in _ROW_COUNT_COLUMNS
            ]
        )
        .withColumn("balanced", expr("rows_bronze = rows_pass + rows_quarantine"))
    )
