"""Incremental silver load: a bookmark limits each run to unprocessed batches.

Batches land in an inbox as Parquet, in folders named `batch=<arrival time>`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartilha.entities import MUNICIPAL_RESULTS, Entity
from cartilha.jobs import silver
from cartilha.jobs.bronze import with_lineage
from cartilha.jobs.silver import BATCH
from cartilha.run import Run
from cartilha.sources import files
from cartilha.sources.deliveries import Arrival, arrival_label, list_arrivals
from cartilha.sources.parquet import read_parquet, repartition_if_small
from cartilha.sources.table import Table


def write_to_inbox(
    df: DataFrame, received_at_col: str, inbox_folder: str
) -> list[Arrival]:
    """Write rows to the inbox in one pass, partitioned by arrival time; return all inbox batches."""
    batched_df = df.withColumn(BATCH, arrival_label(received_at_col))
    Table(inbox_folder, dict(batched_df.dtypes), (BATCH,)).replace_partitions(
        batched_df
    )
    return list_arrivals(df.sparkSession, inbox_folder, BATCH)


class Bookmark:
    """Persistent record of a source's processed batches, stored as one marker file per batch."""

    def __init__(self, spark: SparkSession, folder: str, source: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/bookmarks/{source}"

    def finished(self) -> set[str]:
        """Return the names of the processed batches."""
        return set(files.glob_names(self._spark, f"{self._folder}/*"))

    def record(self, batch: str, run: Run) -> None:
        """Mark the named batch as processed by `run`."""
        files.write_marker(self._spark, f"{self._folder}/{batch}", run.stamp)


def route_new_batches(
    spark: SparkSession,
    batches: Sequence[Arrival],
    silver_folder: str,
    run: Run,
    entity: Entity = MUNICIPAL_RESULTS,
) -> silver.RoutingCounts:
    """Route the unprocessed `batches` in order and return their total row counts.

    A batch's valid rows overwrite their year partitions. The batch is bookmarked only after both
    writes succeed, and both overwrite rather than append, so an interrupted batch is safe to retry.
    """
    bookmark = Bookmark(spark, silver_folder, entity.name)
    processed = bookmark.finished()
    rows_pass = rows_quarantine = 0
    for batch in [batch for batch in batches if batch.label not in processed]:
        df = repartition_if_small(
            read_parquet(spark, batch.folder, entity.schema), batch.folder
        )
        bronze_df = with_lineage(df, entity, run, lit(f"{BATCH}={batch.label}"))
        counts = silver.route(bronze_df, entity, silver_folder, run, batch.label)
        bookmark.record(batch.label, run)
        rows_pass += counts.rows_pass
        rows_quarantine += counts.rows_quarantine
    return silver.RoutingCounts(entity.name, rows_pass, rows_quarantine)


def run_incremental(
    spark: SparkSession,
    inbox_folder: str,
    silver_folder: str,
    run: Run,
    entity: Entity = MUNICIPAL_RESULTS,
) -> silver.RoutingCounts:
    """Route unprocessed inbox batches that arrived at or before the run time, oldest first."""
    files.require_folder(spark, inbox_folder)
    batches = [
        b for b in list_arrivals(spark, inbox_folder, BATCH) if b.time <= run.time
    ]
    return route_new_batches(spark, batches, silver_folder, run, entity)
