"""Upsert into a plain partitioned Parquet table."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources import files
from cartilha.sources.table import Table

_STAGED, _PUBLISHED = "staged", "published"


def merge_into(
    table: Table,
    updates: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    still_valid: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert `updates` into the table, reading and writing only the affected partitions.

    `deduplicate` resolves a key's existing row and its updates to a single row. It must collapse
    identical rows without changing them, which makes the merge idempotent. `updates` is evaluated
    twice, so cache it if it is expensive. `still_valid` can filter out existing rows of the
    affected partitions before the merge.

    Partition overwrites aren't atomic and the existing rows have no other copy, so the merged
    partitions are first written in full to a sibling staging directory. A merge interrupted while
    publishing them is completed by the next one. Concurrent writers are not supported.
    """
    spark = updates.sparkSession
    updates = table.project(updates)
    if not table.exists(spark):
        table.replace_partitions(deduplicate(updates))
        return
    complete_merge(spark, table)
    existing_df = still_valid(table.read(spark).filter(table.in_partitions_of(updates)))
    merged_df = table.project(deduplicate(existing_df.unionByName(updates)))
    writer = merged_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(_staging_table(table).path, "overwrite", list(table.partition_by))
    files.write_marker(spark, _marker_path(table), _STAGED)
    complete_merge(spark, table)


def complete_merge(spark: SparkSession, table: Table) -> None:
    """Publish any staged partitions that have not been fully written to the target table."""
    for staging_table in get_unpublished_partitions(spark, table):
        table.replace_partitions(staging_table.read(spark))
        files.write_marker(spark, _marker_path(table), _PUBLISHED)


def get_unpublished_partitions(spark: SparkSession, table: Table) -> list[Table]:
    """Return a list containing the staging table if publishing is incomplete, else an empty list."""
    return (
        [_staging_table(table)]
        if files.read_marker(spark, _marker_path(table)) == _STAGED
        else []
    )


def _staging_table(table: Table) -> Table:
    return replace(table, path=f"{table.path.rstrip('/')}.merge-staging")


def _marker_path(table: Table) -> str:
    return f"{table.path}/_merge_state"
