"""Register data directories as external tables in the Spark catalog."""

import json

from pyspark.sql import SparkSession

from cartilha.functions.columns import quoted, sql_string_literal
from cartilha.operators.frames import to_ddl
from cartilha.sources import files
from cartilha.sources.table import Table


def create_database(
    spark: SparkSession, database: str, path: str | None = None
) -> None:
    """Create a catalog database if it doesn't exist. `path` overrides the default location."""
    location_clause = (
        f"LOCATION {sql_string_literal(files.qualify_path(spark, path))}"
        if path
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")


def register_table(spark: SparkSession, database: str, name: str, table: Table) -> str:
    """Register an external table, recover its partitions and return its qualified name.

    No data is copied. The call is idempotent; repeat it to pick up newly written partitions.
    Raises ValueError if the name is already registered with a different location.
    """
    full_name = f"{quoted(database)}.{quoted(name)}"
    location = files.qualify_path(spark, table.path)
    create_database(spark, database)
    if spark.catalog.tableExists(full_name):
        description = spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").first()[0]
        existing_location = files.qualify_path(
            spark, json.loads(description)["location"]
        )
        if existing_location != location:
            raise ValueError(
                f"{full_name} already stands for {existing_location}, not {location}"
            )
    else:
        _create_table(spark, full_name, table, location)
    spark.catalog.recoverPartitions(full_name)
    return full_name


def _create_table(
    spark: SparkSession, full_name: str, table: Table, location: str
) -> None:
    """Create an external table. Spark discards the declared schema and partitioning of a table over
    streaming sink output, so such a table is created over `_spark_metadata` and then repointed.
    """
    files.make_folder(spark, location)
    metadata_dir = f"{location}/_spark_metadata"
    is_stream_output = files.exists(spark, metadata_dir)
    spark.sql(
        f"CREATE TABLE {full_name} ({to_ddl(table.schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))}) "
        f"LOCATION {sql_string_literal(metadata_dir if is_stream_output else location)}"
    )
    if is_stream_output:
        spark.sql(
            f"ALTER TABLE {full_name} SET LOCATION {sql_string_literal(location)}"
        )


def list_partitions(spark: SparkSession, full_name: str) -> list[str]:
    """List the partitions currently registered in the catalog, such as 'ano=2024'."""
    return [
        row.partition for row in spark.sql(f"SHOW PARTITIONS {full_name}").collect()
    ]
