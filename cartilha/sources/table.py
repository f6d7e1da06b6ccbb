"""A Hive-partitioned Parquet table with an explicit schema."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, struct

from cartilha.domain import YEAR
from cartilha.functions.columns import quoted
from cartilha.operators.frames import Schema, to_ddl, create_local_df
from cartilha.sources import files
from cartilha.sources.parquet import read_parquet


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by its path, schema and partition columns.

    Every write returns the number of rows written, counted during the write itself.
    """

    path: str
    schema: Schema
    partition_by: tuple[str, ...] = (YEAR,)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table directory exists."""
        return files.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all partitions with the declared schema. A table with no files reads as empty."""
        if not self.exists(spark):
            return create_local_df(spark, [], self.schema)
        return self.project(read_parquet(spark, self.path, self.schema))

    def read_partitions(
        self, spark: SparkSession, values: Collection[str | int]
    ) -> DataFrame:
        """Read the given partitions without listing the others, skipping any that don't exist."""
        paths = [self.partition_path(value) for value in values]
        return self.read_paths(
            spark, [path for path in paths if files.exists(spark, path)]
        )

    def read_paths(self, spark: SparkSession, paths: Collection[str]) -> DataFrame:
        """Read the given files or directories of the table."""
        if not paths:
            return create_local_df(spark, [], self.schema)
        reader = spark.read.schema(to_ddl(self.schema)).option("basePath", self.path)
        return self.project(reader.parquet(*paths))

    def project(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df`, in schema order."""
        return df.selectExpr(*map(quoted, self.schema))

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Build a filter that prunes a scan to the partitions in `df`, including null partitions.

        Collects one key per partition to the driver.
        """
        partition_key = struct(*self.partition_by).cast("string")
        partitions = (
            df.select(*self.partition_by).distinct().select(partition_key).collect()
        )
        return partition_key.isin([partition for (partition,) in partitions])

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid small files; a large partition is still split across tasks."""
        return self.project(df).hint("rebalance", *self.partition_by)

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df` and leave all others untouched.

        There is no shuffle: each task writes its own rows, one file per partition. With only a few
        years the files stay large, and a skewed year cannot overload a task.
        """
        writer, observation = _writer_with_row_count(self.project(df))
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", list(self.partition_by))
        return observation.get["rows"]

    def rebuild_partitions(self, df: DataFrame, values: Collection[str | int]) -> int:
        """Like `replace_partitions`, but also truncate partitions in `values` that get no rows."""
        if not values:
            return self.replace_partitions(df)
        observed_df, observation = self.noting_partitions(df)
        n_rows = self.replace_partitions(observed_df)
        for value in set(values) - set(observation.get["values"]):
            if files.exists(df.sparkSession, self.partition_path(value)):
                self.replace_partition(
                    create_local_df(df.sparkSession, [], self.schema), value
                )
        return n_rows

    def noting_partitions(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Return `df` and an attached Observation that collects its partition `values` on write."""
        observation = Observation()
        return (
            df.observe(observation, collect_set(*self.partition_by).alias("values")),
            observation,
        )

    def replace_partition(self, df: DataFrame, value: str | int) -> int:
        """Overwrite one partition with `df`, even if empty, rebalancing to avoid small files."""
        data = df.select(
            *[name for name in self.schema if name not in self.partition_by]
        )
        writer, observation = _writer_with_row_count(data.hint("rebalance"))
        writer.parquet(self.partition_path(value), "overwrite")
        return observation.get["rows"]

    def append(self, df: DataFrame) -> int:
        """Append rows to their partitions, rebalancing to avoid small files."""
        writer, observation = _writer_with_row_count(self.gather(df))
        writer.parquet(self.path, "append", list(self.partition_by))
        return observation.get["rows"]

    def partition_path(self, value: str | int) -> str:
        """Return a partition's directory. The table must have a single partition column."""
        (partition_column,) = self.partition_by
        return f"{self.path}/{partition_column}={value}"


def _writer_with_row_count(df: DataFrame) -> tuple[DataFrameWriter, Observation]:
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")).write, observation


def overwrite_year_partitions(df: DataFrame, path: str) -> Table:
    """Write `df` partitioned by year, overwriting only its years, and return the table."""
    table = Table(path, dict(df.dtypes))
    table.replace_partitions(df)
    return table
