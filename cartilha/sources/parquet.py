"""Read Parquet with an explicit schema and repartition small inputs for parallelism."""

import math

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.frames import Schema, to_ddl
from cartilha.sources import files

# Thresholds in compressed bytes per core. Below the first, a task isn't worth its overhead. At or
# above the second, the scan has enough row groups to run in parallel without repartitioning.
_LEAST_TASK_BYTES = 512 * 1024
_AMPLE_TASK_BYTES = 32 * 1024 * 1024


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema to skip inference from footers."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def repartition_if_small(rows: DataFrame, path: str, *unique_key: str) -> DataFrame:
    """Repartition `rows` across the available cores if its source `path` is only a few small files.

    Each row group is read by a single task, and parsing, hashing or writing its rows costs far more
    than reading them. Large inputs are returned without a shuffle.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = files.get_disk_usage(spark, path)
    n_partitions = min(n_cores, math.ceil(n_bytes / _LEAST_TASK_BYTES))
    if n_partitions <= n_files or n_bytes >= n_cores * _AMPLE_TASK_BYTES:
        return rows
    return rows.repartition(n_partitions, *unique_key)
