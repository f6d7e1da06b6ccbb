"""Lookup table mapping two-digit municipality ID prefixes to states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cartilha.domain import STATE_CODES
from cartilha.entities import STATE_CODE_SCHEMA
from cartilha.operators.frames import create_local_df
from cartilha.sources import files
from cartilha.sources.parquet import read_parquet

_MAX_BROADCAST_BYTES = 1024 * 1024


def official_state_codes(spark: SparkSession) -> DataFrame:
    """Return the 27 official state codes, the default when a job has no custom lookup table."""
    return broadcast(create_local_df(spark, STATE_CODES.items(), STATE_CODE_SCHEMA))


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read a state code table, adding a broadcast hint to avoid a shuffle if it is small enough."""
    codes_df = read_parquet(spark, path, STATE_CODE_SCHEMA)
    _, n_bytes = files.get_disk_usage(spark, path)
    return broadcast(codes_df) if n_bytes <= _MAX_BROADCAST_BYTES else codes_df
