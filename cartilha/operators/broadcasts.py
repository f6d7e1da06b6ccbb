"""Size-checked broadcast helpers. Oversized DataFrames fall back to a shuffle join."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nvl, octet_length

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Fixed per-row and per-column overhead in a broadcast table, excluding string data.
_ROW_BYTES = 32
_COLUMN_BYTES = 8


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame of numeric and string columns fits in `max_bytes` of memory.

    The size is measured in one pass, because Spark's own estimate is based on compressed file
    sizes and can't predict the output size of an aggregation.
    """
    string_sizes = [
        nvl(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_ROW_BYTES + _COLUMN_BYTES * len(df.columns)))
    (n_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (n_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow summary of a large table for broadcast if it has at most `max_rows` rows.

    The broadcast reuses the rows collected for the size check, so the large table is scanned once.
    """
    head = df.limit(max_rows + 1).toArrow()
    return df if head.num_rows > max_rows else _broadcast(head, like=df)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return keys with more than `max_rows` rows, broadcast if few enough, or None if there are none."""
    hot_keys_df = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    head = hot_keys_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if not head.num_rows:
        return None
    return (
        hot_keys_df
        if head.num_rows > MAX_BROADCAST_ROWS
        else _broadcast(head, like=hot_keys_df)
    )


def _broadcast(table: pa.Table, like: DataFrame) -> DataFrame:
    return broadcast(like.sparkSession.createDataFrame(table, like.schema))
