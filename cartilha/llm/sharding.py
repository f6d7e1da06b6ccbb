"""Stable sharding by weighted rendezvous hashing, using only built-in Spark functions.

Each record gets one score per shard, derived from the hash of its key and the shard id. Scores are
exponentially distributed with the shard's weight as the rate, and the lowest score wins. Shards
therefore receive keys in proportion to their weights, and adding, draining or reweighting a shard
only moves records to or from that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    nvl,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from cartilha.llm.corpus import checkpoint_stage
from cartilha.scratch import unique_name

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard as a 0-based index into `weights`. Zero-weight shards stay empty.

    Keys are hashed as strings, so widening the key type doesn't change assignments. All null keys
    go to the same shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        score = try_divide(-log((bits + 0.5) / 2**_FRACTION_BITS), weight)
        return struct(nvl(score, lit(math.inf)).alias("wait"), shard.alias("shard"))

    return array_min(transform(lit([float(w) for w in weights]), score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each record's `shard` and its `slot`, a contiguous 0-based index within the shard.

    Slots are ordered by the key, nulls first, and then by `tie_breakers`. Rows that tie on all of
    these get adjacent slots. No rows are dropped; existing `shard` and `slot` columns are replaced.

    No task has to hold a whole shard or all rows of a key: rows are range-partitioned and sorted,
    and a slot is the row's position among its shard's rows in that partition plus the shard's row
    count in earlier partitions.
    """
    position_col = unique_name("spot")
    offset_col = unique_name("shift")
    sort_cols = ["shard", key, *tie_breakers]
    position = struct(
        spark_partition_id().alias("range"), monotonically_increasing_id().alias("row")
    )
    sorted_df = checkpoint_stage(
        records.withColumn("shard", rendezvous_shard(col(key), weights))
        .withColumn(position_col, spark_partition_id())
        .repartitionByRange(*sort_cols, position_col)
        .sortWithinPartitions(*sort_cols)
        .withColumn(position_col, position)
    )
    partition_id = col(position_col)["range"]
    row_id = col(position_col)["row"]
    segments_df = sorted_df.groupBy("shard", partition_id.alias("range")).agg(
        F.min(row_id).alias("first_row"), count("*").alias("n_rows")
    )
    first_slot = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("n_rows")
    offsets_df = segments_df.select(
        struct("shard", "range", (first_slot - col("first_row")).alias("by")).alias(
            offset_col
        )
    )
    join_condition = [
        col("shard") == col(offset_col)["shard"],
        partition_id == col(offset_col)["range"],
    ]
    # Safe to broadcast: rows are sorted, so there are fewer segments than partitions plus shards.
    joined_df = sorted_df.join(broadcast(offsets_df), join_condition)
    return joined_df.withColumn("slot", row_id + col(offset_col)["by"]).drop(
        position_col, offset_col
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write records to a new Parquet directory, partitioned by shard, each file sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
