"""Approximate message log metrics computed with fixed-size sketches.

Each task builds a sketch of its own messages and only the sketches are merged, so the cost is one
scan regardless of skew across senders.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from cartilha.analysis.states import explode_by_area
from cartilha.domain import MUNICIPALITY, RATE
from cartilha.functions.columns import filled
from cartilha.functions.numbers import is_percent
from cartilha.functions.times import format_utc_timestamp
from cartilha.streaming.payload import decode

# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A KLL sketch of this size has a normalized rank error of at most about 0.15%.
_QUANTILE_SKETCH_SIZE = 2_000

# With this many counters, the error in a sender's count is below 0.05% of all messages.
_MAX_TRACKED_SENDERS = 5_000

# A large log produces too many sketches for one task to merge, so merge them in groups first.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def count_active_senders(messages: DataFrame) -> DataFrame:
    """Count keyed messages and approximate distinct keys per UTC hour, per day and overall."""
    hour = timestamp_seconds(floor(unix_seconds("msg_timestamp") / 3600) * 3600)
    hourly = (
        messages.filter(filled("msg_key"))
        .groupBy(hour.alias("hour"))
        .agg(
            count("*").alias("n_messages"),
            hll_sketch_agg(xxhash64("msg_key"), _DISTINCT_PRECISION).alias("senders"),
        )
    )
    periods = {
        "hour": format_utc_timestamp("hour", "yyyy-MM-dd'T'HH"),
        "day": format_utc_timestamp("hour", "yyyy-MM-dd"),
        "all": lit("all"),
    }
    exploded_periods = explode(
        map_from_arrays(lit(list(periods)), array(*periods.values()))
    )
    return (
        hourly.select(
            exploded_periods.alias("grain", "period"), "n_messages", "senders"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("approx_senders"),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return keys that account for at least `min_share` of keyed messages, with estimated counts.

    The threshold is set to 75% of `min_share` so that sketch error can't cause false negatives.
    """
    threshold = 0.75 * min_share
    sketch = expr(f"approx_top_k_accumulate(msg_key, {_MAX_TRACKED_SENDERS})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(1 / threshold)})"
    )
    return (
        messages.filter(filled("msg_key"))
        .select("msg_key", _merge_group())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # Spark can't combine zero sketches. Group by a constant so an empty log yields no groups.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("n").alias("total_messages"))
        .select(inline("top").alias("msg_key", "approx_messages"), "total_messages")
        .filter(col("approx_messages") >= col("total_messages") * threshold)
    )


def estimate_rate_quantiles(messages: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Estimated quantiles of the streamed rates within 0 to 100, per state and nationwide."""
    rates = decode(messages, [MUNICIPALITY, RATE]).filter(is_percent(RATE))
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (10, 25, 50, 75, 90)
    ]
    sketch = kll_sketch_agg_double(RATE, _QUANTILE_SKETCH_SIZE)
    return (
        explode_by_area(rates.select(MUNICIPALITY, RATE, _merge_group()), state_codes)
        .groupBy("area", "merge_group")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("area")
        .agg(F.sum("n").alias("n"), kll_merge_agg_double("sketch").alias("sketch"))
        .select("area", "n", *estimates)
    )
