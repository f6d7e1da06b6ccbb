"""Merge batch and streaming data into the current value of each indicator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from cartilha.analysis.states import with_state
from cartilha.domain import RATE, STATE, YEAR
from cartilha.entities import MUNICIPAL_RESULTS
from cartilha.functions.columns import filled
from cartilha.functions.indicator import risk_class
from cartilha.functions.numbers import difference, rounded_mean
from cartilha.operators.frames import union_all
from cartilha.operators.versions import latest_per_key
from cartilha.streaming.payload import EVENT_TIME


def build_current_indicator(results: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the official `batch_rate`, the `current_rate` and its `origin` for each key.

    Expects `results` that passed silver validation and valid messages in `measurements`. The latest
    measurement overrides the batch rate, which is the maximum for the key. A single aggregation is
    enough because batch rows have a null event time, so any measurement takes precedence.
    """
    key_cols = MUNICIPAL_RESULTS.key
    batch_rates = results.select(*key_cols, RATE, col(RATE).alias("batch_rate"))
    stream_rates = measurements.select(*key_cols, RATE, EVENT_TIME, "msg_id")
    latest = latest_per_key(
        union_all([batch_rates, stream_rates]),
        key_cols,
        [EVENT_TIME, "msg_id", RATE],
        batch_rate=F.max("batch_rate"),
    )
    origin = when(isnull(EVENT_TIME), "BATCH").otherwise("STREAM")
    return latest.select(
        *key_cols,
        "batch_rate",
        col(RATE).alias("current_rate"),
        EVENT_TIME,
        origin.alias("origin")
    )


def compute_stream_deviation(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute how streamed rates deviate from the batch rates they override, per state and year.

    Takes the output of `build_current_indicator`. The deviation indicates how reliable the stream
    is for years that have no official results yet.
    """
    overridden = current.filter(filled(EVENT_TIME, "batch_rate"))
    is_same_class = risk_class("current_rate") == risk_class("batch_rate")
    return (
        with_state(overridden, state_codes)
        .withColumn("deviation", difference("current_rate", "batch_rate"))
        .groupBy(STATE, YEAR)
        .agg(
            count("*").alias("n_series"),
            count_if(is_same_class).alias("n_same_class"),
            rounded_mean("deviation").alias("mean_deviation"),
            rounded_mean(F.abs("deviation")).alias("mean_distance"),
        )
    )
