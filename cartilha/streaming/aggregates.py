"""Streaming aggregate tables: live counts, sliding-window rates, lag and latest values.

Each task pre-aggregates its own messages, so a hot key adds only one row per task to the
shuffle. Only groups updated by a batch are merged into the output table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, octet_length

from cartilha.analysis.states import with_state
from cartilha.domain import CRITICAL, RATE, RISK, STATE
from cartilha.functions.numbers import exact_mean
from cartilha.functions.times import parse_iso_timestamp, seconds_between, to_utc_date
from cartilha.operators.versions import latest_per_key
from cartilha.sources.table import Table
from cartilha.sources.upserts import UpsertTable
from cartilha.streaming.payload import (
    EVENT_TIME,
    SERIES_KEY,
    decode,
    filter_valid_measurements,
)
from cartilha.streaming.runner import StreamJob


def keep_hourly_risk(
    messages: DataFrame, state_codes: DataFrame, job: StreamJob
) -> Table:
    """Count valid measurements per event hour, state and risk class, including all late data.

    There is no watermark: the state store grows by at most 84 small entries per event-time hour.
    """
    return _write_windowed_aggregates(
        with_state(filter_valid_measurements(messages), state_codes),
        job,
        F.window(EVENT_TIME, "1 hour"),
        by=[STATE, RISK],
        count="eventos",
        taxa_media=exact_mean(RATE),
    )


def keep_sliding_state_rate(
    messages: DataFrame,
    state_codes: DataFrame,
    job: StreamJob,
    tolerance_hours: float = 2,
) -> Table:
    """Maintain each state's mean rate over a one-hour window that slides every 15 minutes.

    Only measurements arriving within `tolerance_hours` of their event time count. The log may be
    out of order, so there is no watermark. The state store grows by at most 2,688 small entries
    per day.
    """
    return _write_windowed_aggregates(
        with_state(filter_valid_measurements(messages, tolerance_hours), state_codes),
        job,
        F.window(EVENT_TIME, "1 hour", "15 minutes"),
        by=[STATE],
        count="eventos",
        n_critical=count_if(col(RISK) == CRITICAL),
        taxa_media=exact_mean(RATE),
    )


def keep_volume_and_lag(
    messages: DataFrame, job: StreamJob, late_after_seconds: float = 300
) -> Table:
    """Track message volume, missing event times and delay per five-minute arrival window.

    Monitoring must count every message even if the log is out of order, so there is no watermark.
    The state store grows by 288 small entries per day.
    """
    delay = seconds_between(parse_iso_timestamp("event_timestamp"), "msg_timestamp")
    arrivals = decode(messages, ["event_timestamp"]).select(
        "msg_timestamp",
        coalesce(octet_length("msg_value"), lit(0)).alias("bytes"),
        delay.alias("delay"),
    )
    return _write_windowed_aggregates(
        arrivals,
        job,
        F.window("msg_timestamp", "5 minutes"),
        by=[],
        count="n_messages",
        n_bytes=F.sum("bytes"),
        n_without_time=count_if(isnull("delay")),
        n_late=count_if(col("delay") > late_after_seconds),
        max_delay_seconds=F.max("delay"),
    )


def keep_latest(messages: DataFrame, job: StreamJob) -> UpsertTable:
    """Maintain the latest measurement of each series by event time.

    An older, late-arriving measurement updates only `n_messages`. Each batch writes only the series
    that it changed.
    """
    latest = latest_per_key(
        filter_valid_measurements(messages),
        SERIES_KEY,
        [EVENT_TIME, "msg_id"],
        n_messages=F.count("*"),
    ).select(*SERIES_KEY, "msg_id", EVENT_TIME, RATE, RISK, "n_messages")
    table = UpsertTable(
        job.output_folder, dict(latest.dtypes), SERIES_KEY, version="n_messages"
    )
    job.for_each_batch(latest, table.write, large_state=True)
    return table


def _write_windowed_aggregates(
    df: DataFrame,
    job: StreamJob,
    window: Column,
    by: list[str],
    count: str,
    **metrics: Column
) -> Table:
    """Upsert a row count and `metrics` per time window and `by`, partitioned by window date."""
    start = col("window.start")
    aggregates = (
        df.groupBy(window, *by)
        .agg(
            F.count("*").alias(count),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .select(
            start.alias("window_start"),
            *by,
            count,
            *metrics,
            to_utc_date(start).alias("window_date")
        )
    )
    table = Table(job.output_folder, dict(aggregates.dtypes), ("window_date",))
    return job.upsert(aggregates, table, ["window_start", *by], count)
