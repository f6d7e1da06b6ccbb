"""Deduplicate measurements that a producer published more than once."""

from pyspark.sql import DataFrame

from cartilha.domain import RATE
from cartilha.functions.times import format_utc_timestamp
from cartilha.operators.joins import join_null_safe, semi_join_null_safe
from cartilha.scratch import cached
from cartilha.sources.table import Table
from cartilha.streaming.payload import EVENT_TIME, SERIES_KEY, filter_valid_measurements
from cartilha.streaming.runner import StreamJob

# A correction with a different rate counts as a new measurement.
MEASUREMENT_KEY = (*SERIES_KEY, EVENT_TIME, RATE)


def land_distinct(
    messages: DataFrame, job: StreamJob, tolerance_hours: float = 48
) -> Table:
    """Append valid, on-time measurements not yet in the table, partitioned by UTC event hour.

    Batches are deduplicated against the table itself, so there is no watermark or growing state.
    The log may be out of order, and replaying a batch after a restart is idempotent. Each batch
    reads only the hourly partitions that it has measurements for.
    """
    hour = format_utc_timestamp(EVENT_TIME, "yyyyMMdd_HH").alias("event_hour")
    measurements = filter_valid_measurements(messages, tolerance_hours).select(
        *MEASUREMENT_KEY, hour
    )
    table = Table(job.output_folder, dict(measurements.dtypes), ("event_hour",))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduped:
            hours = [
                row.event_hour
                for row in deduped.select("event_hour").distinct().collect()
            ]
            existing = semi_join_null_safe(
                table.read_partitions(batch_df.sparkSession, hours), deduped
            )
            table.append(join_null_safe(deduped, existing, deduped.columns, "anti"))

    job.for_each_batch(measurements, write_batch)
    return table
