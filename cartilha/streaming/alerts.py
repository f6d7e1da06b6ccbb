"""Alerts for series whose rate enters the critical class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cartilha.domain import CRITICAL_BELOW, RATE
from cartilha.operators.frames import union_all
from cartilha.operators.joins import join_null_safe
from cartilha.operators.sequences import with_segmented_lag
from cartilha.operators.versions import latest_per_key
from cartilha.scratch import cached
from cartilha.sources import files
from cartilha.sources.table import Table
from cartilha.sources.upserts import UpsertTable
from cartilha.streaming.payload import EVENT_TIME, SERIES_KEY, filter_valid_measurements
from cartilha.streaming.runner import StreamJob


class LogOutOfOrder(Exception):
    """A message arrived out of order within its series, which would produce incorrect alerts."""


def find_alerts(measurements: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return measurements below 60 that are first in their series or follow a rate of 60 or more.

    Series are ordered by `msg_id`. `last_seen` holds each series' last id and rate prior to
    `measurements`.
    """
    combined = union_all([measurements.withColumn("_is_new", lit(True)), last_seen])
    was_critical = coalesce(col("previous_rate") < CRITICAL_BELOW, lit(False))
    return (
        with_segmented_lag(combined, SERIES_KEY, "msg_id", RATE, "previous_rate")
        .filter(col("_is_new") & (col(RATE) < CRITICAL_BELOW) & ~was_critical)
        .drop("_is_new")
    )


def raise_alerts(messages: DataFrame, job: StreamJob) -> Table:
    """Write each alert exactly once, partitioned by batch id.

    Across batches, the source must deliver each series in `msg_id` order, as a topic keyed by
    municipality does; order within a batch doesn't matter. A batch that violates this fails the job
    with LogOutOfOrder before writing anything, including on every retry.

    Each series' last rate is stored in a state table in the checkpoint directory. Per-key streaming
    state would send a hot series through a single task.
    """
    measurements = filter_valid_measurements(messages).select(
        "msg_id", *SERIES_KEY, EVENT_TIME, RATE
    )
    extra_fields = {"previous_rate": "double", "batch_id": "bigint"}
    alerts = Table(
        job.output_folder, {**dict(measurements.dtypes), **extra_fields}, ("batch_id",)
    )
    state_schema = dict(measurements.drop(EVENT_TIME).dtypes)
    state_table = UpsertTable(
        f"{job.progress_folder}/last_seen", state_schema, SERIES_KEY, version="msg_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        marker_path = f"{job.progress_folder}/last_alerted_batch"
        latest = latest_per_key(
            batch_df, SERIES_KEY, ["msg_id"], first_id=F.min("msg_id")
        )
        with cached(batch_df), cached(latest):
            # A retried batch must not rewrite its alerts once the state table may have advanced.
            if files.read_marker(spark, marker_path) != str(batch_id):
                with cached(
                    state_table.read(spark, latest.select(*SERIES_KEY))
                ) as last_seen:
                    _validate_message_order(
                        latest.select(*SERIES_KEY, "first_id"), last_seen
                    )
                    alerts.replace_partition(find_alerts(batch_df, last_seen), batch_id)
                files.write_marker(spark, marker_path, str(batch_id))
            state_table.write(latest, batch_id)

    job.for_each_batch(measurements, write_batch)
    return alerts


def _validate_message_order(first_ids: DataFrame, last_seen: DataFrame) -> None:
    joined = join_null_safe(first_ids, last_seen, SERIES_KEY)
    if late := joined.filter(col("first_id") <= col("msg_id")).first():
        raise LogOutOfOrder(
            f"message {late.first_id} came after {late.msg_id} of the same series"
        )
