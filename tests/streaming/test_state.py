"""Stateful streaming jobs: each is killed before a commit, restarted, and given more batches."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartilha.sources.state_codes import official_state_codes
from cartilha.streaming import aggregates, alerts, dedup
from tests.support import (
    NOON,
    list_parquet_files,
    corrupt_files,
    message,
    collect_sorted_rows,
)

MINUTES_PER_DAY = 24 * 60


def rate(msg_id, value, **overrides):
    return message(msg_id, taxa_alfabetizacao=value, **overrides)


def test_very_late_message_updates_its_hourly_window(spark, log, job, lose_last_commit):
    codes = official_state_codes(spark)
    aggregates.keep_hourly_risk(
        log([rate(1, 50.0)], [rate(2, 80.0, minutes=30 * MINUTES_PER_DAY)]), codes, job
    )
    lose_last_commit()
    counts = aggregates.keep_hourly_risk(
        log([rate(3, 55.0, delay_minutes=30 * MINUTES_PER_DAY)]), codes, job
    )
    assert collect_sorted_rows(counts.read(spark).drop("window_date")) == [
        (NOON, "SP", "CRITICO", 2, 52.5),
        (NOON + timedelta(days=30), "SP", "NORMAL", 1, 80.0),
    ]


def test_clock_skew_does_not_drop_on_time_messages(spark, log, job, lose_last_commit):
    codes = official_state_codes(spark)
    future = message(1, 120, -120)
    far_future = message(2, 400 * MINUTES_PER_DAY, -400 * MINUTES_PER_DAY)
    aggregates.keep_sliding_state_rate(
        log([future, far_future], [message(3, 120)]), codes, job
    )
    lose_last_commit()
    just_in_time = message(4, -120, 120)
    too_late = message(5, -120, 120.1)
    windows = aggregates.keep_sliding_state_rate(
        log([just_in_time, too_late]), codes, job
    )
    assert collect_sorted_rows(windows.read(spark), "window_start", "eventos") == [
        (NOON + timedelta(minutes=event_minute - offset), count)
        for event_minute, count in [(-120, 1), (120, 2)]
        for offset in (45, 30, 15, 0)
    ]


def test_volume_and_lag_count_each_message_once(spark, log, job, lose_last_commit):
    far_future = message(0, 400 * MINUTES_PER_DAY)
    aggregates.keep_volume_and_lag(
        log([far_future], [message(1, -5, 5), message(2, -6, 6)]), job
    )
    lose_last_commit()
    metrics = aggregates.keep_volume_and_lag(
        log([{**message(3), "msg_value": None}]), job
    )
    columns = ["n_messages", "n_without_time", "n_late", "max_delay_seconds"]
    assert collect_sorted_rows(metrics.read(spark), *columns) == [
        (1, 0, 0, 0.0),
        (3, 1, 1, 360.0),
    ]


def test_late_measurement_does_not_overwrite_newer_one(
    spark, log, job, lose_last_commit
):
    aggregates.keep_latest(
        log([rate(1, 50.0), rate(2, 50.0, serie=None)], [rate(3, 80.0)]), job
    )
    lose_last_commit()
    next_batch = [rate(4, 10.0, minutes=-1), rate(5, 90.0, serie=None, minutes=1)]
    latest_df = aggregates.keep_latest(log(next_batch), job).read(spark)
    columns = ["serie", "msg_id", "taxa_alfabetizacao", "n_messages"]
    assert collect_sorted_rows(latest_df, *columns) == [
        (2, 3, 80.0, 3),
        (None, 5, 90.0, 2),
    ]


def test_deduplication_drops_duplicates_and_keeps_corrections(
    spark, log, job, lose_last_commit
):
    dedup.land_distinct(
        log([rate(1, 70.0), rate(2, 70.001)], [rate(3, 70.0, rede=None)]), job
    )
    lose_last_commit()
    other_timezone = rate(
        4,
        70.0,
        delay_minutes=2 * MINUTES_PER_DAY,
        event_timestamp="2027-01-04T09:00:00-03:00",
    )
    table = dedup.land_distinct(
        log([other_timezone, rate(5, 70.0, rede=None), rate(6, 71.0)]), job
    )
    actual = collect_sorted_rows(table.read(spark), "rede", "taxa_alfabetizacao")
    assert actual == [("3", 70.0), ("3", 71.0), (None, 70.0)]


def test_deduplication_keeps_older_events_after_far_future_message(spark, log, job):
    minutes = [0, 30 * MINUTES_PER_DAY, 1, 2, -30 * MINUTES_PER_DAY, 0]
    batches = [
        [message(msg_id, event_minute)] for msg_id, event_minute in enumerate(minutes)
    ]
    actual = collect_sorted_rows(
        dedup.land_distinct(log(*batches), job).read(spark), "event_ts"
    )
    assert actual == [
        (NOON + timedelta(minutes=event_minute),)
        for event_minute in sorted(set(minutes))
    ]


def test_deduplication_reads_only_hourly_partitions_in_batch(spark, log, job):
    table = dedup.land_distinct(log([message(1), message(2, 60)]), job)
    corrupt_files(table.partition_path("20270104_12"))
    dedup.land_distinct(log([message(3, 60), message(4, 61)]), job)
    assert table.read_partitions(spark, ["20270104_13"]).count() == 2


@pytest.mark.parametrize(
    ("keep", "most"), [(aggregates.keep_latest, 1), (alerts.raise_alerts, 2)]
)
def test_single_message_writes_only_affected_rows_to_large_table(log, job, keep, most):
    def list_job_files():
        return list_parquet_files(job.output_folder) | list_parquet_files(
            job.progress_folder
        )

    keep(log([rate(i, 80.0, id_municipio=str(3500000 + i)) for i in range(2000)]), job)
    files_before = list_job_files()
    keep(log([rate(2000, 10.0)]), job)
    assert files_before < list_job_files()
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_job_files() - files_before)
        == most
    )


def test_out_of_order_series_fails_every_run_before_writing_alerts(spark, log, job):
    alerts_table = alerts.raise_alerts(
        log([rate(5, 50.0), rate(6, 80.0)], [rate(1, 80.0, serie=5)]), job
    )
    log([rate(4, 10.0), rate(7, 10.0, serie=5)])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="LogOutOfOrder: message 4 came after 6"
        ):
            alerts.raise_alerts(log(), job)
    assert collect_sorted_rows(alerts_table.read(spark), "msg_id") == [(5,)]


def test_series_alerts_once_per_transition_to_critical(
    spark, log, job, lose_last_commit
):
    first_batch = [rate(2, 40.0), rate(1, 50.0)]
    second_batch = [rate(3, 30.0), rate(4, 60.0), rate(5, 59.99)]
    alerts.raise_alerts(log(first_batch, second_batch), job)
    lose_last_commit()
    third_batch = [rate(6, 20.0), rate(7, 75.0), rate(8, 5.0, serie=None)]
    fourth_batch = [rate(9, 1.0, minutes=-9)]
    alerts_df = alerts.raise_alerts(log(third_batch, fourth_batch), job).read(spark)
    expected = [(1, None), (5, 60.0), (8, None), (9, 75.0)]
    assert collect_sorted_rows(alerts_df, "msg_id", "previous_rate") == expected
