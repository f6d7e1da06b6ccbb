import shutil
from dataclasses import replace

import pytest

from cartilha.analysis.reports import stream_risk_report
from cartilha.entities import MUNICIPAL_GOALS
from cartilha.operators.snapshot import SnapshotMismatch
from cartilha.scratch import unique_name
from cartilha.sources import catalog
from cartilha.sources.table import Table
from cartilha.streaming import landing
from cartilha.streaming.compaction import compact, read_compacted
from tests.support import (
    SimulatedJobFailure,
    list_parquet_files,
    make_df,
    corrupt_files,
    message,
    result,
    collect_sorted_rows,
    collect_sorted_values,
)

# Synthetic message with a truncated JSON payload.
TRUNCATED_MESSAGE = {**message(9), "msg_value": '{"id_municipio": "35'}


def test_messages_land_exactly_once_across_restart(spark, log, job, lose_last_commit):
    landing.land_messages(log([message(1), TRUNCATED_MESSAGE]), job)
    lose_last_commit()
    late_message = message(
        10, minutes=-13 * 60, delay_minutes=14 * 60, taxa_alfabetizacao=59.995
    )
    landing_table = landing.land_messages(log([late_message]), job)
    assert collect_sorted_rows(
        landing_table.read(spark), "msg_id", "day", "hour", "risco_alfabetizacao"
    ) == [
        (1, 4, 12, "ATENCAO"),
        (9, None, None, "NORMAL"),
        (10, 3, 23, "ATENCAO"),
    ]


def test_path_and_catalog_reads_ignore_uncommitted_files(spark, log, job):
    database = unique_name("test")
    landing_table = landing.land_messages(log([message(1)]), job)
    table_name = catalog.register_table(
        spark, database, landing.TABLE_NAME, landing_table
    )
    assert collect_sorted_values(spark.table(table_name), "msg_id") == [1]

    (file,) = list_parquet_files(landing_table.path)
    shutil.copy(file, file.with_name("part-unfinished.parquet"))
    landing.land_messages(log([message(2, minutes=90)]), job)
    catalog.register_table(spark, database, landing.TABLE_NAME, landing_table)
    assert collect_sorted_values(landing_table.read(spark), "msg_id") == [1, 2]
    assert collect_sorted_values(spark.table(table_name), "msg_id") == [1, 2]
    assert len(catalog.list_partitions(spark, table_name)) == 2


def test_job_stops_after_timeout(spark, log, job):
    timed_job = replace(job, interval="1 second", stop_after_seconds=2)
    landing.land_messages(log([message(1)], [message(2)]), timed_job)
    assert not spark.streams.active
    assert collect_sorted_values(
        landing.land_messages(log(), job).read(spark), "msg_id"
    ) == [1, 2]


def test_partitions_valid_messages_by_event_hour_and_invalid_by_arrival(
    spark, log, job, lose_last_commit
):
    yesterday = {"minutes": -24 * 60, "delay_minutes": 24 * 60}
    first_batch = [
        message(1, **yesterday),
        message(2, **yesterday, ano=2019, id_municipio="35"),
    ]
    landing.land_checked(log(first_batch), job)
    lose_last_commit()
    routed_df = landing.land_checked(log([TRUNCATED_MESSAGE]), job).read(spark)
    assert collect_sorted_rows(
        routed_df, "msg_id", "route", "day", "hour", "reasons", "msg_value"
    ) == [
        (1, "good", 3, 12, None, None),
        (2, "quarantine", 4, None, "id,year", first_batch[1]["msg_value"]),
        (9, "quarantine", 4, None, "json", TRUNCATED_MESSAGE["msg_value"]),
    ]


def test_each_run_compares_new_measurements_to_goals_loaded_at_startup(spark, log, job):
    def make_goals_df(goal):
        return make_df(
            spark, MUNICIPAL_GOALS.schema, [result(meta_alfabetizacao_2025=goal)] * 2
        )

    landing.land_goal_gaps(
        log([message(1), message(2, rede="5")]), make_goals_df(70.0), job
    )
    gaps_df = landing.land_goal_gaps(log([message(3)]), make_goals_df(72.5), job).read(
        spark
    )
    expected = [(1, 0.0, "ATINGIU"), (3, -2.5, "NAO_ATINGIU")]
    assert (
        collect_sorted_rows(gaps_df, "msg_id", "gap_meta_2025", "status_meta_2025")
        == expected
    )


def test_compaction_rewrites_only_changed_or_missing_partitions(
    spark, log, job, tmp_path
):
    first_batch = [message(1), message(2, 60), TRUNCATED_MESSAGE]
    second_batch = [message(11), message(12, 60)]
    landing_table = landing.land_messages(log(first_batch, second_batch), job)
    target_dir = tmp_path / "compacted"
    report_df = compact(spark, landing_table, str(target_dir))
    assert collect_sorted_rows(report_df, "hour", "n_rows", "n_files") == [
        (12, 2, 1),
        (13, 2, 1),
        (None, 1, 1),
    ]

    landing.land_messages(log([message(13)]), job)
    shutil.rmtree(target_dir / "year=__HIVE_DEFAULT_PARTITION__")
    assert collect_sorted_rows(
        compact(spark, landing_table, str(target_dir)), "hour", "n_rows"
    ) == [(12, 3), (None, 1)]
    assert collect_sorted_rows(
        landing.landed_table(str(target_dir)).read(spark)
    ) == collect_sorted_rows(landing_table.read(spark))


def test_reads_compacted_partitions_and_only_newer_landing_files(
    spark, log, job, tmp_path, monkeypatch
):
    landing_table = landing.land_messages(
        log([message(1), TRUNCATED_MESSAGE], [message(2)]), job
    )
    target_dir = str(tmp_path / "compacted")
    original_write = Table.replace_partitions
    compact(spark, landing_table, target_dir)
    landing.land_messages(log([message(3)]), job)

    def write_then_fail(table, df):
        original_write(table, df)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "replace_partitions", write_then_fail)
        compact(spark, landing_table, target_dir)
    assert collect_sorted_values(
        read_compacted(spark, landing_table, target_dir), "msg_id"
    ) == [1, 2, 3, 9]

    compact(spark, landing_table, target_dir)
    corrupt_files(landing_table.path)
    landing.land_messages(
        log([message(4), message(5, 60, taxa_alfabetizacao=10.0)]), job
    )
    report_df = stream_risk_report(read_compacted(spark, landing_table, target_dir))
    assert collect_sorted_rows(report_df) == [
        ("ATENCAO", 4, 70.0),
        ("CRITICO", 1, 10.0),
        ("NORMAL", 1, None),
    ]


def test_compaction_respects_target_size_without_increasing_file_count(
    spark, log, job, tmp_path
):
    batches = [
        [message(100 * batch_id + i) for i in range(40)] for batch_id in range(4)
    ]
    landing_table = landing.land_messages(log(*batches), job)
    half_total_bytes = (
        sum(path.stat().st_size for path in list_parquet_files(landing_table.path)) // 2
        + 1
    )
    for file_bytes, n_files in [(half_total_bytes, 2), (1, 4)]:
        report_df = compact(
            spark, landing_table, str(tmp_path / f"by-{file_bytes}"), file_bytes
        )
        assert collect_sorted_rows(report_df, "n_rows", "n_files") == [(160, n_files)]


def test_compaction_detects_modified_row(spark, log, job, tmp_path, monkeypatch):
    landing_table = landing.land_messages(log([message(1)]), job)
    original_write = Table.replace_partitions
    monkeypatch.setattr(
        Table,
        "replace_partitions",
        lambda table, df: original_write(table, df.replace(70, 71)),
    )
    with pytest.raises(SnapshotMismatch):
        compact(spark, landing_table, str(tmp_path / "compacted"))
    with pytest.raises(ValueError, match="another folder"):
        compact(spark, landing_table, f"{landing_table.path}/")
