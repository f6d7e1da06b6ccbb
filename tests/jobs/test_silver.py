import shutil
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from cartilha.entities import MUNICIPAL_RESULTS, REVISIONS
from cartilha.jobs import incremental, reprocess, revisions, silver
from cartilha.jobs.bronze import bronze_table, with_lineage
from cartilha.run import Run
from tests.support import (
    NOON,
    SimulatedJobFailure,
    with_read_counter,
    make_df,
    corrupt_files,
    make_municipal_result,
    result,
    results,
    collect_sorted_rows,
    stop,
    collect_sorted_values,
)

RUN = Run("silver", NOON)
HOUR = timedelta(hours=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "sot")


def results_with_lineage(spark, *records, run=RUN):
    return with_lineage(results(spark, *records), MUNICIPAL_RESULTS, run, lit("a.csv"))


def passed(spark, silver_dir):
    return silver.pass_table(silver_dir, MUNICIPAL_RESULTS).read(spark)


def read_quarantine(spark, silver_dir):
    return silver.quarantine_table(silver_dir, MUNICIPAL_RESULTS).read(spark)


def make_revisions(spark, *batches):
    """Build a revisions DataFrame with batches received one hour apart, starting at noon."""
    records = [
        {**row, "received_at": NOON + i * HOUR}
        for i, batch in enumerate(batches)
        for row in batch
    ]
    return make_df(
        spark,
        REVISIONS.schema,
        [{**row, "revision_id": i} for i, row in enumerate(records)],
    )


def test_run_overwrites_only_its_own_daily_quarantine_partition(spark, folder):
    next_day_run = RUN.later(24 * HOUR)
    silver.route(
        results_with_lineage(spark, result(ano=2019)), MUNICIPAL_RESULTS, folder, RUN
    )
    assert passed(spark, folder).isEmpty()
    silver.route(
        results_with_lineage(spark, result(ano=None)),
        MUNICIPAL_RESULTS,
        folder,
        next_day_run,
    )
    quarantined_rows = collect_sorted_rows(
        read_quarantine(spark, folder), "anomesdia", "ano"
    )
    assert quarantined_rows == [("20270104", 2019), ("20270105", None)]
    silver.route(
        results_with_lineage(spark, result()),
        MUNICIPAL_RESULTS,
        folder,
        next_day_run.later(),
    )
    assert (
        collect_sorted_rows(read_quarantine(spark, folder), "anomesdia", "ano")
        == quarantined_rows[:1]
    )


@pytest.mark.parametrize(
    ("deduplicate", "rates"), [(False, [1.01, 70, 70]), (True, [70])]
)
def test_deduplicates_only_when_enabled(spark, tmp_path, folder, deduplicate, rates):
    bronze_dir = str(tmp_path / "bronze")
    history_df = results_with_lineage(
        spark, result(), result(), result(taxa_alfabetizacao=1.005)
    )
    bronze_table(bronze_dir, MUNICIPAL_RESULTS).replace_partitions(history_df)
    silver.run_silver(spark, bronze_dir, folder, RUN, [MUNICIPAL_RESULTS], deduplicate)
    assert collect_sorted_values(passed(spark, folder), "taxa_alfabetizacao") == rates


def test_reprocessing_is_idempotent_and_preserves_duplicates_and_quarantine(
    spark, folder
):
    padded = result(id_municipio=" 2900001 ")
    unrepairable = result(id_municipio="1100001.0", ano=2019)
    silver.route(
        results_with_lineage(spark, result(), padded, padded, unrepairable),
        MUNICIPAL_RESULTS,
        folder,
        RUN,
    )
    for run in (RUN.later(), RUN.later(HOUR)):
        reprocess.reprocess_quarantine(spark, folder, RUN.day, run)
        assert collect_sorted_values(passed(spark, folder), "id_municipio") == [
            "2900001",
            "2900001",
            "3500001",
        ]
    assert read_quarantine(spark, folder).count() == 3


def test_incremental_run_skips_bookmarked_batches(spark, tmp_path, folder):
    inbox_dir = str(tmp_path / "inbox")
    batches_df = make_revisions(
        spark, [result(ano=2023), result(), result()], [result(), result(ano=None)]
    )
    first_batch, _ = incremental.write_to_inbox(batches_df, "received_at", inbox_dir)
    assert incremental.run_incremental(spark, inbox_dir, folder, RUN).rows_in == 3
    corrupt_files(first_batch.folder)
    assert (
        incremental.run_incremental(spark, inbox_dir, folder, RUN.later(HOUR)).rows_in
        == 2
    )
    assert (
        incremental.run_incremental(
            spark, inbox_dir, folder, RUN.later(2 * HOUR)
        ).rows_in
        == 0
    )
    assert collect_sorted_values(passed(spark, folder), "ano") == [2023, 2024]


def test_batch_failing_before_bookmark_is_retried_without_duplicates(
    spark, tmp_path, folder, monkeypatch
):
    inbox_dir = str(tmp_path / "inbox")
    incremental.write_to_inbox(
        make_revisions(spark, [result(), result(ano=None)]), "received_at", inbox_dir
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(incremental.Bookmark, "record", stop)
        incremental.run_incremental(spark, inbox_dir, folder, RUN)
    assert (
        incremental.run_incremental(
            spark, inbox_dir, folder, RUN.later(24 * HOUR)
        ).rows_in
        == 2
    )
    assert passed(spark, folder).count() == 1
    assert silver.batch_quarantine(folder, MUNICIPAL_RESULTS).read(spark).count() == 1


def test_partial_batch_is_upserted_by_key_idempotently(spark, folder):
    history_df = results_with_lineage(
        spark, result(), result(rede="2"), result(serie=None)
    )
    batch_df = make_revisions(
        spark,
        [
            result(serie=None, taxa_alfabetizacao=10.0),
            result(rede="5"),
            result(taxa_alfabetizacao=101.0),
        ],
    )
    current_table = revisions.merge_revisions(history_df, batch_df, folder, RUN)
    columns = ["serie", "rede", "taxa_alfabetizacao", "action"]
    expected = [
        (2, "2", 70.0, "KEPT"),
        (2, "3", 70.0, "KEPT"),
        (2, "5", 70.0, "INSERTED"),
        (None, "3", 10.0, "UPDATED"),
    ]
    assert (
        collect_sorted_rows(revisions.with_action(current_table.read(spark)), *columns)
        == expected
    )
    shutil.rmtree(f"{folder}/bookmarks")
    revisions.merge_revisions(history_df, batch_df, folder, RUN.later())
    assert (
        collect_sorted_rows(revisions.with_action(current_table.read(spark)), *columns)
        == expected
    )
    quarantine_df = silver.batch_quarantine(folder, REVISIONS).read(spark)
    assert collect_sorted_values(quarantine_df, "taxa_alfabetizacao") == [101.0]


def test_all_new_batches_are_merged_in_a_single_scan(spark, folder):
    batches_df = make_revisions(
        spark,
        [make_municipal_result(10.0), make_municipal_result(-1.0)],
        [make_municipal_result(30.0)],
        [make_municipal_result(20.0), make_municipal_result(-2.0)],
    )
    instrumented_df, rows_read = with_read_counter(batches_df)
    current_df = revisions.merge_revisions(
        results_with_lineage(spark), instrumented_df, folder, RUN
    ).read(spark)
    assert rows_read.value == 5
    assert collect_sorted_values(current_df, "taxa_alfabetizacao") == [20.0]
    quarantine_df = silver.batch_quarantine(folder, REVISIONS).read(spark)
    assert collect_sorted_values(quarantine_df, "batch") == [
        "20270104_120000_000000",
        "20270104_140000_000000",
    ]


def test_later_delivery_overwrites_its_year_but_preserves_revisions(spark, folder):
    prior_year_df = results_with_lineage(spark, make_municipal_result(50.0, 2023))
    first_delivery_df = results_with_lineage(
        spark,
        make_municipal_result(90.0),
        make_municipal_result(90.0, rede="2"),
        make_municipal_result(90.0, rede="0"),
    )
    second_delivery_df = results_with_lineage(
        spark,
        make_municipal_result(40.0),
        make_municipal_result(40.0, rede="5"),
        run=RUN.later(HOUR),
    )
    batch_df = make_revisions(
        spark,
        [make_municipal_result(1.0, rede="0"), make_municipal_result(1.0, rede="5")],
    )
    for delivery_df in (first_delivery_df, second_delivery_df):
        current_df = revisions.merge_revisions(
            prior_year_df.union(delivery_df), batch_df, folder, RUN
        ).read(spark)
    columns = ["ano", "rede", "taxa_alfabetizacao", "action"]
    assert collect_sorted_rows(revisions.with_action(current_df), *columns) == [
        (2023, "3", 50.0, "KEPT"),
        (2024, "0", 1.0, "INSERTED"),
        (2024, "3", 40.0, "KEPT"),
        (2024, "5", 1.0, "UPDATED"),
    ]
