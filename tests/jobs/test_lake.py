"""Tests for the end-to-end batch pipeline, failure recovery and query plan scalability."""

import shutil
from pathlib import Path

import pytest

from cartilha import entities
from cartilha.analysis import reports
from cartilha.jobs import balance, bronze, gold, silver
from cartilha.jobs.lake import LAYERS, Lake, prove_idempotent, run_lake, update_lake
from cartilha.operators.frames import union_all
from cartilha.operators.snapshot import SnapshotMismatch
from cartilha.run import Run
from cartilha.scratch import unique_name
from cartilha.sources.state_codes import official_state_codes
from cartilha.sources.table import Table
from tests.jobs.deliveries import write_all_entity_csvs
from tests.support import (
    NOON,
    SimulatedJobFailure,
    list_parquet_files,
    write_entity_csv,
    corrupt_files,
    physical_plan,
    result,
    collect_sorted_rows,
    stop,
)

RUN = Run("lake", NOON)


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return write_all_entity_csvs(tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def lake(spark, raw, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    run_lake(spark, raw, lake.root, RUN, unique_name("test"))
    return lake


@pytest.fixture
def own_lake(lake, tmp_path):
    return Lake(str(shutil.copytree(lake.root, tmp_path / "lake")))


def content(spark, lake):
    return collect_sorted_rows(
        union_all(lake.snapshot(spark, layer) for layer in LAYERS)
    )


def test_layers_are_written_to_expected_partition_paths(lake):
    partition_dirs = {
        str(path.parent.relative_to(lake.root))
        for path in list_parquet_files(lake.root)
    }
    assert partition_dirs >= {
        "bronze/meta_brasil/ano=2024",
        "sot/pass/indicador_municipio/ano=2023",
        "sot/quarentena/indicador_municipio/anomesdia=20270104",
        *(f"gold/{view.name}/ano=2024" for view in gold.VIEWS),
    }


def test_rerun_recovers_from_partial_write_in_each_layer(
    spark, raw, lake, tmp_path, monkeypatch
):
    original_write = Table.replace_partitions
    failure_paths = [
        "bronze/meta_uf",
        "sot/pass/indicador_municipio",
        "gold/ranking_municipios",
    ]

    def simulate_partial_write(table, df):
        n_rows = original_write(table, df)
        if failure_paths and table.path.endswith(failure_paths[0]):
            shutil.rmtree(table.partition_path(2024))
            raise SimulatedJobFailure(failure_paths.pop(0))
        return n_rows

    monkeypatch.setattr(Table, "replace_partitions", simulate_partial_write)
    database = unique_name("test")
    while failure_paths:
        with pytest.raises(SimulatedJobFailure):
            run_lake(spark, raw, str(tmp_path), RUN, database)
    run_lake(spark, raw, str(tmp_path), RUN.later(), database)
    assert content(spark, Lake(str(tmp_path))) == content(spark, lake)


def test_summary_counts_all_rows_of_partially_rejected_delivery(spark, tmp_path):
    raw_dir = write_entity_csv(
        tmp_path / "raw", entities.MUNICIPAL_RESULTS, result(), result(ano=2019)
    )
    write_entity_csv(
        tmp_path / "raw", entities.STATE_RESULTS, *[result(sigla_uf=None)] * 3
    )
    write_entity_csv(tmp_path / "raw", entities.MUNICIPAL_GOALS, *[result()] * 4)
    summary_df = run_lake(
        spark, raw_dir, str(tmp_path / "lake"), RUN, unique_name("test")
    ).summary(spark)
    assert collect_sorted_rows(
        summary_df.filter("rows_written + rows_held_back > 0")
    ) == [
        ("bronze", "indicador_municipio", 2, 0),
        ("bronze", "indicador_uf", 0, 3),
        ("bronze", "meta_municipio", 0, 4),
        ("gold", "alfabetizacao_por_municipio", 1, 0),
        ("gold", "ranking_municipios", 1, 0),
        ("silver", "indicador_municipio", 1, 1),
    ]


def test_incremental_update_ingests_only_new_deliveries_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    database = unique_name("test")
    incremental_lake = Lake(str(tmp_path / "kept"))
    rebuilt_lake = Lake(str(tmp_path / "fresh"))
    first_delivery_dir = Path(
        write_all_entity_csvs(raw_dir / "delivery=20260101_080000_000000")
    )
    update_lake(spark, str(raw_dir), incremental_lake.root, RUN, database)

    # The second delivery adds a new year and leaves 2023 with no valid rows.
    new_records = [result(ano=2023, id_municipio="35"), result(ano=2025)]
    write_entity_csv(
        raw_dir / "delivery=20260202_080000_000000",
        entities.MUNICIPAL_RESULTS,
        *new_records,
    )
    run_lake(spark, str(raw_dir), rebuilt_lake.root, RUN, unique_name("test"))
    write_entity_csv(
        first_delivery_dir, entities.MUNICIPAL_RESULTS, result(taxa_alfabetizacao=0.0)
    )
    write_entity_csv(
        raw_dir / "delivery=20990101_080000_000000",
        entities.MUNICIPAL_RESULTS,
        result(),
    )
    files_before = list_parquet_files(incremental_lake.root)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(gold, "store_view", stop)
        update_lake(spark, str(raw_dir), incremental_lake.root, RUN.later(), database)
    update_result = update_lake(
        spark, str(raw_dir), incremental_lake.root, RUN.later(), database
    )

    def get_non_quarantine_partitions(lake):
        return [
            partition
            for partition in content(spark, lake)
            if "quarentena" not in partition[0]
        ]

    assert get_non_quarantine_partitions(
        incremental_lake
    ) == get_non_quarantine_partitions(rebuilt_lake)
    changed_partitions = {
        path.parent.name
        for path in files_before ^ list_parquet_files(incremental_lake.root)
    }
    assert changed_partitions == {
        "ano=2023",
        "ano=2025",
        "batch=20260202_080000_000000",
    }
    assert collect_sorted_rows(
        update_result.tables[gold.RANKING.name].groupBy("ano").count()
    ) == [(2024, 3), (2025, 1)]
    assert (
        silver.batch_quarantine(incremental_lake.silver, entities.MUNICIPAL_RESULTS)
        .read(spark)
        .count()
        == 2
    )
    assert not update_lake(
        spark, str(raw_dir), incremental_lake.root, RUN.later(), database
    ).ingested


def test_append_job_fails_idempotency_check(spark, lake, tmp_path):
    trend_df = gold.gold_table(lake.gold, gold.STATE_TREND).read(spark)
    target_lake = Lake(str(tmp_path))
    trend_table = gold.gold_table(target_lake.gold, gold.STATE_TREND)
    with pytest.raises(SnapshotMismatch, match="gold/evolucao_temporal/ano=2024"):
        prove_idempotent(
            spark, target_lake, "gold", lambda _run: trend_table.append(trend_df), RUN
        )


def test_single_year_gold_refresh_leaves_other_partitions_untouched(spark, own_lake):
    snapshot_before = collect_sorted_rows(own_lake.snapshot(spark, "gold"))
    files_before = list_parquet_files(own_lake.gold)
    for partition in Path(own_lake.silver).glob("pass/*/ano=2023"):
        corrupt_files(partition)
    gold.run_gold(spark, own_lake.silver, own_lake.gold, RUN.later(), years=[2024])
    assert {
        path.parent.name for path in files_before ^ list_parquet_files(own_lake.gold)
    } == {"ano=2024"}
    assert collect_sorted_rows(own_lake.snapshot(spark, "gold")) == snapshot_before


def test_row_count_reconciliation_detects_stale_silver_partition(
    spark, own_lake, tmp_path
):
    selected_entities = [entities.MUNICIPAL_RESULTS]
    raw_dir = write_entity_csv(
        tmp_path / "raw", *selected_entities, result(ano=2023, id_municipio="35")
    )
    bronze.run_bronze(spark, raw_dir, own_lake.bronze, RUN.later())
    silver.run_silver(
        spark, own_lake.bronze, own_lake.silver, RUN.later(), selected_entities
    )
    totals_df = balance.reconcile_row_counts(
        spark, own_lake, RUN.day, selected_entities
    ).drop("entity")
    assert collect_sorted_rows(totals_df) == [
        (2023, 1, 1, 1, False),
        (2024, 4, 3, 1, True),
    ]


def test_silver_split_does_not_shuffle_valid_rows(spark, lake):
    bronze_df = bronze.bronze_table(lake.bronze, entities.MUNICIPAL_RESULTS).read(spark)
    valid_df, _ = silver.split(bronze_df, entities.MUNICIPAL_RESULTS, RUN)
    assert "Exchange" not in physical_plan(valid_df)


def test_ranking_prunes_columns_and_does_not_shuffle_input_rows(spark, lake):
    silver_df = silver.pass_table(lake.silver, entities.MUNICIPAL_RESULTS).read(spark)
    plan = physical_plan(gold.RANKING.build(silver_df, official_state_codes(spark)))
    assert "Exchange" not in plan.split("FileScan")[0]
    assert "EqualTo(rede,3)" in plan
    assert "proporcao" not in plan


def test_top_municipalities_prunes_partitions_by_year(spark, own_lake):
    ranking_table = gold.gold_table(own_lake.gold, gold.RANKING)
    corrupt_files(ranking_table.partition_path(2023))
    top_df = reports.top_municipalities(
        ranking_table.read(spark), 2024, places=1, max_lines=2
    )
    assert collect_sorted_rows(top_df) == [
        (1, "BA", "2900001", 50.0, 1),
        (2, "SP", "3500001", 70.0, 1),
    ]
