import shutil

import pytest

from cartilha.operators.frames import create_local_df
from cartilha.operators.versions import latest_per_key
from cartilha.scratch import unique_name
from cartilha.sources import catalog
from cartilha.sources.merge import merge_into
from cartilha.sources.table import Table
from tests.support import (
    SimulatedJobFailure,
    list_parquet_files,
    corrupt_files,
    collect_sorted_rows,
    stop,
)

SCHEMA = {"ano": "int", "key": "string", "version": "int"}


@pytest.fixture
def table(tmp_path):
    return Table(str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA)


def newest(both):
    return latest_per_key(both, ["ano", "key"], ["version"])


def test_table_without_files_reads_as_empty(spark, table, rows):
    assert table.read(spark).dtypes == list(SCHEMA.items())
    assert table.replace_partitions(rows()) == 0
    assert table.read(spark).isEmpty()


def test_overwrites_only_partitions_present_in_input(spark, table, rows):
    table.replace_partitions(
        rows((2023, "a", 1), (2024, "a", 1), (2024, "b", 1), (None, "a", 1))
    )
    files_before = list_parquet_files(table.partition_path(2023))
    assert table.replace_partitions(rows((2024, "c", 2), (None, "c", 2))) == 2
    assert collect_sorted_rows(table.read(spark)) == [
        (2023, "a", 1),
        (2024, "c", 2),
        (None, "c", 2),
    ]
    assert list_parquet_files(table.partition_path(2023)) == files_before


def test_replace_partition_with_empty_input_clears_it(spark, table, rows):
    table.replace_partitions(rows((2023, "a", 1), (2024, "a", 1)))
    assert table.replace_partition(rows(), 2024) == 0
    assert collect_sorted_rows(table.read(spark)) == [(2023, "a", 1)]


def test_merge_upserts_and_is_idempotent(spark, table, rows):
    merge_into(
        table,
        rows((2024, "a", 0), (2024, "a", 1), (2024, "b", 5), (None, None, 1)),
        newest,
    )
    updates_df = rows((2024, "a", 2), (2024, "b", 2), (2025, "c", 2), (None, None, 2))
    expected = [(2024, "a", 2), (2024, "b", 5), (2025, "c", 2), (None, None, 2)]
    for _ in range(2):
        merge_into(table, updates_df, newest)
        assert collect_sorted_rows(table.read(spark)) == expected


def test_merge_reads_only_affected_partitions(spark, table, rows):
    table.replace_partitions(rows((2023, "a", 1), (2024, "a", 1)))
    corrupt_files(table.partition_path(2023))
    merge_into(table, rows((2024, "b", 1)), newest)
    assert table.read(spark).filter("ano = 2024").count() == 2


def test_merge_recovers_from_failure_during_partition_swap(
    spark, table, rows, monkeypatch
):
    table.replace_partitions(rows((2024, "kept", 1)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "replace_partitions", stop)
        merge_into(table, rows((2024, "new", 1)), newest)
    shutil.rmtree(table.partition_path(2024))
    merge_into(table, rows((2025, "later", 1)), newest)
    assert collect_sorted_rows(table.read(spark)) == [
        (2024, "kept", 1),
        (2024, "new", 1),
        (2025, "later", 1),
    ]


def test_registering_again_discovers_new_partitions(spark, table, rows):
    database = unique_name("test")
    table.replace_partitions(rows((2023, "a", 1)))
    table_name = catalog.register_table(spark, database, "results", table)
    assert spark.table(table_name).count() == 1
    table.replace_partitions(rows((2023, "b", 2), (2024, "b", 2)))
    assert catalog.list_partitions(spark, table_name) == ["ano=2023"]
    catalog.register_table(spark, database, "results", table)
    assert collect_sorted_rows(spark.table(table_name), "ano", "key") == [
        (2023, "b"),
        (2024, "b"),
    ]


def test_rejects_table_name_registered_at_another_location(spark, table, tmp_path):
    database = unique_name("test")
    existing_table = Table(str(tmp_path / "ana's lake"), SCHEMA)
    for _ in range(2):
        catalog.register_table(spark, database, "results", existing_table)
    with pytest.raises(ValueError, match="already stands for"):
        catalog.register_table(spark, database, "results", table)
