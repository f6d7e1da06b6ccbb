import shutil

import pytest

from cartilha.operators.frames import create_local_df
from cartilha.sources.table import Table
from cartilha.sources.upserts import UpsertTable
from tests.support import SimulatedJobFailure, collect_sorted_rows, stop

SCHEMA = {"ano": "int", "key": "string", "version": "int"}
BATCHES = [
    [(2024, "a", 1), (2024, None, 1), (2025, "b", 1)],
    [(2024, "a", 2)],
    [],
    [(2024, None, 4), (2024, "a", 0)],
    [(2026, "c", 5)],
]
LATEST_ROWS = [(2024, "a", 2), (2024, None, 4), (2025, "b", 1), (2026, "c", 5)]


@pytest.fixture
def table(tmp_path):
    return UpsertTable(str(tmp_path), SCHEMA, ("ano", "key"), "version", n_slots=2)


def write(spark, table, *batch_ids):
    for batch_id in batch_ids:
        table.write(create_local_df(spark, BATCHES[batch_id], SCHEMA), batch_id)


def test_no_data_loss_on_slot_reuse_or_merge_failure(spark, table, monkeypatch):
    write(spark, table, 0, 1, 2, 2, 3, 3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "replace_partitions", stop)
        write(spark, table, 4)
    shutil.rmtree(f"{table.path}/base/ano=2024")
    assert collect_sorted_rows(table.read(spark)) == LATEST_ROWS[:3]

    write(spark, table, 4)
    assert collect_sorted_rows(table.read(spark)) == LATEST_ROWS
    keys_df = create_local_df(spark, [(2024, None, 0), (2024, "x", 0)], SCHEMA).drop(
        "version"
    )
    assert collect_sorted_rows(table.read(spark, keys_df)) == [(2024, None, 4)]
