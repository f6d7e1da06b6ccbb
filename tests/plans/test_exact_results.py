"""Checks that every plan expressible in SQL exactly matches its reference query."""

import inspect

import pytest

from cartilha.plans import (
    cleansing,
    cleansing_sql,
    ingestion,
    ingestion_sql,
    insights,
    insights_sql,
    maintenance,
    maintenance_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
)
from cartilha.plans.shared_sql import union
from tests.support import assert_matches_sql, run_sql

AREAS = {
    ingestion: ingestion_sql,
    cleansing: cleansing_sql,
    reporting: reporting_sql,
    maintenance: maintenance_sql,
    quality: quality_sql,
    profiling: profiling_sql,
    insights: insights_sql,
    streams: streams_sql,
}

# Each reference query is named after its plan, in uppercase.
PLANS_WITH_SQL = [
    pytest.param(plan, getattr(sql_module, name.upper()), id=name)
    for plan_module, sql_module in AREAS.items()
    for name, plan in inspect.getmembers(plan_module, inspect.isfunction)
    if plan.__module__ == plan_module.__name__
    and name[0] != "_"
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("plan", "sql"), PLANS_WITH_SQL)
def test_plan_matches_reference_sql(outcome, data_dir, sql):
    assert_matches_sql(outcome, data_dir, sql)


@pytest.mark.parametrize(
    ("plan", "partitions"),
    [
        pytest.param(
            ingestion.bronze_rerun_proof, ingestion_sql.BRONZE_PARTITIONS, id="bronze"
        ),
        pytest.param(
            cleansing.silver_rerun_proof, cleansing_sql.SILVER_PARTITIONS, id="silver"
        ),
        pytest.param(
            reporting.gold_rerun_proof, reporting_sql.GOLD_PARTITIONS, id="gold"
        ),
    ],
)
def test_rerun_is_idempotent_for_every_partition(outcome, data_dir, partitions):
    for count_col in ("n_linhas_exec1", "n_linhas_exec2"):
        row_counts = outcome.select(["particao", count_col]).rename_columns(
            ["particao", "n_linhas"]
        )
        assert_matches_sql(row_counts, data_dir, partitions)
    assert outcome["hash_negocio_exec1"] == outcome["hash_negocio_exec2"]
    assert all(outcome["idempotente"].to_pylist())


@pytest.mark.parametrize("plan", [ingestion.bookmarked_runs])
def test_bookmarked_runs_match_full_rebuilds(outcome, data_dir):
    _, [(n_deliveries,)] = run_sql(
        data_dir, "SELECT count(DISTINCT delivered_at) FROM csv_lines"
    )
    rebuild_queries = map(ingestion_sql.partitions_after, range(1, n_deliveries + 2))
    assert_matches_sql(outcome, data_dir, union(rebuild_queries))


@pytest.mark.parametrize("plan", [maintenance.history_snapshot])
def test_snapshot_has_unique_hash_per_partition(outcome, data_dir):
    row_counts = outcome.drop_columns("hash_negocio")
    assert_matches_sql(row_counts, data_dir, maintenance_sql.HISTORY_PARTITIONS)
    assert len(outcome["hash_negocio"].drop_null().unique()) == outcome.num_rows


@pytest.mark.parametrize("plan", [streams.compacted_hours])
def test_compaction_preserves_rows_in_one_file_per_hour(outcome, data_dir):
    assert_matches_sql(
        outcome.drop_columns("n_files"), data_dir, streams_sql.COMPACTED_CONTENT
    )
    assert set(outcome["n_files"].to_pylist()) <= {1}
