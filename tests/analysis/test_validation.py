"""Tests for the gold data quality checks, using stored synthetic data with deliberate errors."""

import pyarrow.parquet as pq
import pytest

from cartilha import cli
from cartilha.analysis import validation
from cartilha.jobs import gold
from cartilha.operators.checks import QualityError
from cartilha.run import Run
from cartilha.scratch import unique_name
from tests.support import (
    NOON,
    list_parquet_files,
    make_df,
    make_municipal_result,
    collect_sorted_rows,
)

INVALID_RECORDS = {
    gold.GOAL_GAPS.name: [
        *(make_municipal_result(0.0), make_municipal_result(100.0)),
        *(
            make_municipal_result(50.0, place=None),
            make_municipal_result(50.0, None),
            make_municipal_result(None, place="3500002"),
        ),
        *(
            make_municipal_result(-1.0, place="3500003"),
            make_municipal_result(101.0, place="35000AB"),
        ),
    ],
    gold.RANKING.name: [
        make_municipal_result(70.0, sigla_uf="SP"),
        make_municipal_result(60.0, place="2900001", sigla_uf="BA"),
    ],
    gold.STATE_TREND.name: [
        {"sigla_uf": "SP", "ano": 2024},
        {"sigla_uf": "BA", "ano": 2023},
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    gold_dir = str(tmp_path_factory.mktemp("gold"))
    for view in gold.VIEWS:
        df = make_df(spark, view.schema, INVALID_RECORDS.get(view.name, []))
        gold.store_view(view, df, gold_dir, Run("gold", NOON))
    return gold_dir


def test_each_check_reports_its_violation_count(spark, folder):
    tables = gold.register_views(spark, folder, unique_name("test"))
    assert collect_sorted_rows(gold.validate_views(tables)) == [
        ("duplicate_keys", 1, False),
        ("key_format", 1, False),
        ("missing_values", 3, False),
        ("rate_range", 2, False),
        ("rows_alfabetizacao_por_municipio", 7, True),
        ("rows_comparacao_metas_nacionais", 0, False),
        ("rows_evolucao_temporal", 2, True),
        ("rows_ranking_municipios", 2, True),
        ("state_consistency", 1, False),
    ]
    gaps_df = tables[gold.GOAL_GAPS.name]
    incomplete_rows = collect_sorted_rows(
        validation.find_incomplete_rows(gaps_df), *validation.MANDATORY_COLUMNS
    )
    assert incomplete_rows == [
        ("3500001", None, 50.0),
        ("3500002", 2024, None),
        (None, 2024, 50.0),
    ]
    out_of_range_rows = collect_sorted_rows(validation.find_out_of_range_rates(gaps_df))
    assert out_of_range_rows == [("3500003", 2024, -1.0), ("35000AB", 2024, 101.0)]


def test_audit_lists_all_invalid_rows_without_modifying_files(spark, folder):
    files_before = list_parquet_files(folder)
    assert collect_sorted_rows(gold.audit_views(spark, folder).drop("serie")) == [
        ("duplicate_keys", "3500001", 2024, 0.0, None, 2),
        ("duplicate_keys", "3500001", 2024, 100.0, None, 2),
        ("key_format", "35000AB", 2024, 101.0, None, None),
        ("missing_values", "3500001", None, 50.0, None, None),
        ("missing_values", "3500002", 2024, None, None, None),
        ("missing_values", None, 2024, 50.0, None, None),
        ("rate_range", "3500003", 2024, -1.0, None, None),
        ("rate_range", "35000AB", 2024, 101.0, None, None),
        ("state_consistency", "2900001", 2024, 60.0, "BA", None),
    ]
    assert list_parquet_files(folder) == files_before


def test_strict_audit_logs_violations_then_raises(spark, folder, tmp_path, caplog):
    with pytest.raises(
        QualityError, match="2 rows break duplicate_keys.*state_consistency"
    ):
        gold.audit_views(spark, folder, strict=True)
    assert (
        len([record for record in caplog.records if record.levelname == "ERROR"]) == 9
    )
    assert gold.audit_views(spark, str(tmp_path), strict=True).isEmpty()


def test_validate_command_saves_invalid_rows_and_exits_with_1(spark, folder, tmp_path):
    command = [
        "validate",
        "--gold",
        folder,
        "--database",
        unique_name("test"),
        "--list",
    ]
    assert cli.main([*command, "--save", str(tmp_path / "rows")], spark) == 1
    assert pq.read_table(tmp_path / "rows").num_rows == 9
