import logging

import pytest

from cartilha.analysis.audits import compute_delivery_scores
from cartilha.entities import MUNICIPAL_GOALS, MUNICIPAL_RESULTS, STATE_GOALS, Entity
from cartilha.jobs.bronze import bronze_table, run_bronze
from cartilha.run import Run
from cartilha.sources.deliveries import restore_deliveries
from tests.support import (
    NOON,
    make_archive_df,
    list_parquet_files,
    write_entity_csv,
    result,
    collect_sorted_rows,
)

RUN = Run("nightly", NOON)


def test_rejection_keeps_earlier_entities_and_skips_later_ones(spark, tmp_path, caplog):
    raw_dir = write_entity_csv(
        tmp_path / "raw", MUNICIPAL_RESULTS, result(), result(rede="4")
    )
    write_entity_csv(tmp_path / "raw", STATE_GOALS, {"rede": "Pública"})
    write_entity_csv(tmp_path / "raw", MUNICIPAL_GOALS, result())
    with caplog.at_level(logging.INFO, "cartilha"):
        summary = run_bronze(spark, raw_dir, str(tmp_path / "bronze"), RUN)

    assert [
        (entry.entity, entry.rows_read, entry.critical_failed, entry.status)
        for entry in summary
    ] == [
        ("indicador_municipio", 2, 0, "WRITTEN"),
        ("meta_uf", 1, 2, "REJECTED"),
        ("meta_municipio", None, None, "SKIPPED"),
    ]
    partition_dirs = {
        str(path.parent.relative_to(tmp_path)) for path in list_parquet_files(tmp_path)
    }
    assert partition_dirs == {"bronze/indicador_municipio/ano=2024"}
    assert "indicador_municipio: WARN in_set on rede: 1 violations" in caplog.messages
    assert "indicador_municipio: quality score 80.0" in caplog.messages


def test_each_year_partition_comes_from_latest_accepted_delivery(spark, tmp_path):
    deliveries = {
        "20260101_080000_000000": [result(ano=2023), result(), result()],
        "20260202_080000_000000": [result(taxa_alfabetizacao=71.005)],
        "20260303_080000_000000": [
            result(),
            result(ano=2025, taxa_alfabetizacao=100.001),
        ],
    }
    for delivery_id, records in deliveries.items():
        write_entity_csv(
            tmp_path / f"raw/delivery={delivery_id}", MUNICIPAL_RESULTS, *records
        )
    run_bronze(spark, str(tmp_path / "raw"), str(tmp_path / "bronze"), RUN)

    bronze_df = bronze_table(str(tmp_path / "bronze"), MUNICIPAL_RESULTS).read(spark)
    lineage_columns = ["_ingestion_timestamp", "_source_file", "_job_name"]
    assert collect_sorted_rows(
        bronze_df, "ano", "taxa_alfabetizacao", *lineage_columns
    ) == [
        (2023, 70.0, "20260101_080000", "indicador_municipio.csv", "nightly"),
        (2024, 71.005, "20260202_080000", "indicador_municipio.csv", "nightly"),
    ]


def test_control_characters_do_not_drop_or_split_archived_lines(spark, tmp_path):
    # Synthetic deliveries: one with carriage returns in fields, one with lines that only look blank.
    valid_line = "2024,3500001,2,a\rb,70,750\r"
    archive_df = make_archive_df(
        spark, MUNICIPAL_RESULTS, [valid_line, "  "], [valid_line, "\t", " \r "]
    )
    restore_deliveries(archive_df, str(tmp_path / "raw"))
    summary = run_bronze(spark, str(tmp_path / "raw"), str(tmp_path / "bronze"), RUN)
    outcomes = [
        (entry.rows_read, entry.critical_failed, entry.status) for entry in summary
    ]
    assert outcomes == [(1, 0, "WRITTEN"), (3, 3, "REJECTED")]
    scores = collect_sorted_rows(
        compute_delivery_scores(archive_df, [MUNICIPAL_RESULTS]),
        "delivered_at",
        "n_critical",
    )
    assert scores == [(entry.delivered_at, entry.critical_failed) for entry in summary]
    bronze_df = bronze_table(str(tmp_path / "bronze"), MUNICIPAL_RESULTS).read(spark)
    assert collect_sorted_rows(bronze_df, "rede", "media_portugues") == [("a\rb", None)]


def test_new_entity_is_ingested_from_its_definition_alone(spark, tmp_path):
    schools = Entity("escolas", {"ano": "int", "nome": "string"}, key=("ano", "nome"))
    raw_dir = write_entity_csv(
        tmp_path / "raw", schools, {"ano": 2024, "nome": "Escola Azul"}
    )
    run_bronze(spark, raw_dir, str(tmp_path / "bronze"), RUN, [schools])
    bronze_df = bronze_table(str(tmp_path / "bronze"), schools).read(spark)
    assert collect_sorted_rows(bronze_df, "ano", "nome", "_source_entity") == [
        (2024, "Escola Azul", "escolas")
    ]


def test_missing_raw_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_bronze(spark, str(tmp_path / "typo"), str(tmp_path / "bronze"), RUN)
