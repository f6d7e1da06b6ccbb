from cartilha.analysis.study import run_exploratory_study
from cartilha.entities import ENTITIES, MUNICIPAL_RESULTS
from cartilha.sources.state_codes import official_state_codes
from tests.support import (
    with_read_counter,
    make_df,
    make_municipal_result,
    results,
    collect_sorted_rows,
)


def test_study_includes_duplicates_and_scans_results_at_most_five_times(spark):
    rows = [
        *[make_municipal_result(50.0)] * 3,
        make_municipal_result(80.0, media_portugues=700.0),
        make_municipal_result(None, 2023, None),
    ]
    instrumented_df, rows_read = with_read_counter(results(spark, *rows))
    tables = {
        entity.name: make_df(spark, entity.schema, [{"ano": 2024}])
        for entity in ENTITIES
    }
    tables[MUNICIPAL_RESULTS.name] = instrumented_df
    study_df = run_exploratory_study(tables, official_state_codes(spark))
    metrics = {row[:3]: row[3] for row in collect_sorted_rows(study_df)}
    assert rows_read.value <= 5 * len(rows)
    expected = {
        ("shape", "indicador_municipio", "n_rows"): 5,
        ("shape", "indicador_municipio", "n_columns"): 15,
        ("coverage", "indicador_municipio/2024", "n_rows"): 4,
        ("nulls", "indicador_municipio/media_portugues", "pct"): 80,
        ("nulls", "indicador_municipio/id_municipio", "nulos"): 1,
        ("domains", "rede/3", "n_rows"): 5,
        ("histogram", "1", "n"): 3,
        ("box_by_grade", "2", "p75"): 57.5,
        ("risk_classes", "CRITICO", "n_rows"): 3,
        ("state_means", "35/SP", "taxa_alfabetizacao"): 57.5,
    }
    assert {key: metrics[key] for key in expected} == expected
