"""DuckDB reference queries for the plans in `reporting`."""

from cartilha.plans.shared_sql import (
    PASSES,
    RATE,
    SCORE,
    exact,
    goal_status,
    rounded,
    rounded_mean,
    union,
    valid_municipal_rows,
    with_state,
)

_GOAL_2025 = rounded("meta_alfabetizacao_2025")
_GOAL_2030 = rounded("meta_alfabetizacao_2030")


def goal_gaps_sql(results: str, goals: str) -> str:
    """Build the gap view query for the given municipal results and goals."""
    return f"""
        SELECT id_municipio, ano, serie, 'municipal' AS rede, rate::DOUBLE AS taxa_alfabetizacao,
               score::DOUBLE AS media_portugues, {_GOAL_2025}::DOUBLE AS meta_2025,
               {_GOAL_2030}::DOUBLE AS meta_2030, nivel_alfabetizacao,
               (rate - {_GOAL_2025})::DOUBLE AS gap_meta_2025,
               {goal_status("rate", _GOAL_2025)} AS status_meta_2025
        FROM {valid_municipal_rows(results)} AS results LEFT JOIN {goals} USING (id_municipio, ano)
        WHERE results.rede = '3'"""


def goal_status_report_sql(gaps_query: str) -> str:
    """Build the goal status report query from the given gap view query."""
    return f"""
        SELECT ano, status_meta_2025, count(*) AS municipios,
               {rounded_mean(exact("gap_meta_2025"))} AS gap_medio
        FROM ({gaps_query}) GROUP BY ano, status_meta_2025"""


GOAL_GAPS = goal_gaps_sql("indicador_municipio", "meta_municipio")

STATE_TREND = f"""
SELECT sigla_uf, ano, serie, {rounded_mean(RATE)} AS taxa_media,
       min({RATE})::DOUBLE AS taxa_min, max({RATE})::DOUBLE AS taxa_max,
       round(stddev_samp({RATE})::DECIMAL(18, 9), 2)::DOUBLE AS taxa_desvio,
       {rounded_mean(SCORE)} AS media_portugues_media
FROM indicador_uf WHERE rede = '3' AND {PASSES["indicador_uf"]}
GROUP BY sigla_uf, ano, serie"""

MUNICIPAL_RANKING = f"""
SELECT id_municipio, sigla_uf, ano, serie, 'municipal' AS rede,
       rate::DOUBLE AS taxa_alfabetizacao, score::DOUBLE AS media_portugues,
       CAST(rank() OVER (PARTITION BY sigla_uf, ano ORDER BY rate DESC) AS INT) AS ranking_uf
FROM {with_state(valid_municipal_rows())} WHERE rede = '3'"""

GOAL_COMPARISON = f"""
SELECT sigla_uf, ano, taxa_uf, national::DOUBLE AS meta_nacional_2025,
       national_2030::DOUBLE AS meta_nacional_2030, own::DOUBLE AS meta_uf_2025,
       ({exact("taxa_uf")} - national)::DOUBLE AS gap_meta_nacional,
       ({exact("taxa_uf")} - own)::DOUBLE AS gap_meta_uf,
       {goal_status(exact("taxa_uf"), "national")} AS status_meta
FROM (
    SELECT sigla_uf, ano, {rounded_mean(RATE)} AS taxa_uf FROM indicador_uf
    WHERE rede = '0' AND {PASSES["indicador_uf"]} GROUP BY sigla_uf, ano
)
LEFT JOIN (
    SELECT ano, {_GOAL_2025} AS national, {_GOAL_2030} AS national_2030 FROM meta_brasil
) USING (ano)
LEFT JOIN (SELECT ano, sigla_uf, {_GOAL_2025} AS own FROM meta_uf) USING (ano, sigla_uf)"""

VIEWS = {
    "alfabetizacao_por_municipio": GOAL_GAPS,
    "evolucao_temporal": STATE_TREND,
    "ranking_municipios": MUNICIPAL_RANKING,
    "comparacao_metas_nacionais": GOAL_COMPARISON,
}

GOLD_PARTITION_SIZES = union(
    f"SELECT '{name}' AS view_name, ano, count(*) AS n_rows FROM ({query}) GROUP BY ano"
    for name, query in VIEWS.items()
)

GOLD_PARTITIONS = f"""
SELECT 'gold/' || view_name || '/ano=' || ano AS particao, n_rows AS n_linhas
FROM ({GOLD_PARTITION_SIZES})"""

VIEW_SIZES = union(
    f"SELECT '{name}' AS visao, count(*) AS linhas FROM ({query})"
    for name, query in VIEWS.items()
)

DUPLICATE_GAP_KEYS = f"""
SELECT DISTINCT id_municipio, ano, serie,
       count(*) OVER (PARTITION BY id_municipio, ano, serie) AS ocorrencias
FROM ({GOAL_GAPS}) QUALIFY ocorrencias > 1"""

INCOMPLETE_GAP_ROWS = f"""
SELECT count(*) - count(id_municipio || ano || taxa_alfabetizacao) AS linhas_com_nulos
FROM ({GOAL_GAPS})"""

MALFORMED_GAP_IDS = f"""
SELECT id_municipio FROM ({GOAL_GAPS}) WHERE NOT regexp_full_match(id_municipio, '[0-9]{{7}}')"""

IMPOSSIBLE_GAP_RATES = f"""
SELECT id_municipio, ano, taxa_alfabetizacao FROM ({GOAL_GAPS})
WHERE taxa_alfabetizacao NOT BETWEEN 0 AND 100"""

UNCOVERED_STATES = f"""
SELECT DISTINCT sigla_uf
FROM ({MUNICIPAL_RANKING}) ANTI JOIN ({STATE_TREND}) USING (sigla_uf, ano)"""

GOLD_VALIDATION = f"""
SELECT 'rows_' || visao AS check_name, linhas AS n, linhas > 0 AS passed FROM ({VIEW_SIZES})
UNION ALL
SELECT check_name, n, n = 0 FROM (VALUES
    ('duplicate_keys', (SELECT count(*) FROM ({DUPLICATE_GAP_KEYS}))),
    ('missing_values', ({INCOMPLETE_GAP_ROWS})),
    ('key_format', (SELECT count(*) FROM ({MALFORMED_GAP_IDS}))),
    ('rate_range', (SELECT count(*) FROM ({IMPOSSIBLE_GAP_RATES}))),
    ('state_consistency', (SELECT count(*) FROM ({UNCOVERED_STATES})))
) AS faults(check_name, n)"""

TOP_MUNICIPALITIES = f"""
SELECT CAST(row_number() OVER (ORDER BY sigla_uf NULLS LAST, ranking_uf, id_municipio) AS INT)
           AS row_no,
       sigla_uf, id_municipio, taxa_alfabetizacao, ranking_uf
FROM ({MUNICIPAL_RANKING}) WHERE ano = 2024 AND ranking_uf <= 10 QUALIFY row_no <= 300"""

TREND_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY sigla_uf, ano, serie NULLS LAST) AS INT) AS row_no,
       * EXCLUDE (media_portugues_media)
FROM ({STATE_TREND})"""

GOAL_STATUS_REPORT = goal_status_report_sql(GOAL_GAPS)

COMPARISON_REPORT = f"""
SELECT CAST(rank() OVER (ORDER BY ano, taxa_uf NULLS LAST) AS INT) AS place,
       * EXCLUDE (meta_nacional_2030)
FROM ({GOAL_COMPARISON})"""
