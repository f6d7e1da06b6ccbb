"""DuckDB reference queries for the plans in `cleansing`."""

from cartilha.plans.shared_sql import (
    GOAL_COLUMNS,
    ID_OK,
    IS_VALID,
    MUNICIPAL_REASONS,
    NETWORK_LABEL,
    PASSES,
    RATE,
    RATE_OK,
    RECORD_HASH,
    SCORE,
    SHARE_COLUMNS,
    STATE_OK,
    YEAR_OK,
    comma_join,
    rounded_ratio,
    rounded,
    union,
)

_STANDARDISED = f"""serie, rede, {NETWORK_LABEL} AS rede_desc,
    {RATE}::DOUBLE AS taxa_alfabetizacao, {SCORE}::DOUBLE AS media_portugues"""

ROUTING_SUMMARY = union(f"""SELECT '{table}' AS entity, count(*) AS rows_in,
               count(*) FILTER ({pass_condition}) AS rows_pass,
               count(*) FILTER (NOT {pass_condition}) AS rows_quarantine,
               coalesce({rounded_ratio(f"100 * count(*) FILTER ({pass_condition})", "count(*)", 1)}, 0) AS pass_pct
        FROM {table}""" for table, pass_condition in PASSES.items())

CONTROL_TOTALS = union(f"""SELECT '{table}' AS entity, ano, count(*) AS rows_bronze,
               count(*) FILTER ({pass_condition}) AS rows_pass,
               count(*) FILTER (NOT {pass_condition}) AS rows_quarantine, true AS balanced
        FROM {table} GROUP BY ano""" for table, pass_condition in PASSES.items())

PASSED_MUNICIPAL_RESULTS = f"""
SELECT ano, id_municipio, {_STANDARDISED}, {comma_join(SHARE_COLUMNS)}, {RECORD_HASH} AS _record_hash
FROM indicador_municipio WHERE {IS_VALID}"""

QUARANTINED_MUNICIPAL_RESULTS = f"""
SELECT ano, id_municipio, {_STANDARDISED},
       {ID_OK} AS _dq_id_municipio_valido, {RATE_OK} AS _dq_taxa_valida,
       {YEAR_OK} AS _dq_ano_valido, {MUNICIPAL_REASONS} AS _quarentena_motivo
FROM indicador_municipio WHERE NOT {IS_VALID}"""

FLAGGED_STATE_RESULTS = f"""
SELECT ano, sigla_uf, {_STANDARDISED},
       {STATE_OK} AS _dq_uf_valida, {RATE_OK} AS _dq_taxa_valida, {YEAR_OK} AS _dq_ano_valido,
       {PASSES["indicador_uf"]} AS _dq_passou,
       nullif(concat_ws(', ',
           CASE WHEN NOT {STATE_OK} THEN 'sigla_uf ausente ou inválida (esperado 2 chars)' END,
           CASE WHEN NOT {YEAR_OK} THEN 'ano fora de [2020,2030] ou nulo' END
       ), '') AS _quarentena_motivo
FROM indicador_uf"""


def _flagged_goals_sql(
    table: str, territory: str, key: str, key_reason: str, year_reason: str
) -> str:
    return f"""
        SELECT '{table}' AS entity, ano, {territory}::VARCHAR AS territory, rede,
               taxa_alfabetizacao,
               {comma_join(f"{rounded(goal)}::DOUBLE AS {goal}" for goal in GOAL_COLUMNS)},
               percentual_participacao, {key} IS NOT NULL AS _dq_chave_valida,
               {YEAR_OK} AS _dq_ano_valido, {PASSES[table]} AS _dq_passou,
               nullif(concat_ws(', ',
                   CASE WHEN {key} IS NULL THEN {key_reason} END,
                   CASE WHEN NOT {YEAR_OK} THEN {year_reason} END
               ), '') AS _quarentena_motivo
        FROM {table}"""


FLAGGED_GOALS = union(
    [
        _flagged_goals_sql(
            "meta_brasil", "NULL", "ano", "NULL", "'ano fora de [2020,2030] ou nulo'"
        ),
        _flagged_goals_sql(
            "meta_uf", "sigla_uf", "sigla_uf", "'sigla_uf nula'", "'ano inválido'"
        ),
        _flagged_goals_sql(
            "meta_municipio",
            "id_municipio",
            "id_municipio",
            "'id_municipio nulo'",
            "'ano inválido'",
        ),
    ]
)

SILVER_PARTITIONS = union(
    f"""SELECT CASE WHEN {pass_condition} THEN 'sot/pass/{table}/ano=' || ano
                    ELSE 'sot/quarentena/{table}/anomesdia=20270104' END AS particao,
               count(*) AS n_linhas
        FROM {table} GROUP BY particao""" for table, pass_condition in PASSES.items()
)

REPROCESSED_QUARANTINE = rf"""
SELECT original_id, ano, id_municipio, serie, rede, {RATE}::DOUBLE AS taxa_alfabetizacao,
       CASE WHEN {IS_VALID} THEN 'RELEASED' ELSE 'QUARANTINED' END AS outcome
FROM (
    SELECT * EXCLUDE (id_municipio), id_municipio AS original_id,
           CASE WHEN regexp_full_match(bare, '[0-9]{{7}}') THEN bare ELSE id_municipio END
               AS id_municipio
    FROM (
        SELECT *, ltrim(regexp_replace(trim(id_municipio, ' '), '\.0$', ''), '0') AS bare
        FROM indicador_municipio WHERE NOT {IS_VALID}
    )
)"""
