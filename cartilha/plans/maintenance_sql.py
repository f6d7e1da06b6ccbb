"""DuckDB reference queries for the plans in `maintenance`."""

from cartilha.plans.shared_sql import (
    COLUMNS,
    IS_VALID,
    MUNICIPAL_REASONS,
    RECORD_HASH,
    comma_join,
    union,
    valid_municipal_rows,
    with_state,
)

_KEY = "ano, id_municipio, serie, rede"
_RESULT_COLUMNS = comma_join(COLUMNS["indicador_municipio"])

# Union of the history (`issue` 0) and all revision batches (numbered from 1 in arrival order).
_ISSUES = """(
    SELECT *, 0 AS issue FROM indicador_municipio
    UNION ALL BY NAME
    SELECT *, dense_rank() OVER (ORDER BY received_at) AS issue FROM indicator_revisions
)"""
_IS_LAST_ISSUE = "issue = max(issue) OVER (PARTITION BY ano)"
_OLD_AND_NEW = f"(SELECT * FROM {_ISSUES} QUALIFY issue = 0 OR {_IS_LAST_ISSUE})"

REISSUED_HISTORY = (
    f"SELECT {_RESULT_COLUMNS}, received_at FROM {_ISSUES} QUALIFY {_IS_LAST_ISSUE}"
)

QUARANTINE_TRAIL = f"""
SELECT revision_id, strftime(run_time, '%Y%m%d') AS anomesdia, ano, id_municipio,
       {MUNICIPAL_REASONS} AS _quarentena_motivo,
       strftime(run_time, '%Y%m%d_%H%M%S') AS _quarentena_ts
FROM (
    SELECT *, make_timestamp(epoch_us(received_at)) AS run_time FROM indicator_revisions
    QUALIFY run_time = max(run_time) OVER (PARTITION BY run_time::DATE)
)
WHERE NOT {IS_VALID}"""

NEWEST_VERSIONS = f"""
SELECT {RECORD_HASH} AS _record_hash, revision_id, received_at, {_KEY}, taxa_alfabetizacao,
       media_portugues, count(*) OVER (PARTITION BY {RECORD_HASH}) AS n_versions
FROM indicator_revisions
QUALIFY row_number() OVER (
    PARTITION BY {RECORD_HASH} ORDER BY received_at DESC, revision_id DESC
) = 1"""

INCREMENTAL_RUN_LOG = f"""
WITH issues AS (SELECT issue, received_at, ano, {IS_VALID} AS ok FROM {_ISSUES}),
runs AS (
    SELECT 0 AS run_no, NULL AS received_at
    UNION SELECT issue, received_at FROM issues
    UNION SELECT coalesce(max(issue), 0) + 1, NULL FROM issues
),
years AS (SELECT issue, ano, count(*) AS n FROM issues WHERE ok GROUP BY issue, ano),
kept AS (
    SELECT run_no, arg_max(n, issue) AS n FROM runs JOIN years ON issue <= run_no
    GROUP BY run_no, ano
)
SELECT CAST(run_no AS INT) AS run_no, received_at,
       (SELECT count(*) FROM issues WHERE issue = run_no) AS rows_read,
       (SELECT count(*) FROM issues WHERE issue = run_no AND ok) AS rows_pass,
       (SELECT count(*) FROM issues WHERE issue = run_no AND NOT ok) AS rows_quarantine,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM kept WHERE kept.run_no = runs.run_no) AS rows_stored
FROM runs"""

REFRESHED_RANKING = f"""
SELECT id_municipio, sigla_uf, ano, serie, rate::DOUBLE AS taxa_alfabetizacao,
       CAST(rank() OVER (PARTITION BY sigla_uf, ano ORDER BY rate DESC) AS INT) AS ranking_uf,
       issue > 0 AS refreshed
FROM (SELECT * FROM {with_state(valid_municipal_rows(_ISSUES))} WHERE rede = '3' QUALIFY {_IS_LAST_ISSUE})"""

DISCOVERED_PARTITIONS = f"""
SELECT 'ranking_municipios' AS table_name, 'ano=' || ano AS partition_name,
       CASE WHEN issue = 0 THEN 1 ELSE 2 END AS found_in_pass, count(*) AS n_rows
FROM {valid_municipal_rows(_ISSUES)} WHERE rede = '3' GROUP BY ano, issue
QUALIFY row_number() OVER (PARTITION BY ano ORDER BY issue = 0 DESC, issue DESC) = 1"""

MERGED_RESULTS = f"""
SELECT {_KEY}, rate::DOUBLE AS taxa_alfabetizacao, score::DOUBLE AS media_portugues, revision_id,
       CASE WHEN issue = 0 THEN 'KEPT'
            WHEN min(issue) OVER (PARTITION BY {_KEY}) = 0 THEN 'UPDATED'
            ELSE 'INSERTED' END AS action
FROM {valid_municipal_rows(_ISSUES)}
QUALIFY row_number() OVER (
    PARTITION BY {_KEY} ORDER BY issue DESC, revision_id DESC, rate DESC, score DESC NULLS LAST
) = 1"""

REVISED_RATES = f"""
SELECT {_KEY},
       max(taxa_alfabetizacao) FILTER (issue = 0) AS old_rate,
       max(taxa_alfabetizacao) FILTER (issue > 0) AS new_rate,
       CASE WHEN min(issue) > 0 THEN 'ADDED' WHEN max(issue) = 0 THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_type
FROM {_OLD_AND_NEW} WHERE ano IN (SELECT ano FROM indicator_revisions)
GROUP BY {_KEY}
HAVING change_type <> 'CHANGED' OR old_rate IS DISTINCT FROM new_rate"""

HISTORY_PARTITIONS = union(
    f"SELECT '{table}/ano=' || coalesce(ano::VARCHAR, 'null') AS particao, count(*) AS n_linhas "
    f"FROM {table} GROUP BY ano"
    for table in COLUMNS
)

REISSUE_COMPARISON = f"""
SELECT 'ano=' || coalesce(ano::VARCHAR, 'null') AS particao,
       nullif(sum(n_old), 0)::BIGINT AS n_linhas_exec1,
       nullif(sum(n_new), 0)::BIGINT AS n_linhas_exec2,
       CASE WHEN sum(n_new) = 0 THEN 'left_only' WHEN sum(n_old) = 0 THEN 'right_only'
            ELSE 'both' END AS presence,
       bool_and(n_old = n_new) AS idempotente
FROM (
    SELECT ano, count(*) FILTER (issue = 0) AS n_old, count(*) FILTER (issue > 0) AS n_new
    FROM {_OLD_AND_NEW} GROUP BY {_RESULT_COLUMNS}
)
GROUP BY ano"""
