"""DuckDB reference queries for the plans in `ingestion`."""

from cartilha.plans.cleansing_sql import ROUTING_SUMMARY
from cartilha.plans.reporting_sql import (
    VIEW_SIZES,
    VIEWS,
    goal_gaps_sql,
    goal_status_report_sql,
)
from cartilha.plans.shared_sql import (
    CHECKS,
    COLUMNS,
    PASSES,
    RECORD_HASH,
    VIOLATION_PREDICATES,
    csv_rows,
    comma_join,
    union,
)


def _delivery_checks_sql(position: int, table: str) -> str:
    failed_check_count = " + ".join(
        f"CAST(coalesce(bool_or({column} {VIOLATION_PREDICATES[check_type]}), false) AS INT)"
        for entity, column, check_type, severity in CHECKS
        if entity == table and severity == "FAIL"
    )
    return f"""
        SELECT delivered_at, entity, {position} AS turn, coalesce(n, 0) AS n,
               coalesce(failed, 0) AS failed
        FROM (SELECT DISTINCT delivered_at, entity FROM csv_lines WHERE entity = '{table}')
        LEFT JOIN (
            SELECT delivered_at, count(*) AS n, {failed_check_count} AS failed
            FROM {csv_rows(table)} GROUP BY delivered_at
        ) USING (delivered_at)"""


INGESTION_SUMMARY = f"""
SELECT delivered_at, entity,
       CASE WHEN NOT skipped THEN n END AS rows_read,
       CAST(CASE WHEN NOT skipped THEN failed END AS INT) AS critical_failed,
       CASE WHEN skipped THEN 'SKIPPED' WHEN failed > 0 THEN 'REJECTED' ELSE 'WRITTEN' END AS status
FROM (
    SELECT *, sum(failed) OVER (PARTITION BY delivered_at ORDER BY turn) > failed AS skipped
    FROM ({union(_delivery_checks_sql(*indexed_table) for indexed_table in enumerate(COLUMNS))})
)"""


def _accepted_rows_sql(table: str) -> str:
    return f"""(
        SELECT * FROM {csv_rows(table)}
        WHERE delivered_at IN (
            SELECT delivered_at FROM ({INGESTION_SUMMARY})
            WHERE entity = '{table}' AND status = 'WRITTEN'
        )
    )"""


def _latest_delivery_per_year_sql(rows: str) -> str:
    return f"(FROM {rows} QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY ano))"


def _bronze_rows_sql(table: str) -> str:
    return _latest_delivery_per_year_sql(_accepted_rows_sql(table))


TYPED_GOAL_FILES = f"SELECT * FROM {csv_rows('meta_municipio')}"

MUNICIPAL_HISTORY = f"""
SELECT * EXCLUDE (delivered_at, file_name),
       {RECORD_HASH} AS _record_hash,
       strftime(make_timestamp(epoch_us(delivered_at)), '%Y%m%d_%H%M%S') AS _ingestion_timestamp,
       strftime(make_timestamp(epoch_us(delivered_at)), '%Y-%m-%d') AS _ingestion_date,
       'indicador_municipio' AS _source_entity, file_name AS _source_file, 'bronze' AS _job_name
FROM {_bronze_rows_sql("indicador_municipio")}"""

BRONZE_PARTITIONS = union(
    f"SELECT 'bronze/{table}/ano=' || ano AS particao, count(*) AS n_linhas "
    f"FROM {_bronze_rows_sql(table)} GROUP BY ano"
    for table in COLUMNS
)

GOAL_STATUS_FROM_DELIVERIES = goal_status_report_sql(
    goal_gaps_sql(
        _bronze_rows_sql("indicador_municipio"), _bronze_rows_sql("meta_municipio")
    )
)

LAYER_SUMMARY = f"""
WITH {comma_join(f"{table} AS MATERIALIZED {_bronze_rows_sql(table)}" for table in COLUMNS)}
SELECT 'bronze' AS layer, entity AS table_name,
       coalesce(sum(rows_read) FILTER (status = 'WRITTEN'), 0)::BIGINT AS rows_written,
       delivered - rows_written AS rows_held_back
FROM ({union(f"SELECT '{t}' AS entity, count(*) AS delivered FROM {csv_rows(t)}" for t in COLUMNS)})
LEFT JOIN ({INGESTION_SUMMARY}) USING (entity)
GROUP BY entity, delivered
UNION ALL SELECT 'silver', entity, rows_pass, rows_quarantine FROM ({ROUTING_SUMMARY})
UNION ALL SELECT 'gold', visao, linhas, 0 FROM ({VIEW_SIZES})"""

# Maps each gold view to its source entities and its goal status column, if any.
_VIEW_INPUTS = {
    "alfabetizacao_por_municipio": (
        ["indicador_municipio", "meta_municipio"],
        "status_meta_2025",
    ),
    "evolucao_temporal": (["indicador_uf"], None),
    "ranking_municipios": (["indicador_municipio"], None),
    "comparacao_metas_nacionais": (
        ["indicador_uf", "meta_brasil", "meta_uf"],
        "status_meta",
    ),
}


def partitions_after(run_no: int) -> str:
    """Return SQL for the year partitions of a full rebuild from the first `run_no` deliveries."""

    def partition_stats_sql(
        folder: str, rows: str, sources: list[str], status_column: str | None = None
    ) -> str:
        reached_count = (
            f"count(*) FILTER ({status_column} = 'ATINGIU')"
            if status_column
            else "NULL::BIGINT"
        )
        revised_years = union(
            f"SELECT ano FROM {table} WHERE turn = {run_no}" for table in sources
        )
        return f"""
            SELECT {run_no} AS run_no, '{folder}/ano=' || ano AS particao, count(*) AS n_rows,
                   {reached_count} AS n_reached, ano IN ({revised_years}) AS rewritten
            FROM {rows} GROUP BY ano"""

    as_of_run_template = "{} JOIN turns USING (delivered_at) WHERE turn <= " + str(
        run_no
    )
    bronze_ctes = (
        f"{t} AS MATERIALIZED {_latest_delivery_per_year_sql(as_of_run_template.format(_accepted_rows_sql(t)))}"
        for t in COLUMNS
    )
    partition_queries = [
        *(partition_stats_sql(f"bronze/{table}", table, [table]) for table in COLUMNS),
        *(
            partition_stats_sql(f"sot/pass/{t}", f"{t} WHERE {PASSES[t]}", [t])
            for t in COLUMNS
        ),
        *(
            partition_stats_sql(f"gold/{name}", f"({view_sql})", *_VIEW_INPUTS[name])
            for name, view_sql in VIEWS.items()
        ),
    ]
    return f"""
        WITH turns AS (
            SELECT delivered_at, row_number() OVER (ORDER BY delivered_at) AS turn
            FROM csv_lines GROUP BY delivered_at
        ), {comma_join(bronze_ctes)}
        {union(partition_queries)}"""
