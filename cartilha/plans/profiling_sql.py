"""DuckDB reference queries for the plans in `profiling`."""

from cartilha.plans.shared_sql import (
    COLUMNS,
    TERRITORY_COLUMNS,
    exact,
    goal_status,
    comma_join,
    rounded_ratio,
    risk_class,
    rounded,
    rounded_mean,
    type_of,
    union,
)

_EVERY_COLUMN = [
    (table, column) for table, columns in COLUMNS.items() for column in columns
]
_RATE = exact("taxa_alfabetizacao")

ENTITY_SHAPES = union(f"""SELECT '{table}' AS entity, '{column}' AS column_name,
               {COLUMNS[table].index(column) + 1} AS column_no, '{type_of(column)}' AS data_type,
               {len(COLUMNS[table])} AS n_columns, count(*) AS n_rows
        FROM {table}""" for table, column in _EVERY_COLUMN)

_NULL_COUNTS = union(f"""SELECT '{table}' AS entity, '{column}' AS column_name,
               count(*) FILTER ({column} IS NULL) AS nulos, count(*) AS n
        FROM {table}""" for table, column in _EVERY_COLUMN)

NULL_PROFILES = f"""
SELECT entity, column_name, nulos, {rounded_ratio("100 * nulos", "n", 1)} AS pct,
       (row_number() OVER (PARTITION BY entity ORDER BY nulos DESC, column_name))::INT AS row_no
FROM ({_NULL_COUNTS}) WHERE nulos > 0"""

COVERED_YEARS = union(
    f"""SELECT '{table}' AS entity, coalesce(list(DISTINCT ano ORDER BY ano), []) AS anos
        FROM {table} WHERE ano IS NOT NULL"""
    for table in COLUMNS
)

TERRITORY_COUNTS = union(f"""SELECT '{table}' AS entity, '{column}' AS column_name,
               count(DISTINCT {column}) AS n_distinct
        FROM {table}""" for table, column in TERRITORY_COLUMNS.items())

MISSING_RESULT_CELLS = f"""
SELECT count(*) AS n_rows,
       {" + ".join(f"count(*) FILTER ({c} IS NULL)" for c in COLUMNS["indicador_municipio"])}
           AS null_cells,
       count(*) FILTER (taxa_alfabetizacao IS NULL) AS rows_without_rate,
       count(*) FILTER (id_municipio IS NULL) AS rows_without_id,
       count(*) FILTER (id_municipio || ano || taxa_alfabetizacao IS NULL) AS linhas_com_nulos
FROM indicador_municipio"""

CATEGORY_COUNTS = union(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS category, count(*) AS n_rows
        FROM indicador_municipio WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in ("rede", "serie", "ano")
)


def _round_two_decimals_sql(expr: str) -> str:
    return f"round(({expr})::DECIMAL(18, 9), 2)::DOUBLE"


RESULT_STATISTICS = union(
    f"""SELECT '{metric}' AS metric, count({metric}) AS n,
               {rounded_mean(exact(metric))} AS mean_value,
               {_round_two_decimals_sql(f"stddev_samp({metric})")} AS std_value,
               {rounded(f"min({metric})")}::DOUBLE AS min_value,
               {_round_two_decimals_sql(f"quantile_cont({metric}, 0.25)")} AS p25,
               {_round_two_decimals_sql(f"quantile_cont({metric}, 0.5)")} AS p50,
               {_round_two_decimals_sql(f"quantile_cont({metric}, 0.75)")} AS p75,
               {rounded(f"max({metric})")}::DOUBLE AS max_value
        FROM indicador_municipio"""
    for metric in ("taxa_alfabetizacao", "media_portugues")
)

RATE_HISTOGRAM = f"""
WITH rates AS (
    SELECT {_RATE} AS rate FROM indicador_municipio WHERE taxa_alfabetizacao BETWEEN 0 AND 100
),
span AS (
    SELECT min(rate) - CASE WHEN min(rate) = max(rate) THEN 0.5 ELSE 0 END AS low,
           coalesce(nullif(max(rate) - min(rate), 0), 1) * 0.025 AS width
    FROM rates HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + width * (bin_no - 1)::INT AS low,
           span.low + width * bin_no::INT AS high
    FROM (SELECT *, unnest(range(1, 41)) AS bin_no FROM span) AS span
)
SELECT bin_no, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge, count(rate) AS n
FROM bins LEFT JOIN rates ON rate >= low AND (rate < high OR bin_no = 40)
GROUP BY bin_no, low, high"""

TRUE_RATE_DENSITY = """
WITH rates AS (
    SELECT taxa_alfabetizacao AS x FROM indicador_municipio
    WHERE taxa_alfabetizacao BETWEEN 0 AND 100
),
points AS (
    SELECT point_no::INT AS point_no, low + (high - low) * (point_no - 1) / 199 AS rate, h
    FROM (
        SELECT min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h,
               unnest(range(1, 201)) AS point_no
        FROM rates HAVING min(x) < max(x)
    )
)
SELECT point_no, rate,
       (SELECT avg(exp(-0.5 * pow((rate - x) / h, 2))) FROM rates) / (h * sqrt(2 * pi())) AS density
FROM points"""

RATE_BOXES = f"""
WITH rates AS (
    SELECT serie, taxa_alfabetizacao AS x, {_RATE} AS rate FROM indicador_municipio
    WHERE serie IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
),
boxes AS (
    SELECT serie, quantile_cont(x, 0.25)::DECIMAL(20, 10) AS q1, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75)::DECIMAL(20, 10) AS q3
    FROM rates GROUP BY serie
)
SELECT serie, count(*) AS n, q1::DOUBLE AS p25, p50, q3::DOUBLE AS p75,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, rate BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM rates JOIN boxes USING (serie)
)
GROUP BY serie, q1, p50, q3"""

RISK_COUNTS = f"""
SELECT {risk_class("taxa_alfabetizacao")} AS risco, count(*) AS n_rows
FROM indicador_municipio WHERE rede = '3' GROUP BY risco"""

STATE_MEANS = f"""
SELECT cod_uf, sigla_uf, mean AS taxa_alfabetizacao,
       (row_number() OVER (ORDER BY mean DESC NULLS LAST, cod_uf))::INT AS row_no,
       row_no <= 10 AS in_top_ten
FROM (
    SELECT left(id_municipio, 2) AS cod_uf, {rounded_mean(_RATE)} AS mean
    FROM indicador_municipio WHERE rede = '3' AND id_municipio IS NOT NULL GROUP BY cod_uf
) LEFT JOIN state_codes USING (cod_uf)"""

_YEAR_MEANS = comma_join(
    f"avg(taxa_alfabetizacao) FILTER (ano = {year}) AS taxa_{year}"
    for year in range(2020, 2031)
)

STATE_CHANGES = f"""
WITH used AS (
    SELECT *, {_RATE} AS rate, ano = min(ano) OVER () AS is_first,
           ano = max(ano) OVER () AND NOT is_first AS is_last
    FROM indicador_uf
    WHERE rede = '3' AND serie = 2 AND ano BETWEEN 2020 AND 2030
      AND sigla_uf IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
),
states AS (
    SELECT sigla_uf, {_YEAR_MEANS},
           sum(rate) FILTER (is_last) * count(*) FILTER (is_first)
               - sum(rate) FILTER (is_first) * count(*) FILTER (is_last) AS dividend,
           count(*) FILTER (is_first) * count(*) FILTER (is_last) AS divisor
    FROM used GROUP BY sigla_uf
)
SELECT * EXCLUDE (dividend, divisor), {rounded_ratio("dividend", "divisor", 2)} AS variacao_pp,
       (row_number() OVER (ORDER BY variacao_pp DESC NULLS LAST, sigla_uf))::INT AS row_no
FROM states"""

_LATEST_YEAR = "(SELECT max(ano) FROM indicador_uf)"
_GAP = f"round({_RATE} - {exact('meta_alfabetizacao_2025')}, 2)"


def _latest_agreements_sql(table: str) -> str:
    return f"""(
        SELECT {TERRITORY_COLUMNS[table]}, ano AS goal_ano,
               meta_alfabetizacao_2025, meta_alfabetizacao_2030
        FROM {table}
        QUALIFY row_number() OVER (
            PARTITION BY {TERRITORY_COLUMNS[table]}
            ORDER BY ano DESC NULLS LAST, meta_alfabetizacao_2025 DESC NULLS LAST,
                     meta_alfabetizacao_2030 DESC NULLS LAST
        ) = 1
    )"""


STATES_AGAINST_GOAL = f"""
SELECT sigla_uf, ano, taxa_alfabetizacao, meta_alfabetizacao_2025, meta_alfabetizacao_2030,
       {_GAP}::DOUBLE AS gap_2025, {goal_status(_GAP, "0")} AS status,
       count(*) OVER (PARTITION BY status) AS n_with_status
FROM indicador_uf LEFT JOIN {_latest_agreements_sql("meta_uf")} USING (sigla_uf)
WHERE ano = {_LATEST_YEAR} AND rede = '3' AND serie = 2"""

RESULTS_WITH_GOAL = f"""
SELECT id_municipio, ano, serie, taxa_alfabetizacao, goal_ano, meta_alfabetizacao_2025,
       coalesce(taxa_alfabetizacao >= meta_alfabetizacao_2025, false) AS atingiu_2025
FROM indicador_municipio LEFT JOIN {_latest_agreements_sql("meta_municipio")} USING (id_municipio)
WHERE rede = '3'"""

GOAL_ATTAINMENT = f"""
SELECT {_LATEST_YEAR} AS ano, *, {rounded_ratio("100 * atingiu", "com_meta", 1)} AS pct_atingiu,
       {rounded_ratio("100 * abaixo", "com_meta", 1)} AS pct_abaixo
FROM (
    SELECT count(*) AS com_meta, count(*) FILTER (atingiu_2025) AS atingiu,
           count(*) FILTER (NOT atingiu_2025) AS abaixo
    FROM ({RESULTS_WITH_GOAL})
    WHERE ano = {_LATEST_YEAR} AND meta_alfabetizacao_2025 IS NOT NULL
)"""
