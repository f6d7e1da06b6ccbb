"""DuckDB reference queries for the plans in `quality`."""

from cartilha.plans.shared_sql import (
    CHECKS,
    COLUMNS,
    CRITICAL_RULES,
    GOAL_COLUMNS,
    PASSES,
    RATE,
    RATE_OK,
    RECORD_HASH,
    SHARE_COLUMNS,
    VIOLATION_PREDICATES,
    YEAR_OK,
    csv_cells,
    csv_rows,
    csv_text,
    csv_value,
    exact,
    rounded_ratio,
    rounded_mean,
    union,
    valid_municipal_rows,
    with_state,
)

CHECK_OUTCOMES = union(
    f"""SELECT '{table}' AS entity, '{column}' AS column_name, '{check_type}' AS check_type,
               '{severity}' AS severity, count(*) AS violations,
               CASE WHEN count(*) = 0 THEN 'PASS' ELSE '{severity}' END AS status
        FROM {table} WHERE {column} {VIOLATION_PREDICATES[check_type]}"""
    for table, column, check_type, severity in CHECKS
)

_DELIVERY_CHECKS = union(
    f"""SELECT DISTINCT delivered_at, entity, '{severity}' AS severity, delivered_at IN (
            SELECT delivered_at FROM {csv_rows(table)} WHERE {column} {VIOLATION_PREDICATES[check_type]}
        ) AS broken
        FROM csv_lines WHERE entity = '{table}'"""
    for table, column, check_type, severity in CHECKS
)

DELIVERY_SCORES = f"""
SELECT delivered_at, entity, count(*)::INT AS n_checks,
       (count(*) FILTER (NOT broken))::INT AS n_passed,
       (count(*) FILTER (broken AND severity = 'FAIL'))::INT AS n_critical,
       {rounded_ratio("100 * count(*) FILTER (NOT broken)", "count(*)", 1)} AS score
FROM ({_DELIVERY_CHECKS}) GROUP BY delivered_at, entity"""


def _rule_audit_sql(table: str, name: str) -> str:
    rules = CRITICAL_RULES[table]
    other_rules_pass = (
        " AND ".join(
            predicate for rule_name, predicate in rules.items() if rule_name != name
        )
        or "true"
    )
    return f"""
        SELECT '{table}' AS entity, '{name}' AS rule_name,
               count(*) FILTER (NOT {rules[name]}) AS n_broken,
               count(*) FILTER (NOT {rules[name]} AND {other_rules_pass}) AS n_only,
               count(*) FILTER (NOT {PASSES[table]}) AS n_quarantined
        FROM {table}"""


RULE_AUDIT = union(
    _rule_audit_sql(table, name)
    for table, rules in CRITICAL_RULES.items()
    for name in rules
)

REPEATED_RESULT_KEYS = """
SELECT ano, id_municipio, serie, rede, count(*) AS n_rows, count(DISTINCT whole) AS n_variants,
       min(taxa_alfabetizacao) AS min_rate, max(taxa_alfabetizacao) AS max_rate
FROM indicador_municipio AS whole GROUP BY ano, id_municipio, serie, rede HAVING count(*) > 1"""

SHARED_RECORD_HASHES = f"""
SELECT {RECORD_HASH} AS _record_hash, count(DISTINCT (ano, id_municipio, serie, rede)) AS n_keys,
       count(*) AS n_rows
FROM indicador_municipio GROUP BY _record_hash HAVING n_keys > 1"""

_SEVEN_DIGITS = "regexp_full_match(id_municipio, '[0-9]{7}')"
_UNKNOWN_PREFIX = "left(id_municipio, 2) NOT IN (SELECT cod_uf FROM state_codes)"
_UNKNOWN_STATE = "sigla_uf NOT IN (SELECT sigla_uf FROM state_codes)"
_KEY_RULES = [
    (
        "id_format",
        "indicador_municipio meta_municipio",
        "id_municipio",
        f"NOT {_SEVEN_DIGITS}",
    ),
    (
        "id_state",
        "indicador_municipio meta_municipio",
        "id_municipio",
        f"{_SEVEN_DIGITS} AND {_UNKNOWN_PREFIX}",
    ),
    ("state", "indicador_uf meta_uf", "sigla_uf", _UNKNOWN_STATE),
    (
        "network",
        "indicador_municipio indicador_uf",
        "rede",
        f"rede {VIOLATION_PREDICATES['in_set']}",
    ),
]

BAD_KEY_VALUES = union(
    f"""SELECT '{table}' AS entity, '{name}' AS rule_name, {column} AS bad_value, count(*) AS n_rows
        FROM {table} WHERE {column} IS NOT NULL AND {is_invalid} GROUP BY {column}"""
    for name, tables, column, is_invalid in _KEY_RULES
    for table in tables.split()
)

IMPOSSIBLE_PERCENTAGES = union(
    f"""SELECT '{table}' AS entity, ano, id_municipio, rede, '{column}' AS column_name,
               {column} AS bad_value
        FROM {table} WHERE {column} NOT BETWEEN 0 AND 100"""
    for table, columns in [
        ("indicador_municipio", ["taxa_alfabetizacao", *SHARE_COLUMNS]),
        (
            "meta_municipio",
            ["taxa_alfabetizacao", *GOAL_COLUMNS, "percentual_participacao"],
        ),
    ]
    for column in columns
)


def _unmatched_years_sql(table: str, other: str, mismatch_type: str) -> str:
    return f"""
        SELECT id_municipio, ano, '{mismatch_type}' AS problem, count(*) AS n_rows,
               id_municipio IN (SELECT id_municipio FROM {other}) AS known_in_other_year
        FROM {table} ANTI JOIN {other} USING (id_municipio, ano) GROUP BY id_municipio, ano"""


UNPAIRED_YEARS = f"""
WITH results AS (
    SELECT * FROM indicador_municipio WHERE rede = '3' AND id_municipio || ano IS NOT NULL
),
goals AS (SELECT * FROM meta_municipio WHERE id_municipio || ano IS NOT NULL)
{_unmatched_years_sql("results", "goals", "NO_GOAL")}
UNION ALL
{_unmatched_years_sql("goals", "results", "NO_RESULT")}"""

LEVEL_SHARE_VERDICTS = f"""
SELECT ano,
       CASE WHEN {" AND ".join(f"{share} IS NULL" for share in SHARE_COLUMNS)} THEN 'ABSENT'
            WHEN {" OR ".join(f"{share} IS NULL" for share in SHARE_COLUMNS)} THEN 'INCOMPLETE'
            WHEN {" OR ".join(f"{share} NOT BETWEEN 0 AND 100" for share in SHARE_COLUMNS)}
                THEN 'OUT_OF_RANGE'
            WHEN {" + ".join(map(exact, SHARE_COLUMNS))} NOT BETWEEN 99 AND 101 THEN 'BAD_SUM'
            ELSE 'OK' END AS verdict,
       count(*) AS n_rows
FROM indicador_municipio GROUP BY ano, verdict"""

RECONCILED_STATES = f"""
SELECT sigla_uf, ano, serie, coalesce(n, 0) AS n_municipal_rows, municipal_mean, published_mean,
       ({exact("published_mean")} - {exact("municipal_mean")})::DOUBLE AS difference
FROM (
    SELECT sigla_uf, ano, serie, count(*) AS n, {rounded_mean("rate")} AS municipal_mean
    FROM {with_state(valid_municipal_rows())} WHERE rede = '3' GROUP BY sigla_uf, ano, serie
)
FULL JOIN (
    SELECT sigla_uf, ano, serie, {rounded_mean(RATE)} AS published_mean
    FROM indicador_uf WHERE rede = '3' AND {YEAR_OK} AND {RATE_OK} GROUP BY sigla_uf, ano, serie
) USING (sigla_uf, ano, serie)
WHERE serie IS NOT NULL AND sigla_uf IN (SELECT sigla_uf FROM state_codes)"""


def _line_errors_sql(table: str) -> str:
    critical_checks = {
        check[1:3] for check in CHECKS if (check[0], check[-1]) == (table, "FAIL")
    }
    error_structs = [
        f"(NULL, if(len(cells) <> {len(COLUMNS[table])}, 'CELL_COUNT', NULL), NULL, false)"
    ]
    for position, column in enumerate(COLUMNS[table], start=1):
        text = csv_text(position)
        value = csv_value(position, column)
        is_required = (column, "not_null") in critical_checks
        has_range_check = (column, "range") in critical_checks
        error_expr = f"""CASE WHEN {text} IS NULL THEN if({is_required}, 'MISSING', NULL)
            WHEN {value} IS NULL THEN 'UNREADABLE'
            {f"WHEN {value} NOT BETWEEN 0 AND 100 THEN 'OUT_OF_RANGE'" if has_range_check else ""} END"""
        error_structs.append(f"('{column}', {error_expr}, {text}, {is_required})")
    struct_fields = (
        "column_name VARCHAR, fault VARCHAR, cell_text VARCHAR, critical BOOLEAN"
    )
    return f"""
        SELECT * FROM (
            SELECT line_id, delivered_at, entity, file_name, line_no,
                   unnest([{", ".join(error_structs)}]::STRUCT({struct_fields})[], recursive := true)
            FROM {csv_cells(table)}
        ) WHERE fault IS NOT NULL"""


DELIVERY_FAULTS = union(map(_line_errors_sql, COLUMNS))
