"""Shared helpers for the DuckDB reference queries used to test the plans.

The queries favour simplicity, using decimals, windows and self-joins. They share no code with
the Spark jobs, so a bug in one implementation isn't repeated in the other.
"""

from collections.abc import Iterable

SHARE_COLUMNS = [f"proporcao_aluno_nivel_{level}" for level in range(9)]
GOAL_COLUMNS = [f"meta_alfabetizacao_{year}" for year in range(2024, 2031)]

_RESULT_COLUMNS = [
    "serie",
    "rede",
    "taxa_alfabetizacao",
    "media_portugues",
    *SHARE_COLUMNS,
]
_AGREEMENT_COLUMNS = ["rede", "taxa_alfabetizacao", *GOAL_COLUMNS]

COLUMNS = {
    "indicador_municipio": ["ano", "id_municipio", *_RESULT_COLUMNS],
    "indicador_uf": ["ano", "sigla_uf", *_RESULT_COLUMNS],
    "meta_brasil": ["ano", *_AGREEMENT_COLUMNS, "percentual_participacao"],
    "meta_uf": ["ano", "sigla_uf", *_AGREEMENT_COLUMNS, "percentual_participacao"],
    "meta_municipio": [
        "ano",
        "id_municipio",
        *_AGREEMENT_COLUMNS,
        "nivel_alfabetizacao",
        "percentual_participacao",
    ],
}
TERRITORY_COLUMNS = {
    "indicador_municipio": "id_municipio",
    "indicador_uf": "sigla_uf",
    "meta_uf": "sigla_uf",
    "meta_municipio": "id_municipio",
}


def type_of(column: str) -> str:
    """Return the data type of an entity or message column: 'int', 'double' or 'string'."""
    if column in ("ano", "serie"):
        return "int"
    is_metric = column.startswith(
        ("taxa_", "media_", "proporcao_", "meta_", "percentual_")
    )
    return "double" if is_metric else "string"


def comma_join(fragments: Iterable[str]) -> str:
    """Join SQL fragments with commas."""
    return ", ".join(fragments)


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def exact(value: str) -> str:
    """Cast a double to a decimal via its string representation to avoid floating-point error."""
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(18, 8))"


def rounded(value: str) -> str:
    """Cast a double to a decimal rounded to two places."""
    return f"CAST(round({exact(value)}, 2) AS DECIMAL(18, 2))"


def rounded_ratio(dividend: str, divisor: str, scale: int) -> str:
    """Divide a decimal by a positive integer, rounding with integer arithmetic."""
    numerator = f"CAST(CAST({dividend} AS DECIMAL(26, 8)) * 100000000 AS HUGEINT)"
    denominator = f"(CAST(nullif({divisor}, 0) AS HUGEINT) * 100000000)"
    scaled_quotient = (
        f"(2 * abs({numerator}) * {10**scale} + {denominator}) // (2 * {denominator})"
    )
    return f"(CAST(sign({numerator}) * ({scaled_quotient}) AS DOUBLE) / {10**scale})"


def rounded_mean(value: str) -> str:
    """Build an expression for the mean of decimal values, rounded to two places."""
    return rounded_ratio(f"sum({value})", f"count({value})", 2)


def risk_class(rate: str, missing: str = "SEM_DADO") -> str:
    """Build a CASE expression that maps a rate to its risk class."""
    return (
        f"CASE WHEN {rate} IS NULL THEN '{missing}' WHEN {rate} < 60 THEN 'CRITICO' "
        f"WHEN {rate} < 75 THEN 'ATENCAO' ELSE 'NORMAL' END"
    )


def goal_status(rate: str, goal: str) -> str:
    """Build a CASE expression that labels whether a rate met its goal."""
    return f"CASE WHEN {rate} >= {goal} THEN 'ATINGIU' ELSE 'NAO_ATINGIU' END"


def with_state(relation: str) -> str:
    """Left join municipal rows to the state lookup table on the municipality ID prefix."""
    return f"{relation} LEFT JOIN state_codes ON left(id_municipio, 2) = cod_uf"


RATE = rounded("taxa_alfabetizacao")
SCORE = rounded("media_portugues")
RECORD_HASH = "md5(concat_ws('|', ano, id_municipio, serie, rede))"
NETWORK_LABEL = """CASE rede WHEN '0' THEN 'total' WHEN '2' THEN 'estadual'
    WHEN '3' THEN 'municipal' WHEN '5' THEN 'privada' ELSE rede END"""

ID_OK = "coalesce(length(id_municipio) = 7, false)"
STATE_OK = "coalesce(length(sigla_uf) = 2, false)"
RATE_OK = f"coalesce({RATE} BETWEEN 0 AND 100, false)"
YEAR_OK = "coalesce(ano BETWEEN 2020 AND 2030, false)"

CRITICAL_RULES = {
    "indicador_municipio": {"territory": ID_OK, "rate": RATE_OK, "year": YEAR_OK},
    "indicador_uf": {"territory": STATE_OK, "year": YEAR_OK},
    "meta_brasil": {"year": YEAR_OK},
    "meta_uf": {"territory": "(sigla_uf IS NOT NULL)", "year": YEAR_OK},
    "meta_municipio": {"territory": "(id_municipio IS NOT NULL)", "year": YEAR_OK},
}
PASSES = {
    table: f"({' AND '.join(rules.values())})"
    for table, rules in CRITICAL_RULES.items()
}
IS_VALID = PASSES["indicador_municipio"]

MUNICIPAL_REASONS = f"""concat_ws(', ',
    CASE WHEN NOT {ID_OK} THEN 'id_municipio ausente ou inválido (esperado 7 dígitos)' END,
    CASE WHEN NOT {RATE_OK} THEN 'taxa_alfabetizacao fora de [0,100] ou nula' END,
    CASE WHEN NOT {YEAR_OK} THEN 'ano fora de [2020,2030] ou nulo' END)"""


def valid_municipal_rows(relation: str = "indicador_municipio") -> str:
    """Build a subquery of valid municipal rows with rounded `rate` and `score` columns."""
    return (
        f"(SELECT *, {RATE} AS rate, {SCORE} AS score FROM {relation} WHERE {IS_VALID})"
    )


def stated_goals(table: str) -> str:
    """Unpivot each valid agreement into one row per `goal_year` with a non-null `goal`."""
    return union(
        f"""SELECT {TERRITORY_COLUMNS[table]}, ano, {column[-4:]} AS goal_year, {rounded(column)} AS goal
            FROM {table} WHERE {column} IS NOT NULL AND {PASSES[table]}"""
        for column in GOAL_COLUMNS
    )


def goals_by_year(table: str) -> str:
    """Build a subquery of the latest `goal` for each territory and `goal_year`."""
    territory_column = TERRITORY_COLUMNS[table]
    return f"""(
        SELECT {territory_column}, goal_year, goal FROM ({stated_goals(table)})
        QUALIFY row_number() OVER (
            PARTITION BY {territory_column}, goal_year ORDER BY ano DESC, goal DESC
        ) = 1
    )"""


YEARLY_RATES = f"""(
    SELECT id_municipio, ano, max(rate) AS rate FROM {valid_municipal_rows()}
    WHERE rede = '3' AND serie = 2 GROUP BY id_municipio, ano
)"""

# Bronze checks as (entity, column, check type, severity), and each type's violation predicate.
CHECKS = [
    *((table, "ano", "not_null", "FAIL") for table in COLUMNS),
    *(
        (table, column, "not_null", "FAIL")
        for table, column in TERRITORY_COLUMNS.items()
    ),
    ("indicador_municipio", "taxa_alfabetizacao", "not_null", "FAIL"),
    ("indicador_municipio", "taxa_alfabetizacao", "range", "FAIL"),
    ("indicador_municipio", "rede", "in_set", "WARN"),
    ("indicador_uf", "taxa_alfabetizacao", "not_null", "WARN"),
    ("indicador_uf", "taxa_alfabetizacao", "range", "WARN"),
    ("meta_brasil", "meta_alfabetizacao_2030", "not_null", "WARN"),
]
VIOLATION_PREDICATES = {
    "not_null": "IS NULL",
    "range": "NOT BETWEEN 0 AND 100",
    "in_set": "NOT IN ('0', '2', '3', '5')",
}


def csv_text(position: int) -> str:
    """Extract the unquoted text at a 1-based position in `cells`; null if empty or missing."""
    raw = f"cells[{position}]"
    unquoted = f"""CASE WHEN {raw} LIKE '"%"' THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END"""
    return f"nullif({unquoted}, '')"


def csv_value(position: int, column: str) -> str:
    """Cast the cell at a 1-based position to the column's type; null if it cannot be parsed."""
    text = csv_text(position)
    if type_of(column) == "string":
        return text
    pattern = (
        "[+-]?[0-9]+"
        if type_of(column) == "int"
        else r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"
    )
    cast_expr = f"TRY_CAST({text} AS {type_of(column)})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {cast_expr} END"


def csv_cells(table: str) -> str:
    """Split an entity's CSV lines into `cells`, skipping headers and blank lines."""
    return f"""(
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
        FROM csv_lines
        WHERE entity = '{table}' AND line_no <> 1 AND trim(line_text, ' ') <> ''
    )"""


def csv_rows(table: str) -> str:
    """Build a subquery that parses an entity's CSV lines into typed rows."""
    select_list = comma_join(
        f"{csv_value(position, column)} AS {column}"
        for position, column in enumerate(COLUMNS[table], 1)
    )
    return f"(SELECT delivered_at, file_name, {select_list} FROM {csv_cells(table)})"
