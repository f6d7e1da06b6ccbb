"""Column names, codes and thresholds for the literacy indicator."""

YEAR = "ano"
MUNICIPALITY = "id_municipio"
STATE = "sigla_uf"
GRADE = "serie"
NETWORK = "rede"
NETWORK_LABEL = "rede_desc"
RATE = "taxa_alfabetizacao"
SCORE = "media_portugues"
RISK = "risco_alfabetizacao"
PARTICIPATION = "percentual_participacao"
LEVEL_SHARES = tuple(f"proporcao_aluno_nivel_{level}" for level in range(9))

# Each revision has an ID and an arrival timestamp. All rows in a batch share the timestamp.
REVISION_ID = "revision_id"
RECEIVED_AT = "received_at"

FIRST_YEAR = 2020
LAST_YEAR = 2030
YEARS = range(FIRST_YEAR, LAST_YEAR + 1)

# Goal column name for each target year.
GOALS = {year: f"meta_alfabetizacao_{year}" for year in range(2024, LAST_YEAR + 1)}

# School network codes and their labels.
NETWORK_LABELS = {"0": "total", "2": "estadual", "3": "municipal", "5": "privada"}
ALL_NETWORKS = "0"
MUNICIPAL_NETWORK = "3"

# Goals apply to the end of this grade.
GOAL_GRADE = 2

# Risk classes, and the exclusive upper rate thresholds for the first two.
CRITICAL = "CRITICO"
ATTENTION = "ATENCAO"
NORMAL = "NORMAL"
NO_DATA = "SEM_DADO"
CRITICAL_BELOW = 60
ATTENTION_BELOW = 75

# Status values from comparing a rate with its goal.
REACHED, MISSED = "ATINGIU", "NAO_ATINGIU"

# Area label for national aggregates in reports.
NATIONWIDE = "ALL"

# Brazil's official two-digit state codes, which prefix every municipality ID.
STATE_CODES = {
    "11": "RO",
    "12": "AC",
    "13": "AM",
    "14": "RR",
    "15": "PA",
    "16": "AP",
    "17": "TO",
    "21": "MA",
    "22": "PI",
    "23": "CE",
    "24": "RN",
    "25": "PB",
    "26": "PE",
    "27": "AL",
    "28": "SE",
    "29": "BA",
    "31": "MG",
    "32": "ES",
    "33": "RJ",
    "35": "SP",
    "41": "PR",
    "42": "SC",
    "43": "RS",
    "50": "MS",
    "51": "MT",
    "52": "GO",
    "53": "DF",
}
