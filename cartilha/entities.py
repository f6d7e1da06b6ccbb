"""Schemas, keys, checks and validation rules for the five published entities.

The bronze and silver jobs are driven entirely by these definitions. To load another entity, define
it in the same way and pass it to those jobs.
"""

from dataclasses import dataclass, replace

from cartilha.domain import (
    FIRST_YEAR,
    GOALS,
    GRADE,
    LAST_YEAR,
    LEVEL_SHARES,
    MUNICIPALITY,
    NETWORK,
    NETWORK_LABELS,
    PARTICIPATION,
    RATE,
    RECEIVED_AT,
    REVISION_ID,
    SCORE,
    STATE,
    YEAR,
)
from cartilha.operators.checks import FAIL, WARN, Check
from cartilha.operators.frames import Schema
from cartilha.operators.rules import Rule


@dataclass(frozen=True)
class Entity:
    """Definition of a dataset stored in the lake.

    `key` lists the columns in the record hash and `territory` names the geographic key column.
    `checks` validate input batches in bronze and `rules` validate rows in silver. Silver rounds the
    `rounded` columns to 2 decimal places and, if `coded_network` is set, adds the network label.
    """

    name: str
    schema: Schema
    key: tuple[str, ...]
    territory: str | None = None
    checks: tuple[Check, ...] = ()
    rules: tuple[Rule, ...] = ()
    rounded: tuple[str, ...] = ()
    coded_network: bool = False


def _double_fields(*names: str) -> Schema:
    return dict.fromkeys(names, "double")


_RESULT_METRICS = _double_fields(RATE, SCORE, *LEVEL_SHARES)
_GOAL_METRICS = _double_fields(RATE, *GOALS.values())

# Flag names and reason strings are stored with the rows, and quarantine consumers match on them.
_ID_RULE = Rule(
    "territory",
    "_dq_id_municipio_valido",
    f"length({MUNICIPALITY}) = 7",
    "id_municipio ausente ou inválido (esperado 7 dígitos)",
)
_STATE_RULE = Rule(
    "territory",
    "_dq_uf_valida",
    f"length({STATE}) = 2",
    "sigla_uf ausente ou inválida (esperado 2 chars)",
)
_RATE_RULE = Rule(
    "rate",
    "_dq_taxa_valida",
    f"{RATE} >= 0 AND {RATE} <= 100",
    "taxa_alfabetizacao fora de [0,100] ou nula",
)
_YEAR_RULE = Rule(
    "year",
    "_dq_ano_valido",
    f"{YEAR} >= {FIRST_YEAR} AND {YEAR} <= {LAST_YEAR}",
    "ano fora de [2020,2030] ou nulo",
)
_AGREEMENT_YEAR_RULE = replace(_YEAR_RULE, reason="ano inválido")


def _key_rule(key_col: str, reason: str | None) -> Rule:
    return Rule("territory", "_dq_chave_valida", f"{key_col} IS NOT NULL", reason)


MUNICIPAL_RESULTS = Entity(
    name="indicador_municipio",
    schema={YEAR: "int", MUNICIPALITY: "string", GRADE: "int", NETWORK: "string"}
    | _RESULT_METRICS,
    key=(YEAR, MUNICIPALITY, GRADE, NETWORK),
    territory=MUNICIPALITY,
    checks=(
        Check("not_null", YEAR, FAIL),
        Check("not_null", MUNICIPALITY, FAIL),
        Check("not_null", RATE, FAIL),
        Check("range", RATE, FAIL, (0, 100)),
        Check("in_set", NETWORK, WARN, tuple(NETWORK_LABELS)),
    ),
    rules=(_ID_RULE, _RATE_RULE, _YEAR_RULE),
    rounded=(RATE, SCORE),
    coded_network=True,
)

STATE_RESULTS = Entity(
    name="indicador_uf",
    schema={YEAR: "int", STATE: "string", GRADE: "int", NETWORK: "string"}
    | _RESULT_METRICS,
    key=(YEAR, STATE, GRADE, NETWORK),
    territory=STATE,
    checks=(
        Check("not_null", YEAR, FAIL),
        Check("not_null", STATE, FAIL),
        Check("not_null", RATE, WARN),
        Check("range", RATE, WARN, (0, 100)),
    ),
    rules=(_STATE_RULE, replace(_RATE_RULE, reason=None), _YEAR_RULE),
    rounded=(RATE, SCORE),
    coded_network=True,
)

NATIONAL_GOALS = Entity(
    name="meta_brasil",
    schema={YEAR: "int", NETWORK: "string", **_GOAL_METRICS, PARTICIPATION: "double"},
    key=(YEAR, NETWORK),
    checks=(Check("not_null", YEAR, FAIL), Check("not_null", GOALS[2030], WARN)),
    rules=(_key_rule(YEAR, reason=None), _YEAR_RULE),
    rounded=tuple(GOALS.values()),
)

STATE_GOALS = Entity(
    name="meta_uf",
    schema={
        YEAR: "int",
        STATE: "string",
        NETWORK: "string",
        **_GOAL_METRICS,
        PARTICIPATION: "double",
    },
    key=(YEAR, STATE, NETWORK),
    territory=STATE,
    checks=(Check("not_null", YEAR, FAIL), Check("not_null", STATE, FAIL)),
    rules=(_key_rule(STATE, "sigla_uf nula"), _AGREEMENT_YEAR_RULE),
    rounded=tuple(GOALS.values()),
)

MUNICIPAL_GOALS = Entity(
    name="meta_municipio",
    schema={
        YEAR: "int",
        MUNICIPALITY: "string",
        NETWORK: "string",
        **_GOAL_METRICS,
        "nivel_alfabetizacao": "string",
        PARTICIPATION: "double",
    },
    key=(YEAR, MUNICIPALITY, NETWORK),
    territory=MUNICIPALITY,
    checks=(Check("not_null", YEAR, FAIL), Check("not_null", MUNICIPALITY, FAIL)),
    rules=(_key_rule(MUNICIPALITY, "id_municipio nulo"), _AGREEMENT_YEAR_RULE),
    rounded=tuple(GOALS.values()),
)

# In load order: if bronze rejects an entity, it skips the remaining ones.
ENTITIES = (
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
    NATIONAL_GOALS,
    STATE_GOALS,
    MUNICIPAL_GOALS,
)

# Revised municipal results that arrive in batches after the historical load.
REVISIONS = replace(
    MUNICIPAL_RESULTS,
    name="indicator_revisions",
    schema={
        REVISION_ID: "bigint",
        RECEIVED_AT: "timestamp",
        **MUNICIPAL_RESULTS.schema,
    },
)

# External reference tables, read as is: states and socioeconomic data (one row per municipality).
STATE_CODE_SCHEMA = {"cod_uf": "string", STATE: "string"}
CONTEXT_SCHEMA = {
    MUNICIPALITY: "string",
    "population": "bigint",
    "income_per_capita": "double",
    "spending_per_pupil": "double",
    "urban_pct": "double",
    "program_year": "int",
}
