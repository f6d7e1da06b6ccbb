"""Small datasets for the plan tests. All values, including the malformed ones, are synthetic."""

import json
import random
from collections.abc import Iterator
from datetime import timedelta, timezone
from itertools import count
from pathlib import Path

from cartilha import entities
from cartilha.domain import GOALS, LEVEL_SHARES, STATE_CODES
from cartilha.entities import ENTITIES, MUNICIPAL_RESULTS, REVISIONS, Entity
from cartilha.sources.deliveries import CSV_LINE_SCHEMA
from cartilha.sources.messages import MESSAGE_SCHEMA
from tests.support import NOON, to_csv_line, write_parquet

SCHEMAS = {
    **{entity.name: entity.schema for entity in (*ENTITIES, REVISIONS)},
    "csv_lines": CSV_LINE_SCHEMA,
    "indicator_messages": MESSAGE_SCHEMA,
    "municipality_context": entities.CONTEXT_SCHEMA,
    "state_codes": entities.STATE_CODE_SCHEMA,
}

_MUNICIPALITY_IDS = [
    f"{state}0000{i}" for state in ("35", "29", "11") for i in range(5)
]
_RATES = [
    0.0,
    1.005,
    2.675,
    55.01,
    55.02,
    59.99,
    59.995,
    60.0,
    74.995,
    75.0,
    88.8888,
    100.0,
]
_EDGE_CASE_RATES = [None, -0.004, -0.005, -1.005, 100.004, 100.005, 250.0]

# Column -> (typical values, edge-case values). A third of the rows share one municipality.
_VALUES_BY_COLUMN = {
    "ano": ([2022, 2023, 2024, 2025], [None, 202, 2019, 2020]),
    "id_municipio": (
        _MUNICIPALITY_IDS + _MUNICIPALITY_IDS[:1] * 6,
        [
            None,
            "",
            "3",
            "350001",
            " 3500001 ",
            "03500001.0",
            "35000AB",
            "９９０００01",
            "9900001",
        ],
    ),
    "sigla_uf": (["SP", "BA", "RR"], [None, "sp", " SP", "XX", ""]),
    "serie": ([2, 2, 2, 5], [None, 9]),
    "rede": (["3", "3", "3", "0", "2", "5"], [None, "03", " 3", "4", "Pública", "2|3"]),
    "taxa_alfabetizacao": (_RATES, _EDGE_CASE_RATES),
    "media_portugues": ([701.115, 750.0, 783.2849], [None]),
    **dict.fromkeys(
        GOALS.values(), ([55.015, 60.0, 75.0, 80.125], [None, None, 104.5])
    ),
    "nivel_alfabetizacao": (["0", "3", "5"], [None, "em revisão " * 30]),
    "percentual_participacao": ([80.0, 91.255], [None, 101.0]),
}
_SHARES = [[11.0] * 9, [0.1, 0.2, 0.7, 10, 20, 30, 20, 10, 10], [20.0] * 5 + [0.0] * 4]
_EDGE_CASE_SHARES = [
    [None] * 9,
    [None] + [12.5] * 8,
    [-1.0, 101.0] + [0.0] * 7,
    [0.111] * 9,
]

_EDGE_CASE_CELLS = [
    "n/d",
    '"71,5"',
    "71%",
    " 71.5 ",
    '"dito ""assim"""',
    '""',
    "+7",
    "1e3",
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "heartbeat",
    "[1, 2]",
    "null",
    "42",
    "{}",
    '{"ano": 2026, "serie"',
]
_EDGE_CASE_FIELDS = [
    {"ano": "2026"},
    {"serie": 2.5},
    {"id_municipio": 3500001},
    {"rede": {"code": "3"}},
    {"rede": True},
    {"taxa_alfabetizacao": "71.5"},
    {"event_timestamp": "04/01/2027 12:00"},
    {"event_timestamp": "2027-01-04"},
    {"event_timestamp": "2027-02-30T10:00:00Z"},
    {"event_timestamp": "1970-01-01T00:00:00Z"},
    {"extra": {"ano": 1, "list": [{"a": "}"}]}},
]


def write_empty(folder: Path) -> str:
    """Write a dataset in which every table except the state codes is empty."""
    return _write_dataset(folder, {})


def write_odd(folder: Path) -> str:
    """Write a dataset with nulls, duplicates, ties, boundary values and malformed text."""
    rng = random.Random(7)
    entity_sizes = zip(ENTITIES, (900, 250, 8, 20, 70))
    tables = {
        entity.name: _generate_records(rng, n_rows) for entity, n_rows in entity_sizes
    }
    tables[REVISIONS.name] = list(
        _generate_revisions(rng, tables[MUNICIPAL_RESULTS.name])
    )
    tables["csv_lines"] = list(_generate_csv_lines(rng))
    tables["indicator_messages"] = list(_generate_messages(rng))
    tables["municipality_context"] = [
        _generate_context(rng, municipality_id)
        for municipality_id in _MUNICIPALITY_IDS[:-2]
    ]
    return _write_dataset(folder, tables)


def _write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    state_codes = [
        {"cod_uf": code, "sigla_uf": state} for code, state in STATE_CODES.items()
    ]
    tables = {**tables, "state_codes": state_codes}
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def _generate_record(rng: random.Random, oddness: float = 0.12) -> dict:
    """Generate a record with every entity's columns; `oddness` is the edge-case probability."""
    record = {
        name: rng.choice(pools[rng.random() < oddness])
        for name, pools in _VALUES_BY_COLUMN.items()
    }
    shares = rng.choice(_EDGE_CASE_SHARES if rng.random() < oddness else _SHARES)
    return record | dict(zip(LEVEL_SHARES, shares))


def _generate_records(rng: random.Random, n_rows: int) -> list[dict]:
    records = [_generate_record(rng) for _ in range(n_rows)]
    return [*records, *records[:5], {}]


def _generate_revisions(rng: random.Random, history: list[dict]) -> Iterator[dict]:
    """Yield rows for three batches, the last two on one day. One year is unchanged, one is new."""
    unchanged = [record for record in history if record.get("ano") == 2022]
    batches = {
        NOON - timedelta(days=40): _generate_records(rng, 150),
        NOON - timedelta(hours=11): [*reversed(unchanged), {}],
        NOON
        + timedelta(microseconds=5): [
            r | {"ano": 2026} for r in _generate_records(rng, 40)
        ],
    }
    ids = count(10, 3)
    for received_at, records in reversed(batches.items()):
        for record in records:
            yield {**record, "revision_id": next(ids), "received_at": received_at}


def _generate_csv_file(
    rng: random.Random, entity: Entity, is_invalid: bool
) -> list[str]:
    """Return CSV lines with benign anomalies, plus critical check failures if `is_invalid`."""
    header = ",".join(entity.schema)
    benign_overrides = [
        {"ano": 2031},
        {"id_municipio": "0350001X"},
        {"sigla_uf": "São Paulo"},
        *(
            {"rede": cell, "media_portugues": cell, GOALS[2030]: cell}
            for cell in _EDGE_CASE_CELLS
        ),
    ]
    lines = [
        to_csv_line(entity, _generate_record(rng, oddness=0) | override)
        for override in benign_overrides + [{}] * 9
    ]
    short_line = ",".join(lines[-1].split(",")[:5])
    long_line = f"{lines[-2]},surplus,cells"
    invalid_lines = (
        [header, "2024;3500001;2;3;70", "2025.0,3500001,2,3,100.001"]
        if is_invalid
        else []
    )
    return [header, *lines, "", "   ", short_line, long_line, lines[-1], *invalid_lines]


def _generate_csv_lines(rng: random.Random) -> Iterator[dict]:
    """Yield lines for fully accepted, partly rejected, fully rejected and header-only deliveries."""
    files = {}
    for day, invalid_entity in enumerate(
        [None, entities.STATE_GOALS, MUNICIPAL_RESULTS]
    ):
        for entity in ENTITIES:
            for file_name in ("a.csv", "_revisão 100%+1.csv"):
                files[day, entity.name, file_name] = _generate_csv_file(
                    rng, entity, entity is invalid_entity
                )
    files[3, MUNICIPAL_RESULTS.name, "a.csv"] = [",".join(MUNICIPAL_RESULTS.schema)]
    files[4, "alunos", "a.csv"] = ["id", "1"]
    ids = count(1, 2)
    for (day, entity, file_name), lines in files.items():
        for line_no, text in enumerate(lines, start=1):
            values = (
                next(ids),
                NOON + timedelta(days=day, hours=13),
                entity,
                file_name,
                line_no,
                text,
            )
            yield dict(zip(CSV_LINE_SCHEMA, values))


def _generate_messages(rng: random.Random) -> Iterator[dict]:
    """Yield five hours of messages: late, early, at tolerance limits, duplicate and malformed."""
    delays = [0, 1, 30, 300, 301, -600, 7200, 7201, 48 * 3600, 48 * 3600 + 1]
    timezones = [timezone.utc, timezone(timedelta(hours=-3))]
    value = None
    for i in range(600):
        arrival_time = NOON + timedelta(hours=10, seconds=30 * i)
        event_time = (arrival_time - timedelta(seconds=rng.choice(delays))).astimezone(
            rng.choice(timezones)
        )
        timestamp = event_time.isoformat().replace(
            "+00:00", rng.choice(["+00:00", "Z", ""])
        )
        payload = _generate_record(rng, oddness=0.05) | {
            "event_timestamp": timestamp,
            "source": "escola ç",
        }
        variants = [payload] * 7 + [payload | rng.choice(_EDGE_CASE_FIELDS)]
        value = rng.choice(
            [*map(json.dumps, variants), value, rng.choice(_EDGE_CASE_PAYLOADS)]
        )
        key = rng.choice([payload["id_municipio"]] * 9 + [None])
        yield dict(zip(MESSAGE_SCHEMA, (7 * i, arrival_time, key, value)))


def _generate_context(rng: random.Random, municipality_id: str) -> dict:
    return {
        "id_municipio": municipality_id,
        "population": rng.choice([None, 0, 900, 25_000, 12_000_000]),
        "income_per_capita": rng.choice([None, -1.0, 640.5, 2100.0]),
        "spending_per_pupil": rng.choice([None, 5200.0, 9100.0]),
        "urban_pct": rng.choice([None, 12.5, 99.0]),
        "program_year": rng.choice([None, None, 2015, 2023, 2024, 2040]),
    }
