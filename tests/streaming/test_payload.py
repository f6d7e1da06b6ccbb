"""Payload encoding and decoding tests. All payloads are synthetic, many deliberately malformed."""

import pytest

from cartilha.entities import MUNICIPAL_RESULTS, REVISIONS
from cartilha.streaming import payload
from tests.support import (
    NOON,
    make_single_column_df,
    make_df,
    result,
    collect_sorted_rows,
)

FIELDS = ["id_municipio", "ano", "taxa_alfabetizacao"]


@pytest.fixture
def decoded(spark):
    def decode(values, *columns):
        messages_df = make_single_column_df(spark, "string", values).toDF("msg_value")
        return list(
            map(tuple, payload.decode(messages_df, FIELDS).select(*columns).collect())
        )

    return decode


def test_fields_are_null_unless_payload_is_single_valid_json_object(decoded):
    values = [
        None,
        "",
        "heartbeat",
        "null",
        '"text"',
        '[{"ano": 2026}]',
        '{"ano": 2026',
        '{"ano": 2026, "extra": {"a": 1}',
        '{"ano": 2026} trailing',
        '{"ano": 2026}}',
        '{"ano": 2026}{"ano": 2027}',
        '{"ano": 2026}, "serie": 2',
        '{"ano": 2026, "serie": }',
        '{"ano": 2026,}',
        '{"ano": 2026 "serie": 2}',
        '{"ano": 2026, "taxa_alfabetizacao": NaN}',
        '{"ano": 2026, "id_municipio": "35\\x"}',
        "{'ano': 2026}",
        '{"ano":2026}],"x":[1',
        '{"ano":2026}],"_closed":true} junk',
        '{"ano":2026},{"x":true}]} junk',
        '{"ano":2026},{"x":[1',
        '1],"_values":[{"ano":2026}',
    ]
    actual = decoded(values, *FIELDS, payload.IS_OBJECT)
    assert dict(zip(values, actual)) == dict.fromkeys(values, (None, None, None, False))


def test_type_mismatch_nulls_only_affected_field(decoded):
    expected = {
        ' {"ano" : 2026,\n"taxa_alfabetizacao": 7.1e1, "Ano": 1} ': (None, 2026, 71.0),
        '{"ano": "2026", "taxa_alfabetizacao": 71, "id_municipio": 35}': (
            "35",
            None,
            71.0,
        ),
        '{"ano": 2026.5, "taxa_alfabetizacao": "71", "id_municipio": ""}': (
            "",
            None,
            None,
        ),
        '{"ano": 99999999999, "taxa_alfabetizacao": "NaN", "id_municipio": "1"}': (
            "1",
            None,
            None,
        ),
        '{"ano": {"ano": 1}, "taxa_alfabetizacao": 5}': (None, None, 5.0),
        '{"taxa_alfabetizacao": [1, {"a": 2}], "ano": 2026}': (None, 2026, None),
        '{"id_municipio": {"a": 1}, "ano": 2026}': (None, 2026, None),
        '{"id_municipio": 35.5, "ano": true}': (None, None, None),
        '{"id_municipio": false, "ano": null}': (None, None, None),
        '{"id_municipio": "3500001.0"}': ("3500001.0", None, None),
        '{"id_municipio": "[\\u00e7]", "x": {"ano": 1}}': ("[ç]", None, None),
        '{"serie":2,"id_municipio":"35000.0","x":1,"x":2}': ("35000.0", None, None),
        '{"id_municipio": {"a": 1, "a": 2}, "ano": 2026}': (None, 2026, None),
        "{}": (None, None, None),
    }
    assert dict(zip(expected, decoded(expected, *FIELDS))) == expected
    assert set(decoded(expected, payload.IS_OBJECT)) == {(True,)}


def test_pathological_payloads_do_not_raise(decoded):
    values = [
        '{"x": ' + "[" * 5_000,
        '{"ano": ' + "9" * 5_000 + "}",
        '{"id_municipio": "\\ud800"}',
    ]
    assert decoded(values, "ano") == [(None,)] * 3


def test_encode_decode_round_trip(spark):
    records = [
        result(rede='"ç"\n🙂', media_portugues=1e-7),
        result(id_municipio="1.0"),
        {},
    ]
    revisions = [
        {**record, "revision_id": 1, "received_at": NOON} for record in records
    ]
    revisions_df = make_df(spark, REVISIONS.schema, revisions)
    decoded_df = payload.decode(
        payload.encode(revisions_df, "revision_id", "received_at", "test")
    )
    assert collect_sorted_rows(
        decoded_df, *MUNICIPAL_RESULTS.schema
    ) == collect_sorted_rows(revisions_df, *MUNICIPAL_RESULTS.schema)
    assert collect_sorted_rows(payload.enrich(decoded_df), "event_ts") == [(NOON,)] * 3
