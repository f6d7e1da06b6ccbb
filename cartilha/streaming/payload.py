"""Encode, decode and enrich the JSON payload of a measurement.

These are plain projections, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from cartilha.domain import (
    GRADE,
    LEVEL_SHARES,
    MUNICIPALITY,
    NETWORK,
    NETWORK_LABEL,
    NORMAL,
    RATE,
    RISK,
    SCORE,
    YEAR,
)
from cartilha.entities import MUNICIPAL_RESULTS
from cartilha.functions.indicator import network_label, risk_class
from cartilha.functions.numbers import round_two_decimals
from cartilha.functions.times import (
    hour_parts,
    format_iso_timestamp,
    parse_iso_timestamp,
    seconds_between,
)
from cartilha.operators import rules
from cartilha.scratch import unique_name

EVENT_TIME = "event_ts"
IS_OBJECT = "is_json_object"

# Columns that identify a series of measurements.
SERIES_KEY = (MUNICIPALITY, YEAR, GRADE, NETWORK)

PAYLOAD_SCHEMA = {
    MUNICIPALITY: "string",
    YEAR: "int",
    GRADE: "int",
    NETWORK: "string",
    NETWORK_LABEL: "string",
    **dict.fromkeys([RATE, SCORE, *LEVEL_SHARES], "double"),
    "event_timestamp": "string",
    "source": "string",
}

# The silver-layer rules for municipal results with short reason codes, plus an event time rule.
MESSAGE_RULES = (
    *(
        replace(rule, reason=reason)
        for rule, reason in zip(
            MUNICIPAL_RESULTS.rules, ("id", "rate", "year"), strict=True
        )
    ),
    rules.Rule("time", "_dq_tempo_valido", f"{EVENT_TIME} IS NOT NULL", "time"),
)

_SENTINEL_FIELD = unique_name("seal")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON object, array, boolean or float that Spark has coerced to a string.
_MAYBE_NON_STRING_PATTERN = "^(?:[{\\\\[]|(?:true|false|-?[0-9]+[.eE][-+0-9eE]+)$)"


def encode(
    results: DataFrame, message_id_col: str, event_time_col: str, source: str
) -> DataFrame:
    """Serialize municipal results as messages keyed by municipality; the inverse of `decode`."""
    payload = struct(
        *MUNICIPAL_RESULTS.schema,
        network_label().alias(NETWORK_LABEL),
        format_iso_timestamp(event_time_col).alias("event_timestamp"),
        lit(source).alias("source"),
    )
    return results.select(
        col(message_id_col).alias("msg_id"),
        col(event_time_col).alias("msg_timestamp"),
        col(MUNICIPALITY).alias("msg_key"),
        to_json(payload).alias("msg_value"),
    )


def decode(
    messages: DataFrame, fields: Sequence[str] = tuple(PAYLOAD_SCHEMA)
) -> DataFrame:
    """Add the requested payload `fields` and `is_json_object`. Never drops or fails on a message.

    A missing or mistyped field is null, as are all fields of a value that isn't exactly one
    complete JSON object. Spark's parser ignores trailing content after an object, so the value is
    parsed as the first element of an array whose second element must be a sentinel. The array and
    sentinel use a random field name, so no payload can forge them. Unpacking with `inline` prevents
    Spark from re-parsing the JSON for downstream filters.
    """
    payload_ddl = ", ".join(f"{name} {PAYLOAD_SCHEMA[name]}" for name in fields)
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "msg_value",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = (
        f"{_SENTINEL_FIELD} array<struct<{payload_ddl}, {_SENTINEL_FIELD} boolean>>"
    )
    parsed = messages.select(
        "*", inline(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    )
    payload = expr(
        f"CASE WHEN size({_SENTINEL_FIELD}) = 2 AND get({_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD} THEN {_SENTINEL_FIELD}[0] END"
    )
    return parsed.withColumn("_payload", payload).selectExpr(
        *messages.columns,
        *[f"{_extract_field_sql(name)} AS {name}" for name in fields],
        f"_payload IS NOT NULL AS {IS_OBJECT}",
    )


def _extract_field_sql(name: str) -> str:
    """Build the SQL expression that extracts a payload field.

    Spark coerces any JSON value into a string field, so the rare ambiguous values are re-parsed to
    check their type.
    """
    value = f"_payload.{name}"
    if PAYLOAD_SCHEMA[name] != "string":
        return value
    is_string = (
        f"schema_of_variant(from_json(msg_value, '{name} variant').{name}) = 'STRING'"
    )
    return f"CASE WHEN if({value} RLIKE '{_MAYBE_NON_STRING_PATTERN}', {is_string}, true) THEN {value} END"


def enrich(decoded: DataFrame) -> DataFrame:
    """Round the rate and score, and add the event time, its UTC hour and the risk class.

    A message with a null rate is classified as NORMAL, so missing values don't trigger alerts.
    """
    rounded = {
        name: round_two_decimals(name)
        for name in (RATE, SCORE)
        if name in decoded.columns
    }
    derived = {**rounded, EVENT_TIME: parse_iso_timestamp("event_timestamp")}
    computed_once = inline(
        array(struct(*[c.alias(name) for name, c in derived.items()]))
    )
    passthrough_cols = [name for name in decoded.columns if name not in derived]
    return decoded.select(*passthrough_cols, computed_once).withColumns(
        {**hour_parts(EVENT_TIME), RISK: risk_class(RATE, missing=NORMAL)}
    )


def filter_valid_measurements(
    messages: DataFrame, tolerance_hours: float | None = None
) -> DataFrame:
    """Return the id, series key, event time, rate and risk class of messages that pass all rules.

    If `tolerance_hours` is set, keep only messages that arrived at most that long before or after
    their event time. Unlike a watermark, this depends only on the message, not on batching.
    """
    measurements = enrich(decode(messages, [*SERIES_KEY, RATE, "event_timestamp"]))
    valid = measurements.filter(rules.passes_critical_rules(MESSAGE_RULES))
    if tolerance_hours is not None:
        delay = seconds_between(EVENT_TIME, "msg_timestamp")
        valid = valid.filter(F.abs(delay) <= tolerance_hours * 3600)
    return valid.select("msg_id", *SERIES_KEY, EVENT_TIME, RATE, RISK)
