"""DuckDB SQL reference queries for the plans in `streams`."""

from cartilha.plans.shared_sql import (
    ID_OK,
    RATE,
    RATE_OK,
    SCORE,
    SHARE_COLUMNS,
    YEAR_OK,
    exact,
    goal_status,
    goals_by_year,
    comma_join,
    risk_class,
    rounded_mean,
    type_of,
    valid_municipal_rows,
    with_state,
)

_SERIES = "id_municipio, ano, serie, rede"
_FIELDS = [
    *_SERIES.split(", "),
    "rede_desc",
    "taxa_alfabetizacao",
    "media_portugues",
    *SHARE_COLUMNS,
    "event_timestamp",
    "source",
]

# Accepted JSON types for each column type, and the ISO 8601 patterns for event timestamps.
_ACCEPTED = {
    "int": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'BIGINT', 'UBIGINT', 'VARCHAR'",
}
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def _json_field_sql(name: str) -> str:
    return f"""CASE WHEN json_type(payload, '$.{name}') IN ({_ACCEPTED[type_of(name)]})
        THEN TRY_CAST(json_extract_string(payload, '$.{name}') AS {type_of(name)}) END AS {name}"""


def _window_start_sql(time: str, minutes: int) -> str:
    return f"to_timestamp(floor(epoch_us({time}) / {minutes * 60_000_000}) * {minutes * 60})"


_DECODED = f"""(
    SELECT *, make_timestamp(epoch_us(event_ts)) AS clock
    FROM (
        SELECT *, TRY_CAST(CASE
            WHEN regexp_full_match(event_timestamp, '{_ISO_TIME}{_ISO_ZONE}') THEN event_timestamp
            WHEN regexp_full_match(event_timestamp, '{_ISO_TIME}') THEN event_timestamp || 'Z'
        END AS TIMESTAMPTZ) AS event_ts
        FROM (
            SELECT *, {comma_join(map(_json_field_sql, _FIELDS))}
            FROM (
                SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*[{{]')
                               THEN msg_value END AS payload
                FROM indicator_messages
            )
        )
    )
)"""
VALID_MESSAGES = (
    f"(SELECT * FROM {valid_municipal_rows(_DECODED)} WHERE event_ts IS NOT NULL)"
)
_HOUR = comma_join(
    f'{part}(clock)::INT AS "{part}"' for part in ("year", "month", "day", "hour")
)
_DELAY = "((epoch_us(msg_timestamp) - epoch_us(event_ts)) / 1e6)"
_RISK = f"{risk_class(RATE, missing='NORMAL')} AS risco_alfabetizacao"

LANDED_MESSAGES = f"""
SELECT msg_id, msg_timestamp AS kafka_timestamp, {_SERIES}, rede_desc,
       {RATE}::DOUBLE AS taxa_alfabetizacao, {SCORE}::DOUBLE AS media_portugues, {comma_join(SHARE_COLUMNS)},
       event_timestamp, source, event_ts, {_HOUR}, {_RISK}
FROM {_DECODED}"""

RESUMED_LANDING = f"""
SELECT {_HOUR}, count(*) AS n_rows, count(*) AS n_messages, 0::BIGINT AS added_by_last_run
FROM {_DECODED} GROUP BY ALL"""

COMPACTED_CONTENT = f"""
SELECT {_HOUR}, count(*) AS n_rows, min(msg_id) AS min_msg_id, max(msg_id) AS max_msg_id,
       true AS unchanged
FROM {_DECODED} GROUP BY ALL"""

STREAM_RISK_REPORT = f"""
SELECT {_RISK}, count(*) AS eventos, {rounded_mean(RATE)} AS taxa_media
FROM {_DECODED} GROUP BY risco_alfabetizacao"""

QUARANTINED_MESSAGES = f"""
SELECT msg_id, msg_key, msg_value,
       CASE WHEN payload IS NULL THEN 'json' ELSE concat_ws(',',
           CASE WHEN NOT {ID_OK} THEN 'id' END, CASE WHEN NOT {RATE_OK} THEN 'rate' END,
           CASE WHEN NOT {YEAR_OK} THEN 'year' END, CASE WHEN event_ts IS NULL THEN 'time' END
       ) END AS reasons
FROM {_DECODED} WHERE reasons <> ''"""

DISTINCT_MEASUREMENTS = f"""
SELECT DISTINCT {_SERIES}, event_ts, rate::DOUBLE AS taxa_alfabetizacao
FROM {VALID_MESSAGES} WHERE abs({_DELAY}) <= 48 * 3600"""

HOURLY_RISK_COUNTS = f"""
SELECT {_window_start_sql("event_ts", 60)} AS window_start, sigla_uf, {_RISK},
       count(*) AS eventos, avg(rate)::DOUBLE AS taxa_media
FROM {with_state(VALID_MESSAGES)} GROUP BY ALL"""

SLIDING_STATE_RATES = f"""
SELECT {_window_start_sql("event_ts", 15)} - to_minutes(15 * step) AS window_start, sigla_uf,
       count(*) AS eventos, count(*) FILTER (rate < 60) AS n_critical,
       avg(rate)::DOUBLE AS taxa_media
FROM (
    SELECT event_ts, sigla_uf, rate, unnest(range(4)) AS step FROM {with_state(VALID_MESSAGES)}
    WHERE abs({_DELAY}) <= 2 * 3600
)
GROUP BY ALL"""

VOLUME_AND_LAG = f"""
SELECT {_window_start_sql("msg_timestamp", 5)} AS window_start, count(*) AS n_messages,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (event_ts IS NULL) AS n_without_time,
       count(*) FILTER ({_DELAY} > 300) AS n_late, max({_DELAY}) AS max_delay_seconds
FROM {_DECODED} GROUP BY ALL"""

LATEST_MEASUREMENTS = f"""
SELECT {_SERIES}, msg_id, event_ts, rate::DOUBLE AS taxa_alfabetizacao, {_RISK},
       count(*) OVER (PARTITION BY {_SERIES}) AS n_messages
FROM {VALID_MESSAGES}
QUALIFY row_number() OVER (PARTITION BY {_SERIES} ORDER BY event_ts DESC, msg_id DESC) = 1"""

STREAMED_GOAL_GAPS = f"""
SELECT msg_id, id_municipio, ano, rate::DOUBLE AS taxa_alfabetizacao, goal::DOUBLE AS meta_2025,
       (rate - goal)::DOUBLE AS gap_meta_2025, {goal_status("rate", "goal")} AS status_meta_2025
FROM {VALID_MESSAGES}
LEFT JOIN (SELECT * FROM {goals_by_year("meta_municipio")} WHERE goal_year = 2025)
    USING (id_municipio)
WHERE rede = '3'"""

RISK_ALERTS = f"""
SELECT msg_id, {_SERIES}, event_ts, rate::DOUBLE AS taxa_alfabetizacao,
       (lag(rate) OVER (PARTITION BY {_SERIES} ORDER BY msg_id))::DOUBLE AS previous_rate
FROM {VALID_MESSAGES} QUALIFY rate < 60 AND coalesce(previous_rate >= 60, true)"""

CURRENT_VALUES = f"""
SELECT ano, id_municipio, serie, rede, max(rate)::DOUBLE AS batch_rate,
       coalesce(max(taxa_alfabetizacao), batch_rate) AS current_rate, max(event_ts) AS event_ts,
       CASE WHEN count(msg_id) > 0 THEN 'STREAM' ELSE 'BATCH' END AS origin
FROM (SELECT {_SERIES}, rate FROM {valid_municipal_rows()} UNION ALL BY NAME ({LATEST_MEASUREMENTS}))
GROUP BY {_SERIES}"""

STREAM_DEVIATION = f"""
SELECT sigla_uf, ano, count(*) AS n_series,
       count(*) FILTER ({risk_class("current_rate")} = {risk_class("batch_rate")}) AS n_same_class,
       {rounded_mean("deviation")} AS mean_deviation,
       {rounded_mean("abs(deviation)")} AS mean_distance
FROM (
    SELECT *, {exact("current_rate")} - {exact("batch_rate")} AS deviation
    FROM {with_state(f"({CURRENT_VALUES})")}
)
WHERE origin = 'STREAM' AND deviation IS NOT NULL GROUP BY sigla_uf, ano"""

EXACT_ACTIVE_SENDERS = """
SELECT grain, period, count(*) AS n_messages, count(DISTINCT msg_key) AS senders
FROM (
    SELECT msg_key, unnest(['hour', 'day', 'all']) AS grain,
           unnest([strftime(clock, '%Y-%m-%dT%H'), strftime(clock, '%Y-%m-%d'), 'all']) AS period
    FROM (SELECT *, make_timestamp(epoch_us(msg_timestamp)) AS clock FROM indicator_messages)
    WHERE msg_key IS NOT NULL
)
GROUP BY grain, period"""

EXACT_SENDER_COUNTS = """
SELECT msg_key, count(*) AS n FROM indicator_messages WHERE msg_key IS NOT NULL GROUP BY msg_key"""

SORTED_STREAMED_RATES = f"""
SELECT area, list(taxa_alfabetizacao ORDER BY taxa_alfabetizacao) AS rates
FROM (SELECT taxa_alfabetizacao, unnest(['ALL', sigla_uf]) AS area FROM {with_state(_DECODED)})
WHERE area IS NOT NULL AND taxa_alfabetizacao BETWEEN 0 AND 100 GROUP BY area"""
