"""DuckDB reference queries for the plans in `insights`."""

from cartilha.plans.shared_sql import (
    RATE,
    RATE_OK,
    SHARE_COLUMNS,
    STATE_OK,
    YEARLY_RATES,
    exact,
    goal_status,
    goals_by_year,
    comma_join,
    rounded_ratio,
    risk_class,
    rounded_mean,
    stated_goals,
    valid_municipal_rows,
    with_state,
)
from cartilha.plans.streams_sql import VALID_MESSAGES

_MUNICIPAL_GOALS = goals_by_year("meta_municipio")
_YEARLY = f"yearly AS (SELECT id_municipio, ano, sigla_uf, rate FROM {with_state(YEARLY_RATES)})"


def _value_at_year_offset_sql(
    years: int, value: str = "rate", rows: str = "yearly"
) -> str:
    return f"""(
        SELECT other.{value} FROM {rows} AS other
        WHERE other.id_municipio = {rows}.id_municipio AND other.ano = {rows}.ano + {years}
    )"""


YEARLY_GOALS = f"""
SELECT id_municipio, goal_year, goal::DOUBLE AS goal, rate::DOUBLE AS rate,
       (rate - goal)::DOUBLE AS gap,
       CASE WHEN rate IS NULL THEN 'SEM_DADO' ELSE {goal_status("rate", "goal")} END AS status
FROM {_MUNICIPAL_GOALS}
LEFT JOIN (SELECT *, ano AS goal_year FROM {YEARLY_RATES}) USING (id_municipio, goal_year)"""

REVISED_GOALS = f"""
SELECT id_municipio, ano, goal_year, previous::DOUBLE AS previous_goal, highest::DOUBLE AS goal,
       (highest - previous)::DOUBLE AS change_pp
FROM (
    SELECT id_municipio, ano, goal_year, max(goal) AS highest,
           lag(max(goal)) OVER (PARTITION BY id_municipio, goal_year ORDER BY ano) AS previous
    FROM ({stated_goals("meta_municipio")}) GROUP BY id_municipio, ano, goal_year
)
WHERE highest <> previous"""

STATE_PROGRESS = f"""
WITH goals AS {goals_by_year("meta_uf")}
SELECT sigla_uf, ano, rate::DOUBLE AS rate, goal::DOUBLE AS goal, (rate - goal)::DOUBLE AS gap,
       rate < goal AS off_track, last_goal::DOUBLE AS goal_2030,
       CASE WHEN last_goal < rate THEN 0 ELSE {rounded_ratio("last_goal - rate", "2030 - ano", 2)} END
           AS needed_per_year
FROM (
    SELECT sigla_uf, ano, max({RATE}) AS rate FROM indicador_uf
    WHERE rede = '0' AND serie = 2 AND {STATE_OK} AND ano BETWEEN 2024 AND 2029 AND {RATE_OK}
    GROUP BY sigla_uf, ano
)
LEFT JOIN (SELECT sigla_uf, goal_year AS ano, goal FROM goals) USING (sigla_uf, ano)
LEFT JOIN (SELECT sigla_uf, goal AS last_goal FROM goals WHERE goal_year = 2030) USING (sigla_uf)"""

_LINE_AT_2030 = rounded_ratio("sum_y * run + rise * (2030 * n - sum_x)", "n * run", 4)

TREND_PROJECTION = f"""
SELECT id_municipio, n AS n_years, {rounded_ratio("rise", "run", 4)} AS slope,
       least(greatest({_LINE_AT_2030}, 0), 100) AS projected_2030,
       goal::DOUBLE AS goal_2030, projected_2030 < goal_2030 AS at_risk
FROM (
    SELECT id_municipio, count(*)::INT AS n, sum(ano)::INT AS sum_x, sum(rate) AS sum_y,
           n * sum(ano * rate) - sum_x * sum_y AS rise,
           (n * sum(ano * ano) - sum_x * sum_x)::INT AS run
    FROM {YEARLY_RATES} GROUP BY id_municipio HAVING count(*) >= 3
)
LEFT JOIN (SELECT * FROM {_MUNICIPAL_GOALS} WHERE goal_year = 2030) USING (id_municipio)"""

RATE_DISPERSION = f"""
WITH {_YEARLY},
areas AS (
    SELECT sigla_uf AS area, ano, rate::DOUBLE AS rate FROM yearly WHERE sigla_uf IS NOT NULL
    UNION ALL SELECT 'ALL', ano, rate::DOUBLE FROM yearly
),
pairs AS (
    SELECT area, ano, sum(abs(a.rate - b.rate)) AS differences
    FROM areas AS a JOIN areas AS b USING (area, ano) GROUP BY area, ano
)
SELECT area, ano, count(*) AS n, avg(rate) AS mean_rate, stddev_samp(rate) AS std_rate,
       quantile_cont(rate, 0.1) AS p10, quantile_cont(rate, 0.9) AS p90,
       differences / nullif(2 * count(*) * count(*) * avg(rate), 0) AS gini
FROM areas JOIN pairs USING (area, ano) GROUP BY area, ano, differences"""

WEAKEST_MUNICIPALITIES = f"""
WITH {_YEARLY},
runs AS (
    SELECT id_municipio, ano,
           row_number() OVER (PARTITION BY id_municipio, run ORDER BY ano) AS critical_years
    FROM (
        SELECT *, ano - row_number() OVER (PARTITION BY id_municipio ORDER BY ano) AS run
        FROM yearly WHERE rate < 60
    )
)
SELECT sigla_uf, ano, id_municipio, rate::DOUBLE AS rate,
       (rank() OVER (PARTITION BY sigla_uf, ano ORDER BY rate))::INT AS bottom_rank,
       coalesce(critical_years, 0)::INT AS critical_years
FROM yearly LEFT JOIN runs USING (id_municipio, ano)
WHERE sigla_uf IS NOT NULL QUALIFY bottom_rank <= 10"""

YEARLY_CHANGE = f"""
WITH {_YEARLY},
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY sigla_uf, ano ORDER BY rate DESC))::INT AS state_rank
    FROM yearly
)
SELECT id_municipio, ano, sigla_uf, rate::DOUBLE AS rate, state_rank,
       {_value_at_year_offset_sql(-1, rows="ranked")}::DOUBLE AS previous_rate,
       (rate - {_value_at_year_offset_sql(-1, rows="ranked")})::DOUBLE AS change_pp,
       {_value_at_year_offset_sql(-1, "state_rank", "ranked")} - state_rank AS places_gained
FROM ranked"""

CLASS_TRANSITIONS = f"""
WITH {_YEARLY}
SELECT ano, {risk_class("previous")} AS from_class, {risk_class("rate")} AS to_class, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY ano, from_class) AS share
FROM (SELECT *, {_value_at_year_offset_sql(-1)} AS previous FROM yearly)
GROUP BY ano, from_class, to_class"""

NETWORK_GAPS = f"""
WITH best AS (
    SELECT id_municipio, ano, serie, rede, max(rate) AS rate FROM {valid_municipal_rows()} GROUP BY ALL
),
pairs AS (
    SELECT id_municipio, ano, serie, other.rede, other.rate - own.rate AS gap
    FROM best AS other JOIN best AS own USING (id_municipio, ano, serie)
    WHERE own.rede = '3' AND other.rede IN ('2', '5')
)
SELECT sigla_uf, ano, serie, CASE rede WHEN '2' THEN 'estadual' ELSE 'privada' END AS rede_desc,
       count(*) AS n_pairs, count(*) FILTER (gap > 0) AS n_ahead, {rounded_mean("gap")} AS mean_gap
FROM {with_state("pairs")} GROUP BY sigla_uf, ano, serie, rede"""

FEATURE_TABLE = f"""
WITH {_YEARLY}
SELECT id_municipio, ano, sigla_uf, rate::DOUBLE AS rate,
       {_value_at_year_offset_sql(-1)}::DOUBLE AS previous_rate,
       (
           SELECT avg(other.rate) FROM yearly AS other
           WHERE other.id_municipio = yearly.id_municipio AND other.ano < yearly.ano
       )::DOUBLE AS earlier_mean,
       population, income_per_capita, spending_per_pupil, urban_pct,
       coalesce(program_year <= ano, false) AS in_program, {_value_at_year_offset_sql(1)}::DOUBLE AS next_rate
FROM yearly LEFT JOIN municipality_context USING (id_municipio)"""

FORECAST_CASES = f"""
SELECT id_municipio, rate AS previous_rate, next_rate AS actual_rate FROM ({FEATURE_TABLE})
WHERE ano = 2024 AND next_rate IS NOT NULL"""

GOAL_RISK_CASES = f"""
SELECT id_municipio, goal::DOUBLE AS goal_2025, actual_rate < goal_2025 AS missed
FROM ({FORECAST_CASES}) JOIN {_MUNICIPAL_GOALS} USING (id_municipio) WHERE goal_year = 2025"""

FINAL_GOAL_CASES = f"""
SELECT id_municipio, ano AS latest_year, rate AS latest_rate,
       {risk_class("rate")} AS risco_alfabetizacao, origin, goal::DOUBLE AS goal_2030
FROM (
    SELECT id_municipio, ano, rate::DOUBLE AS rate, 'BATCH' AS origin FROM {YEARLY_RATES}
    UNION ALL
    SELECT id_municipio, ano, {rounded_mean("rate")}, 'STREAM' FROM {VALID_MESSAGES}
    WHERE rede = '3' AND serie = 2 GROUP BY id_municipio, ano
)
JOIN {_MUNICIPAL_GOALS} USING (id_municipio) WHERE goal_year = 2030 AND ano < 2030
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC, origin) = 1"""

PROGRAM_OBSERVATIONS = f"""
SELECT id_municipio, ano, rate::DOUBLE AS rate, program_year
FROM {YEARLY_RATES} JOIN municipality_context USING (id_municipio)"""

VULNERABILITY_POINTS = f"""
SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS rate, avg(taxa_alfabetizacao) - goal AS gap,
       {comma_join(f"avg({column}) AS {column}" for column in SHARE_COLUMNS)}
FROM indicador_municipio
JOIN (
    SELECT id_municipio, ano, max(meta_alfabetizacao_2025) AS goal FROM meta_municipio GROUP BY ALL
) USING (id_municipio, ano)
WHERE rede = '3' AND serie = 2 AND length(id_municipio) = 7 AND ano BETWEEN 2020 AND 2030
  AND taxa_alfabetizacao BETWEEN 0 AND 100 AND goal IS NOT NULL
  AND {" + ".join(map(exact, SHARE_COLUMNS))} BETWEEN 99 AND 101
GROUP BY id_municipio, ano, goal"""
