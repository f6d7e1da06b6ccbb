"""Run the full exploratory study and combine its metrics into one long-format table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from cartilha.analysis import exploration
from cartilha.analysis.yearly import latest_year
from cartilha.domain import (
    GRADE,
    MUNICIPALITY,
    NETWORK,
    RATE,
    REACHED,
    SCORE,
    STATE,
    YEAR,
)
from cartilha.entities import (
    ENTITIES,
    MUNICIPAL_GOALS,
    MUNICIPAL_RESULTS,
    STATE_GOALS,
    STATE_RESULTS,
)
from cartilha.functions.columns import filled
from cartilha.functions.indicator import state_code
from cartilha.functions.numbers import is_percent, rounded_mean
from cartilha.operators import distribution, profile
from cartilha.operators.frames import union_labelled
from cartilha.scratch import materialize
from cartilha.session import map_concurrently

_NUMERIC_TYPES = ("int", "bigint", "double")
_WEIGHT = "_n_rows"


def _unpivot_metrics(df: DataFrame, *subject_cols: str) -> DataFrame:
    """Unpivot the numeric columns into rows of `subject`, `metric` and `value`."""
    metric_cols = [
        name for name, dtype in df.drop(*subject_cols).dtypes if dtype in _NUMERIC_TYPES
    ]
    stack_args = ", ".join(f"'{name}', CAST({name} AS double)" for name in metric_cols)
    subject_args = ", ".join(f"CAST({name} AS string)" for name in subject_cols)
    return df.selectExpr(
        f"concat_ws('/', {subject_args}) AS subject",
        f"stack({len(metric_cols)}, {stack_args}) AS (name, value)",
    ).withColumnRenamed("name", "metric")


def _preaggregate_results(results: DataFrame) -> DataFrame:
    """Count results by year, grade, network, id prefix, rate and the other columns' null pattern.

    These keys have low cardinality, so the output stays small for any number of municipalities.
    """
    dimensions = {name: col(name) for name in (YEAR, GRADE, NETWORK, RATE)}
    dimensions[MUNICIPALITY] = state_code(MUNICIPALITY)
    group_cols = [
        dimensions.get(name, when(filled(name), True)).alias(name)
        for name in results.columns
    ]
    return results.groupBy(*group_cols).agg(count("*").alias(_WEIGHT))


def run_exploratory_study(
    tables: Mapping[str, DataFrame], state_codes: DataFrame
) -> DataFrame:
    """Return all study metrics as rows of `section`, `subject`, `metric` and `value`.

    `tables` holds the five raw entities by name. Sections are computed concurrently and
    materialized, so filtering the result for each chart doesn't rescan the entities. Most use
    pre-aggregated municipal results; only statistics, territories and goals scan the raw rows.
    """
    results = tables[MUNICIPAL_RESULTS.name]
    state_results = tables[STATE_RESULTS.name]
    result_counts = materialize(_preaggregate_results(results))
    valid_rates = result_counts.filter(is_percent(RATE))
    weighted_tables = {
        name: df.withColumn(_WEIGHT, lit(1)) for name, df in tables.items()
    }
    weighted_tables[MUNICIPAL_RESULTS.name] = result_counts

    def profile_entities(profiler: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_labelled(
            {name: profiler(df) for name, df in weighted_tables.items()}, "entity"
        )

    def compute_shape(df: DataFrame) -> DataFrame:
        n_columns = lit(len(df.drop(_WEIGHT).columns)).alias("n_columns")
        return df.agg(zeroifnull(F.sum(_WEIGHT)).alias("n_rows"), n_columns)

    def profile_nulls(df: DataFrame) -> DataFrame:
        return profile.null_profile(df, _WEIGHT)

    def count_by_year(df: DataFrame) -> DataFrame:
        return df.filter(filled(YEAR)).groupBy(YEAR).agg(F.sum(_WEIGHT).alias("n_rows"))

    def count_territories() -> DataFrame:
        territory_entities = [entity for entity in ENTITIES if entity.territory]
        counts = {
            e.name: profile.distinct_count(tables[e.name], e.territory)
            for e in territory_entities
        }
        return union_labelled(counts, "entity")

    def compute_density() -> DataFrame:
        curve = distribution.density_curve(valid_rates, RATE, weight=_WEIGHT)
        return curve.withColumnRenamed("value", "rate")

    def compute_state_means() -> DataFrame:
        return exploration.state_means(result_counts, state_codes, _WEIGHT)

    def summarize_state_goals() -> DataFrame:
        comparison = exploration.compare_states_to_goal(
            state_results, tables[STATE_GOALS.name]
        )
        return comparison.groupBy(YEAR, STATE).agg(
            count("*").alias("n_rows"),
            count_if(col("status") == REACHED).alias("n_reached"),
            rounded_mean("gap_2025").alias("gap_2025"),
        )

    def summarize_municipal_goals() -> DataFrame:
        year = latest_year(state_results)
        return exploration.compute_goal_attainment(
            results, tables[MUNICIPAL_GOALS.name], year
        )

    # Map each section to its DataFrame builder and the columns that identify its rows.
    sections: dict[str, tuple[Callable[[], DataFrame], tuple[str, ...]]] = {
        "shape": (lambda: profile_entities(compute_shape), ("entity",)),
        "coverage": (lambda: profile_entities(count_by_year), ("entity", YEAR)),
        "nulls": (lambda: profile_entities(profile_nulls), ("entity", "column_name")),
        "territories": (count_territories, ("entity",)),
        "domains": (
            lambda: profile.value_counts(result_counts, [NETWORK, GRADE], _WEIGHT),
            ("column_name", "category"),
        ),
        "statistics": (
            lambda: distribution.describe(results, [RATE, SCORE]),
            ("metric",),
        ),
        "histogram": (
            lambda: distribution.histogram(valid_rates, RATE, weight=_WEIGHT),
            ("bin_no",),
        ),
        "density": (compute_density, ("point_no",)),
        "box_by_grade": (
            lambda: distribution.box_plot(result_counts, GRADE, RATE, _WEIGHT),
            (GRADE,),
        ),
        "risk_classes": (
            lambda: exploration.risk_counts(result_counts, _WEIGHT),
            ("risco",),
        ),
        "state_means": (compute_state_means, ("cod_uf", STATE)),
        "state_changes": (lambda: exploration.state_changes(state_results), (STATE,)),
        "state_goals": (summarize_state_goals, (YEAR, STATE)),
        "municipal_goals": (summarize_municipal_goals, (YEAR,)),
    }

    def compute_section(section: str) -> DataFrame:
        build, subject_cols = sections[section]
        return materialize(
            _unpivot_metrics(build(), *subject_cols).filter(col("value").isNotNull())
        )

    section_dfs = map_concurrently(results.sparkSession, compute_section, sections)
    return union_labelled(dict(zip(sections, section_dfs)), "section")
