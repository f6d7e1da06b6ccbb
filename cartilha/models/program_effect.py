"""Estimate the effect of the support program with a two-way fixed effects model.

The model is: rate = municipality effect + year effect + an effect per year since joining.
Demeaning within each municipality removes the millions of municipality effects exactly
(Frisch-Waugh-Lovell). The remaining design depends only on a municipality's *cohort*: the year it
joined and the years in which it has a rate. Spark aggregates the observations by cohort and year,
so the result size is bounded by the range of years rather than the data volume. The resulting
small system of normal equations is solved directly, with no iterative solver.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, col, count, expr, when

from cartilha.domain import FIRST_YEAR, LAST_YEAR, MUNICIPALITY, YEAR, YEARS
from cartilha.operators.frames import create_local_df

_EFFECT_SCHEMA = {
    "years_since": "int",
    "n_observations": "bigint",
    "effect_pp": "double",
}

# Absolute zero tolerance for eigenvalues and projections; the matrices involved hold small fractions.
_ZERO_TOLERANCE = 1e-8


def estimate_program_effects(yearly_df: DataFrame, context_df: DataFrame) -> DataFrame:
    """Estimate the OLS effect in percentage points per year since joining; null if not identifiable."""
    aggregates = cohort_sums(yearly_df, context_df).collect()
    counts_by_lag: Counter[int] = Counter()
    for row in aggregates:
        if row.years_since is not None:
            counts_by_lag[row.years_since] += row.n
    lags = sorted(counts_by_lag)
    effects = zip(
        lags, map(counts_by_lag.get, lags), _solve_lag_effects(aggregates, lags)
    )
    return create_local_df(yearly_df.sparkSession, effects, _EFFECT_SCHEMA)


def cohort_sums(yearly_df: DataFrame, context_df: DataFrame) -> DataFrame:
    """Count municipalities and sum their demeaned rates per cohort and year."""
    municipality_window = Window.partitionBy(MUNICIPALITY)
    year_joined = when(col("program_year") <= LAST_YEAR, col("program_year"))
    years_since = when(col(YEAR) >= col("joined"), col(YEAR) - col("joined"))
    return (
        yearly_df.join(
            context_df.select(MUNICIPALITY, year_joined.alias("joined")), MUNICIPALITY
        )
        .withColumns(
            {
                "years_seen": bit_or(expr(f"shiftleft(1, {YEAR} - {FIRST_YEAR})")).over(
                    municipality_window
                ),
                "deviation": col("rate") - avg("rate").over(municipality_window),
            }
        )
        .groupBy("joined", "years_seen", YEAR)
        .agg(count("*").alias("n"), F.sum("deviation").alias("deviation"))
        .withColumn("years_since", years_since)
    )


def _solve_lag_effects(
    aggregates: Sequence[Row], lags: Sequence[int]
) -> list[float | None]:
    """Solve the normal equations for the year and lag effects, and return the lag effects."""
    index_by_lag = {lag: len(YEARS) + index for index, lag in enumerate(lags)}
    n_params = len(YEARS) + len(lags)
    cohorts = defaultdict(list)
    for row in aggregates:
        cohorts[row.joined, row.years_seen].append(row)

    gram = np.zeros((n_params, n_params))
    unweighted_gram = np.zeros((n_params, n_params))
    rhs = np.zeros(n_params)
    for cohort in cohorts.values():
        design = np.zeros((len(cohort), n_params))
        for design_row, row in zip(design, cohort):
            design_row[row[YEAR] - FIRST_YEAR] = 1
            if row.years_since is not None:
                design_row[index_by_lag[row.years_since]] = 1
        design -= design.mean(axis=0)
        unweighted_gram += design.T @ design
        gram += cohort[0].n * design.T @ design
        rhs += design.T @ [row.deviation for row in cohort]

    # Identifiability doesn't depend on cohort sizes, so check it on the unweighted Gram matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(unweighted_gram)
    range_basis = eigenvectors[:, eigenvalues > _ZERO_TOLERANCE]
    null_basis = eigenvectors[:, eigenvalues <= _ZERO_TOLERANCE]
    effects = range_basis @ np.linalg.solve(
        range_basis.T @ gram @ range_basis, range_basis.T @ rhs
    )
    is_identifiable = (null_basis**2).sum(axis=1) < _ZERO_TOLERANCE
    return [
        float(effects[index]) if is_identifiable[index] else None
        for index in index_by_lag.values()
    ]
