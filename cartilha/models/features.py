"""Features of a municipality in a year, from its yearly rates and the context register."""

from collections.abc import Sequence
from statistics import median

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log1p,
    nvl,
    sqrt,
    when,
)

from cartilha.analysis.states import with_state
from cartilha.analysis.yearly import municipality_year_window, value_at_year_offset
from cartilha.domain import MUNICIPALITY, STATE, YEAR
from cartilha.operators.frames import create_local_df

CONTEXT_METRICS = ("population", "income_per_capita", "spending_per_pupil", "urban_pct")

# The predictors that `outlook` adds; every model starts from these.
PREDICTORS = (
    "pull_to_level",
    "pull_if_small",
    "pull_to_previous",
    *(f"log_{figure}" for figure in CONTEXT_METRICS),
)


def in_program(year: Column) -> Column:
    """Whether a municipality has joined the support program by a year; never null."""
    return coalesce(col("program_year") <= year, lit(False))


def build_feature_table(
    yearly: DataFrame, context: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Per municipality and year its rate, past and context. Only `next_rate` looks ahead."""
    earlier = municipality_year_window().rowsBetween(Window.unboundedPreceding, -1)
    enriched = with_state(yearly, state_codes).join(context, MUNICIPALITY, "left")
    return enriched.select(
        MUNICIPALITY,
        YEAR,
        STATE,
        "rate",
        value_at_year_offset("rate", -1).alias("previous_rate"),
        avg("rate").over(earlier).alias("earlier_mean"),
        *CONTEXT_METRICS,
        in_program(col(YEAR)).alias("in_program"),
        value_at_year_offset("rate", 1).alias("next_rate"),
    )


def with_predictors(yearly: DataFrame, context: DataFrame) -> DataFrame:
    """Add the PREDICTORS, `standing` and the national `drift` to stored or pinned yearly rates.

    A year's rate is a lasting level plus noise, and the noise is larger in small municipalities.
    So the predictors say how far a municipality's standing, its distance from the national mean,
    lies from its own past. Measuring from the national mean removes shocks that hit a whole year;
    `drift` is the usual yearly change of that mean.
    """
    means = dict(yearly.groupBy(YEAR).agg(avg("rate")).collect())
    changes = [
        mean - means[year - 1] for year, mean in means.items() if year - 1 in means
    ]
    national = create_local_df(
        yearly.sparkSession, means.items(), {YEAR: "int", "national": "double"}
    )

    pull_to_level = avg("standing").over(municipality_year_window()) - col("standing")
    usable = {
        name: when(col(name).between(0, 1e15), col(name)) for name in CONTEXT_METRICS
    }
    return (
        yearly.join(broadcast(national), YEAR)
        .join(context, MUNICIPALITY, "left")
        .withColumn("standing", col("rate") - col("national"))
        .withColumns(
            {
                "drift": lit(float(median(changes or [0]))),
                "next_standing": value_at_year_offset("standing", 1),
                "pull_to_level": pull_to_level,
                "pull_if_small": pull_to_level / sqrt(usable["population"] + 1_000),
                "pull_to_previous": nvl(
                    value_at_year_offset("standing", -1) - col("standing"), lit(0)
                ),
                **{f"log_{name}": log1p(figure) for name, figure in usable.items()},
            }
        )
    )


def fit_linear(
    estimator: Estimator, examples: DataFrame, predictors: Sequence[str]
) -> Column:
    """Fit a linear or logistic regression to the examples' `label`; return its linear predictor.

    A missing predictor takes its mean over the examples, so no municipality is left out. As a plain
    expression the model is scored in generated code, without a vector per row.
    """
    means = examples.agg(*map(avg, predictors)).first()
    filled = [nvl(name, lit(mean or 0.0)) for name, mean in zip(predictors, means)]
    features = array_to_vector(array(*filled)).alias("features")
    model = estimator.fit(examples.select("label", features))
    terms = [
        value * float(weight)
        for value, weight in zip(filled, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))
