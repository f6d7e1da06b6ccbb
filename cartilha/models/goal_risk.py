"""Estimate the probability that a municipality misses a goal."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cartilha.analysis.yearly import is_goal_eligible, get_current_goals
from cartilha.domain import (
    ATTENTION,
    CRITICAL,
    GOALS,
    LAST_YEAR,
    MUNICIPALITY,
    RATE,
    RISK,
    YEAR,
)
from cartilha.functions.columns import filled
from cartilha.functions.indicator import risk_class
from cartilha.functions.numbers import rounded_mean
from cartilha.models.features import PREDICTORS, fit_linear, in_program, with_predictors
from cartilha.operators.frames import union_all
from cartilha.operators.versions import latest_per_key
from cartilha.scratch import materialize

log = logging.getLogger(__name__)

_REG_PARAM = 0.005
_TOLERANCE = 1e-5

# Points of shortfall per unit of log odds, used when the training data lacks met or missed goals.
_UNTRAINED_SCALE = 4.0


def mark_official(yearly_df: DataFrame) -> DataFrame:
    """Flag yearly rates as published results, as opposed to streamed ones."""
    return yearly_df.withColumn("is_official", lit(True))


def predict_miss_probabilities(
    history_df: DataFrame, agreements_df: DataFrame, context_df: DataFrame, year: int
) -> DataFrame:
    """Predict each municipality's `miss_probability` for `year` from its latest earlier rate.

    `history_df` holds yearly rates with `is_official`. A logistic regression is trained on goals
    with an official result before `year`, with one example per goal and preceding year. Its main
    predictor is the projected shortfall if the municipality just follows the national drift.
    """
    if year not in GOALS:
        raise ValueError(
            f"goals are agreed for {min(GOALS)} to {max(GOALS)}, not for {year}"
        )
    horizon = col("goal_year") - col(YEAR)
    shortfall = col("goal") - col("rate") - col("drift") * horizon
    predictors = {
        # Clip the shortfall so that impossible goals don't dominate the fit.
        "shortfall": greatest(least(shortfall, lit(100)), lit(-100)),
        "horizon": horizon,
        "supported": in_program(col("goal_year")),
        **{
            f"is_{name.lower()}": risk_class("rate") == name
            for name in (CRITICAL, ATTENTION)
        },
    }
    features_df = _join_future_goals(
        history_df.filter(col(YEAR) < year), agreements_df, context_df, year
    )
    features_df = materialize(
        features_df.withColumns(
            {name: expr.cast("double") for name, expr in predictors.items()}
        )
    )
    training_df = features_df.filter(filled("label"))
    if training_df.select("label").distinct().count() == 2:
        classifier = LogisticRegression(regParam=_REG_PARAM, tol=_TOLERANCE)
        log_odds = fit_linear(classifier, training_df, [*PREDICTORS, *predictors])
    else:
        log_odds = col("shortfall") / _UNTRAINED_SCALE
    probability = F.round(1 / (1 + exp(-log_odds)), 6)
    return features_df.filter(col("is_last") & (col("goal_year") == year)).select(
        MUNICIPALITY,
        YEAR,
        "rate",
        "is_official",
        "goal",
        probability.alias("miss_probability"),
        (probability >= 0.5).alias("at_risk"),
    )


def _join_future_goals(
    history_df: DataFrame,
    agreements_df: DataFrame,
    context_df: DataFrame,
    max_goal_year: int,
) -> DataFrame:
    """Explode each yearly rate into one row per later goal (at most seven), with a `label` if known."""
    goal_years = [year for year in GOALS if year <= max_goal_year]
    municipality_window = Window.partitionBy(MUNICIPALITY)

    def build_goal_struct(year: int) -> Column:
        goal = col(f"goal_{year}")
        official_rate = when(col("is_official") & (col(YEAR) == year), col("rate"))
        missed = (F.max(official_rate).over(municipality_window) < goal).cast("double")
        return struct(
            lit(year).alias("goal_year"), goal.alias("goal"), missed.alias("label")
        )

    features_df = with_predictors(history_df, context_df)
    return (
        features_df.join(
            get_current_goals(agreements_df, MUNICIPALITY, goal_years), MUNICIPALITY
        )
        .withColumns(
            {
                "is_last": col(YEAR) == F.max(YEAR).over(municipality_window),
                "goals": array(*map(build_goal_struct, goal_years)),
            }
        )
        .select(*features_df.columns, "is_last", inline("goals"))
        .filter((col("goal_year") > col(YEAR)) & col("goal").isNotNull())
    )


def area_under_roc(scored_df: DataFrame, score_col: str, label_col: str) -> float:
    """Compute the exact area under the ROC curve (AUC), without binning."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
    return evaluator.evaluate(
        scored_df.select(score_col, col(label_col).cast("double").alias("label"))
    )


def backtest_goal_risk(
    yearly_df: DataFrame, agreements_df: DataFrame, context_df: DataFrame, year: int
) -> DataFrame:
    """Backtest one-year-ahead risk scores against the known outcomes of `year`, and log the AUC."""
    history_df = mark_official(materialize(yearly_df))
    actual_df = history_df.filter(col(YEAR) == year).selectExpr(
        MUNICIPALITY, "rate AS actual_rate"
    )
    backtest_df = materialize(
        predict_miss_probabilities(history_df, agreements_df, context_df, year)
        .filter(col(YEAR) == year - 1)
        .join(actual_df, MUNICIPALITY)
        .select(
            MUNICIPALITY,
            col("goal").alias(f"goal_{year}"),
            (col("actual_rate") < col("goal")).alias("missed"),
            "miss_probability",
            "at_risk",
        )
    )
    auc = area_under_roc(backtest_df, "miss_probability", "missed")
    log.info("goal risk of %d: area under the ROC curve %s", year, auc)
    return backtest_df


def final_goal_risk(
    yearly_df: DataFrame,
    measurements_df: DataFrame,
    agreements_df: DataFrame,
    context_df: DataFrame,
) -> DataFrame:
    """Score each municipality's risk of missing its 2030 goal from its latest available rate.

    A year without an official rate falls back to the mean of its valid streamed measurements, so
    the streamed rate and risk class affect the score before results are published. Streamed rates
    are never used for training labels. `origin` records the source of the rate behind each score.
    """
    streamed_df = (
        measurements_df.filter(is_goal_eligible())
        .groupBy(MUNICIPALITY, YEAR)
        .agg(rounded_mean(RATE).alias("rate"), lit(False).alias("is_official"))
    )
    combined_df = union_all([mark_official(yearly_df), streamed_df])
    history_df = materialize(
        latest_per_key(combined_df, [MUNICIPALITY, YEAR], ["is_official"])
    )
    return predict_miss_probabilities(
        history_df, agreements_df, context_df, LAST_YEAR
    ).select(
        MUNICIPALITY,
        col(YEAR).alias("latest_year"),
        col("rate").alias("latest_rate"),
        risk_class("rate").alias(RISK),
        when(col("is_official"), "BATCH").otherwise("STREAM").alias("origin"),
        col("goal").alias(f"goal_{LAST_YEAR}"),
        "miss_probability",
        "at_risk",
    )
