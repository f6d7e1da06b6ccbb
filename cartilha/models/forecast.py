"""One-year-ahead literacy rate forecasts for each municipality."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from cartilha.domain import MUNICIPALITY, YEAR
from cartilha.functions.columns import filled
from cartilha.functions.numbers import clamp_percent
from cartilha.models.features import PREDICTORS, fit_linear, in_program, with_predictors
from cartilha.scratch import materialize

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 0.05


def forecast_rates(yearly_df: DataFrame, context_df: DataFrame, year: int) -> DataFrame:
    """Return the `predicted_rate` in `year` for every municipality with a rate the year before.

    A ridge regression predicts the year-over-year change in `standing`, and the national drift is
    added. Rates from `year` onwards are excluded to prevent leakage. Without two consecutive earlier
    years there is no training data, and the last rate is carried forward.
    """
    supported = in_program(col(YEAR) + 1).cast("double")
    standing_change = col("next_standing") - col("standing")
    features_df = with_predictors(yearly_df.filter(col(YEAR) < year), context_df)
    features_df = materialize(
        features_df.withColumns({"supported": supported, "label": standing_change})
    )
    training_df = features_df.filter(filled("label"))
    prediction = col("rate") + col("drift")
    if not training_df.isEmpty():
        ridge = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        prediction += fit_linear(
            ridge, training_df, [*PREDICTORS, "standing", "supported"]
        )
    return features_df.filter(col(YEAR) == year - 1).select(
        MUNICIPALITY,
        col("rate").alias("previous_rate"),
        F.round(clamp_percent(prediction), 4).alias("predicted_rate"),
    )


def backtest_forecast(
    yearly_df: DataFrame, context_df: DataFrame, year: int
) -> DataFrame:
    """Backtest on a known year and log the RMSE of the forecast and of a last-value baseline."""
    yearly_df = materialize(yearly_df)
    actual_df = yearly_df.filter(col(YEAR) == year).selectExpr(
        MUNICIPALITY, "rate AS actual_rate"
    )
    backtest_df = materialize(
        forecast_rates(yearly_df, context_df, year).join(actual_df, MUNICIPALITY)
    )
    rmse_cols = [
        sqrt(avg((col(prediction_col) - col("actual_rate")) ** 2))
        for prediction_col in ("predicted_rate", "previous_rate")
    ]
    log.info(
        "forecast of %d: RMSE %s, baseline %s",
        year,
        *backtest_df.agg(*rmse_cols).first()
    )
    return backtest_df.select(
        MUNICIPALITY, "previous_rate", "actual_rate", "predicted_rate"
    )
