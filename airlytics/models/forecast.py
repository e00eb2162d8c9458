"""One-day-ahead forecasts from each city's recent daily AQI.

A single global model covers all cities, including unseen ones. It works on a log scale relative to
the trailing weekly mean, so it is independent of a city's baseline. Features only use data from
before the forecast date.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    datediff,
    dayofyear,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    sin,
    try_divide,
    zeroifnull,
)

from airlytics.functions.labels import is_poor
from airlytics.functions.statistics import clamp
from airlytics.models.regression import fit_linear
from airlytics.operators.series import city_date_window
from airlytics.standards import DAY_KEY, POOR_AQI_THRESHOLD
from airlytics.storage.scratch import materialize

# Floor applied to AQI before the log transform, which also handles zero and negative values.
MIN_AQI = 10.0
# Larger log-scale deviations from the weekly mean are more often outliers than weather effects.
TYPICAL_LOG_CHANGE = 0.5
# Lower bound on the forecast's standard error, on the log scale.
MIN_ERROR = 0.05


def next_day_forecast(daily_df: DataFrame, train_before: date) -> DataFrame:
    """Return ``forecast_aqi`` for each day on or after ``train_before`` with a previous-day AQI."""
    forecasts, rmse = _log_forecasts(daily_df, train_before)
    # Correct the back-transformation bias: the log-normal mean is greater than the median.
    mean = exp(col("log_forecast") + rmse**2 / 2)
    return forecasts.select(*DAY_KEY, "previous_aqi", "aqi", mean.alias("forecast_aqi"))


def poor_day_warning(daily_df: DataFrame, train_before: date) -> DataFrame:
    """Forecast the ``probability`` of poor air quality for each day on or after ``train_before``.

    Assumes logistically distributed errors with the standard deviation observed in training.
    """
    forecasts, rmse = _log_forecasts(daily_df, train_before)
    scale = rmse * math.sqrt(3) / math.pi
    log_odds = (col("log_forecast") - math.log(POOR_AQI_THRESHOLD)) / scale
    return forecasts.select(
        *DAY_KEY,
        is_poor("previous_aqi").alias("was_poor"),
        is_poor("aqi").alias("is_poor"),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _log_forecasts(daily_df: DataFrame, train_before: date) -> tuple[DataFrame, float]:
    """Return the forecast-period rows with ``log_forecast``, and the floored training RMSE."""
    deviation = col("yesterday") - col("week")
    angle = dayofyear("reading_date") * (2 * math.pi / 365.25)
    features = {
        "jump": deviation,
        "ordinary_jump": clamp(deviation, -TYPICAL_LOG_CHANGE, TYPICAL_LOG_CHANGE),
        "month_gap": col("month") - col("week"),
        "year_gap": col("year") - col("week"),
        "season_sin": sin(angle),
        "season_cos": cos(angle),
    }
    features_df = materialize(_trailing_levels(daily_df)).withColumns(features)
    is_training = col("reading_date") < train_before
    train_df = features_df.filter(is_training).withColumn(
        "move", _log_aqi() - col("week")
    )
    model = fit_linear(train_df, list(features), "move", ridge=1.0)
    forecasts = features_df.filter(~is_training).withColumn(
        "log_forecast", col("week") + model.prediction()
    )
    return forecasts, max(model.error, MIN_ERROR)


def _trailing_levels(daily_df: DataFrame) -> DataFrame:
    """Add moving averages of prior log AQI values, keeping only rows with a previous-day AQI."""
    city_window = city_date_window()
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_df = daily_df.withColumns(
        {
            "total": F.sum(_log_aqi()).over(preceding_window),
            "seen": count("*").over(preceding_window),
        }
    )

    def trailing_mean(window_size: int) -> Column:
        # Subtracting cumulative sums keeps the cost independent of the window size.
        total = col("total") - zeroifnull(lag("total", window_size).over(city_window))
        return try_divide(total, least("seen", lit(window_size)))

    window_sizes = {"yesterday": 1, "week": 7, "month": 30, "year": 365}
    return (
        cumulative_df.select(
            *daily_df.columns,
            lag("reading_date").over(city_window).alias("previous_date"),
            lag("aqi").over(city_window).alias("previous_aqi"),
            *(trailing_mean(size).alias(name) for name, size in window_sizes.items()),
        )
        .filter(datediff("reading_date", "previous_date") == 1)
        .drop("previous_date")
    )


def _log_aqi() -> Column:
    return log(greatest("aqi", lit(MIN_AQI)))
