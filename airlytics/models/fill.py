"""AQI imputation from particulate measurements, as a better alternative to the city median."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    isnotnull,
    log,
    sinh,
    when,
    zeroifnull,
)

from airlytics.functions.statistics import clamp
from airlytics.models.regression import fit_linear
from airlytics.operators.joins import Lookup
from airlytics.operators.rollups import drop_null_keys

# Shrinkage strength: a city's correction is halved at this number of training rows.
CITY_PRIOR_WEIGHT = 20
# Log-scale residuals are clipped to this bound so outliers do not skew a city's correction.
MAX_ERROR = 0.5


def predict_aqi(readings: DataFrame, train_before: date) -> DataFrame:
    """Return readings on or after ``train_before`` that have PM2.5 or PM10, with ``predicted_aqi``.

    AQI is modelled as a power law of the particulate measurements available in each row. A per-city
    correction factor accounts for the local particulate mix, and is 1 for unseen cities.

    The model trains on all earlier rows with a non-null AQI. The target uses asinh instead of log:
    the two differ by roughly a constant, but asinh is also defined for zero and negative values.
    """
    features = _build_features()
    features_df = drop_null_keys(readings).withColumns(features)
    is_training = col("reading_date") < train_before
    train_df = features_df.filter(is_training & isnotnull("aqi")).withColumn(
        "log_aqi", asinh("aqi")
    )
    log_prediction = fit_linear(train_df, list(features), "log_aqi").prediction()

    has_particulates = coalesce("pm25", "pm10").isNotNull()
    residual = clamp(col("log_aqi") - log_prediction, -MAX_ERROR, MAX_ERROR)
    corrections = (
        train_df.filter(has_particulates)
        .groupBy("city")
        .agg((F.sum(residual) / (count("*") + CITY_PRIOR_WEIGHT)).alias("correction"))
    )
    estimate = sinh(log_prediction + zeroifnull("correction"))
    predicted_aqi = clamp(estimate, -sys.float_info.max, sys.float_info.max).alias(
        "predicted_aqi"
    )
    inference_df = features_df.filter(~is_training & has_particulates)
    return (
        Lookup(corrections, ["city"])
        .join(inference_df)
        .select(*readings.columns, predicted_aqi)
    )


def _build_features() -> dict[str, Column]:
    """Build indicator and log features for each combination of positive PM2.5 and PM10 values."""
    is_valid = {name: zeroifnull(name) > 0 for name in ("pm25", "pm10")}
    combinations = {
        ("pm25", "pm10"): is_valid["pm25"] & is_valid["pm10"],
        ("pm25",): is_valid["pm25"] & ~is_valid["pm10"],
        ("pm10",): is_valid["pm10"] & ~is_valid["pm25"],
    }
    features = {}
    for measures, condition in combinations.items():
        prefix = "_".join(("with", *measures))
        features[prefix] = condition.cast("double")
        for name in measures:
            features[f"{prefix}_log_{name}"] = when(condition, log(name)).otherwise(0.0)
    return features
