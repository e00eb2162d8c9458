"""Model queries for baselines, trends, clustering and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlytics.models import baseline, clusters, fill, forecast, trends
from airlytics.models.level_shifts import detect_level_shifts
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql

# Predictive models train on dates before this cutoff and score the remaining dates.
TRAIN_BEFORE = date(2024, 1, 1)


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's baseline AQI by iteratively removing outliers."""
    return baseline.clipped_baseline(inputs.readings(spark, data_dir))


def coverage_adjusted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean AQI, adjusted for its monthly reporting coverage."""
    return trends.coverage_adjusted_average(inputs.monthly(spark, data_dir))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's seasonally adjusted linear trend in AQI points per year."""
    return trends.city_trend(inputs.load_daily_means(spark, data_dir))


CITY_TREND_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    months AS (SELECT city, year, month, avg(aqi) AS aqi FROM days GROUP BY ALL),
    centered AS (
        SELECT city, year - avg(year) OVER same_month AS x, aqi - avg(aqi) OVER same_month AS y
        FROM months WINDOW same_month AS (PARTITION BY city, month))
    SELECT city, count(*) AS month_count, sum(x * y) / nullif(sum(x * x), 0) AS trend_per_year
    FROM centered GROUP BY city"""


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of persistent level shifts in a city's AQI relative to its neighbours."""
    cities_and_borders = inputs.load_cities_and_borders(spark, data_dir)
    return detect_level_shifts(
        inputs.load_daily_means(spark, data_dir), *cities_and_borders
    )


def season_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by seasonal AQI profile."""
    return clusters.season_profile_clusters(inputs.load_daily_means(spark, data_dir))


def learned_aqi_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict AQI from particulate measurements for readings after the training period."""
    return fill.predict_aqi(inputs.readings(spark, data_dir), TRAIN_BEFORE)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's next-day AQI forecast alongside the observed value."""
    return forecast.next_day_forecast(
        inputs.load_daily_means(spark, data_dir), TRAIN_BEFORE
    )


def poor_day_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's next-day probability of poor air alongside the observed outcome."""
    return forecast.poor_day_warning(
        inputs.load_daily_means(spark, data_dir), TRAIN_BEFORE
    )
