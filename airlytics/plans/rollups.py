"""Queries for the transform stage: medians, cleaning, and monthly and annual rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.functions.exact import exact_mean
from airlytics.operators import cleaning, pivots
from airlytics.operators.medians import compute_group_medians
from airlytics.operators.rollups import drop_null_keys
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.standards import SEASON_MONTHS


def city_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exact median AQI, used for imputation, and count its missing values."""
    return compute_group_medians(inputs.readings(spark, data_dir))


CITY_MEDIAN_SQL = f"""
    WITH {sql.READINGS_CTE}
    SELECT city, count(*) AS row_count, count(*) - count(aqi) AS missing_aqi,
           median({sql.to_hundredths("aqi")}) / 100 AS median_aqi
    FROM readings WHERE city IS NOT NULL GROUP BY city"""


def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing AQI with the city median and add category and calendar columns."""
    return cleaning.clean_daily(inputs.readings(spark, data_dir))


CLEAN_DAILY_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, reading_date, aqi, pm25, pm10, no2, {sql.category("aqi")} AS aqi_category,
           month, year, {sql.season("month")} AS season
    FROM filled"""


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by city and month after imputation, with a three-month rolling mean."""
    return inputs.monthly(spark, data_dir)


MONTHLY_ROLLUP_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, month, season, avg_aqi, max_aqi, min_aqi, days_poor, avg_pm25,
           {sql.mean_two_decimals("avg_h", "OVER recent")} / 100 AS rolling_3m
    FROM monthly WINDOW recent AS (PARTITION BY city ORDER BY year, month ROWS 2 PRECEDING)"""


def annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the monthly means and sum the poor days per city and year."""
    return inputs.annual(spark, data_dir)


ANNUAL_ROLLUP_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, annual_avg_aqi, total_poor_days FROM annual"""


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the cleaned daily readings into mean AQI per city, with one column per season."""
    cleaned_df = drop_null_keys(clean_daily(spark, data_dir))
    return pivots.pivot_table(
        cleaned_df, ["city"], "season", SEASON_MONTHS, "aqi", exact_mean
    )


PIVOT_TABLE_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city,
           avg(aqi) FILTER (month IN (12, 1, 2)) AS winter,
           avg(aqi) FILTER (month IN (3, 4, 5)) AS spring,
           avg(aqi) FILTER (month IN (6, 7, 8)) AS monsoon,
           avg(aqi) FILTER (month IN (9, 10, 11)) AS post_monsoon
    FROM keyed GROUP BY city"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city-year's readings by AQI category and identify the most frequent category."""
    return pivots.category_counts(inputs.readings(spark, data_dir))


CATEGORY_COUNTS_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year,
           count(*) FILTER (aqi <= 50) AS good,
           count(*) FILTER (aqi > 50 AND aqi <= 100) AS satisfactory,
           count(*) FILTER (aqi > 100 AND aqi <= 200) AS moderate,
           count(*) FILTER (aqi > 200 AND aqi <= 300) AS poor,
           count(*) FILTER (aqi > 300) AS severe,
           count(*) FILTER (aqi IS NULL) AS unrated,
           CASE greatest(good, satisfactory, moderate, poor, severe)
               WHEN 0 THEN NULL WHEN severe THEN 'Severe' WHEN poor THEN 'Poor'
               WHEN moderate THEN 'Moderate' WHEN satisfactory THEN 'Satisfactory' ELSE 'Good'
           END AS main_category
    FROM keyed GROUP BY city, year"""
