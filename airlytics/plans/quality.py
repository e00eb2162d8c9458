"""Queries for data quality issues in the readings and their impact on published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import quality
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql


def city_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a data quality score and issue counts per city."""
    return quality.city_quality_score(inputs.readings(spark, data_dir))


CITY_QUALITY_SCORE_SQL = f"""
    WITH {sql.READINGS_CTE}
    SELECT city, count(*) AS row_count, count(*) - count(reading_date) AS undated_rows,
           count(*) - count(aqi) AS missing_aqi,
           count(*) FILTER (aqi < 0 OR pm25 < 0 OR pm10 < 0 OR no2 < 0) AS negative_rows,
           count(*) - count(DISTINCT (city, reading_date)) AS duplicate_rows,
           coalesce(max(reading_date) - min(reading_date) + 1, 0) AS expected_days,
           count(DISTINCT reading_date) FILTER (aqi >= 0) AS covered_days,
           100 * covered_days / nullif(expected_days, 0) AS score
    FROM readings WHERE city IS NOT NULL GROUP BY city"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (city, date) keys, whether their rows are identical or conflicting."""
    return quality.duplicate_keys(inputs.readings(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
    WITH {sql.READINGS_CTE}
    SELECT city, reading_date, count(*) AS row_count,
           count(DISTINCT (aqi, pm25, pm10, no2)) AS versions,
           min(aqi) AS min_aqi, max(aqi) AS max_aqi
    FROM readings GROUP BY city, reading_date HAVING count(*) > 1"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a city reported no valid reading."""
    return quality.find_reporting_gaps(inputs.readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    gaps AS (
        SELECT city, reading_date + 1 AS gap_start,
               lead(reading_date) OVER (PARTITION BY city ORDER BY reading_date) - 1 AS gap_end
        FROM days QUALIFY gap_end >= gap_start)
    SELECT gaps.*, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_days,
           CAST(gap_days - count(DISTINCT reading_date) AS INTEGER) AS silent_days
    FROM gaps LEFT JOIN (FROM readings WHERE aqi IS NULL) AS blank
        ON blank.city = gaps.city AND reading_date BETWEEN gap_start AND gap_end
    GROUP BY gaps.city, gap_start, gap_end"""


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of imputed and duplicate rows on the annual metrics."""
    return quality.cleaning_impact(inputs.readings(spark, data_dir))


CLEANING_IMPACT_SQL = f"""
    WITH {sql.ROLLUPS_CTE}, {sql.DAILY_MEANS_CTE},
    counted AS (
        SELECT city, year, count(*) AS row_count, count(aqi) - count(measured_aqi) AS filled_rows
        FROM keyed GROUP BY ALL)
    SELECT city, year, row_count, filled_rows, annual_avg_aqi, total_poor_days,
           count(aqi) AS measured_days, avg(aqi) AS measured_avg_aqi,
           count(*) FILTER (aqi > 200) AS measured_poor_days
    FROM annual JOIN counted USING (city, year) LEFT JOIN days USING (city, year) GROUP BY ALL"""


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: a city reporting the same AQI for four or more consecutive days."""
    return quality.find_stuck_readings(inputs.readings(spark, data_dir))


STUCK_READINGS_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.MEASURED_CTE},
    flat AS (
        SELECT city, reading_date, min(aqi) AS aqi FROM measured
        GROUP BY ALL HAVING count(DISTINCT aqi) = 1),
    runs AS (
        SELECT *, reading_date - CAST(row_number() OVER same_value AS INTEGER) AS run
        FROM flat WINDOW same_value AS (PARTITION BY city, aqi ORDER BY reading_date))
    SELECT city, min(reading_date) AS start_date, max(reading_date) AS end_date,
           CAST(count(*) AS INTEGER) AS run_days, aqi
    FROM runs GROUP BY city, aqi, run HAVING count(*) >= 4"""


def seasonal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their city and calendar month."""
    return quality.find_seasonal_outliers(inputs.readings(spark, data_dir))


SEASONAL_OUTLIERS_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.MEASURED_CTE},
    centered AS (
        SELECT *, {sql.to_hundredths("aqi")} AS aqi_h,
               median(aqi_h) OVER (PARTITION BY city, month) AS median_h
        FROM measured QUALIFY count(*) OVER (PARTITION BY city, month) >= 20),
    spread AS (
        SELECT *, median(abs(aqi_h - median_h)) OVER (PARTITION BY city, month) AS mad_h
        FROM centered)
    SELECT city, reading_date, aqi, median_h / 100 AS median_aqi, mad_h / 100 AS mad
    FROM spread WHERE mad_h > 0 AND abs(aqi_h - median_h) > 5 * mad_h"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five dates per city and year."""
    return quality.draw_audit_sample(inputs.readings(spark, data_dir))
