"""Time series queries over each city's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import pollutants, series
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql


def daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per city and calendar day, filling gaps by linear interpolation."""
    return series.interpolate_daily_grid(inputs.load_daily_means(spark, data_dir))


DAILY_GRID_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    grid AS (
        SELECT city, CAST(unnest(generate_series(
                   min(reading_date), max(reading_date), INTERVAL 1 DAY)) AS DATE) AS today
        FROM days GROUP BY city)
    SELECT grid.city, today AS reading_date,
           earlier.aqi + (later.aqi - earlier.aqi) * (today - earlier.reading_date)
                       / greatest(later.reading_date - earlier.reading_date, 1) AS aqi,
           today <> earlier.reading_date AS interpolated
    FROM grid
    ASOF JOIN days AS earlier ON earlier.city = grid.city AND today >= earlier.reading_date
    ASOF JOIN days AS later ON later.city = grid.city AND today <= later.reading_date"""


def poor_air_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of three or more consecutive poor days."""
    return series.find_poor_air_streaks(inputs.load_daily_means(spark, data_dir))


POOR_AIR_STREAKS_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    poor AS (
        SELECT *, reading_date - CAST(row_number() OVER timeline AS INTEGER) AS streak
        FROM days WHERE aqi > 200 WINDOW timeline AS (PARTITION BY city ORDER BY reading_date))
    SELECT city, min(reading_date) AS start_date, max(reading_date) AS end_date,
           CAST(count(*) AS INTEGER) AS streak_days, max(aqi) AS peak_aqi, avg(aqi) AS avg_aqi
    FROM poor GROUP BY city, streak HAVING count(*) >= 3"""


def rolling_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily AQI with the mean and poor-day count over the trailing 30 calendar days."""
    return series.with_rolling_statistics(inputs.load_daily_means(spark, data_dir), 30)


ROLLING_30_DAY_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE}
    SELECT city, reading_date, aqi, CAST(count(*) OVER recent AS INTEGER) AS days_present,
           avg(aqi) OVER recent AS rolling_aqi,
           CAST(count(*) FILTER (aqi > 200) OVER recent AS INTEGER) AS poor_days
    FROM days
    WINDOW recent AS (PARTITION BY city ORDER BY reading_date RANGE INTERVAL 29 DAYS PRECEDING)"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-day transition probabilities between AQI categories, by season."""
    return series.category_transitions(inputs.load_daily_means(spark, data_dir))


CATEGORY_TRANSITIONS_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    counted AS (
        SELECT {sql.season("today.month")} AS season, {sql.category("today.aqi")} AS from_category,
               {sql.category("tomorrow.aqi")} AS to_category, count(*) AS transitions
        FROM days AS today JOIN days AS tomorrow
            ON tomorrow.city = today.city AND tomorrow.reading_date = today.reading_date + 1
        GROUP BY ALL)
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY season, from_category) AS share
    FROM counted"""


def city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of daily mean AQI per city and year."""
    return series.compute_city_percentiles(inputs.load_daily_means(spark, data_dir))


CITY_PERCENTILES_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE}
    SELECT city, year, count(*) AS day_count, quantile_cont(aqi, 0.5) AS p50,
           quantile_cont(aqi, 0.9) AS p90, quantile_cont(aqi, 0.98) AS p98, max(aqi) AS max_aqi
    FROM days GROUP BY ALL"""


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each pollutant and AQI, per city."""
    return pollutants.pollutant_correlation(inputs.readings(spark, data_dir))


POLLUTANT_CORRELATION_SQL = f"""
    WITH {sql.READINGS_CTE},
    amounts AS (
        SELECT city, aqi, unnest(['pm25', 'pm10', 'no2']) AS pollutant,
               unnest([pm25, pm10, no2]) AS amount
        FROM readings WHERE city IS NOT NULL),
    pairs AS (SELECT city, pollutant, aqi + 0 * amount AS x, amount + 0 * aqi AS y FROM amounts)
    SELECT city, pollutant, count(x) AS pair_count, {sql.mean("y")} AS avg_value,
           if(pair_count >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
              corr(x, y), NULL) AS correlation
    FROM pairs GROUP BY city, pollutant"""


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily pollutant means to AQI sub-indices and find the dominant one per city-day."""
    return pollutants.find_dominant_pollutant(inputs.readings(spark, data_dir))


DOMINANT_POLLUTANT_SQL = f"""
    WITH {sql.READINGS_CTE},
    scales(pollutant, edges) AS (
        VALUES ('pm25', [0, 30, 60, 90, 120, 250]), ('pm10', [0, 50, 100, 250, 350, 430]),
               ('no2', [0, 40, 80, 180, 280, 400])),
    totals AS (
        SELECT city, reading_date, pollutant, sum({sql.to_hundredths("amount")}) AS total_h,
               100 * count(*) AS count_h
        FROM (UNPIVOT readings ON pm25, pm10, no2 INTO NAME pollutant VALUE amount)
        WHERE city IS NOT NULL AND reading_date IS NOT NULL AND amount >= 0 GROUP BY ALL),
    placed AS (
        SELECT *, [0, 50, 100, 200, 300, 400] AS steps,
               len([edge FOR edge IN edges[:5] IF edge * count_h <= total_h]) AS i,
               (steps[i] * (edges[i + 1] * count_h - total_h)
                + steps[i + 1] * (total_h - edges[i] * count_h))
               / ((edges[i + 1] - edges[i]) * count_h) AS level
        FROM totals JOIN scales USING (pollutant)),
    days AS (
        SELECT city, reading_date, max(level) FILTER (pollutant = 'pm25') AS pm25_index,
               max(level) FILTER (pollutant = 'pm10') AS pm10_index,
               max(level) FILTER (pollutant = 'no2') AS no2_index, max(level) AS computed_aqi
        FROM placed GROUP BY ALL)
    SELECT *, CASE computed_aqi WHEN pm25_index THEN 'pm25' WHEN pm10_index THEN 'pm10'
                                ELSE 'no2' END AS pollutant,
           {sql.category("computed_aqi")} AS aqi_category
    FROM days"""
