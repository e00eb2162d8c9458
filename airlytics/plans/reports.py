"""Report queries for city rankings, trends and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import reports
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.plans.inputs import BASELINE_CITY, HOME_CITY


def city_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of each city's monthly mean AQI values, highest first."""
    return reports.city_average(inputs.monthly(spark, data_dir))


CITY_AVERAGE_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, {sql.mean_one_decimal("avg_h")} AS avg_aqi FROM monthly GROUP BY city"""


def city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city-years by annual mean AQI, highest first."""
    return reports.city_rank(inputs.annual(spark, data_dir))


CITY_RANK_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, annual_avg_aqi, rank() OVER (ORDER BY annual_h DESC NULLS LAST) AS rank
    FROM annual"""


def worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest mean AQI for each city."""
    return reports.worst_month(inputs.monthly(spark, data_dir))


WORST_MONTH_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, month, avg_aqi FROM monthly
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY avg_h DESC NULLS LAST, year, month) = 1"""


def monthly_change(
    spark: SparkSession, data_dir: str, city: str = BASELINE_CITY
) -> DataFrame:
    """Return the monthly mean AQI and month-over-month change for ``city``."""
    return reports.monthly_change(inputs.monthly(spark, data_dir), city)


MONTHLY_CHANGE_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, month, avg_aqi, lag(avg_aqi) OVER in_time AS prev,
           {sql.divide_one_decimal("avg_h - lag(avg_h) OVER in_time")} AS change
    FROM monthly WHERE city = '{BASELINE_CITY}' WINDOW in_time AS (ORDER BY year, month)"""


def versus_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each city-year as above or below the national mean AQI."""
    return reports.versus_national(inputs.annual(spark, data_dir))


VERSUS_NATIONAL_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, annual_avg_aqi, {sql.mean_one_decimal("annual_h", "OVER ()")} AS nat_avg,
           if(annual_avg_aqi > nat_avg, 'Above', 'Below') AS vs_nat
    FROM annual"""


def season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each city's mean AQI into winter and monsoon columns."""
    return reports.season_pivot(inputs.monthly(spark, data_dir))


SEASON_PIVOT_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, {sql.mean_one_decimal("avg_h", "FILTER (season = 'Winter')")} AS winter,
           {sql.mean_one_decimal("avg_h", "FILTER (season = 'Monsoon')")} AS monsoon
    FROM monthly GROUP BY city"""


def city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all city-years to quartiles by ascending annual mean AQI."""
    return reports.city_quartiles(inputs.annual(spark, data_dir))


CITY_QUARTILES_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, annual_avg_aqi,
           CAST(ntile(4) OVER (ORDER BY annual_h NULLS FIRST, city, year) AS INTEGER) AS quartile
    FROM annual"""


def versus_baseline(
    spark: SparkSession, data_dir: str, city: str = BASELINE_CITY
) -> DataFrame:
    """Compute the percentage difference of other cities' annual AQI from each year of ``city``."""
    return reports.versus_baseline(inputs.annual(spark, data_dir), city)


VERSUS_BASELINE_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT other.city, other.year, base.year AS baseline_year, other.annual_avg_aqi,
           {sql.percent_difference("other.annual_h", "base.annual_h")} AS pct_vs_baseline
    FROM annual AS other JOIN annual AS base ON other.city <> base.city
    WHERE base.city = '{BASELINE_CITY}'"""


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national mean AQI and total poor days per season."""
    return reports.season_summary(inputs.monthly(spark, data_dir))


SEASON_SUMMARY_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT season, {sql.mean_one_decimal("avg_h")} AS season_avg,
           CAST(sum(days_poor) AS BIGINT) AS poor_days
    FROM monthly GROUP BY season"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three city-years with the highest annual mean AQI."""
    return reports.top_cities(inputs.annual(spark, data_dir))


TOP_CITIES_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, annual_avg_aqi, total_poor_days FROM annual
    ORDER BY annual_h DESC NULLS LAST, city, year LIMIT 3"""


def city_lookup(spark: SparkSession, data_dir: str, city: str = HOME_CITY) -> DataFrame:
    """Return the annual metrics for ``city``."""
    return reports.filter_by_city(inputs.annual(spark, data_dir), city)


CITY_LOOKUP_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT year, annual_avg_aqi, total_poor_days FROM annual WHERE city = '{HOME_CITY}'"""


def yearly_scorecard(
    spark: SparkSession, data_dir: str, city: str = BASELINE_CITY
) -> DataFrame:
    """Compute rank, quartile, national mean and percentage difference from ``city`` per year."""
    return reports.yearly_scorecard(inputs.annual(spark, data_dir), city)


YEARLY_SCORECARD_SQL = f"""
    WITH {sql.ROLLUPS_CTE},
    baseline AS (SELECT year, annual_h AS base_h FROM annual WHERE city = '{BASELINE_CITY}')
    SELECT city, year, annual_avg_aqi,
           rank() OVER (yearly ORDER BY annual_h DESC NULLS LAST) AS rank,
           CAST(ntile(4) OVER (yearly ORDER BY annual_h NULLS FIRST, city) AS INTEGER) AS quartile,
           {sql.mean_one_decimal("annual_h", "OVER yearly")} AS nat_avg,
           {sql.percent_difference("annual_h", "base_h")} AS pct_vs_baseline
    FROM annual LEFT JOIN baseline USING (year) WINDOW yearly AS (PARTITION BY year)"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each city's monthly mean AQI."""
    return reports.year_over_year(inputs.monthly(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
    WITH {sql.ROLLUPS_CTE},
    last_year AS (SELECT city, year + 1 AS year, month, avg_h AS last_h FROM monthly)
    SELECT city, year, month, avg_aqi, last_h / 100 AS last_year_aqi,
           {sql.divide_one_decimal("avg_h - last_h")} AS change,
           {sql.percent_difference("avg_h", "last_h")} AS pct_change
    FROM monthly LEFT JOIN last_year USING (city, year, month)"""
