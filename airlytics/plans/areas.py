"""Queries that join the city register: provinces, zones, limits and borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import areas, borders, names, pollutants
from airlytics.operators.rollups import (
    compute_annual_rollup,
    compute_imputed_monthly_totals,
    monthly_rollup,
)
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.sources.tables import read_table


def merge_city_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its city's ID, population, province and zone, where available."""
    readings = inputs.readings(spark, data_dir).select("city", "reading_date", "aqi")
    return areas.join_register(readings, inputs.register(spark, data_dir))


MERGE_CITY_REGISTER_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.REGISTER_CTE}
    SELECT city, reading_date, aqi, city_id, population, province, zone_name
    FROM readings LEFT JOIN register USING (city)"""


def resolve_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city name in the readings to the register by exact, alias or fuzzy match."""
    cities = read_table(spark, data_dir, "cities")
    return names.resolve_city_names(inputs.readings(spark, data_dir), cities)


def resolved_annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rollup after mapping misspelt and former city names to official ones."""
    cities = read_table(spark, data_dir, "cities")
    readings = names.with_official_names(inputs.readings(spark, data_dir), cities)
    return compute_annual_rollup(monthly_rollup(readings))


def province_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's unweighted and population-weighted annual mean AQI."""
    return areas.province_annual(
        inputs.annual(spark, data_dir), inputs.register(spark, data_dir)
    )


PROVINCE_ANNUAL_SQL = f"""
    WITH {sql.ROLLUPS_CTE}, {sql.REGISTER_CTE}
    SELECT province, year, count(*) AS city_count, avg(annual_avg_aqi) AS avg_aqi,
           sum(annual_avg_aqi * population) FILTER (population > 0)
               / sum(population) FILTER (population > 0 AND annual_h IS NOT NULL) AS weighted_aqi,
           CAST(sum(total_poor_days) AS BIGINT) AS poor_days
    FROM annual JOIN register USING (city) WHERE province IS NOT NULL GROUP BY ALL"""


def top_cities_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted cities per province and year."""
    register = inputs.register(spark, data_dir)
    return areas.top_cities_by_province(inputs.annual(spark, data_dir), register)


TOP_CITIES_BY_PROVINCE_SQL = f"""
    WITH {sql.ROLLUPS_CTE}, {sql.REGISTER_CTE}
    SELECT province, year,
           CAST(row_number() OVER (PARTITION BY province, year ORDER BY annual_h DESC, city)
                AS INTEGER) AS position,
           city, annual_avg_aqi, total_poor_days
    FROM annual JOIN register USING (city)
    WHERE province IS NOT NULL AND annual_h IS NOT NULL QUALIFY position <= 3"""


def area_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual reading and poor-day counts to province, zone and country level."""
    totals = compute_imputed_monthly_totals(inputs.readings(spark, data_dir))
    return areas.area_subtotals(totals, inputs.register(spark, data_dir))


AREA_SUBTOTALS_SQL = f"""
    WITH {sql.ROLLUPS_CTE}, {sql.REGISTER_CTE},
    located AS (
        SELECT city, year, aqi, coalesce(zone_name, 'Unknown') AS zone_name,
               coalesce(province, 'Unknown') AS province
        FROM keyed LEFT JOIN register USING (city))
    SELECT year,
           CASE grouping(zone_name, province) WHEN 0 THEN 'province' WHEN 1 THEN 'zone'
                ELSE 'country' END AS area_level,
           zone_name, province, count(DISTINCT city) AS city_count, count(*) AS row_count,
           count(*) FILTER (aqi > 200) AS poor_days, {sql.mean("aqi")} AS avg_aqi
    FROM located GROUP BY year, ROLLUP (zone_name, province)"""


def national_daily_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting city count, mean AQI, worst city and exposed population per day."""
    cities = read_table(spark, data_dir, "cities")
    return areas.national_daily_bulletin(
        inputs.load_daily_means(spark, data_dir), cities
    )


NATIONAL_DAILY_BULLETIN_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE}
    SELECT reading_date, count(*) AS city_count, avg(aqi) AS avg_aqi,
           count(*) FILTER (aqi > 200) AS poor_cities,
           CAST(coalesce(sum(population) FILTER (aqi > 200), 0) AS BIGINT) AS people_exposed,
           first(city ORDER BY aqi DESC, city) AS worst_city, max(aqi) AS worst_aqi
    FROM days LEFT JOIN cities USING (city) GROUP BY reading_date"""


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each pollutant exceeded the provincial limit in effect that day."""
    cities, limits = (
        read_table(spark, data_dir, name) for name in ("cities", "pollutant_limits")
    )
    return pollutants.count_limit_exceedances(
        inputs.readings(spark, data_dir), cities, limits
    )


LIMIT_EXCEEDANCES_SQL = f"""
    WITH {sql.READINGS_CTE},
    concentrations AS (
        SELECT city, province_id, reading_date, year, pollutant, {sql.mean("amount")} AS amount
        FROM (UNPIVOT readings ON pm25, pm10, no2 INTO NAME pollutant VALUE amount)
        JOIN cities USING (city) GROUP BY ALL),
    assessed AS (
        SELECT city, reading_date, year, pollutant, amount,
               arg_max(daily_limit, valid_from) AS daily_limit
        FROM concentrations JOIN pollutant_limits USING (province_id, pollutant)
        WHERE valid_from <= reading_date GROUP BY ALL)
    SELECT city, year, pollutant, count(*) AS assessed_days,
           count(*) FILTER (amount > daily_limit) AS exceedance_days,
           max(amount) AS max_concentration
    FROM assessed GROUP BY ALL"""


def versus_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's annual mean AQI with that of its neighboring cities."""
    geography = inputs.load_cities_and_borders(spark, data_dir)
    return borders.versus_neighbors(inputs.annual(spark, data_dir), *geography)


VERSUS_NEIGHBORS_SQL = f"""
    WITH {sql.ROLLUPS_CTE},
    rated AS (SELECT * FROM annual JOIN cities USING (city) WHERE annual_h IS NOT NULL),
    links AS (FROM city_borders UNION SELECT neighbor_id, city_id FROM city_borders),
    around AS (
        SELECT links.city_id, year, annual_avg_aqi AS other_aqi
        FROM links JOIN rated ON rated.city_id = neighbor_id WHERE links.city_id <> neighbor_id)
    SELECT city, year, annual_avg_aqi, count(other_aqi) AS neighbor_count,
           avg(other_aqi) AS neighbor_avg,
           coalesce(bool_and(annual_avg_aqi > other_aqi), false) AS worst_locally
    FROM rated LEFT JOIN around USING (city_id, year) GROUP BY ALL"""


def neighbor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily mean AQI between neighboring cities."""
    geography = inputs.load_cities_and_borders(spark, data_dir)
    return borders.neighbor_correlation(
        inputs.load_daily_means(spark, data_dir), *geography
    )


NEIGHBOR_CORRELATION_SQL = f"""
    WITH {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    series AS (SELECT city_id, reading_date, aqi FROM days JOIN cities USING (city)),
    pairs(city_id, neighbor_id) AS (
        SELECT DISTINCT least(city_id, neighbor_id), greatest(city_id, neighbor_id)
        FROM city_borders WHERE city_id <> neighbor_id),
    shared AS (
        SELECT pairs.*, here.aqi AS x, there.aqi AS y
        FROM pairs JOIN series AS here USING (city_id)
        JOIN series AS there ON there.city_id = neighbor_id
                            AND there.reading_date = here.reading_date)
    SELECT city_id, neighbor_id, count(x) AS shared_days,
           if(shared_days >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
              corr(x, y), NULL) AS correlation
    FROM pairs LEFT JOIN shared USING (city_id, neighbor_id) GROUP BY city_id, neighbor_id"""


def regional_smog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group poor days across neighboring cities and consecutive dates into regional episodes."""
    geography = inputs.load_cities_and_borders(spark, data_dir)
    return borders.regional_smog_episodes(
        inputs.load_daily_means(spark, data_dir), *geography
    )


def unmonitored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual AQI for unmonitored cities by propagating measured values across borders."""
    geography = inputs.load_cities_and_borders(spark, data_dir)
    return borders.estimate_unmonitored_cities(
        inputs.readings(spark, data_dir), *geography
    )
