"""Aggregation of readings and annual metrics by province, zone and country via the city register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    grouping,
    when,
    zeroifnull,
)

from airlytics.functions.exact import exact_mean, mean_of_units
from airlytics.functions.labels import is_poor
from airlytics.operators.joins import Lookup
from airlytics.operators.ranking import top_n_per_group
from airlytics.operators.reports import worst_first

UNKNOWN_AREA = "Unknown"


def build_city_register(cities: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return each registered city with its ID, population and, where known, province and zone."""
    joined_df = Lookup(provinces, ["province_id"]).join(cities)
    return joined_df.select("city", "city_id", "population", "province", "zone_name")


def join_register(df: DataFrame, register: DataFrame, how: str = "left") -> DataFrame:
    """Join the city register on exact city name. ``how="inner"`` drops unmatched rows."""
    return Lookup(register, ["city"]).join(df, how)


def _join_known_provinces(annual_df: DataFrame, register: DataFrame) -> DataFrame:
    # With one row per city and year, the join key is not skewed and a regular join is sufficient.
    return annual_df.join(register.filter(col("province").isNotNull()), "city")


def province_annual(annual_df: DataFrame, register: DataFrame) -> DataFrame:
    """Compute unweighted and population-weighted means of annual city AQI per province and year."""
    annual_aqi = col("annual_avg_aqi")
    population = col("population")
    weight = when(annual_aqi.isNotNull() & (population > 0), population.cast("double"))
    return (
        _join_known_provinces(annual_df, register)
        .groupBy("province", "year")
        .agg(
            count("*").alias("city_count"),
            exact_mean(annual_aqi).alias("avg_aqi"),
            (F.sum(weight * annual_aqi) / F.sum(weight)).alias("weighted_aqi"),
            F.sum("total_poor_days").alias("poor_days"),
        )
    )


def top_cities_by_province(
    annual_df: DataFrame, register: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` most polluted cities per province and year."""
    valid_df = _join_known_provinces(
        annual_df.filter(col("annual_avg_aqi").isNotNull()), register
    )
    return top_n_per_group(valid_df, ["province", "year"], worst_first(), n).select(
        "province", "year", "position", "city", "annual_avg_aqi", "total_poor_days"
    )


def area_subtotals(monthly_totals: DataFrame, register: DataFrame) -> DataFrame:
    """Roll up annual city, row and poor-day counts and mean AQI by province, zone and country."""
    sum_cols = ("row_count", "days_poor", "aqi_count", "aqi_units")
    city_years = monthly_totals.groupBy("city", "year").agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    joined_df = city_years.join(register, "city", "left").fillna(
        UNKNOWN_AREA, ["zone_name", "province"]
    )
    group_cols = ["year", "zone_name", "province"]
    area_level = (
        when(grouping("zone_name") == 1, "country")
        .when(grouping("province") == 1, "zone")
        .otherwise("province")
    )
    aggregations = {
        "city_count": count("*"),
        "row_count": F.sum("row_count"),
        "poor_days": F.sum("days_poor"),
        "avg_aqi": mean_of_units(F.sum("aqi_units"), F.sum("aqi_count")),
    }
    return (
        joined_df.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            area_level.alias("area_level"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("year", "area_level", "zone_name", "province", *aggregations)
    )


def national_daily_bulletin(daily_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each date's city counts, mean AQI, population exposed to poor air, and worst city."""
    daily_stats = (
        daily_df.join(cities.select("city", "population"), "city", "left")
        .groupBy("reading_date")
        .agg(
            count("*").alias("city_count"),
            avg("aqi").alias("avg_aqi"),
            count_if(is_poor()).alias("poor_cities"),
            zeroifnull(F.sum(when(is_poor(), col("population")))).alias(
                "people_exposed"
            ),
            F.max("aqi").alias("worst_aqi"),
        )
    )
    # Aggregating strings requires a sort, so first filter to the cities with each date's maximum
    # AQI. The daily stats have at most one row per date, so they are safe to broadcast.
    worst_cities = daily_df.withColumnRenamed("aqi", "worst_aqi").join(
        broadcast(daily_stats), ["reading_date", "worst_aqi"]
    )
    bulletin = worst_cities.groupBy(daily_stats.columns).agg(
        F.min("city").alias("worst_city")
    )
    return bulletin.select(*daily_stats.columns[:-1], "worst_city", "worst_aqi")
