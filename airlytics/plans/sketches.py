"""Approximate aggregations for very large datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import sketches
from airlytics.plans import inputs
from airlytics.storage.warehouse import Warehouse


def approx_annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rollup, imputing missing values with an approximate median."""
    return sketches.approx_annual_rollup(inputs.readings(spark, data_dir))


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of all four measures per city."""
    return sketches.approx_city_quantiles(inputs.readings(spark, data_dir))


def approx_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities and city-days per month and per year."""
    return sketches.approx_coverage_profile(inputs.readings(spark, data_dir))


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles per zone using only the stored province-month sketches."""
    readings = inputs.readings(spark, data_dir)
    register = inputs.register(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(
        "aqi_sketches", sketches.build_province_month_sketches(readings, register)
    )
    return sketches.quantiles_from_sketches(
        warehouse.table("aqi_sketches"), "zone_name", "year"
    )
