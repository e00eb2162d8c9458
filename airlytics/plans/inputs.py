"""Default query parameters and shared input DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import rollups
from airlytics.operators.areas import build_city_register
from airlytics.sources.tables import read_table

# Reports compare against the baseline city (the capital); summaries highlight the home city.
BASELINE_CITY = "Orvanesh"
HOME_CITY = "Elmivara"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw daily readings."""
    return read_table(spark, data_dir, "city_day")


def load_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean measured AQI per city and date."""
    return rollups.compute_daily_means(readings(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rollup."""
    return rollups.monthly_rollup(readings(spark, data_dir))


def annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual rollup."""
    return rollups.compute_annual_rollup(monthly(spark, data_dir))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registered cities with their provinces and zones."""
    return build_city_register(
        *(read_table(spark, data_dir, name) for name in ("cities", "provinces"))
    )


def load_cities_and_borders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the registered cities and the borders between them."""
    return read_table(spark, data_dir, "cities"), read_table(
        spark, data_dir, "city_borders"
    )
