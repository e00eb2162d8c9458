"""Parquet archive of cleaned readings, partitioned by year for per-year reads and overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from airlytics.functions.exact import exact_sum
from airlytics.session import unsorted_writes
from airlytics.sources.tables import SCHEMAS

_SCHEMA = (
    f"{SCHEMAS['city_day']}, aqi_category string, month int, season string, year int"
)


def write_year_partitions(cleaned_df: DataFrame, folder: str) -> None:
    """Overwrite the year partitions present in ``cleaned_df``, leaving other years untouched.

    Rows without a date are written to the null partition.
    """
    writer = cleaned_df.write.option("partitionOverwriteMode", "dynamic")
    with unsorted_writes(cleaned_df.sparkSession):
        writer.parquet(folder, mode="overwrite", partitionBy="year")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive. Filtering on ``year`` enables partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(folder)


def archive_totals(archive_df: DataFrame) -> DataFrame:
    """Return the row count, city count and AQI total per year and category."""
    return archive_df.groupBy("year", "aqi_category").agg(
        count("*").alias("row_count"),
        count_distinct("city").alias("city_count"),
        exact_sum("aqi").alias("aqi_total"),
    )
