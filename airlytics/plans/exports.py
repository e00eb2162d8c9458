"""Export and archive queries. Each builds its result by reading back the files it wrote."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlytics.jobs import archive, exports
from airlytics.operators.cleaning import clean_daily
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.storage.scratch import scratch_folder


def export_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annual rollup as CSV, JSON and Parquet, with a manifest."""
    output_dir = scratch_folder(spark, "export")
    exports.export_table(inputs.annual(spark, data_dir), output_dir, "city_annual")
    return exports.read_exports(spark, output_dir)


EXPORT_ANNUAL_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, city, year, annual_avg_aqi,
           total_poor_days
    FROM annual"""


def ranked_summary_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly nested JSON summaries of cities by descending AQI and return their entries."""
    output_dir = scratch_folder(spark, "documents")
    exports.write_ranked_documents(inputs.annual(spark, data_dir), output_dir)
    return exports.read_ranked_documents(spark, output_dir)


RANKED_SUMMARY_DOCUMENT_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT year, row_number() OVER worst_first AS position, city, annual_avg_aqi, total_poor_days
    FROM annual WINDOW worst_first AS (PARTITION BY year ORDER BY annual_h DESC NULLS LAST, city)"""


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily readings as CSV and return control totals per city."""
    output_dir = scratch_folder(spark, "daily_csv")
    exports.export_daily_csv(inputs.readings(spark, data_dir), output_dir)
    return exports.city_control_totals(exports.read_daily_csv(spark, output_dir))


EXPORT_DAILY_CSV_SQL = f"""
    WITH {sql.READINGS_CTE}
    SELECT nullif(city, '') AS city, count(*) AS row_count, min(reading_date) AS first_date,
           max(reading_date) AS last_date, count(aqi) AS aqi_count,
           {sql.total("aqi")} AS aqi_total, {sql.total("pm25")} AS pm25_total,
           {sql.total("pm10")} AS pm10_total, {sql.total("no2")} AS no2_total
    FROM readings GROUP BY 1"""


def archive_by_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Archive cleaned readings by year, overwrite the partition for ``year`` and return totals."""
    archive_dir = scratch_folder(spark, "archive")
    cleaned_df = clean_daily(inputs.readings(spark, data_dir))
    archive.write_year_partitions(cleaned_df, archive_dir)
    # A date range predicate is pushed down to the scan; a filter on the derived year is not.
    in_year = col("reading_date").between(date(year, 1, 1), date(year, 12, 31))
    archive.write_year_partitions(cleaned_df.filter(in_year), archive_dir)
    return archive.archive_totals(archive.read_archive(spark, archive_dir))


ARCHIVE_BY_YEAR_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT year, {sql.category("aqi")} AS aqi_category, count(*) AS row_count,
           count(DISTINCT city) AS city_count, {sql.total("aqi")} AS aqi_total
    FROM filled GROUP BY ALL"""
