"""Batch queries that apply late readings, corrections and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.jobs.corrections import DailyTable, MonthlyTable
from airlytics.operators import changes
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.sources.tables import read_table
from airlytics.storage.scratch import scratch_folder
from airlytics.storage.warehouse import Warehouse

# The ``usable``, ``winners`` and ``merged`` CTEs shared by the queries below.
MERGED_READINGS = f"""
    usable AS (
        SELECT DISTINCT * FROM {sql.nan_to_null("city_day_changes")}
        WHERE city IS NOT NULL AND reading_date IS NOT NULL AND op IN ('upsert', 'delete')),
    winners AS (
        FROM usable QUALIFY row_number() OVER (
            PARTITION BY city, reading_date ORDER BY received_at DESC, change_id DESC) = 1),
    merged AS (
        SELECT city, reading_date, aqi, pm25, pm10, no2, change_id FROM winners WHERE op = 'upsert'
        UNION ALL
        SELECT city, reading_date, aqi, pm25, pm10, no2, NULL
        FROM {sql.nan_to_null("city_day")} ANTI JOIN winners USING (city, reading_date))"""


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily table after merging valid changes and rejecting invalid ones."""
    daily_table = DailyTable(spark, scratch_folder(spark, "daily"))
    daily_table.load(inputs.readings(spark, data_dir))
    daily_table.merge(read_table(spark, data_dir, "city_day_changes"))
    return daily_table.read()


APPLY_CHANGES_SQL = f"WITH {MERGED_READINGS} SELECT * FROM merged"


def incremental_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly table after recomputing only the cities affected by changes."""
    daily_table = DailyTable(spark, scratch_folder(spark, "daily"))
    daily_table.load(inputs.readings(spark, data_dir))
    monthly_table = MonthlyTable(spark, scratch_folder(spark, "monthly"), daily_table)
    monthly_table.publish()
    monthly_table.refresh(
        read_table(spark, data_dir, "city_day_changes"), rewrite=False
    )
    return monthly_table.read().select(
        "city", "year", "month", "avg_aqi", "days_poor", "refreshed"
    )


INCREMENTAL_MONTHLY_REFRESH_SQL = f"""
    WITH {MERGED_READINGS}, {sql.build_rollups_cte("merged")}
    SELECT city, year, month, avg_aqi, days_poor, city IN (SELECT city FROM usable) AS refreshed
    FROM monthly"""


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit table with every version of each corrected city-day and its previous AQI."""
    corrections = read_table(spark, data_dir, "city_day_changes")
    history = changes.reading_history(inputs.readings(spark, data_dir), corrections)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table("reading_history", history)
    return warehouse.table("reading_history")


READING_HISTORY_SQL = f"""
    WITH {MERGED_READINGS}, {sql.READINGS_CTE}, {sql.DAILY_MEANS_CTE},
    versions AS (
        SELECT usable.*, if(op = 'upsert', usable.aqi, NULL) AS new_aqi, days.aqi AS original_aqi
        FROM usable LEFT JOIN days USING (city, reading_date))
    SELECT change_id, city, reading_date, CAST(row_number() OVER history AS INTEGER) AS version, op,
           new_aqi AS aqi, if(version = 1, original_aqi, lag(new_aqi) OVER history) AS previous_aqi,
           received_at AS valid_from, lead(received_at) OVER history AS valid_to
    FROM versions
    WINDOW history AS (PARTITION BY city, reading_date ORDER BY received_at, change_id)"""
