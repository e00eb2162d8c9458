"""Queries for the load stage, plus validation, summary, reload, restart and drill-down."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlytics.jobs import load
from airlytics.jobs.parallel import run_concurrently
from airlytics.jobs.summary import SUMMARY, profile_input, write_summary
from airlytics.jobs.validation import (
    VALIDATION_RESULT_SCHEMA,
    standard_reports,
    validate,
)
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.plans.inputs import BASELINE_CITY, HOME_CITY
from airlytics.storage.warehouse import Warehouse

# Analyst-defined views of the months whose mean AQI exceeds the city's annual mean.
BAD_MONTHS_SCRIPT = """
    CREATE OR REPLACE VIEW bad_months AS
    SELECT city, year, month, avg_aqi, annual_avg_aqi, days_poor,
           (rint(avg_aqi * 100) - rint(annual_avg_aqi * 100)) / 100 AS excess
    FROM monthly_aqi JOIN city_annual USING (city, year)
    WHERE avg_aqi > annual_avg_aqi;

    CREATE OR REPLACE VIEW bad_month_summary AS
    SELECT city, year, count(*) AS month_count, sum(days_poor) AS poor_days,
           max(excess) AS max_excess
    FROM bad_months
    GROUP BY city, year;
"""


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two tables and the view, and return control totals read back from each."""
    return load.control_totals(_publish_to_warehouse(inputs.readings(spark, data_dir)))


PUBLISH_TABLES_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT 'raw_aqi' AS relation, count(*) AS row_count, count(DISTINCT city) AS city_count,
           count(*) FILTER (aqi > 200) AS poor_days, {sql.total("aqi")} AS aqi_total
    FROM filled
    UNION ALL
    SELECT 'monthly_aqi', count(*), count(DISTINCT city),
           CAST(coalesce(sum(days_poor), 0) AS BIGINT), sum(avg_h) / 100
    FROM monthly
    UNION ALL
    SELECT 'city_annual', count(*), count(DISTINCT city),
           CAST(coalesce(sum(total_poor_days), 0) AS BIGINT), sum(annual_h) / 100
    FROM annual"""


def validate_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, run the nine standard reports, and return each one's row count or error."""
    warehouse = _publish_to_warehouse(inputs.readings(spark, data_dir))
    results = validate(warehouse, standard_reports(BASELINE_CITY))
    arrow_table = pa.Table.from_pylist([result._asdict() for result in results])
    return spark.createDataFrame(arrow_table, VALIDATION_RESULT_SCHEMA)


VALIDATE_PUBLISHED_SQL = f"""
    WITH {sql.ROLLUPS_CTE},
    sizes(reports, row_count) AS (
        SELECT ['1_basic_groupby', '3_row_number_partition', '6_pivot_case_when'],
               count(DISTINCT city) FROM monthly
        UNION ALL SELECT ['2_rank_window', '5_cte', '7_ntile'], count(*) FROM annual
        UNION ALL SELECT ['4_lag_trend'], count(*) FROM monthly WHERE city = '{BASELINE_CITY}'
        UNION ALL SELECT ['8_self_join'], count(*) FILTER (city = '{BASELINE_CITY}')
                                        * count(*) FILTER (city <> '{BASELINE_CITY}') FROM annual
        UNION ALL SELECT ['9_seasonal_rank'], count(DISTINCT season) FROM monthly)
    SELECT unnest(reports) AS report, 'PASS' AS status, row_count, CAST(NULL AS TEXT) AS error
    FROM sizes"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, write the summary tables, and return counts, date range and data quality metrics."""
    readings_df = inputs.readings(spark, data_dir)
    profile, warehouse = run_concurrently(
        spark,
        lambda: profile_input(readings_df),
        lambda: _publish_to_warehouse(readings_df),
    )
    write_summary(warehouse, profile, HOME_CITY)
    return warehouse.table(SUMMARY)


DATASET_SUMMARY_SQL = f"""
    WITH {sql.READINGS_CTE}
    SELECT count(*) AS row_count, count(DISTINCT city) AS city_count,
           min(reading_date) AS first_date, max(reading_date) AS last_date,
           count(*) - count(aqi) AS missing_aqi,
           count(*) - count(DISTINCT (city, reading_date)) AS duplicate_rows
    FROM readings"""


def reload_and_compare(
    spark: SparkSession, data_dir: str, first_load_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Publish readings before the cutoff, run a full reload, and compare the annual rollups."""
    readings_df = inputs.readings(spark, data_dir)
    warehouse = _publish_to_warehouse(
        readings_df.filter(col("reading_date") < first_load_before)
    )
    return load.reload(warehouse, readings_df)


RELOAD_AND_COMPARE_SQL = f"""
    WITH earlier AS (SELECT * FROM city_day WHERE reading_date < DATE '2024-07-01'),
    first_load AS (WITH {sql.build_rollups_cte("earlier")} SELECT * FROM annual),
    second_load AS (WITH {sql.ROLLUPS_CTE} SELECT * FROM annual)
    SELECT city, year, first_load.annual_avg_aqi AS old_avg_aqi,
           second_load.annual_avg_aqi AS new_avg_aqi, first_load.total_poor_days AS old_poor_days,
           second_load.total_poor_days AS new_poor_days
    FROM second_load LEFT JOIN first_load USING (city, year)"""


def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after writing the daily table, resume it, and reconcile the published tables."""
    readings_df = inputs.readings(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load.publish(warehouse, readings_df, load_id="nightly", stop_after=load.DAILY)
    load.publish(warehouse, readings_df, load_id="nightly")
    if rebuilt_relations := load.publish(warehouse, readings_df, load_id="nightly"):
        raise RuntimeError(
            f"A finished load built {', '.join(rebuilt_relations)} again"
        )
    return load.reconcile_months(warehouse)


ETL_RESTART_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, month, row_count, avg_aqi, days_poor FROM monthly"""


def published_drilldown(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 11, 1),
    last_date: date = date(2024, 12, 31),
    category: str = "Severe",
) -> DataFrame:
    """Publish, filter readings by date range and category, and add monthly and annual means."""
    warehouse = _publish_to_warehouse(inputs.readings(spark, data_dir))
    return load.drilldown(warehouse, first_date, last_date, category)


PUBLISHED_DRILLDOWN_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, reading_date, aqi, avg_aqi, annual_avg_aqi
    FROM keyed JOIN monthly USING (city, year, month) JOIN annual USING (city, year)
    WHERE reading_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31' AND aqi > 300"""


def saved_views(
    spark: SparkSession, data_dir: str, first_load_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Create the bad-month views after an initial load, then reload and return the summary view."""
    readings_df = inputs.readings(spark, data_dir)
    warehouse = _publish_to_warehouse(
        readings_df.filter(col("reading_date") < first_load_before)
    )
    warehouse.run_script(BAD_MONTHS_SCRIPT)
    load.publish(warehouse, readings_df)
    return warehouse.table("bad_month_summary")


SAVED_VIEWS_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, count(*) AS month_count, CAST(sum(days_poor) AS BIGINT) AS poor_days,
           max(avg_h - annual_h) / 100 AS max_excess
    FROM monthly JOIN annual USING (city, year) WHERE avg_h > annual_h GROUP BY city, year"""


def _publish_to_warehouse(readings_df: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(readings_df.sparkSession)
    load.publish(warehouse, readings_df)
    return warehouse
