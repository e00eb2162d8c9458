"""Queries for CSV ingestion, file auditing and the end-to-end ETL run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.functions.csv_fields import Dialect
from airlytics.jobs.etl import extract, publish_all_columns, quarantine_lines, run_etl
from airlytics.jobs.load import ANNUAL
from airlytics.jobs.recovery import DeliveryStore
from airlytics.operators.consolidation import consolidate
from airlytics.operators.deliveries import (
    audit_files,
    select_loaded_readings,
    parse_lines,
)
from airlytics.operators.quality import profile
from airlytics.plans import shared_sql as sql
from airlytics.plans.inputs import BASELINE_CITY, HOME_CITY
from airlytics.sources.deliveries import read_archived_lines, read_archived_deliveries
from airlytics.sources.replay import restore_deliveries
from airlytics.sources.tables import read_table
from airlytics.storage.scratch import scratch_folder
from airlytics.storage.warehouse import Warehouse

CONSOLIDATED_TABLE = "consolidated_aqi"
# Non-standard null markers and date formats produced by manually operated samplers.
SAMPLER_DIALECT = Dialect(
    missing_markers=("N/A", "n/a", "NULL", "null", "--"),
    date_formats=("yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy"),
)

# Defines the ``files``, ``parsed`` and ``loaded`` CTEs shared by the queries below.
PARSED_LINES_CTE = r"""
    records AS (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
                   if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               END AS fields
        FROM city_day_csv),
    files AS (
        SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
               list_has_all(header, ['City', 'Date', 'AQI', 'PM2.5']) AS usable
        FROM records GROUP BY file_id),
    texts AS (
        SELECT *, [if(text IN ('', 'NA', 'NaN'), NULL, text) FOR text IN [
                   fields[list_position(header, name)]
                   FOR name IN ['City', 'Date', 'AQI', 'PM2.5', 'PM10', 'NO2', 'Remarks']]] AS texts
        FROM records JOIN files USING (file_id) WHERE line_no <> 1 AND line <> ''),
    typed AS (
        SELECT *,
               if(regexp_full_match(texts[2], '\d{4}-\d\d-\d\d') AND texts[2] >= '0001',
                  TRY_CAST(texts[2] AS DATE), NULL) AS reading_date,
               [if(regexp_full_match(text, '-?\d+(\.\d+)?'), TRY_CAST(text AS DOUBLE), NULL)
                FOR text IN texts[3:6]] AS numbers
        FROM texts),
    parsed AS (
        SELECT file_id, line_no, line, header, fields, texts,
               texts[1] AS city, reading_date, numbers[1] AS aqi,
               numbers[2] AS pm25, numbers[3] AS pm10, numbers[4] AS no2, texts[7] AS remarks,
               CAST(texts[2] IS NOT NULL AND reading_date IS NULL AS INTEGER) AS bad_dates,
               list_count(texts[3:6]) - list_count(numbers) AS bad_numbers,
               NOT usable OR fields IS NULL OR len(fields) > len(header) AS rejected,
               CASE WHEN NOT usable THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quoting'
                    WHEN len(fields) > len(header) THEN 'extra_fields'
                    WHEN len(fields) < len(header) THEN 'short_line'
                    WHEN bad_dates > 0 THEN 'bad_date' WHEN bad_numbers > 0 THEN 'bad_number'
               END AS reason
        FROM typed),
    loaded AS (SELECT * FROM parsed WHERE NOT rejected)"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV deliveries into typed readings, mapping columns by header name."""
    return select_loaded_readings(
        parse_lines(read_archived_lines(spark, data_dir))
    ).drop("extras")


CSV_INGEST_SQL = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_id, line_no, city, reading_date, aqi, pm25, pm10, no2, remarks FROM loaded"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected and malformed lines with reason codes and read the table back."""
    return quarantine_lines(
        Warehouse.scratch(spark), parse_lines(read_archived_lines(spark, data_dir))
    )


CSV_QUARANTINE_SQL = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_id, line_no, reason, rejected, line FROM parsed WHERE reason IS NOT NULL"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the expected columns and report load statistics."""
    return audit_files(parse_lines(read_archived_lines(spark, data_dir)))


CSV_FILE_AUDIT_SQL = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_id,
           coalesce(array_to_string([
               name FOR name IN ['City', 'Date', 'AQI', 'PM2.5', 'PM10', 'NO2']
               IF NOT list_contains(header, name)], ','), '') AS missing_columns,
           usable, count(line) AS data_lines, count(*) FILTER (NOT rejected) AS loaded_rows,
           count(*) FILTER (NOT rejected AND aqi IS NULL) AS missing_aqi,
           CAST(sum(if(NOT rejected, bad_dates + bad_numbers, 0)) AS BIGINT) AS malformed_fields,
           min(reading_date) FILTER (NOT rejected) AS first_date,
           max(reading_date) FILTER (NOT rejected) AS last_date
    FROM files LEFT JOIN parsed USING (file_id, header) GROUP BY file_id, header, usable"""


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing AQI values and duplicate keys in the delivery files before cleaning."""
    return profile(extract(spark, _restore_delivery_folder(spark, data_dir)))


EXTRACT_PROFILE_SQL = f"""
    WITH {PARSED_LINES_CTE}
    SELECT count(*) AS row_count, count(*) - count(aqi) AS missing_aqi,
           count(*) - count(DISTINCT (city, reading_date)) AS duplicate_rows
    FROM loaded"""


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL pipeline from delivery files to validated tables and return the annual view."""
    source_dir = _restore_delivery_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_etl(source_dir, warehouse, baseline_city=BASELINE_CITY, home_city=HOME_CITY)
    return warehouse.table(ANNUAL)


ETL_FULL_RUN_SQL = f"""
    WITH {PARSED_LINES_CTE}, {sql.build_rollups_cte("loaded")}
    SELECT city, year, annual_avg_aqi, total_poor_days FROM annual"""


def publish_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deliveries with different schemas as one daily table and profile its columns."""
    return publish_all_columns(
        Warehouse.scratch(spark), read_archived_deliveries(spark, data_dir)
    )


PUBLISH_EVOLVING_SCHEMA_SQL = rf"""
    WITH {PARSED_LINES_CTE},
    names AS (SELECT DISTINCT unnest(header) AS name FROM files WHERE usable),
    filled AS (
        SELECT *, if(city IS NULL, NULL, median(aqi) OVER (PARTITION BY city)) AS fill FROM loaded),
    cells AS (
        SELECT name, fields[list_position(header, name)] AS field,
               coalesce(if(regexp_full_match(field, '-?\d+(\.\d+)?'), TRY_CAST(field AS DOUBLE),
                           NULL), if(name = 'AQI', fill, NULL)) AS number,
               CASE WHEN name = 'Date' THEN reading_date IS NOT NULL
                    WHEN name IN ('AQI', 'PM2.5', 'PM10', 'NO2') THEN number IS NOT NULL
                    ELSE field NOT IN ('', 'NA', 'NaN') END AS present
        FROM (SELECT *, unnest(list_distinct(header)) AS name FROM filled))
    SELECT name AS column_name,
           CASE WHEN name = 'Date' THEN 'date'
                WHEN name = 'City' OR count(number) < count(present) THEN 'string'
                ELSE 'double' END AS column_type,
           count(present) AS value_count,
           (SELECT count(*) FROM loaded) - count(present) AS null_count,
           CASE column_type WHEN 'double' THEN fsum(number)
                            WHEN 'string' THEN sum(length(field)) END AS total
    FROM names LEFT JOIN (FROM cells WHERE present) USING (name) WHERE name <> '' GROUP BY name"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, dialect: Dialect = SAMPLER_DIALECT
) -> DataFrame:
    """Run a strict load, then replay quarantined lines with extra date formats and null markers."""
    store = DeliveryStore(
        spark, scratch_folder(spark, "delivered"), file_id_type="bigint"
    )
    store.load(parse_lines(read_archived_lines(spark, data_dir)))
    return store.replay(dialect).drop("remarks")


QUARANTINE_REPLAY_SQL = rf"""
    WITH {PARSED_LINES_CTE},
    damaged AS (
        SELECT file_id, line_no, [if(text IN ('N/A', 'n/a', 'NULL', 'null', '--'), NULL, text)
                                  FOR text IN texts] AS given
        FROM loaded WHERE bad_dates + bad_numbers > 0),
    reread AS (
        SELECT *,
               list_any_value([TRY_CAST(iso AS DATE) FOR iso IN [
                   given[2], regexp_replace(given[2], '^(\d+)/(\d+)/(\d+)$', '\1-\2-\3'),
                   regexp_replace(given[2], '^(\d+)/(\d+)/(\d+)$', '\3-\1-\2'),
                   regexp_replace(given[2], '^(\d+)/(\d+)/(\d+)$', '\3-\2-\1')]
                   IF regexp_full_match(iso, '\d\d\d\d-\d\d?-\d\d?') AND iso >= '0001']) AS date,
               [if(regexp_full_match(text, '-?\d+(\.\d+)?'), TRY_CAST(text AS DOUBLE), NULL)
                FOR text IN given[3:6]] AS numbers
        FROM damaged)
    SELECT file_id, line_no, given[1] AS city, date AS reading_date, numbers[1] AS aqi,
           numbers[2] AS pm25, numbers[3] AS pm10, numbers[4] AS no2,
           if(list_count(given[2:6]) = list_count(numbers) + list_count([date]),
              'released', 'held') AS outcome
    FROM reread"""


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily, live and CSV sources into one AQI per city and date, flagging conflicts."""
    daily_df, live_df = (
        read_table(spark, data_dir, name) for name in ("city_day", "live_readings")
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(
        CONSOLIDATED_TABLE, consolidate(daily_df, live_df, csv_ingest(spark, data_dir))
    )
    return warehouse.table(CONSOLIDATED_TABLE)


CONSOLIDATE_SOURCES_SQL = f"""
    WITH {PARSED_LINES_CTE},
    daily AS (
        SELECT city, reading_date, {sql.mean("aqi")} AS daily_aqi
        FROM {sql.nan_to_null("city_day")} GROUP BY ALL),
    live AS (
        SELECT city, CAST(make_timestamp(epoch_us(observed_at)) AS DATE) AS reading_date,
               {sql.mean("aqi")} AS live_aqi
        FROM (SELECT DISTINCT * FROM {sql.nan_to_null("live_readings")}) GROUP BY ALL),
    csv AS (
        SELECT city, reading_date, avg(CAST(aqi AS DECIMAL(38, 9))) AS csv_aqi
        FROM loaded GROUP BY ALL)
    SELECT city, reading_date, coalesce(daily_aqi, live_aqi, csv_aqi) AS aqi,
           CASE WHEN daily_aqi IS NOT NULL THEN 'daily' WHEN live_aqi IS NOT NULL THEN 'live'
                ELSE 'csv' END AS source,
           daily_aqi, live_aqi, csv_aqi,
           list_unique([{sql.category("mean")} FOR mean IN [daily_aqi, live_aqi, csv_aqi]]) > 1
               AS disputed
    FROM daily FULL JOIN live USING (city, reading_date) FULL JOIN csv USING (city, reading_date)
    WHERE city IS NOT NULL AND reading_date IS NOT NULL AND aqi IS NOT NULL"""


def _restore_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    delivery_dir = scratch_folder(spark, "deliveries")
    restore_deliveries(read_table(spark, data_dir, "city_day_csv"), delivery_dir)
    return delivery_dir
