"""Streaming jobs, backfilled from the stored tables.

Each table is replayed into a watched folder in waves of files. After each wave the job resumes
from its checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from airlytics.functions.exact import exact_sum, wide_sum
from airlytics.jobs.corrections import DailyTable
from airlytics.plans import inputs
from airlytics.plans import shared_sql as sql
from airlytics.plans.changes import MERGED_READINGS
from airlytics.plans.deliveries import PARSED_LINES_CTE
from airlytics.sources.deliveries import watch_deliveries
from airlytics.sources.replay import (
    replay_deliveries,
    replay_table,
    with_archived_file_id,
)
from airlytics.sources.tables import read_table, watch_table
from airlytics.storage.scratch import scratch_folder
from airlytics.streaming.alerts import PoorSessions, SpikeAlerts
from airlytics.streaming.base import StreamJob
from airlytics.streaming.daily import ChangeStream, CsvIngest, MonthlyRollup
from airlytics.streaming.feed import DailyReadings, FeedLanding, SlidingMean
from airlytics.streaming.monitors import LatestStatus, MonitorOutages

# The ``messages``, ``located`` and ``rated`` CTEs shared by the statements below.
MESSAGES = f"""
    messages AS (SELECT DISTINCT * FROM {sql.nan_to_null("live_readings")}),
    located AS (FROM messages WHERE city IS NOT NULL AND observed_at IS NOT NULL),
    rated AS (FROM located WHERE aqi IS NOT NULL)"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV delivery exactly once on arrival and return totals per city."""
    job = CsvIngest(spark, scratch_folder(spark, "csv_ingest"))
    for input_dir in replay_deliveries(read_table(spark, data_dir, "city_day_csv")):
        job.catch_up(watch_deliveries(spark, input_dir))
    return (
        with_archived_file_id(job.read())
        .groupBy("city")
        .agg(
            count_distinct("file_id").alias("file_count"),
            count("*").alias("row_count"),
            count_if(col("aqi").isNull()).alias("missing_aqi"),
            wide_sum("aqi").alias("aqi_total"),
            F.max("reading_date").alias("last_date"),
        )
    )


STREAM_CSV_INGEST_SQL = f"""
    WITH {PARSED_LINES_CTE}
    SELECT city, count(DISTINCT file_id) AS file_count, count(*) AS row_count,
           count(*) - count(aqi) AS missing_aqi, {sql.total("aqi")} AS aqi_total,
           max(reading_date) AS last_date
    FROM loaded GROUP BY city"""


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of corrections to the daily table and return totals per city."""
    folder = scratch_folder(spark, "daily")
    table = DailyTable(spark, folder)
    table.load(inputs.readings(spark, data_dir))
    _replay_into(ChangeStream(spark, folder, table), data_dir, "city_day_changes")
    table.compact()
    return (
        table.read()
        .groupBy("city")
        .agg(
            count("*").alias("row_count"),
            count("change_id").alias("upserted_rows"),
            count("aqi").alias("aqi_count"),
            exact_sum("aqi").alias("aqi_total"),
            F.max("reading_date").alias("last_date"),
        )
    )


STREAM_APPLY_CHANGES_SQL = f"""
    WITH {MERGED_READINGS}
    SELECT city, count(*) AS row_count, count(change_id) AS upserted_rows, count(aqi) AS aqi_count,
           {sql.total("aqi")} AS aqi_total, max(reading_date) AS last_date
    FROM merged GROUP BY city"""


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly rollup from streamed readings, restating it when medians change."""
    job = MonthlyRollup(spark, scratch_folder(spark, "monthly"))
    return _backfill(job, data_dir, "city_day").select(
        "city",
        "year",
        "month",
        "row_count",
        "avg_aqi",
        "max_aqi",
        "min_aqi",
        "days_poor",
    )


STREAM_MONTHLY_ROLLUP_SQL = f"""
    WITH {sql.ROLLUPS_CTE}
    SELECT city, year, month, row_count, avg_aqi, max_aqi, min_aqi, days_poor FROM monthly"""


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated live messages with their delay and outcome (landed or quarantined)."""
    return _backfill(
        FeedLanding(spark, scratch_folder(spark, "landing")), data_dir
    ).select(
        "message_id",
        "monitor_id",
        "city",
        "observed_at",
        "aqi",
        "delay_seconds",
        "outcome",
    )


STREAM_FEED_LANDING_SQL = f"""
    WITH {MESSAGES}
    SELECT message_id, monitor_id, city, observed_at, aqi,
           (epoch_us(received_at) - epoch_us(observed_at)) / 1000000 AS delay_seconds,
           CASE WHEN city IS NULL OR observed_at IS NULL THEN 'incomplete'
                WHEN delay_seconds < 0 THEN 'future' WHEN delay_seconds > 86400 THEN 'late'
                ELSE 'on_time' END AS outcome
    FROM messages"""


def stream_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly feed into daily city readings with their AQI category."""
    return _backfill(
        DailyReadings(spark, scratch_folder(spark, "daily_readings")), data_dir
    )


STREAM_DAILY_READINGS_SQL = f"""
    WITH {MESSAGES},
    means AS (
        SELECT city, CAST(make_timestamp(epoch_us(observed_at)) AS DATE) AS reading_date,
               count(*) AS message_count, {sql.mean("aqi")} AS aqi, {sql.mean("pm25")} AS pm25,
               {sql.mean("pm10")} AS pm10, {sql.mean("no2")} AS no2
        FROM located GROUP BY ALL)
    SELECT *, {sql.category("aqi")} AS aqi_category FROM means"""


def stream_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI per city over a 24-hour window that slides every six hours."""
    return _backfill(
        SlidingMean(spark, scratch_folder(spark, "sliding_mean")), data_dir
    )


STREAM_SLIDING_MEAN_SQL = f"""
    WITH {MESSAGES},
    windowed AS (
        SELECT city, aqi, floor(epoch(observed_at) / 21600) - unnest([0, 1, 2, 3]) AS slot
        FROM rated)
    SELECT city, to_timestamp(slot * 21600) AS window_start,
           to_timestamp(slot * 21600 + 86400) AS window_end, count(*) AS message_count,
           avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) FILTER (aqi > 200) AS poor_messages
    FROM windowed GROUP BY city, slot"""


def stream_poor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's poor readings into alert sessions with a three-hour inactivity gap."""
    return _backfill(
        PoorSessions(spark, scratch_folder(spark, "poor_sessions")), data_dir
    )


STREAM_POOR_SESSIONS_SQL = f"""
    WITH {MESSAGES},
    poor AS (
        SELECT *, observed_at > lag(observed_at) OVER timeline + INTERVAL 3 HOURS AS starts_anew
        FROM rated WHERE aqi > 200 WINDOW timeline AS (PARTITION BY city ORDER BY observed_at)),
    numbered AS (
        SELECT *, count(*) FILTER (starts_anew) OVER timeline AS alert
        FROM poor WINDOW timeline AS (PARTITION BY city ORDER BY observed_at))
    SELECT city, min(observed_at) AS first_at, max(observed_at) AS last_at,
           count(*) AS message_count, max(aqi) AS peak_aqi
    FROM numbered GROUP BY city, alert"""


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and its AQI category for each monitor."""
    return _backfill(
        LatestStatus(spark, scratch_folder(spark, "latest_status")), data_dir
    )


STREAM_LATEST_STATUS_SQL = f"""
    WITH {MESSAGES}
    SELECT monitor_id, message_id, city, observed_at, aqi, {sql.category("aqi")} AS aqi_category
    FROM rated QUALIFY row_number() OVER (
        PARTITION BY monitor_id ORDER BY observed_at DESC, received_at DESC, message_id DESC) = 1"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings that are poor and exceed twice their city's historical median."""
    job = SpikeAlerts(
        spark, scratch_folder(spark, "spikes"), inputs.readings(spark, data_dir)
    )
    return _backfill(job, data_dir)


STREAM_SPIKE_ALERTS_SQL = f"""
    WITH {MESSAGES}, {sql.ROLLUPS_CTE}
    SELECT message_id, monitor_id, city, observed_at, aqi, fill AS median_aqi
    FROM rated LEFT JOIN medians USING (city)
    WHERE aqi > 200 AND (fill IS NULL OR {sql.to_hundredths("aqi")} > 2 * {sql.to_hundredths("fill")})"""


def stream_monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than three hours between a monitor's observations."""
    return _backfill(MonitorOutages(spark, scratch_folder(spark, "outages")), data_dir)


STREAM_MONITOR_OUTAGES_SQL = """
    SELECT monitor_id, observed_at AS last_seen_at,
           lead(observed_at) OVER (PARTITION BY monitor_id ORDER BY observed_at) AS back_at,
           (epoch_us(back_at) - epoch_us(last_seen_at)) / 3600000000 AS silent_hours
    FROM live_readings WHERE observed_at IS NOT NULL QUALIFY silent_hours > 3"""


def _replay_into(job: StreamJob, data_dir: str, table_name: str) -> None:
    for input_dir in replay_table(read_table(job.spark, data_dir, table_name)):
        job.catch_up(watch_table(job.spark, input_dir, table_name))


def _backfill(
    job: StreamJob, data_dir: str, table_name: str = "live_readings"
) -> DataFrame:
    _replay_into(job, data_dir, table_name)
    return job.read()
