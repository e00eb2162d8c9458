"""Streaming jobs that generate poor air quality alerts from the live feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from airlytics.functions.instants import utc_day
from airlytics.functions.labels import is_poor
from airlytics.operators.joins import Lookup
from airlytics.operators.medians import compute_group_medians
from airlytics.operators.spells import merge_sessions, build_partial_sessions
from airlytics.storage.stored_tables import AppendTable, MergeTable
from airlytics.streaming.feed import FeedJob, filter_valid_messages


class PoorSessions(FeedJob):
    """Sessionizes each city's poor readings, with a maximum gap of ``quiet_time``.

    Spark's session windows emit a session only after the watermark closes it. These sessions are
    visible while open, and an arbitrarily late message can merge two of them. They are stored split
    at midnight and merged on read, so a batch rewrites only the day partitions of its own messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quiet_time: timedelta = timedelta(hours=3),
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            "city string, day bigint, first_at timestamp, last_at timestamp, "
            "message_count bigint, peak_aqi double"
        )
        self._table = MergeTable(spark, f"{folder}/alerts", schema, "day")
        self._quiet_time = quiet_time

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_messages(stream_df)
            .filter(is_poor())
            .select("message_id", "city", "observed_at", "aqi")
        )

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        key = ["city", "day"]
        with_day_df = messages_df.withColumn("day", expr(utc_day("observed_at")))
        aggregates = count("*").alias("message_count"), F.max("aqi").alias("peak_aqi")
        sessions_df = build_partial_sessions(
            with_day_df, key, self._quiet_time, *aggregates
        )
        self._table.merge(
            sessions_df, lambda old, new: self._joined(old.union(new), key), batch_id
        )

    def read(self) -> DataFrame:
        return self._joined(self._table.read(), ["city"])

    def _joined(self, sessions_df: DataFrame, key: list[str]) -> DataFrame:
        aggregates = F.sum("message_count").alias("message_count"), F.max(
            "peak_aqi"
        ).alias("peak_aqi")
        return merge_sessions(sessions_df, key, self._quiet_time, *aggregates)


class SpikeAlerts(FeedJob):
    """Appends an alert for each poor reading above ``factor`` times its city's historical median.

    If a city has no history, every poor reading alerts. Medians are computed once, not per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        factor: float = 2.0,
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            "message_id bigint, monitor_id bigint, city string, observed_at timestamp, "
            "aqi double, median_aqi double"
        )
        self._table = AppendTable(spark, f"{folder}/alerts", schema)
        self._medians = Lookup(
            compute_group_medians(history_df).select("city", "median_aqi"), ["city"]
        )
        self._factor = factor

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = "message_id", "monitor_id", "city", "observed_at", "aqi"
        return filter_valid_messages(stream_df).filter(is_poor()).select(*columns)

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        median = col("median_aqi")
        with_median_df = self._medians.join(messages_df)
        alerts_df = with_median_df.filter(
            median.isNull() | (col("aqi") > self._factor * median)
        )
        self._table.append(alerts_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
