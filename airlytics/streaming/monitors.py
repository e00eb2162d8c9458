"""Streaming jobs that track monitor status and outages from the live feed.

Their results depend only on minimum and maximum values, which duplicate messages cannot change.
They therefore need no seen-id store, and all their state is in their tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from airlytics.functions.instants import utc_day
from airlytics.functions.labels import aqi_category
from airlytics.operators.ranking import latest_per_key
from airlytics.operators.spells import (
    merge_sessions,
    build_partial_sessions,
    seconds_between,
)
from airlytics.storage.scratch import materialize_and_measure
from airlytics.storage.stored_tables import DEFAULT_BUCKETS, MergeTable, hash_buckets
from airlytics.streaming.base import StreamJob
from airlytics.streaming.feed import filter_messages_with_aqi


class LatestStatus(StreamJob):
    """Maintains each monitor's latest reading. An older observation never replaces a newer one."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            "monitor_id bigint, message_id bigint, city string, observed_at timestamp, "
            "received_at timestamp, aqi double, aqi_category string"
        )
        partition_expr = hash_buckets("monitor_id", buckets)
        self._table = MergeTable(spark, f"{folder}/status", schema, partition_expr)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = (
            "monitor_id",
            "message_id",
            "city",
            "observed_at",
            "received_at",
            "aqi",
        )
        return filter_messages_with_aqi(stream_df).select(
            *columns, aqi_category().alias("aqi_category")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_readings(df: DataFrame) -> DataFrame:
            order_by = ["observed_at", "received_at", "message_id"]
            return latest_per_key(df, ["monitor_id"], order_by)

        self._table.merge(
            get_latest_readings(batch_df),
            lambda old, new: get_latest_readings(old.unionByName(new)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("received_at")


class MonitorOutages(StreamJob):
    """Tracks outages: gaps longer than ``max_silence`` between a monitor's observations.

    Outages are partitioned by end day. The open-ended gaps before a monitor's first observation
    and after its last are also stored, with a null bound, in a dedicated partition. A message
    shortens, splits or removes the gap it falls into, so a batch reads the partitions from its
    earliest message's day onward and rewrites only those in which an outage changed.
    """

    _OPEN_ENDED = 10**9

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_silence: timedelta = timedelta(hours=3),
    ) -> None:
        super().__init__(spark, folder)
        schema = "monitor_id bigint, last_seen_at timestamp, back_at timestamp"
        self._day = f"coalesce(nvl2(last_seen_at, {utc_day('back_at')}, null), {self._OPEN_ENDED})"
        self._table = MergeTable(spark, f"{folder}/outages", schema, self._day)
        self._max_silence = max_silence

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("monitor_id", "observed_at").filter(
            col("observed_at").isNotNull()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df, batch_metrics = materialize_and_measure(
            build_partial_sessions(batch_df, ["monitor_id"], self._max_silence),
            first_day=F.min(expr(utc_day("first_at"))),
        )
        if batch_metrics["first_day"] is None:
            return
        old_gaps_df = self._table.read(
            [
                day
                for day in self._table.partitions()
                if day >= batch_metrics["first_day"]
            ]
        )
        new_gaps_df = self._interrupted(old_gaps_df, sessions_df)
        diff_df, diff_metrics = materialize_and_measure(
            old_gaps_df.withColumn("stands", lit(False))
            .union(new_gaps_df.withColumn("stands", lit(True)))
            .groupBy(*old_gaps_df.columns)
            .agg(F.max("stands").alias("stands"), count("*").alias("sides")),
            days=collect_set(when(col("sides") == 1, expr(self._day))),
        )
        if changed_days := list(diff_metrics["days"]):
            current_gaps_df = diff_df.filter(
                col("stands") & expr(self._day).isin(changed_days)
            )
            self._table.replace(
                current_gaps_df.select(old_gaps_df.columns), changed_days
            )

    def read(self) -> DataFrame:
        outage_hours = seconds_between("last_seen_at", "back_at") / 3600
        return self._table.read().dropna().withColumn("silent_hours", outage_hours)

    def _interrupted(self, gaps_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
        """Return the gaps that remain after merging in the monitor activity in ``sessions_df``."""
        monitor_window = Window.partitionBy("monitor_id")
        next_gap_start = lead("last_seen_at").over(
            monitor_window.orderBy("last_seen_at")
        )
        existing_sessions_df = gaps_df.select(
            "monitor_id", "back_at", next_gap_start
        ).dropna()
        merged_df = merge_sessions(
            sessions_df.union(existing_sessions_df), ["monitor_id"], self._max_silence
        )
        ordered_window = monitor_window.orderBy("first_at")
        ranked_df = merged_df.withColumns(
            {
                "next_at": lead("first_at").over(ordered_window),
                "number": row_number().over(ordered_window),
            }
        )
        # Emit a gap after every session, plus one before each monitor's first session.
        gaps_expr = "stack(2, true, last_at, next_at, number = 1, null, first_at) AS (real, start, end)"
        return ranked_df.selectExpr("monitor_id", gaps_expr).filter("real").drop("real")
