"""Streaming jobs that ingest live feed messages and aggregate them into per-city metrics."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    when,
    window,
    zeroifnull,
)

from airlytics.functions.exact import mean_of_units, to_units
from airlytics.functions.instants import SECONDS_PER_DAY, utc_date, utc_day
from airlytics.functions.labels import aqi_category, is_poor
from airlytics.jobs.parallel import run_concurrently
from airlytics.operators.spells import seconds_between
from airlytics.sources.tables import SCHEMAS
from airlytics.standards import DAY_KEY, MEASURES
from airlytics.storage.files import Folder
from airlytics.storage.formats import read_parquet_folders
from airlytics.storage.scratch import materialize, materialize_and_measure
from airlytics.storage.stored_tables import AppendTable, MergeTable
from airlytics.streaming.base import StreamJob


def filter_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages with a non-null ``city`` and ``observed_at``."""
    return messages_df.filter(col("city").isNotNull() & col("observed_at").isNotNull())


def filter_messages_with_aqi(messages_df: DataFrame) -> DataFrame:
    """Return the valid messages with a non-null ``aqi``."""
    return filter_valid_messages(messages_df).filter(col("aqi").isNotNull())


class FeedJob(StreamJob):
    """A job that deduplicates messages, regardless of how often or how late they are delivered.

    A redelivery is an exact duplicate, so it has the same observation day. Seen ids are therefore
    partitioned by that day, and a batch is deduplicated only against the partitions it touches.
    """

    @abstractmethod
    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        """Update the tables with the messages that did not appear in any earlier batch."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_folder = f"{self.folder}/seen"
        day = zeroifnull(expr(utc_day("observed_at")))
        messages_df, metrics = materialize_and_measure(
            batch_df.distinct(), days=collect_set(day)
        )
        seen_partitions = list(
            filter(
                Folder(self.spark, seen_folder).has,
                map("day={}".format, metrics["days"]),
            )
        )
        if seen_partitions:
            paths = [f"{seen_folder}/{name}" for name in seen_partitions]
            seen_df = read_parquet_folders(
                self.spark, paths, "message_id bigint, batch_id bigint"
            )
            # Ignore ids written by a failed attempt at this same batch.
            prior_ids_df = seen_df.filter(col("batch_id") < batch_id)
            messages_df = materialize(
                messages_df.join(prior_ids_df, "message_id", "left_anti")
            )
        new_ids_df = messages_df.select("message_id", day.alias("day")).hint(
            "rebalance", "day"
        )
        writer = new_ids_df.withColumn("batch_id", lit(batch_id).cast("long")).write
        run_concurrently(
            self.spark,
            lambda: writer.parquet(seen_folder, mode="append", partitionBy="day"),
            lambda: self.add(messages_df, batch_id),
        )


class FeedLanding(FeedJob):
    """Ingests valid messages, flagging delays over a day as ``late``, and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['live_readings']}, delay_seconds double, outcome string"
        self.landed = AppendTable(spark, f"{folder}/landed", schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", schema)

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        delay = seconds_between("observed_at", "received_at")
        outcome = (
            when(col("city").isNull() | delay.isNull(), "incomplete")
            .when(delay < 0, "future")
            .when(delay > SECONDS_PER_DAY, "late")
            .otherwise("on_time")
        )
        classified_df = messages_df.withColumns(
            {"delay_seconds": delay, "outcome": outcome}
        )
        is_valid = col("outcome").isin("on_time", "late")
        run_concurrently(
            self.spark,
            lambda: self.landed.append(classified_df.filter(is_valid), batch_id),
            lambda: self.quarantine.append(classified_df.filter(~is_valid), batch_id),
        )

    def read(self) -> DataFrame:
        return self.landed.read().union(self.quarantine.read())


class DailyReadings(FeedJob):
    """Maintains sums and counts per city and UTC day, deriving means and AQI category on read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        totals_schema = ", ".join(
            f"{name}_units bigint, {name}_count bigint" for name in MEASURES
        )
        schema = (
            f"city string, reading_date date, message_count bigint, {totals_schema}"
        )
        self._table = MergeTable(
            spark, f"{folder}/days", schema, "unix_date(reading_date)"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_messages(stream_df).drop("monitor_id", "received_at")

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        daily_df = messages_df.groupBy("city", utc_date("observed_at")).agg(
            *_build_total_aggregates(*MEASURES)
        )
        self._table.merge(
            daily_df, lambda old, new: _merge_totals(old, new, *DAY_KEY), batch_id
        )

    def read(self) -> DataFrame:
        means_df = self._table.read().select(
            *DAY_KEY, "message_count", *map(_mean_from_totals, MEASURES)
        )
        return means_df.withColumn("aqi_category", aqi_category())


class SlidingMean(FeedJob):
    """Maintains per-city AQI metrics over 24-hour windows that slide every six hours."""

    _KEY = ("city", "window_start", "window_end")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "city string, window_start timestamp, window_end timestamp, message_count bigint, "
            "aqi_units bigint, aqi_count bigint, max_aqi double, poor_messages bigint"
        )
        self._table = MergeTable(
            spark, f"{folder}/windows", schema, utc_day("window_start")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_messages_with_aqi(stream_df).select(
            "message_id", "city", "observed_at", "aqi"
        )

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        aggregates = F.max("aqi").alias("max_aqi"), count_if(is_poor()).alias(
            "poor_messages"
        )
        windows_df = (
            messages_df.groupBy("city", window("observed_at", "24 hours", "6 hours"))
            .agg(*_build_total_aggregates("aqi"), *aggregates)
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )
        self._table.merge(
            windows_df, lambda old, new: _merge_totals(old, new, *self._KEY), batch_id
        )

    def read(self) -> DataFrame:
        metric_columns = (
            "message_count",
            _mean_from_totals("aqi").alias("avg_aqi"),
            "max_aqi",
            "poor_messages",
        )
        return self._table.read().select(*self._KEY, *metric_columns)


def _build_total_aggregates(*measures: str) -> list[Column]:
    """Build aggregate expressions for the message count and each measure's exact sum and count."""
    sums = [F.sum(to_units(name)).alias(f"{name}_units") for name in measures]
    counts = [count(name).alias(f"{name}_count") for name in measures]
    return [count("*").alias("message_count"), *sums, *counts]


def _mean_from_totals(measure: str) -> Column:
    return mean_of_units(col(f"{measure}_units"), col(f"{measure}_count")).alias(
        measure
    )


def _merge_totals(stored: DataFrame, incoming: DataFrame, *key: str) -> DataFrame:
    """Merge stored and incoming partial aggregates by ``key``."""
    metric_columns = [name for name in stored.columns if name not in key]
    aggregates = [
        (F.max if name == "max_aqi" else F.sum)(name).alias(name)
        for name in metric_columns
    ]
    return stored.unionByName(incoming).groupBy(*key).agg(*aggregates)
