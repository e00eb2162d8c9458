"""Gap-based sessionization of observations. Each session spans ``first_at`` to ``last_at``.

Sessions can be merged incrementally, so a late observation extends or combines existing sessions
without replaying earlier observations.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, unix_micros


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds between two timestamps, regardless of session time zone."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def build_partial_sessions(
    messages: DataFrame, key: list[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate messages into one partial session per ``key`` and time bucket of length ``gap``.

    Messages in one bucket always share a session. Aggregating them before the shuffle leaves only
    a few rows per key and day, regardless of message volume. ``aggregates`` adds extra columns.
    """
    bucket = floor(unix_micros("observed_at") / (gap / timedelta(microseconds=1)))
    return _aggregate_sessions(
        messages.withColumn("spell", bucket),
        key,
        "observed_at",
        "observed_at",
        *aggregates,
    )


def merge_sessions(
    sessions: DataFrame, key: list[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge sessions with the same ``key`` that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = sessions.withColumn(
        "pause", seconds_between(max_previous_end, "first_at")
    )
    session_id = count_if(col("pause") > gap.total_seconds()).over(window)
    return _aggregate_sessions(
        gaps_df.withColumn("spell", session_id), key, "first_at", "last_at", *aggregates
    )


def _aggregate_sessions(
    df: DataFrame, key: list[str], start_col: str, end_col: str, *aggregates: Column
) -> DataFrame:
    bounds = [F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")]
    return df.groupBy(*key, "spell").agg(*bounds, *aggregates).drop("spell")
