"""Streaks, windows and distributions over daily city means (``rollups.compute_daily_means``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    month,
    percentile,
    rint,
    sequence,
    unix_date,
    year,
    zeroifnull,
)

from airlytics.functions.labels import aqi_category, is_poor, season

# Reported quantiles, keyed by output column name.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city").orderBy("reading_date")


def quantile_columns(array_col: str) -> list[Column]:
    """Unpack an array with one element per ``QUANTILES`` entry into named columns."""
    return [col(array_col)[index].alias(name) for index, name in enumerate(QUANTILES)]


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], length_col: str, *aggregates: Column
) -> DataFrame:
    """Group rows, unique per ``keys`` and date, into maximal runs of consecutive calendar days.

    Each run has a ``start_date``, an ``end_date``, its length in days in ``length_col``, and the
    given aggregates.
    """
    # Gaps and islands: the date minus the row number is constant within a run.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("reading_date"))
    return (
        df.withColumn("run", unix_date("reading_date") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("reading_date").alias("start_date"),
            F.max("reading_date").alias("end_date"),
            count("*").cast("int").alias(length_col),
            *aggregates,
        )
        .drop("run")
    )


def find_poor_air_streaks(daily_means: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each city's streaks of at least ``min_days`` consecutive poor days."""
    aggregates = [F.max("aqi").alias("peak_aqi"), avg("aqi").alias("avg_aqi")]
    streaks = find_consecutive_runs(
        daily_means.filter(is_poor()), ["city"], "streak_days", *aggregates
    )
    return streaks.filter(col("streak_days") >= min_days)


def interpolate_daily_grid(daily_means: DataFrame) -> DataFrame:
    """Return a row per day from each city's first to last date, linearly interpolating gaps."""
    window = city_date_window()
    days_to_next = datediff(lead("reading_date").over(window), "reading_date")
    spans = daily_means.withColumns(
        {"span": coalesce(days_to_next, lit(1)), "next_aqi": lead("aqi").over(window)}
    )
    step = col("step")
    aqi_delta = zeroifnull((col("next_aqi") - col("aqi")) * step / col("span"))
    return spans.withColumn("step", explode(sequence(lit(0), col("span") - 1))).select(
        "city",
        date_add("reading_date", step).alias("reading_date"),
        (col("aqi") + aqi_delta).alias("aqi"),
        (step > 0).alias("interpolated"),
    )


def with_rolling_statistics(daily_means: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the mean AQI and poor-day count over the trailing ``window_days`` calendar days."""
    window = Window.partitionBy("city").orderBy("day")

    def trailing_sum(value: Column) -> Column:
        # Spark recomputes a sliding frame for every row, but updates running totals incrementally.
        running_sum = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        lagged_sum = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, -window_days)
        )
        return running_sum - zeroifnull(lagged_sum)

    # Integer parts sum exactly and fractions stay small, so the subtraction preserves precision.
    integer_part = rint("aqi")
    total = trailing_sum(integer_part) + trailing_sum(col("aqi") - integer_part)
    sums = daily_means.withColumn("day", unix_date("reading_date")).withColumns(
        {
            "days_present": trailing_sum(lit(1)).cast("int"),
            "total": total,
            "poor_days": trailing_sum(is_poor().cast("int")).cast("int"),
        }
    )
    mean = (col("total") / col("days_present")).alias("rolling_aqi")
    return sums.select(*daily_means.columns, "days_present", mean, "poor_days")


def category_transitions(daily_means: DataFrame) -> DataFrame:
    """Compute the count and share of day-to-day AQI category transitions by season."""
    window = city_date_window()
    paired_df = daily_means.withColumns(
        {
            "next_date": lead("reading_date").over(window),
            "next_aqi": lead("aqi").over(window),
        }
    )
    counts = (
        paired_df.filter(datediff("next_date", "reading_date") == 1)
        .withColumn("month", month("reading_date"))
        .groupBy(
            season(col("month")).alias("season"),
            aqi_category("aqi").alias("from_category"),
            aqi_category("next_aqi").alias("to_category"),
        )
        .agg(count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("season", "from_category")
    )
    return counts.withColumn("share", col("transitions") / total_outgoing)


def compute_city_percentiles(daily_means: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per city-year (at most 366 daily means)."""
    return (
        daily_means.withColumn("year", year("reading_date"))
        # Daily means rarely repeat, so map-side aggregation would not shrink the shuffle.
        .repartition("city", "year")
        .groupBy("city", "year")
        .agg(
            count("*").alias("day_count"),
            percentile("aqi", list(QUANTILES.values())).alias("quantiles"),
            F.max("aqi").alias("max_aqi"),
        )
        .select("city", "year", "day_count", *quantile_columns("quantiles"), "max_aqi")
    )
