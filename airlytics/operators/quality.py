"""Data quality metrics for the completeness and reliability of readings. No data is repaired here."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from airlytics.functions.exact import DECIMAL_PLACES, to_units
from airlytics.functions.labels import is_poor
from airlytics.operators.joins import Lookup
from airlytics.operators.medians import mark_median_rows, value_counts
from airlytics.operators.ranking import top_n_per_group
from airlytics.operators.rollups import (
    compute_annual_rollup,
    compute_daily_means,
    compute_imputed_monthly_totals,
    drop_null_keys,
    measured,
    reading_month,
    reading_year,
    with_monthly_means,
)
from airlytics.operators.series import city_date_window, find_consecutive_runs
from airlytics.standards import DAY_KEY, MEASURES


def _count_daily_defects(readings: DataFrame) -> DataFrame:
    """Count rows and defects per city and date, including groups with a null city or date."""
    return readings.groupBy(*DAY_KEY).agg(
        count("*").alias("row_count"),
        count_if(col("aqi").isNull()).alias("missing_aqi"),
        count_if(col("aqi") >= 0).alias("plausible_aqi"),
        count_if(least(*MEASURES) < 0).alias("negative_rows"),
        (count("*") - 1).alias("duplicate_rows"),
    )


def profile(readings: DataFrame) -> DataFrame:
    """Return one row with counts of all rows, null AQI values, and duplicates by city and date."""
    counts = ("row_count", "missing_aqi", "duplicate_rows")
    return _count_daily_defects(readings).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts)
    )


def summarize_coverage(readings: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct city count, and first and last date."""
    return readings.agg(
        count("*").alias("row_count"),
        count_distinct("city").alias("city_count"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
    )


def city_quality_score(readings: DataFrame) -> DataFrame:
    """Return each city's defect counts and ``score``, the percentage of days with a plausible AQI."""
    has_date = col("reading_date").isNotNull()
    expected_days = datediff(F.max("reading_date"), F.min("reading_date")) + 1
    defect_cols = ("missing_aqi", "negative_rows", "duplicate_rows")
    return (
        _count_daily_defects(readings.filter(col("city").isNotNull()))
        .groupBy("city")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(has_date, 0).otherwise(col("row_count"))).alias("undated_rows"),
            *(F.sum(name).alias(name) for name in defect_cols),
            zeroifnull(expected_days).cast("long").alias("expected_days"),
            count_if(has_date & (col("plausible_aqi") > 0)).alias("covered_days"),
        )
        .withColumn("score", try_divide(100 * col("covered_days"), "expected_days"))
    )


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return the city-date keys with multiple rows. ``versions`` is 1 for exact duplicates."""
    versions = readings.groupBy(*DAY_KEY, *MEASURES).count()
    return (
        versions.groupBy(*DAY_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        .filter(col("row_count") > 1)
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps between each city's measured days. ``silent_days`` counts days with no rows at all."""
    window = city_date_window()
    next_date = lead("reading_date").over(window)
    gap_days = datediff(next_date, "reading_date") - 1
    days_with_rows = lead("day_number").over(window) - col("day_number") - 1
    return (
        _count_daily_defects(drop_null_keys(readings))
        .withColumn("day_number", row_number().over(window))
        .filter(col("missing_aqi") < col("row_count"))
        .select(
            "city",
            date_add("reading_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            gap_days.alias("gap_days"),
            (gap_days - days_with_rows).alias("silent_days"),
        )
        .filter(col("gap_days") > 0)
    )


def find_stuck_readings(readings: DataFrame, min_days: int = 4) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days in which a city's AQI never changes."""
    constant_days = (
        measured(readings)
        .groupBy(*DAY_KEY)
        .agg(F.min("aqi").alias("aqi"), F.max("aqi").alias("highest"))
        .filter(col("aqi") == col("highest"))
        # A floating-point key would cause another shuffle between the window and the aggregation.
        .withColumn("units", to_units("aqi"))
    )
    runs = find_consecutive_runs(
        constant_days, ["city", "units"], "run_days", F.min("aqi").alias("aqi")
    )
    return runs.filter(col("run_days") >= min_days).drop("units")


def find_seasonal_outliers(
    readings: DataFrame, mad_threshold: float = 5, min_rows: int = 20
) -> DataFrame:
    """Find readings over ``mad_threshold`` median absolute deviations (MAD) from their group's median.

    Readings are grouped by city and month of the year. Groups with fewer than ``min_rows`` readings
    or a MAD of zero are skipped. The median and the MAD come from the same value counts.
    """
    group_keys = ["city", "month"]
    values = measured(readings).select(
        *DAY_KEY, "aqi", reading_month(), to_units("aqi").alias("units")
    )
    abs_deviation = F.abs(col("units") - col("center"))
    deviations = (
        mark_median_rows(value_counts(values, group_keys, "units"), group_keys, "units")
        .withColumn("center", avg("middle").over(Window.partitionBy(*group_keys)))
        .withColumn("distance", abs_deviation)
    )
    cutoff = mad_threshold * col("spread")
    groups_with_outliers = (
        mark_median_rows(deviations, group_keys, "distance")
        .groupBy(*group_keys, "center")
        .agg(
            avg("middle").alias("spread"),
            F.sum("copies").alias("row_count"),
            F.max("distance").alias("furthest"),
        )
        .filter(
            (col("row_count") >= min_rows) & (cutoff > 0) & (col("furthest") > cutoff)
        )
        .select(*group_keys, "center", "spread")
    )
    return (
        Lookup(groups_with_outliers, group_keys)
        .join(values, "inner")
        .filter(abs_deviation > cutoff)
        .select(
            *DAY_KEY,
            "aqi",
            (col("center") / 10**DECIMAL_PLACES).alias("median_aqi"),
            (col("spread") / 10**DECIMAL_PLACES).alias("mad"),
        )
    )


def cleaning_impact(readings: DataFrame) -> DataFrame:
    """Compare published annual metrics with those from measured days only, counting each day once."""
    count_cols = ("row_count", "filled_rows")
    monthly = with_monthly_means(compute_imputed_monthly_totals(readings))
    published = compute_annual_rollup(
        monthly, *(F.sum(name).alias(name) for name in count_cols)
    )
    measured_only = (
        compute_daily_means(readings)
        .groupBy("city", reading_year())
        .agg(
            count("*").alias("days"),
            avg("aqi").alias("measured_avg_aqi"),
            count_if(is_poor()).alias("poor_days"),
        )
    )
    return published.join(measured_only, ["city", "year"], "left").select(
        "city",
        "year",
        *count_cols,
        "annual_avg_aqi",
        "total_poor_days",
        zeroifnull("days").alias("measured_days"),
        "measured_avg_aqi",
        zeroifnull("poor_days").alias("measured_poor_days"),
    )


def draw_audit_sample(readings: DataFrame, days: int = 5, seed: int = 42) -> DataFrame:
    """Draw a deterministic, uniform sample of ``days`` distinct dates from each city-year.

    ``weight`` is the number of dates that each sampled date represents.
    """
    stratum = Window.partitionBy("city", "year")
    dates = (
        _count_daily_defects(drop_null_keys(readings))
        .select(*DAY_KEY, reading_year(), "row_count")
        .withColumn("date_count", count("*").over(stratum))
    )
    sample_hash = xxhash64(lit(seed), *DAY_KEY)
    return top_n_per_group(
        dates, ["city", "year"], [sample_hash, "reading_date"], days
    ).select(
        "city",
        "year",
        row_number().over(stratum.orderBy("reading_date")).alias("draw_no"),
        "reading_date",
        "row_count",
        (col("date_count") / least("date_count", lit(days))).alias("weight"),
    )
