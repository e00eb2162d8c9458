"""Daily, monthly and annual aggregates per city.

Monthly aggregates impute missing AQI values with the city median. Row-level imputation would join
the medians to the largest and most skewed table. Instead the readings are aggregated first, and
each month's totals are then adjusted for its missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    greatest,
    least,
    month,
    try_divide,
    when,
    year,
    zeroifnull,
)

from airlytics.functions.exact import (
    average_units,
    exact_mean,
    round_half_even,
    rounded_mean,
    to_units,
    wide_mean,
)
from airlytics.functions.labels import is_poor, season
from airlytics.operators.medians import compute_group_medians
from airlytics.standards import DAY_KEY

MONTH_KEY = ("city", "year", "month")
MONTHLY_COLUMNS = (
    *MONTH_KEY,
    "season",
    "avg_aqi",
    "max_aqi",
    "min_aqi",
    "days_poor",
    "avg_pm25",
    "rolling_3m",
)


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null city or date."""
    return readings.filter(col("city").isNotNull() & col("reading_date").isNotNull())


def measured(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null city, date and AQI."""
    return drop_null_keys(readings).filter(col("aqi").isNotNull())


def reading_year() -> Column:
    """Extract ``year`` from the reading date."""
    return year("reading_date").alias("year")


def reading_month() -> Column:
    """Extract ``month`` (1 to 12) from the reading date."""
    return month("reading_date").alias("month")


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute the unrounded mean ``aqi`` per city and date, without imputation.

    The result has at most one row per city and day regardless of the number of monitors, so
    downstream per-city windows and arrays stay bounded.
    """
    return measured(readings).groupBy(*DAY_KEY).agg(exact_mean("aqi").alias("aqi"))


def compute_monthly_totals(readings: DataFrame) -> DataFrame:
    """Compute mergeable counts, sums, minimums and maximums per city and month."""
    return (
        drop_null_keys(readings)
        .groupBy("city", reading_year(), reading_month())
        .agg(
            count("*").alias("row_count"),
            count("aqi").alias("aqi_count"),
            F.sum(to_units("aqi")).alias("aqi_units"),
            F.max("aqi").alias("max_aqi"),
            F.min("aqi").alias("min_aqi"),
            count_if(is_poor()).alias("days_poor"),
            count("pm25").alias("pm25_count"),
            F.sum(to_units("pm25")).alias("pm25_units"),
        )
    )


def impute_monthly_totals(totals: DataFrame) -> DataFrame:
    """Adjust monthly totals as if each missing AQI had been imputed with the city median.

    Requires a ``median_aqi`` column. Adds ``filled_rows``, the number of imputed readings.
    """
    null_count = col("row_count") - col("aqi_count")
    fill_value = when(null_count > 0, col("median_aqi"))
    imputed_count = when(fill_value.isNotNull(), null_count).otherwise(0)
    imputed_units = zeroifnull(null_count * to_units("median_aqi"))
    return totals.withColumns(
        {
            "filled_rows": imputed_count,
            "aqi_count": col("aqi_count") + imputed_count,
            "aqi_units": zeroifnull("aqi_units") + imputed_units,
            "max_aqi": greatest("max_aqi", fill_value),
            "min_aqi": least("min_aqi", fill_value),
            "days_poor": col("days_poor")
            + when(is_poor("median_aqi"), null_count).otherwise(0),
        }
    )


def compute_imputed_monthly_totals(
    readings: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Compute monthly totals, imputing missing AQI values with the exact city median.

    Pass ``medians`` to reuse a precomputed ``median_aqi`` per city.
    """
    medians = (compute_group_medians(readings) if medians is None else medians).select(
        "city", "median_aqi"
    )
    return impute_monthly_totals(
        compute_monthly_totals(readings).join(medians, "city", "left")
    )


def with_monthly_means(totals: DataFrame) -> DataFrame:
    """Add ``avg_aqi`` and ``avg_pm25``, rounded half-even to two decimals."""
    means = {
        name: try_divide(f"{name}_units", f"{name}_count") for name in ("aqi", "pm25")
    }
    return totals.withColumns(
        {f"avg_{name}": round_half_even(means[name], 2) for name in means}
    )


def rolling_mean(months: int = 3) -> Column:
    """Average ``avg_aqi`` over a city's trailing ``months`` rows. Missing months are skipped."""
    window = (
        Window.partitionBy("city").orderBy("year", "month").rowsBetween(1 - months, 0)
    )
    return round_half_even(average_units("avg_aqi").over(window), 2)


def compute_monthly_statistics(means: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the season and rolling mean, then select the published monthly columns plus ``keep``."""
    derived_cols = {"season": season(col("month")), "rolling_3m": rolling_mean(3)}
    return means.withColumns(derived_cols).select(*MONTHLY_COLUMNS, *keep)


def monthly_rollup(readings: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Compute statistics per city and month from stored readings that are not yet imputed."""
    return compute_monthly_statistics(
        with_monthly_means(compute_imputed_monthly_totals(readings, medians))
    )


def rollup_of_filled(imputed_readings: DataFrame) -> DataFrame:
    """Compute monthly statistics from imputed readings, with no range limit on the measures."""
    min_max_exprs = {"max_aqi": F.max("aqi"), "min_aqi": F.min("aqi")}
    return compute_monthly_statistics(
        drop_null_keys(imputed_readings)
        .groupBy("city", reading_year(), reading_month())
        .agg(
            wide_mean("aqi").alias("avg_aqi"),
            wide_mean("pm25").alias("avg_pm25"),
            count_if(is_poor()).alias("days_poor"),
            *(
                (bround(expr, 2) + 0.0).alias(name)
                for name, expr in min_max_exprs.items()
            ),
        )
    )


def compute_annual_rollup(monthly: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the unweighted mean of monthly means and the total poor days per city and year."""
    return monthly.groupBy("city", "year").agg(
        rounded_mean("avg_aqi").alias("annual_avg_aqi"),
        F.sum("days_poor").alias("total_poor_days"),
        *extra_aggregates,
    )
