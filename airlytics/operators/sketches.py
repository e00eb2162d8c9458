"""Approximate aggregates from bounded-size sketches, for when exact ones are too expensive.

Quantile sketches are randomised, so results for large groups vary slightly between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

from airlytics.functions.labels import is_poor
from airlytics.operators.areas import join_register
from airlytics.operators.rollups import (
    compute_annual_rollup,
    impute_monthly_totals,
    drop_null_keys,
    measured,
    compute_monthly_totals,
    reading_month,
    reading_year,
    with_monthly_means,
)
from airlytics.operators.series import QUANTILES, quantile_columns
from airlytics.standards import MEASURES

# Sized to keep quantile rank error well within 1% and distinct count error well within 5%.
KLL_SIZE = 1024
HLL_LOG_BUCKETS = 14


def approx_annual_rollup(readings: DataFrame) -> DataFrame:
    """Compute the annual rollup, imputing AQI with the approximate city median ``fill_aqi``."""
    median = kll_sketch_get_quantile_double(_build_kll_sketch("aqi"), lit(0.5)).alias(
        "median_aqi"
    )
    medians = readings.dropna(subset=["city", "aqi"]).groupBy("city").agg(median)
    totals = compute_monthly_totals(readings).join(
        medians.select("city", "median_aqi"), "city", "left"
    )
    monthly = with_monthly_means(impute_monthly_totals(totals))
    return compute_annual_rollup(monthly, F.max("median_aqi").alias("fill_aqi")).select(
        "city", "year", "fill_aqi", "annual_avg_aqi", "total_poor_days"
    )


def approx_city_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the quantiles of each measure per city in a single pass."""
    sketches = (
        readings.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(*(_build_kll_sketch(measure).alias(measure) for measure in MEASURES))
        .unpivot("city", list(MEASURES), "measure", "sketch")
    )
    return _extract_sketch_quantiles(sketches, "city", "measure")


def approx_coverage_profile(readings: DataFrame) -> DataFrame:
    """Estimate distinct cities and city-days per month, plus yearly subtotals with a null month.

    Yearly subtotals merge the monthly sketches, so each reading is sketched only once.
    """
    # Hash city names first, because HLL sketches ignore empty strings.
    city_hash = xxhash64("city")
    hll_keys = {
        "city_count": city_hash,
        "city_days": xxhash64("city", "reading_date"),
        "poor_cities": when(is_poor(), city_hash),
    }
    monthly_sketches = (
        drop_null_keys(readings)
        .groupBy(reading_year(), reading_month())
        .agg(
            count("*").alias("row_count"),
            count_if(col("aqi").isNull()).alias("missing_aqi"),
            *(
                hll_sketch_agg(key, HLL_LOG_BUCKETS).alias(name)
                for name, key in hll_keys.items()
            ),
        )
    )
    return monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing_aqi").alias("missing_aqi"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hll_keys),
    )


def build_province_month_sketches(
    readings: DataFrame, register: DataFrame
) -> DataFrame:
    """Build a mergeable AQI quantile ``sketch`` per province and month."""
    city_areas = register.select("city", "zone_name", "province").dropna()
    return (
        join_register(measured(readings), city_areas, "inner")
        .groupBy("zone_name", "province", reading_year(), reading_month())
        .agg(_build_kll_sketch("aqi").alias("sketch"))
    )


def quantiles_from_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge stored sketches by ``keys`` and return exact counts and approximate quantiles."""
    merged_sketch = kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
    return _extract_sketch_quantiles(sketches.groupBy(*keys).agg(merged_sketch), *keys)


def _build_kll_sketch(measure: str) -> Column:
    return kll_sketch_agg_double(measure, KLL_SIZE)


def _extract_sketch_quantiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """Return the ``value_count`` and quantiles of each non-empty ``sketch``."""
    ranks = lit(list(QUANTILES.values()))
    return (
        sketches.withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .filter(col("value_count") > 0)
        .withColumn("quantiles", kll_sketch_get_quantile_double("sketch", ranks))
        .select(*keys, "value_count", *quantile_columns("quantiles"))
    )
