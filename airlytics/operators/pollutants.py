"""Per-pollutant analysis: correlation with AQI, limit exceedances and the dominant pollutant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lead,
    lit,
    struct,
    when,
)

from airlytics.functions.exact import DECIMAL_PLACES, exact_mean, to_units
from airlytics.functions.labels import aqi_category, first_matching_label
from airlytics.functions.statistics import correlation
from airlytics.operators.joins import Lookup
from airlytics.operators.rollups import drop_null_keys, reading_year
from airlytics.standards import BREAKPOINTS, DAY_KEY, AQI_BREAKPOINTS, POLLUTANTS


def pollutant_correlation(readings: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute each pollutant's correlation with AQI per city, over rows where both are non-null."""

    def build_stats(pollutant: str) -> Column:
        paired_value = when(col("aqi").isNotNull(), col(pollutant))
        return struct(
            lit(pollutant).alias("pollutant"),
            F.count(paired_value).alias("pair_count"),
            exact_mean(paired_value).alias("avg_value"),
            correlation("aqi", pollutant, min_pairs).alias("correlation"),
        )

    return (
        readings.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(array(*map(build_stats, POLLUTANTS)).alias("pollutants"))
        .select("city", inline("pollutants"))
    )


def count_limit_exceedances(
    readings: DataFrame, cities: DataFrame, limits: DataFrame
) -> DataFrame:
    """Count days whose mean exceeded the provincial limit in effect, per city, year and pollutant."""
    keys = ["province_id", "pollutant"]
    replaced_on = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    limit_history = (
        limits.withColumn("replaced_on", replaced_on)
        .groupBy(*keys)
        .agg(
            collect_list(struct("valid_from", "replaced_on", "daily_limit")).alias(
                "limits"
            )
        )
    )
    concentrations = (
        drop_null_keys(readings)
        .groupBy(*DAY_KEY)
        .agg(*(exact_mean(pollutant).alias(pollutant) for pollutant in POLLUTANTS))
        .join(cities.select("city", "province_id"), "city")
        .unpivot(
            [*DAY_KEY, "province_id"], list(POLLUTANTS), "pollutant", "concentration"
        )
        .filter(col("concentration").isNotNull())
    )
    reading_date = col("reading_date")
    valid_to = col("replaced_on")
    return (
        Lookup(limit_history, keys)
        .join(concentrations, "inner")
        .select("*", inline("limits"))
        .filter(
            (reading_date >= col("valid_from"))
            & (valid_to.isNull() | (reading_date < valid_to))
        )
        .groupBy("city", reading_year(), "pollutant")
        .agg(
            F.count("*").alias("assessed_days"),
            count_if(col("concentration") > col("daily_limit")).alias(
                "exceedance_days"
            ),
            F.max("concentration").alias("max_concentration"),
        )
    )


def find_dominant_pollutant(
    readings: DataFrame, breakpoints: Mapping[str, Sequence[float]] = BREAKPOINTS
) -> DataFrame:
    """Compute the sub-index of each pollutant's mean per city and date, and identify the highest.

    ``breakpoints`` maps each pollutant to increasing concentrations matching ``AQI_BREAKPOINTS``.
    Ties go to the pollutant listed first. Null and negative values are skipped, and days with no
    valid values are omitted.
    """
    units = {name: when(col(name) >= 0, to_units(name)) for name in breakpoints}
    sub_indices = {
        f"{name}_index": _index(
            F.sum(units[name]), F.count(units[name]), concentrations
        )
        for name, concentrations in breakpoints.items()
    }
    max_index = col("computed_aqi")
    dominant = first_matching_label(
        (name, col(f"{name}_index") == max_index) for name in breakpoints
    )
    return (
        drop_null_keys(readings)
        .filter(coalesce(*units.values()).isNotNull())
        .groupBy(*DAY_KEY)
        .agg(*(index.alias(name) for name, index in sub_indices.items()))
        .withColumn("computed_aqi", array_max(array(*sub_indices)))
        .withColumns(
            {"pollutant": dominant, "aqi_category": aqi_category("computed_aqi")}
        )
    )


def _index(total: Column, count: Column, concentrations: Sequence[float]) -> Column:
    """Linearly interpolate the sub-index of a mean concentration, with ``total`` in hundredths.

    Values above the last breakpoint are extrapolated. The result is a single division of whole
    numbers, so equal indices produce the same double.
    """
    edges = [
        0,
        *(
            round(concentration * 10**DECIMAL_PLACES, 6)
            for concentration in concentrations
        ),
    ]
    if len(concentrations) != len(AQI_BREAKPOINTS) or any(
        a >= b for a, b in pairwise(edges)
    ):
        raise ValueError(
            f"Expected {len(AQI_BREAKPOINTS)} rising concentrations: {concentrations}"
        )
    index = lit(None)
    for (low, high), (aqi_low, aqi_high) in zip(
        pairwise(edges), pairwise([0, *AQI_BREAKPOINTS])
    ):
        width = count * (high - low)
        interpolated = (
            width * aqi_low + (total - count * low) * float(aqi_high - aqi_low)
        ) / width
        index = when(total >= count * low, interpolated).otherwise(index)
    return index
