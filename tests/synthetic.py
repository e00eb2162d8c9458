"""Synthetic readings for tests and benchmarks, generated on the executors from city profiles."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    explode,
    greatest,
    lit,
    log,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from airlytics.operators.joins import spread

PROFILE_SCHEMA = "city string, mean_aqi double, stddev_aqi double"

# Distribution parameters: the minimum AQI, the fraction of rows with a null AQI, the range of each
# particulate measure as a fraction of the AQI, and the mean and standard deviation of NO2.
LOWEST_AQI = 10.0
MISSING_FRACTION = 0.05
PARTICLE_FRACTIONS = {"pm25": (0.35, 0.55), "pm10": (0.60, 0.90)}
NO2_MEAN, NO2_STDDEV = 40.0, 15.0


def synthesize_readings(
    profiles: DataFrame, start_date: date, num_days: int, seed: int = 42
) -> DataFrame:
    """Generate one reading per profile and day, with a normally distributed AQI.

    Each random value is derived from a hash of the seed, city and date, so the result is
    independent of partitioning and deterministic across task retries.
    """
    if num_days < 1:
        raise ValueError("days must be at least 1")

    def uniform(salt: str) -> Column:
        bits = xxhash64(lit(seed), "city", "reading_date", lit(salt))
        return (shiftrightunsigned(bits, 12) + 0.5) / float(2**52)

    def standard_normal(salt: str) -> Column:
        radius = sqrt(-2 * log(uniform(f"{salt} radius")))
        return radius * cos(2 * math.pi * uniform(f"{salt} angle"))

    sampled_aqi = col("mean_aqi") + col("stddev_aqi") * standard_normal("aqi")
    levels_df = (
        spread(profiles, "city")
        .withColumn("day", explode(sequence(lit(0), lit(num_days - 1))))
        .withColumn("reading_date", date_add(lit(start_date), "day"))
        .withColumn("level", greatest(_round_one_decimal(sampled_aqi), lit(LOWEST_AQI)))
    )
    particle_cols = [
        _round_one_decimal(col("level") * (low + (high - low) * uniform(name))).alias(
            name
        )
        for name, (low, high) in PARTICLE_FRACTIONS.items()
    ]
    return levels_df.select(
        "city",
        "reading_date",
        when(uniform("missing") >= MISSING_FRACTION, col("level")).alias("aqi"),
        *particle_cols,
        _round_one_decimal(NO2_MEAN + NO2_STDDEV * standard_normal("no2")).alias("no2"),
    )


def _round_one_decimal(value: Column) -> Column:
    return rint(value * 10) / 10
