"""Per-city baseline AQI, estimated by iterative sigma clipping."""

from __future__ import annotations

import math
import operator
from collections import deque
from collections.abc import Collection
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame

from airlytics.functions.exact import DECIMAL_PLACES, to_units
from airlytics.functions.tasks import runs_in_tasks
from airlytics.operators.medians import value_counts

_SCHEMA = (
    "city string, rounds int, kept_rows bigint, removed_rows bigint, "
    "baseline_aqi double, stddev_aqi double"
)


def clipped_baseline(readings: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute each city's baseline AQI by repeatedly removing outliers until none remain.

    An outlier is more than ``deviations`` sample standard deviations from the mean. Readings are
    first aggregated to value counts, which bounds the data a task receives per city. All iterations
    then run on those counts without rescanning the input.
    """
    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1, or every value could be removed"
        )

    def clip(counts: pa.Table) -> pa.Table:
        return _clip_city(counts, Fraction(deviations))

    values_df = readings.dropna(subset=["city", "aqi"]).select(
        "city", to_units("aqi").alias("units")
    )
    return (
        value_counts(values_df, ["city"], "units")
        .groupBy("city")
        .applyInArrow(clip, _SCHEMA)
    )


@runs_in_tasks
def _clip_city(counts: pa.Table, deviations: Fraction) -> pa.Table:
    """Sigma-clip one city's values, using exact arithmetic to avoid rounding at the threshold.

    Outliers are always at either end of the sorted values, so each iteration only checks the ends.
    """
    counts = counts.sort_by("units")
    inliers = deque(
        zip(*(counts[name].to_numpy().tolist() for name in ("units", "copies")))
    )
    n, total, sum_squares = _power_sums(inliers)
    initial_count, iterations = n, 0
    while True:
        scaled_variance = n * sum_squares - total**2
        threshold = deviations**2 * n * scaled_variance
        outliers = []
        for end, pop in ((0, inliers.popleft), (-1, inliers.pop)):
            while (n * inliers[end][0] - total) ** 2 * (n - 1) > threshold:
                outliers.append(pop())
        if not outliers:
            break
        n, total, sum_squares = map(
            operator.sub, (n, total, sum_squares), _power_sums(outliers)
        )
        iterations += 1

    stddev = (
        math.sqrt(scaled_variance / (n * (n - 1))) / 10**DECIMAL_PLACES
        if n > 1
        else None
    )
    return pa.table(
        {
            "city": counts["city"][:1],
            "rounds": pa.array([iterations], pa.int32()),
            "kept_rows": [n],
            "removed_rows": [initial_count - n],
            "baseline_aqi": [total / (n * 10**DECIMAL_PLACES)],
            "stddev_aqi": pa.array([stddev], pa.float64()),
        }
    )


def _power_sums(counts: Collection[tuple[int, int]]) -> tuple[int, int, int]:
    """Return the count, sum and sum of squares from ``(value, frequency)`` pairs."""
    return (
        sum(frequency for _, frequency in counts),
        sum(frequency * value for value, frequency in counts),
        sum(frequency * value * value for value, frequency in counts),
    )
