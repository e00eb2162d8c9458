"""Seasonally adjusted averages and trends per city, estimated by least squares."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from airlytics.functions.exact import exact_mean
from airlytics.functions.tasks import runs_in_tasks
from airlytics.operators.rollups import reading_month, reading_year
from airlytics.storage.scratch import materialize_and_measure


def city_trend(daily_df: DataFrame) -> DataFrame:
    """Estimate each city's trend in AQI points per year, with an intercept per month of the year.

    The slope is null unless at least one month of the year has data in two or more years.
    """
    monthly_df = daily_df.groupBy("city", reading_year(), reading_month()).agg(
        avg("aqi").alias("aqi")
    )
    # With month fixed effects, the slope depends only on variation within each month of the year.
    within_month_stats = monthly_df.groupBy("city", "month").agg(
        count("*").alias("years"),
        regr_sxy("aqi", "year").alias("covariation"),
        regr_sxx("aqi", "year").alias("variation"),
    )
    slope = try_divide(F.sum("covariation"), F.sum("variation"))
    return within_month_stats.groupBy("city").agg(
        F.sum("years").alias("month_count"),
        when(F.max("years") > 1, slope).alias("trend_per_year"),
    )


def coverage_adjusted_average(monthly_df: DataFrame) -> DataFrame:
    """Compute each city's mean AQI, adjusted for which months it has data for.

    Fits a two-way fixed effects model (city and year-month period) to the monthly means. Effects of
    periods connected through shared cities are constrained to average zero. Eliminating the city
    effects leaves one equation per period; these are aggregated in one pass and solved exactly.
    """
    observed_df = monthly_df.dropna(subset="avg_aqi").withColumn(
        "period", col("year") * 12 + col("month")
    )
    city_stats, metrics = materialize_and_measure(
        observed_df.groupBy("city").agg(
            count("*").alias("month_count"),
            exact_mean("avg_aqi").alias("plain_aqi"),
            collect_list(struct("period", "avg_aqi")).alias("months"),
        ),
        cities=count("*"),
    )
    effects = _solve_period_effects(city_stats) if metrics["cities"] else {0: 0.0}
    effect_by_period = map_from_arrays(lit(list(effects)), lit(list(effects.values())))
    total_effect = aggregate(
        "months.period", lit(0.0), lambda acc, period: acc + effect_by_period[period]
    )
    adjusted_aqi = col("plain_aqi") - total_effect / col("month_count")
    return city_stats.select(
        "city", "month_count", "plain_aqi", adjusted_aqi.alias("adjusted_aqi")
    )


def _solve_period_effects(city_stats: DataFrame) -> dict[int, float]:
    """Solve for the period effects. Driver memory scales with the number of periods, not rows."""
    periods_df = city_stats.select(explode("months.period")).distinct()
    periods = sorted(period for (period,) in periods_df.collect())
    cells = (
        city_stats.select("plain_aqi", "months")
        .mapInArrow(
            partial(_partial_normal_equations, np.array(periods)),
            "cell long, value double",
        )
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    equations = np.zeros((len(periods), len(periods) + 1))
    for cell, value in cells.collect():
        equations.flat[cell] = value
    matrix, rhs = equations[:, :-1], equations[:, -1]

    # City and period effects are only identified up to a constant per connected component. Adding
    # the component's sum of period effects to its equations enforces a sum-to-zero constraint.
    connected = (matrix != 0) | np.eye(len(periods), dtype=bool)
    for _ in range(len(periods).bit_length()):
        connected = connected.astype(float) @ connected > 0
    weight = np.maximum((connected * matrix.diagonal()).max(axis=1, keepdims=True), 1.0)
    effects = np.linalg.solve(matrix + weight * connected, rhs)
    return dict(zip(periods, effects.tolist()))


@runs_in_tasks
def _partial_normal_equations(
    periods: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's non-zero contributions to the normal equations for period effects."""
    equations = np.zeros((len(periods), len(periods) + 1))
    for batch in batches:
        city_idx = batch["months"].value_parent_indices().to_numpy()
        period, mean = (
            field.to_numpy() for field in batch["months"].flatten().flatten()
        )
        period_idx = np.searchsorted(periods, period)
        incidence = np.zeros((batch.num_rows, len(periods)))
        incidence[city_idx, period_idx] = 1
        weights = incidence / incidence.sum(axis=1, keepdims=True)
        equations[:, :-1] += np.diag(incidence.sum(axis=0)) - incidence.T @ weights
        deviation = mean - batch["plain_aqi"].to_numpy()[city_idx]
        equations[:, -1] += np.bincount(period_idx, deviation, len(periods))
    nonzero_idx = np.flatnonzero(equations)
    yield pa.record_batch([nonzero_idx, equations.flat[nonzero_idx]], ["cell", "value"])
