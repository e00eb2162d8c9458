"""Detection of persistent level shifts in a city's readings, e.g. after moving or recalibrating a monitor.

Weather affects a whole region, whereas a monitor change affects one city. Each city's log series is
therefore regressed on seasonal harmonics, a slow trend, and its neighbours' seasonality and weekly
anomaly. Step terms are added greedily, each on the date that most reduces the error, for as long as
they are large and significant. In a series of a year or less, the seasonal terms can absorb much of
a step. Only the abrupt remainder counts as evidence, so such series need a larger step to reach
significance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    avg,
    col,
    collect_list,
    date_from_unix_date,
    exp,
    floor,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from airlytics.functions.tasks import runs_in_tasks
from airlytics.operators.borders import propagate_to_neighbors, with_city_id
from airlytics.storage.scratch import materialize

DAYS_PER_YEAR = 365.25
SEASON_HARMONICS = 3
# Weather is autocorrelated across days, so noise is estimated from rolling sums of this length.
NOISE_BLOCK_SIZE = 20
# Weight of the zero-trend prior, equivalent to this many daily observations one year apart.
TREND_PRIOR_DAYS = 150
# Log-scale residuals beyond this bound are treated as outliers and clipped.
MAX_RESIDUAL = 0.8
# Fraction of a step that must remain without regional terms, or it is attributed to a neighbour.
MIN_OWN_SHARE = 0.5

_SCHEMA = (
    "city string, day int, step double, score double, days_before int, days_after int, "
    "neighbor_share double"
)


def detect_level_shifts(
    daily_df: DataFrame,
    cities: DataFrame,
    borders: DataFrame,
    min_days: int = 60,
    min_ratio: float = 1.25,
    min_score: float = 5.0,
) -> DataFrame:
    """Return one row per shift, with its first date at the new level, ``direction`` and ``ratio``.

    A shift must change the level by a factor of at least ``min_ratio`` in either direction, with at
    least ``min_days`` observed days in the segments on both sides. Its ``score``, the magnitude in
    standard errors, must be at least ``min_score``. ``neighbor_share`` is the fraction of the
    city's days for which neighbour data was available.
    """
    day = unix_date("reading_date")
    weekly_df = materialize(
        # asinh is a log-like transform that is also defined for zero and negative values.
        daily_df.select("city", day.alias("day"), asinh("aqi").alias("level"))
        # Repartition first: map-side aggregation is ineffective when a week spans many partitions.
        .repartition("city")
        .groupBy("city", floor(col("day") / 7).cast("int").alias("week"))
        .agg(
            avg("level").alias("mean"),
            collect_list(struct("day", "level")).alias("days"),
        )
    )

    def detect_for_city(series: pa.Table) -> pa.Table:
        return _detect_city_steps(series, min_days, math.log(min_ratio), min_score)

    def detect_steps(target_df: DataFrame, reference_df: DataFrame) -> DataFrame:
        return (
            target_df.join(
                _regional_anomalies(reference_df, cities, borders),
                ["city", "week"],
                "left",
            )
            # Repartition before exploding: weekly rows are cheaper to shuffle than daily rows.
            .repartition("city")
            .select("city", "weather", "season", inline("days"))
            .groupBy("city")
            .applyInArrow(detect_for_city, _SCHEMA)
        )

    # A step in one city appears as an opposite step in its neighbours. To avoid false positives,
    # rerun detection on the candidate cities against neighbour series with their steps removed.
    candidates = materialize(detect_steps(weekly_df, weekly_df))
    steps = detect_steps(
        weekly_df.join(candidates, "city", "left_semi"),
        _remove_steps(weekly_df, candidates),
    )
    return steps.select(
        "city",
        date_from_unix_date("day").alias("shift_date"),
        when(col("step") > 0, "up").otherwise("down").alias("direction"),
        exp("step").alias("ratio"),
        "score",
        "days_before",
        "days_after",
        "neighbor_share",
    )


def _midweek() -> Column:
    return col("week") * 7 + 3


def _remove_steps(weekly_df: DataFrame, steps: DataFrame) -> DataFrame:
    """Subtract the cumulative effect of the given steps from the weekly means."""
    steps_by_city = steps.groupBy("city").agg(
        collect_list(struct("day", "step")).alias("steps")
    )
    prior_steps = F.filter("steps", lambda step: step["day"] <= _midweek())
    offset = zeroifnull(
        aggregate(prior_steps, lit(0.0), lambda acc, step: acc + step["step"])
    )
    return weekly_df.join(steps_by_city, "city", "left").withColumn(
        "mean", col("mean") - offset
    )


def _regional_anomalies(
    weekly_df: DataFrame, cities: DataFrame, borders: DataFrame
) -> DataFrame:
    """Return the neighbours' mean monthly seasonality and weekly anomaly per city and week."""
    month = F.month(date_from_unix_date(_midweek()))
    monthly_baseline = avg("mean").over(Window.partitionBy("city_id", month))
    seasonality = monthly_baseline - avg("mean").over(Window.partitionBy("city_id"))
    means = (
        with_city_id(weekly_df, cities)
        .select("city_id", "week", "mean")
        .repartition("city_id")
    )
    anomalies = means.select(
        "city_id",
        "week",
        (col("mean") - monthly_baseline).alias("weather"),
        seasonality.alias("season"),
    )
    return (
        propagate_to_neighbors(anomalies, borders)
        .groupBy("city_id", "week")
        .agg(avg("weather").alias("weather"), avg("season").alias("season"))
        .join(cities, "city_id")
        .select("city", "week", "weather", "season")
    )


@runs_in_tasks
def _detect_city_steps(
    series: pa.Table, min_days: int, min_step: float, min_score: float
) -> pa.Table:
    """Detect steps in one city's series. Its row count is bounded by the date range."""
    series = series.sort_by("day")
    day, level = (series[name].to_numpy() for name in ("day", "level"))
    regional_terms = np.column_stack(
        [series[name].to_numpy() for name in ("weather", "season")]
    )
    steps = _find_steps(
        day, level, np.nan_to_num(regional_terms), min_days, min_step, min_score
    )
    starts = np.array(sorted(steps), dtype=int)
    sizes, scores = np.array([steps[start] for start in starts]).reshape(-1, 2).T
    segment_lengths = np.diff(np.r_[0, starts, len(day)]).astype(np.int32)
    return pa.table(
        {
            "city": series["city"].take(starts),
            "day": day[starts],
            "step": sizes,
            "score": scores,
            "days_before": segment_lengths[:-1],
            "days_after": segment_lengths[1:],
            "neighbor_share": np.full(len(starts), np.isfinite(regional_terms).mean()),
        }
    )


def _find_steps(
    day: np.ndarray,
    level: np.ndarray,
    regional_terms: np.ndarray,
    min_days: int,
    min_step: float,
    min_score: float,
) -> dict[int, tuple[float, float]]:
    """Return the size and score of each detected step, keyed by its start index."""
    years = (day - day.mean()) / DAYS_PER_YEAR
    index = np.arange(len(day))
    angles = 2 * np.pi * np.outer(years, np.arange(1, SEASON_HARMONICS + 1))
    local_terms = np.c_[years, np.ones(len(day)), np.sin(angles), np.cos(angles)]
    candidate_mask = (index >= min_days) & (index <= len(day) - min_days)
    steps = {}
    while candidate_mask.any():
        sizes, gains, _ = _scan_candidate_steps(
            np.c_[local_terms, regional_terms], level
        )
        start = int(np.argmax(np.where(candidate_mask, gains, -1)))
        if abs(sizes[start]) < min_step:
            break
        terms_with_step = np.c_[local_terms, index >= start]
        _, _, noise_var = _scan_candidate_steps(
            np.c_[terms_with_step, regional_terms], level
        )
        score = math.sqrt(gains[start] / noise_var)
        if score < min_score:
            break
        candidate_mask &= abs(index - start) >= min_days
        local_sizes, _, _ = _scan_candidate_steps(local_terms, level)
        if local_sizes[start] / sizes[start] > MIN_OWN_SHARE:
            steps[start] = sizes[start], score
        local_terms = terms_with_step
    return steps


def _scan_candidate_steps(
    terms: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Regress ``level`` on ``terms`` (trend column first) and evaluate a candidate step on each day.

    Returns each step's size, its reduction in squared error, and the noise variance of the fit
    without the step. Suffix sums allow all candidates to be evaluated in one pass.
    """
    prior = np.eye(1, terms.shape[1]) * math.sqrt(TREND_PRIOR_DAYS)
    basis, singular_values, _ = np.linalg.svd(np.r_[terms, prior], full_matrices=False)
    basis = basis[:-1, singular_values > 1e-9 * singular_values[0]]
    fitted = basis @ (basis.T @ level)
    level = fitted + np.clip(level - fitted, -MAX_RESIDUAL, MAX_RESIDUAL)
    residual = level - basis @ (basis.T @ level)

    # Squared norm of each step vector's component orthogonal to the regression terms.
    days_after = np.arange(len(level), 0, -1)
    orthogonal_sq_norms = np.maximum(
        days_after - (_suffix_sums(basis) ** 2).sum(axis=1), 1e-6
    )
    sizes = _suffix_sums(residual) / orthogonal_sq_norms
    # Correct for the noise the fit absorbs from each block, which is most of it in a short series.
    block_size = min(NOISE_BLOCK_SIZE, len(level) // 2)
    leverage = (_rolling_sums(basis, block_size) ** 2).sum(axis=1).mean()
    noise_var = (_rolling_sums(residual, block_size) ** 2).mean() / max(
        block_size - leverage, 1e-6
    )
    return sizes, sizes**2 * orthogonal_sq_norms, max(noise_var, residual.var(), 1e-9)


def _rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return rolling sums over ``window_size`` rows, excluding the last window."""
    sums = _suffix_sums(values)
    return sums[:-window_size] - sums[window_size:]


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return the reverse cumulative sum: each row plus all subsequent rows."""
    return np.cumsum(values[::-1], axis=0)[::-1]
