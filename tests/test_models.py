"""Tests for the models against brute-force reference fits and on held-out dates."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airlytics.models import fill, forecast
from airlytics.models.baseline import clipped_baseline
from airlytics.models.clusters import ClusterQualityError, season_profile_clusters
from airlytics.models.level_shifts import detect_level_shifts
from airlytics.plans import inputs, models
from airlytics.plans.models import TRAIN_BEFORE
from tests.support import (
    assert_same_rows,
    day,
    exact_day_values,
    make_df,
    group_by_key,
    readings,
    records,
    rows,
    write_tables,
)

DAILY_MEANS_SCHEMA = "city string, reading_date date, aqi double"


def clip(values):
    """Sigma-clip until convergence; return iterations, retained and removed counts, mean and stddev."""
    retained, iterations = Counter(values), 0
    while retained.total() > 1:
        mean = sum(value * n for value, n in retained.items()) / retained.total()
        variance = sum((value - mean) ** 2 * n for value, n in retained.items()) / (
            retained.total() - 1
        )
        inliers = Counter(
            {v: n for v, n in retained.items() if (v - mean) ** 2 <= 9 * variance}
        )
        if inliers == retained:
            removed_count = len(values) - retained.total()
            return (
                iterations,
                retained.total(),
                removed_count,
                float(mean),
                math.sqrt(variance),
            )
        retained, iterations = inliers, iterations + 1
    return iterations, 1, len(values) - 1, float(next(iter(retained))), None


def test_clipped_baseline_matches_reference(spark, data_dir):
    measured_rows = (
        row for row in records(data_dir, "city_day") if None not in (row.city, row.aqi)
    )
    aqi_by_city = group_by_key(
        (row.city, Fraction(str(row.aqi))) for row in measured_rows
    )
    expected = [(city, *clip(values)) for city, values in aqi_by_city.items()]
    assert_same_rows(rows(models.clipped_baseline(spark, data_dir)), expected)


def test_value_at_clipping_threshold_is_retained(spark):
    input_df = readings(
        spark, [("A", None, value) for value in [0.1, 0.7, *[0.4] * 17]]
    )
    assert_same_rows(rows(clipped_baseline(input_df)), [("A", 0, 19, 0, 0.4, 0.1)])


def test_coverage_adjustment_matches_full_least_squares_fit(spark, data_dir):
    means = inputs.monthly(spark, data_dir).dropna(subset="avg_aqi").toPandas()
    cities, city_index = np.unique(means.city, return_inverse=True)
    periods, period_index = np.unique(
        means.year * 12 + means.month, return_inverse=True
    )
    city_dummies = np.eye(len(cities))[city_index]
    period_dummies = np.eye(len(periods))[period_index]
    city_mean_weights = np.linalg.pinv(city_dummies)
    # In the minimum-norm solution, the effects average zero within each connected component.
    demeaned_periods = period_dummies - city_dummies @ (
        city_mean_weights @ period_dummies
    )
    effects = np.linalg.lstsq(demeaned_periods, means.avg_aqi, rcond=1e-9)[0]
    levels = city_mean_weights @ (means.avg_aqi - period_dummies @ effects)
    columns = [
        cities,
        np.bincount(city_index),
        city_mean_weights @ means.avg_aqi,
        levels,
    ]
    expected = zip(*(column.tolist() for column in columns))
    assert_same_rows(rows(models.coverage_adjusted_average(spark, data_dir)), expected)


@pytest.fixture(scope="module")
def simulated_dir(spark, tmp_path_factory):
    """Simulate eight cities with four seasonal profiles, autocorrelated weather and edge cases."""
    rng = np.random.default_rng(2)
    day_offsets = np.arange(731)
    data = []
    for city in range(8):
        seasonality = 0.4 * np.cos(2 * np.pi * (day_offsets / 365.25 + city / 4))
        weather = np.convolve(rng.normal(0, 0.06, 731 + 6), np.ones(7), "valid")
        levels = (120 + 15 * city) * np.exp(
            seasonality + weather + rng.normal(0, 0.15, 731)
        )
        # The last city is unseen in training.
        for offset in range(365 if city == 7 else 0, 731):
            ratios = [1, rng.normal(0.4 + city / 70, 0.02), rng.normal(0.8, 0.04)]
            measures = [round(levels[offset] * ratio, 1) for ratio in ratios]
            if rng.random() < 0.1:
                measures[rng.integers(3)] = [None, math.nan][rng.integers(2)]
            data.append((str(city), day(offset), *measures))
    data += data[::50] + [(None, day(400), 5, 5, 5), ("0", None, 5, 5, 5)]
    data += [
        ("", day(400), None, 0.0, -1.0),
        ("1", day(401), 0.0, -1.0),
        ("2", day(9), -1.0, 5),
    ]
    return write_tables(tmp_path_factory.mktemp("simulated"), {"city_day": data})


@pytest.fixture(params=["simulated_dir", "small_dir", "medium_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def test_model_imputation_outperforms_city_median(spark, realistic_dir):
    valid_rows = [
        r
        for r in records(realistic_dir, "city_day")
        if None not in (r.city, r.reading_date)
    ]
    train_rows = (row for row in valid_rows if row.reading_date < TRAIN_BEFORE)
    train_labels = [(row.city, row.aqi) for row in train_rows if row.aqi is not None]
    medians = {
        city: statistics.median(values)
        for city, values in group_by_key(train_labels).items()
    }
    global_median = statistics.median(aqi for _, aqi in train_labels)

    result = models.learned_aqi_fill(spark, realistic_dir).collect()
    rows_with_pm = (row for row in valid_rows if (row.pm25, row.pm10) != (None, None))
    holdout_rows = [row for row in rows_with_pm if row.reading_date >= TRAIN_BEFORE]
    assert_same_rows(
        [row[:-1] for row in result],
        [tuple(vars(row).values()) for row in holdout_rows],
    )
    assert all(math.isfinite(row.predicted_aqi) for row in result)
    labeled_rows = [row for row in result if row.aqi is not None]
    model_error = sum(abs(row.aqi - row.predicted_aqi) for row in labeled_rows)
    median_error = sum(
        abs(row.aqi - medians.get(row.city, global_median)) for row in labeled_rows
    )
    assert model_error <= 0.3 * median_error


def test_forecast_outperforms_persistence_baseline(spark, realistic_dir):
    result = models.next_day_forecast(spark, realistic_dir).toPandas()
    assert np.isfinite(result.forecast_aqi).all()
    error = np.linalg.norm(result.forecast_aqi - result.aqi)
    assert error <= 0.95 * np.linalg.norm(result.previous_aqi - result.aqi)


def test_poor_day_warning_outperforms_persistence_baseline(spark, realistic_dir):
    result = models.poor_day_warning(spark, realistic_dir).toPandas()
    assert result.probability.between(0, 1).all()
    brier_score = ((result.probability - result.is_poor) ** 2).mean()
    assert brier_score <= 0.75 * (result.was_poor != result.is_poor).mean()


def test_forecast_covers_every_day_with_previous_day_reading(spark, odd_dir):
    daily_aqi = {
        (c, d.toordinal()): float(aqi)
        for (c, d), aqi in exact_day_values(odd_dir).items()
    }
    expected = [
        (city, date.fromordinal(ordinal), daily_aqi[city, ordinal - 1], aqi)
        for (city, ordinal), aqi in daily_aqi.items()
        if ordinal >= TRAIN_BEFORE.toordinal() and (city, ordinal - 1) in daily_aqi
    ]
    forecast_rows = rows(models.next_day_forecast(spark, odd_dir))
    assert_same_rows([row[:-1] for row in forecast_rows], expected)
    assert all(math.isfinite(row[-1]) for row in forecast_rows)
    warning_rows = rows(models.poor_day_warning(spark, odd_dir))
    expected_flags = [
        (city, dt, prev_aqi > 200, aqi > 200) for city, dt, prev_aqi, aqi in expected
    ]
    assert_same_rows([row[:-1] for row in warning_rows], expected_flags)
    assert all(0 <= row[-1] <= 1 for row in warning_rows)


def test_forecast_does_not_leak_same_day_or_future_values(spark, small_dir):
    daily_df = inputs.load_daily_means(spark, small_dir)
    cutoff_date = date(2024, 3, 1)
    perturbed_aqi = when(col("reading_date") >= cutoff_date, 999.0).otherwise(
        col("aqi")
    )

    def forecast_to_cutoff(df):
        forecast_df = forecast.next_day_forecast(df, TRAIN_BEFORE)
        return rows(forecast_df.where(col("reading_date") <= cutoff_date).drop("aqi"))

    assert_same_rows(
        forecast_to_cutoff(daily_df.withColumn("aqi", perturbed_aqi)),
        forecast_to_cutoff(daily_df),
    )


def test_model_imputation_does_not_leak_holdout_aqi(spark, small_dir):
    input_df = inputs.readings(spark, small_dir)
    masked_df = input_df.withColumn(
        "aqi", when(col("reading_date") < TRAIN_BEFORE, col("aqi"))
    )
    actual_df, expected_df = (
        fill.predict_aqi(df, TRAIN_BEFORE).drop("aqi") for df in (masked_df, input_df)
    )
    assert_same_rows(rows(actual_df), rows(expected_df))


def test_clusters_converge_and_explain_profile_variance(spark, realistic_dir):
    daily_aqi = exact_day_values(realistic_dir)
    monthly_values = group_by_key(
        ((city, dt.month), float(aqi)) for (city, dt), aqi in daily_aqi.items()
    )
    monthly_means = group_by_key(
        (city, statistics.fmean(monthly_values[city, month]))
        for city, month in sorted(monthly_values)
    )
    complete_means = {
        city: np.array(means)
        for city, means in monthly_means.items()
        if len(means) == 12
    }

    result = models.season_profile_clusters(spark, realistic_dir).toPandas()
    assert sorted(result.city) == sorted(complete_means) and set(result.cluster) == {
        0,
        1,
        2,
        3,
    }
    assert np.allclose(
        result["level"], [complete_means[city].mean() for city in result.city]
    )
    profiles = np.array(
        [complete_means[city] / complete_means[city].mean() for city in result.city]
    )
    centers = np.array(
        [profiles[result.cluster == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centers, axis=2)
    assert np.allclose(
        result.distance, distances[result.index, result.cluster], atol=1e-9
    )
    assert np.allclose(result.distance, distances.min(axis=1), atol=1e-9)
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("peaks", [[1], [1, 1, 1, 7, 7], [1] * 300 + [4, 7, 10]])
def test_cluster_count_matches_distinct_profile_count(spark, peaks):
    data = [
        (str(city), date(2023, month, 1), 200 if month == peak else 100)
        for city, peak in enumerate(peaks)
        for month in range(1, 13)
    ]
    result = season_profile_clusters(make_df(spark, DAILY_MEANS_SCHEMA, data)).collect()
    expected = {
        str(city): sorted(set(peaks)).index(peak) for city, peak in enumerate(peaks)
    }
    assert {row.city: row.cluster for row in result} == expected


def test_detects_local_level_shifts_and_ignores_regional_changes(spark):
    rng = np.random.default_rng(11)
    day_offsets = np.arange(1095)
    weather = np.convolve(rng.normal(0, 0.05, 1095 + 19), np.ones(20), "valid")
    regional_change = 0.3 * (day_offsets >= 600)
    injected_shifts = {
        "0": [(400, 1.6)],
        "5": [(750, 0.6)],
        "9": [(300, 1.7), (800, 0.6)],
    }
    data = []
    for city in map(str, range(14)):
        seasonality = 0.4 * np.cos(2 * np.pi * day_offsets / 365.25 + rng.uniform(0, 2))
        levels = 100 * np.exp(
            seasonality + weather + regional_change + rng.normal(0, 0.12, 1095)
        )
        for start, ratio in injected_shifts.get(city, []):
            levels[start:] *= ratio
        levels[rng.integers(0, 1095, 6)] = [999.9, 999.9, 999.9, 0.1, 0.0, -1.0]
        data += [
            (city, day(int(n)), levels[n]) for n in day_offsets[rng.random(1095) < 0.9]
        ]
    data += [("Short", day(n), 50.0 + 100 * (n > 20)) for n in range(40)]
    data += [("Flat", day(n), 50.0) for n in range(1095)]
    cities_df = make_df(spark, "cities", [(n, str(n)) for n in range(14)])
    borders_df = make_df(
        spark, "city_borders", [(n, (n + k) % 14) for n in range(14) for k in (1, 2)]
    )

    actual = sorted(
        detect_level_shifts(
            make_df(spark, DAILY_MEANS_SCHEMA, data), cities_df, borders_df
        ).collect()
    )
    expected = [
        (city, *shift) for city, shifts in injected_shifts.items() for shift in shifts
    ]
    assert [row.city for row in actual] == [city for city, _, _ in expected]
    for row, (_, start, ratio) in zip(actual, expected):
        assert abs((row.shift_date - day(start)).days) <= 7
        assert math.isclose(row.ratio, ratio, rel_tol=0.15)
        assert row.direction == ("up" if ratio > 1 else "down")


def test_detects_level_shifts_in_single_year_and_ignores_seasonality(spark):
    rng = np.random.default_rng(12)
    day_offsets = np.arange(365)
    data = []
    for city in range(12):
        smooth_seasonality = np.exp(
            0.5 * np.cos(2 * np.pi * day_offsets / 365.25 + city)
        )
        # Six neighboring cities share an abrupt seasonal step change in winter.
        seasonality = (
            np.where((day_offsets < 60) | (day_offsets > 290), 2, 1)
            if city < 6
            else smooth_seasonality
        )
        levels = 100 * seasonality * np.exp(rng.normal(0, 0.12, 365))
        levels[180:] *= {0: 0.5, 6: 3}.get(city, 1)
        data += [(str(city), day(int(n)), levels[n]) for n in day_offsets]
    cities_df = make_df(spark, "cities", [(n, str(n)) for n in range(12)])
    borders_df = make_df(
        spark, "city_borders", [(n, (n + k) % 6) for n in range(6) for k in (1, 2)]
    )
    actual = sorted(
        detect_level_shifts(
            make_df(spark, DAILY_MEANS_SCHEMA, data), cities_df, borders_df
        ).collect()
    )
    assert [row[:3] for row in actual] == [
        ("0", day(180), "down"),
        ("6", day(180), "up"),
    ]


def test_model_imputation_includes_zero_aqi_in_training(spark):
    train_df = readings(
        spark, [*[("A", day(0), 0.0, 5.0)] * 50, ("A", day(1), 80.0, 5.0)]
    )
    holdout_df = readings(spark, [("A", day(400), None, 5.0)])
    assert (
        abs(
            fill.predict_aqi(train_df.union(holdout_df), TRAIN_BEFORE)
            .first()
            .predicted_aqi
        )
        < 1
    )


def test_clustering_warns_on_low_explained_variance(spark):
    data = [
        (str(peak), date(2023, month, 1), 200 if month == peak else 100)
        for peak in range(1, 13)
        for month in range(1, 13)
    ]
    with pytest.warns(ClusterQualityError, match="4 clusters explain 27%"):
        assert (
            season_profile_clusters(
                make_df(spark, DAILY_MEANS_SCHEMA, data), patience=1
            ).count()
            == 12
        )
