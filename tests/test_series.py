"""Boundary tests for streaks, gaps, windows and limits against hand-computed results."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlytics.operators import pollutants, quality, series
from airlytics.operators.areas import build_city_register, join_register
from airlytics.operators.pivots import pivot_table
from airlytics.operators.rollups import compute_daily_means
from tests.support import assert_same_rows, day, make_df, readings, rows


def make_single_city_readings(spark, *values):
    """Build readings for city A from ``(day offset, aqi)`` pairs."""
    return readings(spark, [("A", day(offset), aqi) for offset, aqi in values])


def test_daily_grid_interpolates_gaps_linearly(spark):
    daily_df = compute_daily_means(
        make_single_city_readings(spark, (0, 5), (0, 15), (1, None), (3, 40))
    )
    grid_df = (
        series.interpolate_daily_grid(daily_df)
        .sort("reading_date")
        .select("aqi", "interpolated")
    )
    assert rows(grid_df) == [(10, False), (20, True), (30, True), (40, False)]


def test_rolling_window_uses_calendar_days(spark):
    daily_df = compute_daily_means(
        make_single_city_readings(
            spark, (350, 999999.9), (379, 0.1), (380, 0.3), (410, 0)
        )
    )
    rolling_df = series.with_rolling_statistics(daily_df).select(
        "reading_date", "days_present", "rolling_aqi"
    )
    expected = [(350, 1, 999999.9), (379, 2, 500000.0), (380, 2, 0.2), (410, 1, 0.0)]
    assert_same_rows(
        rows(rolling_df), [(day(offset), *stats) for offset, *stats in expected]
    )


def test_streak_crosses_year_boundary_but_ends_at_null_or_threshold_value(spark):
    values = [201, 300, 201, 200, 250, 250, None, 250]
    daily_df = compute_daily_means(
        make_single_city_readings(spark, *enumerate(values, 363))
    )
    assert rows(series.find_poor_air_streaks(daily_df)) == [
        ("A", day(363), day(365), 3, 300, 234)
    ]


def test_percentiles_interpolate_between_daily_means(spark):
    daily_df = compute_daily_means(
        make_single_city_readings(spark, (0, 10), (1, 20), (2, 100), (2, 140))
    )
    expected = [("A", 2023, 3, 20.0, 100.0, 116.0, 120.0)]
    assert_same_rows(rows(series.compute_city_percentiles(daily_df)), expected)


def test_reporting_gaps_distinguish_null_readings_from_missing_days(spark):
    input_df = make_single_city_readings(
        spark, (0, None), (1, 5), (2, None), (2, None), (5, 5), (6, 5), (9, None)
    )
    assert rows(quality.find_reporting_gaps(input_df)) == [("A", day(2), day(4), 3, 2)]


def test_conflicting_values_on_same_day_end_stuck_run(spark):
    input_df = make_single_city_readings(
        spark, *((offset, 7.7) for offset in range(8)), (2, 7.7), (4, 7.8)
    )
    assert rows(quality.find_stuck_readings(input_df)) == [
        ("A", day(0), day(3), 4, 7.7)
    ]


def test_outlier_must_strictly_exceed_threshold(spark):
    values = [*[10.0, 10.1, 10.2] * 6, 9.6, 10.6, 10.7, 9.5]
    outliers_df = quality.find_seasonal_outliers(
        make_single_city_readings(spark, *enumerate(values))
    )
    assert sorted(rows(outliers_df)) == [
        ("A", day(20), 10.7, 10.1, 0.1),
        ("A", day(21), 9.5, 10.1, 0.1),
    ]


def test_limit_applies_from_effective_date_until_superseded(spark):
    input_df = readings(spark, [("A", day(offset), None, 60) for offset in range(6)])
    limits_df = make_df(
        spark, "pollutant_limits", [(1, "pm25", day(1), 60), (1, "pm25", day(4), 59.9)]
    )
    result_df = pollutants.count_limit_exceedances(
        input_df, make_df(spark, "cities", [(1, "A", 1)]), limits_df
    )
    assert rows(result_df) == [("A", 2023, "pm25", 5, 2, 60)]


def test_inner_join_drops_unregistered_cities(spark):
    cities_df = make_df(spark, "cities", [(1, "A", 9, 50)])
    register = build_city_register(cities_df, make_df(spark, "provinces", []))
    input_df = readings(spark, [("A",), ("A",), ("a",), (None,)]).select("city")
    assert (
        rows(join_register(input_df, register, "inner"))
        == [("A", 1, 50, None, None)] * 2
    )


def test_pivot_supports_custom_keys_measure_and_aggregate(spark):
    data = [("x", 2023, 1), ("x", 2023, 5), ("y", 2024, 2), ("y", 2025, 9)]
    input_df = make_df(spark, "site string, year int, level int", data)
    pivoted_df = pivot_table(input_df, ["site"], "year", [2023, 2024], "level", F.max)
    assert pivoted_df.columns == ["site", "2023", "2024"]
    assert sorted(rows(pivoted_df)) == [("x", 5, None), ("y", None, 2)]
