"""Tests for daily AQI from multiple sources or from pollutants, against hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest

from airlytics.operators.consolidation import consolidate
from airlytics.operators.pollutants import find_dominant_pollutant
from airlytics.session import session_settings
from tests.support import day, make_df, hour, readings, rows

EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)


def test_consolidate_applies_source_priority_and_flags_category_conflicts(spark):
    daily_rows = [
        ("A", NEW_YEAR, 49.9),
        ("A", NEW_YEAR, 50.1),
        ("B", NEW_YEAR),
        (None, EVE, 1.0),
    ]
    messages = [
        *[(1, 1, "B", hour(0), hour(1), 90.0)] * 3,
        (2, 1, "B", hour(23), hour(30), 110.0),
        (3, 1, "B", hour(-1), hour(1), 301.0),
        (4, 1, "B", None, hour(1), 5.0),
    ]
    csv_rows = [("A", NEW_YEAR, 0.001), ("B", NEW_YEAR, 100.001), ("a", EVE, 1e20)]
    csv_rows += [("C", EVE, value) for value in (0.1, 0.2, 0.3)]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        live_df = make_df(spark, "live_readings", messages)
        actual = rows(
            consolidate(readings(spark, daily_rows), live_df, readings(spark, csv_rows))
        )
    assert sorted(actual) == [
        ("A", NEW_YEAR, 50.0, "daily", 50.0, None, 0.001, False),
        ("B", EVE, 301.0, "live", None, 301.0, None, False),
        ("B", NEW_YEAR, 100.0, "live", None, 100.0, 100.001, True),
        ("C", EVE, 0.2, "csv", None, None, 0.2, False),
        ("a", EVE, 1e20, "csv", None, None, 1e20, False),
    ]


def test_dominant_pollutant_has_highest_sub_index_with_exact_ties(spark):
    data = [
        ("Bound", day(0), None, 60.0, 100.0, 80.0),
        ("Endless", day(0), None, 380.0, 670.0, 20.0),
        ("Negative", day(0), 99.0, -1.0, None, -0.1),
        ("Partly", day(0), None, -5.0, 0.0, 130.0),
        ("Partly", day(0), None, None, 0.0, -130.0),
        # The means 0.2 (PM2.5) and 1/3 (PM10) both map to a sub-index of 1/3.
        *(
            ("Thirds", day(0), None, *pair)
            for pair in [(0.1, 0.3), (0.2, 0.3), (0.3, 0.4)]
        ),
        ("Undated", None, None, 1.0),
    ]
    assert sorted(
        rows(find_dominant_pollutant(readings(spark, data)).drop("reading_date"))
    ) == [
        ("Bound", 100.0, 100.0, 100.0, 100.0, "pm25", "Satisfactory"),
        ("Endless", 500.0, 700.0, 25.0, 700.0, "pm10", "Severe"),
        ("Partly", None, 0.0, 150.0, 150.0, "no2", "Moderate"),
        ("Thirds", 1 / 3, 1 / 3, None, 1 / 3, "pm25", "Good"),
    ]


def test_breakpoints_are_configurable(spark):
    input_df = readings(spark, [("A", day(0), None, 500.0, None, 3.3)])
    result_df = find_dominant_pollutant(input_df, {"no2": (1.1, 2.2, 3.3, 4.4, 5.5)})
    assert rows(result_df) == [("A", day(0), 200.0, 200.0, "no2", "Moderate")]
    with pytest.raises(ValueError, match="rising"):
        find_dominant_pollutant(input_df, {"no2": (1, 2, 2, 3, 4)})
