"""Tests for the named queries on small datasets with hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from airlytics.cli import get_named_queries
from airlytics.plans.inputs import BASELINE_CITY as CAPITAL
from tests.support import assert_same_rows, day, hour, rows, write_tables

# The capital's March value is imputed with its median, 150. Its monthly means are 250 (January
# 2023), 50 (July), 250 (January 2024), 150 (March) and 0 (July), giving annual means of 150.0 and
# 133.3. Ash has monthly means of 10.25 and 289.75, so it ties with the capital in 2023. Blank has
# no valid measurements, and Stray is missing from the cities table.
READINGS = [
    (CAPITAL, date(2023, 1, 1), 250),
    (CAPITAL, date(2023, 7, 1), 50),
    (CAPITAL, date(2024, 1, 1), 250),
    (CAPITAL, date(2024, 3, 1), math.nan),
    (CAPITAL, date(2024, 7, 1), 0),
    ("Ash", date(2023, 1, 1), 10.2),
    ("Ash", date(2023, 1, 1), 10.3),
    ("Ash", date(2023, 7, 1), 289.7),
    ("Ash", date(2023, 7, 2), 289.8),
    ("Blank", date(2023, 10, 1), None),
    ("Blank", date(2023, 10, 1), math.nan),
    ("Blank", date(2023, 11, 1), None, -1),
    ("Blank", None, None),
    ("Stray", date(2023, 1, 1), 250),
    (None, date(2023, 1, 1), 999),
]
EXAMPLE_TABLES = {
    "city_day": READINGS,
    "cities": [(1, CAPITAL, 1, 1000), (2, "Ash", 1, None), (3, "Blank", 2, 50)],
    "provinces": [(1, "Hills", "North"), (2, "Coast", "North")],
    "city_borders": [(1, 2), (2, 1), (1, 1), (3, 1)],
}
EXPECTED_EXAMPLE_RESULTS = {
    "city_average": [
        ("Stray", 250.0),
        ("Ash", 150.0),
        (CAPITAL, 140.0),
        ("Blank", None),
    ],
    "worst_month": [
        ("Ash", 2023, 7, 289.75),
        (CAPITAL, 2023, 1, 250.0),
        ("Stray", 2023, 1, 250.0),
        ("Blank", 2023, 10, None),
    ],
    "monthly_change": [
        (CAPITAL, 2023, 1, 250.0, None, None),
        (CAPITAL, 2023, 7, 50.0, 250.0, -200.0),
        (CAPITAL, 2024, 1, 250.0, 50.0, 200.0),
        (CAPITAL, 2024, 3, 150.0, 250.0, -100.0),
        (CAPITAL, 2024, 7, 0.0, 150.0, -150.0),
    ],
    "season_pivot": [
        (CAPITAL, 250.0, 25.0),
        ("Stray", 250.0, None),
        ("Ash", 10.3, 289.8),
        ("Blank", None, None),
    ],
    "season_summary": [
        ("Winter", 190.1, 3),
        ("Spring", 150.0, 0),
        ("Monsoon", 113.3, 2),
        ("Post-Monsoon", None, 0),
    ],
    "yearly_scorecard": [
        ("Stray", 2023, 250.0, 1, 4, 183.3, 66.7),
        (CAPITAL, 2023, 150.0, 2, 3, 183.3, 0.0),
        ("Ash", 2023, 150.0, 2, 2, 183.3, 0.0),
        ("Blank", 2023, None, 4, 1, 183.3, None),
        (CAPITAL, 2024, 133.3, 1, 1, 133.3, 0.0),
    ],
    "category_counts": [
        (CAPITAL, 2023, 1, 0, 0, 1, 0, 0, "Poor"),
        (CAPITAL, 2024, 1, 0, 1, 1, 0, 0, "Poor"),
        ("Ash", 2023, 2, 0, 0, 2, 0, 0, "Poor"),
        ("Blank", 2023, 0, 0, 0, 0, 0, 3, None),
        ("Stray", 2023, 0, 0, 0, 1, 0, 0, "Poor"),
    ],
    "province_annual": [
        ("Hills", 2023, 2, 150.0, 150.0, 3),
        ("Hills", 2024, 1, 133.3, 133.3, 1),
        ("Coast", 2023, 1, None, None, 0),
    ],
    "top_cities_by_province": [
        ("Hills", 2023, 1, "Ash", 150.0, 2),
        ("Hills", 2023, 2, CAPITAL, 150.0, 1),
        ("Hills", 2024, 1, CAPITAL, 133.3, 1),
    ],
    "area_subtotals": [
        (2023, "province", "North", "Hills", 2, 6, 3, 150.0),
        (2023, "province", "North", "Coast", 1, 3, 0, None),
        (2023, "province", "Unknown", "Unknown", 1, 1, 1, 250.0),
        (2023, "zone", "North", None, 3, 9, 3, 150.0),
        (2023, "zone", "Unknown", None, 1, 1, 1, 250.0),
        (2023, "country", None, None, 4, 10, 4, 1150 / 7),
        (2024, "province", "North", "Hills", 1, 3, 1, 400 / 3),
        (2024, "zone", "North", None, 1, 3, 1, 400 / 3),
        (2024, "country", None, None, 1, 3, 1, 400 / 3),
    ],
    "national_daily_bulletin": [
        (date(2023, 1, 1), 3, 510.25 / 3, 2, 1000, CAPITAL, 250.0),
        (date(2023, 7, 1), 2, 169.85, 1, 0, "Ash", 289.7),
        (date(2023, 7, 2), 1, 289.8, 1, 0, "Ash", 289.8),
        (date(2024, 1, 1), 1, 250.0, 1, 1000, CAPITAL, 250.0),
        (date(2024, 7, 1), 1, 0.0, 0, 0, CAPITAL, 0.0),
    ],
    "versus_neighbors": [
        (CAPITAL, 2023, 150.0, 1, 150.0, False),
        ("Ash", 2023, 150.0, 1, 150.0, False),
        (CAPITAL, 2024, 133.3, 0, None, False),
    ],
    "city_quality_score": [
        (CAPITAL, 5, 0, 1, 0, 0, 548, 4, 400 / 548),
        ("Ash", 4, 0, 0, 0, 1, 183, 3, 300 / 183),
        ("Blank", 4, 1, 4, 1, 1, 32, 0, 0.0),
        ("Stray", 1, 0, 0, 0, 0, 1, 1, 100.0),
    ],
    "duplicate_keys": [
        ("Ash", date(2023, 1, 1), 2, 2, 10.2, 10.3),
        ("Blank", date(2023, 10, 1), 2, 1, None, None),
    ],
    "cleaning_impact": [
        (CAPITAL, 2023, 2, 0, 150.0, 1, 2, 150.0, 1),
        (CAPITAL, 2024, 3, 1, 133.3, 1, 2, 125.0, 1),
        ("Ash", 2023, 4, 0, 150.0, 2, 3, 589.75 / 3, 2),
        ("Blank", 2023, 3, 0, None, 0, 0, None, 0),
        ("Stray", 2023, 1, 0, 250.0, 1, 1, 250.0, 1),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: rows(
        get_named_queries()[name](spark, write_tables(tmp_path, tables))
    )


@pytest.mark.parametrize("name", EXPECTED_EXAMPLE_RESULTS)
def test_query_matches_expected_example_results(run, name):
    assert_same_rows(run(name, **EXAMPLE_TABLES), EXPECTED_EXAMPLE_RESULTS[name])


def test_population_weighting_top_three_and_neighbor_comparison(run):
    aqi_by_city = {"A": 10, "B": 20, "C": 20, "D": 70}
    tables = {
        "city_day": [(city, day(0), aqi) for city, aqi in aqi_by_city.items()],
        "cities": [
            (1, "A", 1, 300),
            (2, "B", 1, 0),
            (3, "C", 1, None),
            (4, "D", 1, 100),
        ],
        "provinces": EXAMPLE_TABLES["provinces"],
        "city_borders": [(4, 1), (2, 4)],
    }
    assert run("province_annual", **tables) == [("Hills", 2023, 4, 30.0, 25.0, 0)]
    top_cities = sorted(row[2:4] for row in run("top_cities_by_province", **tables))
    assert top_cities == [(1, "D"), (2, "B"), (3, "C")]
    assert max(run("versus_neighbors", **tables)) == ("D", 2023, 70.0, 2, 15.0, True)


def test_year_over_year_uses_only_previous_year_and_handles_zero_baseline(run):
    means = {2020: 5, 2022: 0, 2023: 80, 2024: 85}
    data = [("A", date(year, 5, 1), aqi) for year, aqi in means.items()]
    assert sorted(run("year_over_year", city_day=data)) == [
        ("A", 2020, 5, 5.0, None, None, None),
        ("A", 2022, 5, 0.0, None, None, None),
        ("A", 2023, 5, 80.0, 0.0, 80.0, None),
        ("A", 2024, 5, 85.0, 80.0, 5.0, 6.3),
    ]


def test_transitions_require_consecutive_days_and_use_season_of_first_day(run):
    # Day 58 is the last day of February, and day 60 has a null AQI.
    values = {55: 50, 56: 10, 57: 50, 58: 50.1, 59: 301, 60: None, 61: 10}
    actual = run(
        "category_transitions",
        city_day=[("A", day(n), aqi) for n, aqi in values.items()],
    )
    expected = [
        ("Winter", "Good", "Good", 2, 2 / 3),
        ("Winter", "Good", "Satisfactory", 1, 1 / 3),
        ("Winter", "Satisfactory", "Severe", 1, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_neighbor_correlation_requires_thirty_days_and_nonzero_variance(run):
    series = {
        "Up": range(30),
        "Down": range(90, 0, -3),
        "Flat": [7] * 30,
        "Short": range(29),
    }
    actual = run(
        "neighbor_correlation",
        city_day=[
            (city, day(n), aqi) for city in series for n, aqi in enumerate(series[city])
        ],
        cities=list(enumerate([*series, "Silent"])),
        city_borders=[(1, 0), (0, 1), (0, 2), (3, 0), (0, 4), (2, 2)],
    )
    assert_same_rows(
        actual, [(0, 1, 30, -1.0), (0, 2, 30, None), (0, 3, 29, None), (0, 4, 0, None)]
    )


def test_pollutant_correlation_uses_pairwise_complete_rows(run):
    data = [
        ("A", None, 1, 1, 4, 1),
        ("A", None, 2, 3, 4, 2),
        ("A", None, 3, 2, 4, math.nan),
    ]
    actual = run(
        "pollutant_correlation", city_day=[*data, ("A", day(0), None, 9, 9, 9)]
    )
    expected = [
        ("A", "pm25", 3, 2.0, 0.5),
        ("A", "pm10", 3, 4.0, None),
        ("A", "no2", 2, 1.5, None),
    ]
    assert_same_rows(actual, expected)


def test_history_orders_versions_by_received_time_then_id(run):
    changes = [
        (9, hour(0), "upsert", "A", day(0), 7),
        *[(2, hour(1), "delete", "A", day(0), 99)] * 2,
        (3, hour(1), "upsert", "A", day(0), 8),
        (4, hour(2), "Upsert", "A", day(0), 1),
    ]
    original_rows = [("A", day(0), aqi) for aqi in (1, 2, None)]
    assert sorted(
        run("reading_history", city_day=original_rows, city_day_changes=changes)
    ) == [
        (2, "A", day(0), 2, "delete", None, 7.0, hour(1), hour(1)),
        (3, "A", day(0), 3, "upsert", 8.0, None, hour(1), None),
        (9, "A", day(0), 1, "upsert", 7.0, 1.5, hour(0), hour(1)),
    ]


def test_trend_compares_same_calendar_month_across_years(run):
    # January falls by 10 per year over two years, and July rises by 5 over one year.
    # The two slopes are weighted 4:1.
    monthly_aqi = {
        (2022, 1): 300,
        (2024, 1): 280,
        (2022, 7): 50,
        (2023, 7): 55,
        (2024, 12): 900,
    }
    data = [("A", date(*month, 1), aqi) for month, aqi in monthly_aqi.items()]
    actual = run("city_trend", city_day=[*data, ("B", day(0), 1), ("B", day(400), 2)])
    assert_same_rows(actual, [("A", 5, -7.0), ("B", 2, None)])
