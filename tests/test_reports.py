"""Tests for the annual reports, using a ten-city reference year and edge cases."""

from __future__ import annotations

import pytest

from airlytics.operators import reports
from tests.support import make_df, rows

SCHEMA = "city string, year int, annual_avg_aqi double, total_poor_days long"

# Inputs: city, annual mean, poor days. Expected: quartile, percent difference from Delhi.
KNOWN_YEAR = [
    ("Delhi", 181.4, 133, 4, None),
    ("Lucknow", 158.4, 71, 4, -12.7),
    ("Kolkata", 140.5, 37, 3, -22.5),
    ("Ahmedabad", 116.8, 2, 3, -35.6),
    ("Jaipur", 107.8, 1, 2, -40.6),
    ("Mumbai", 95.4, 0, 2, -47.4),
    ("Chennai", 88.0, 0, 2, -51.5),
    ("Hyderabad", 85.8, 0, 1, -52.7),
    ("Pune", 79.0, 0, 1, -56.4),
    ("Bengaluru", 73.2, 0, 1, -59.6),
]
CITIES, MEANS, POOR_DAYS, QUARTILES, PERCENTAGES = map(list, zip(*KNOWN_YEAR))


@pytest.fixture
def annual(spark):
    return make_df(spark, SCHEMA, sorted(zip(CITIES, [2023] * 10, MEANS, POOR_DAYS)))


@pytest.fixture
def two_years(spark):
    data = [
        ("Base", 2023, 100),
        ("Base", 2024, 0),
        ("Town", 2023, 50),
        ("Town", 2024, 30),
    ]
    return make_df(spark, SCHEMA, data)


def collect_by_city(report_df, column):
    return dict(rows(report_df.select("city", column)))


def collect_by_year(report_df, column):
    return rows(
        report_df.filter("city = 'Town'").select("year", column).sort("year", column)
    )


def test_city_rank(annual):
    assert collect_by_city(reports.city_rank(annual), "rank") == dict(
        zip(CITIES, range(1, 11))
    )


def test_city_quartiles(annual):
    assert collect_by_city(reports.city_quartiles(annual), "quartile") == dict(
        zip(CITIES, QUARTILES)
    )


def test_versus_national(annual):
    result_df = reports.versus_national(annual).select("city", "nat_avg", "vs_nat")
    assert rows(result_df) == list(
        zip(CITIES, [112.6] * 10, ["Above"] * 4 + ["Below"] * 6)
    )


def test_versus_baseline(annual):
    result_df = reports.versus_baseline(annual, "Delhi").select(
        "city", "pct_vs_baseline"
    )
    assert rows(result_df) == list(zip(CITIES, PERCENTAGES))[:0:-1]


def test_top_cities_and_filter_by_city(annual):
    assert rows(reports.top_cities(annual).drop("year")) == [
        row[:3] for row in KNOWN_YEAR[:3]
    ]
    assert rows(reports.filter_by_city(annual, "Bengaluru")) == [(2023, 73.2, 0)]


def test_unknown_city_returns_no_rows(annual):
    assert reports.filter_by_city(annual, "bengaluru").isEmpty()
    assert reports.versus_baseline(annual, "Nowhere").isEmpty()


def test_ties_share_rank_and_nulls_rank_last(spark):
    means = {"A": 200, "B": 200, "C": 100, "D": None, "E": None}
    ranked_df = reports.city_rank(
        make_df(spark, SCHEMA, [(c, 2023, m) for c, m in means.items()])
    )
    assert collect_by_city(ranked_df, "rank") == {
        "A": 1,
        "B": 1,
        "C": 3,
        "D": 4,
        "E": 4,
    }


def test_city_equal_to_national_mean_is_labelled_below(spark):
    data = [("A", 2023, 100), ("B", 2023, 150), ("C", 2023, 200)]
    labels = collect_by_city(
        reports.versus_national(make_df(spark, SCHEMA, data)), "vs_nat"
    )
    assert labels == {"A": "Below", "B": "Below", "C": "Above"}


def test_reports_span_all_years_unless_grouped_by_year(two_years):
    ungrouped = collect_by_year(
        reports.versus_baseline(two_years, "Base"), "pct_vs_baseline"
    )
    assert ungrouped == [(2023, None), (2023, -50), (2024, None), (2024, -70)]
    yearly_df = reports.versus_baseline(two_years, "Base", by=["year"])
    assert collect_by_year(yearly_df, "pct_vs_baseline") == [(2023, -50), (2024, None)]
    assert collect_by_year(reports.city_rank(two_years, by=["year"]), "rank") == [
        (2023, 2),
        (2024, 1),
    ]
    national_df = reports.versus_national(two_years, by=["year"])
    assert collect_by_year(national_df, "nat_avg") == [(2023, 75), (2024, 15)]
    ntile_df = reports.city_quartiles(two_years, groups=2, by=["year"])
    assert collect_by_year(ntile_df, "quartile") == [(2023, 1), (2024, 2)]
