"""Tests for imputation, labelling and rounding against hand-computed results."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from airlytics.functions import exact
from airlytics.operators import rollups
from airlytics.operators.cleaning import (
    clean_daily,
    fill_with_group_median,
    with_calendar,
)
from airlytics.operators.medians import compute_bucketed_medians
from airlytics.operators.quality import profile
from airlytics.plans import inputs
from tests.support import assert_same_rows, day, make_df, readings, rows


def series(spark, values, city="A"):
    return readings(
        spark, [(city, day(offset), value) for offset, value in enumerate(values)]
    )


def months(spark, values):
    """Build readings for one city from a mapping of ``(year, month)`` to AQI values."""
    data = [
        ("A", date(*month, 1), value)
        for month, group in values.items()
        for value in group
    ]
    return readings(spark, data)


def test_median_imputation_averages_two_middle_values(spark):
    filled_df = fill_with_group_median(series(spark, [10, 20, 30, 100, None]))
    assert sorted(row.aqi for row in filled_df.collect()) == [10, 20, 25, 30, 100]


def test_median_is_nearest_double_to_exact_decimal(spark):
    filled_df = fill_with_group_median(series(spark, [0.1, 0.2, None]))
    assert sorted(row.aqi for row in filled_df.collect()) == [0.1, 0.15, 0.2]


def test_imputation_supports_custom_column_and_group_keys(spark):
    data = [("a", 1, 4, "x"), ("a", 1, None, "y"), ("a", 2, None, "z")]
    input_df = make_df(spark, "site string, shift int, level double, note string", data)
    filled_df = fill_with_group_median(input_df, ["site", "shift"], "level")
    assert_same_rows(rows(filled_df), [("a", 1, 4.0, "x"), ("a", 1, 4.0, "y"), data[2]])


def test_imputation_skips_null_city_and_all_null_groups(spark):
    input_df = readings(spark, [(None, day(0), 7), (None, day(1)), ("Empty", day(2))])

    def collect_categories(**options):
        cleaned_df = clean_daily(input_df, **options).sort("reading_date")
        return rows(cleaned_df.select("aqi", "aqi_category"))

    assert collect_categories() == [(7, "Good"), (None, None), (None, None)]
    assert collect_categories(null_label="Severe") == [
        (7, "Good"),
        (None, "Severe"),
        (None, "Severe"),
    ]
    monthly_df = rollups.monthly_rollup(input_df).select("city", "avg_aqi", "days_poor")
    assert rows(monthly_df) == [("Empty", None, 0)]


def test_category_upper_bounds_are_inclusive(spark):
    input_df = series(spark, [-1, 50, 50.1, 100, 100.1, 200, 200.1, 300, 300.1])
    labels = [row.aqi_category for row in clean_daily(input_df).sort("aqi").collect()]
    assert labels[::2] == ["Good", "Satisfactory", "Moderate", "Poor", "Severe"]
    assert labels[1::2] == ["Good", "Satisfactory", "Moderate", "Poor"]
    assert rollups.monthly_rollup(input_df).first().days_poor == 3


def test_december_is_winter_of_same_calendar_year(spark):
    input_df = months(spark, {(2023, month): [1] for month in range(1, 13)})
    calendar_rows = with_calendar(input_df).sort("month").collect()
    expected = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Monsoon"] * 3
        + ["Post-Monsoon"] * 3
        + ["Winter"]
    )
    assert [row.season for row in calendar_rows] == expected
    assert {row.year for row in calendar_rows} == {2023}


def test_duplicate_count_treats_null_keys_as_equal(spark):
    data = (
        [("A", day(1), 1)] * 3
        + [("A", day(2))]
        + [(None, day(1), 1), (None, day(1), 2)]
    )
    assert rows(profile(readings(spark, data))) == [(6, 1, 3)]


def test_rolling_mean_skips_missing_months_and_crosses_year_boundary(spark):
    input_df = months(
        spark, {(2023, 8): [10], (2023, 12): [20], (2024, 1): [60], (2024, 6): [100]}
    )
    monthly_df = rollups.monthly_rollup(input_df).sort("year", "month")
    assert [row.rolling_3m for row in monthly_df.collect()] == [10, 15, 30, 60]


def test_annual_mean_weights_months_equally(spark):
    monthly_df = rollups.monthly_rollup(
        months(spark, {(2023, 1): [100] * 3, (2023, 2): [200]})
    )
    assert rollups.compute_annual_rollup(monthly_df).first().annual_avg_aqi == 150.0


def test_monthly_mean_rounds_half_even_and_annual_half_away_from_zero(spark):
    values = {(2022, 1): [10.1, 10.1, 10.1, 10.2], (2023, 1): [10.2], (2023, 2): [10.3]}
    monthly_df = rollups.monthly_rollup(months(spark, values))
    assert monthly_df.filter("year = 2022").first().avg_aqi == 10.12
    assert (
        rollups.compute_annual_rollup(monthly_df)
        .filter("year = 2023")
        .first()
        .annual_avg_aqi
        == 10.3
    )


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    counts = [rng.choice([1, 2, 3, 4, 8, 20, 10**6]) for _ in range(4000)]
    # Choose totals whose means fall on a rounding tie or as close to one as possible.
    data = [
        (rng.randint(-(10**8), 10**8) * n // 2 + rng.randint(-1, 1), n) for n in counts
    ]
    scaled_mean = col("total") / col("n")
    rounded_df = make_df(spark, "total long, n long", [*data, (-1, 3)]).select(
        "*",
        exact.round_half_even(scaled_mean, 2),
        exact.round_half_away(scaled_mean, 1),
    )
    for total, count, half_even, half_away in rows(rounded_df):
        mean = Decimal(total) / (100 * count)
        assert repr(half_even) == repr(
            float(mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN)) + 0.0
        )
        assert repr(half_away) == repr(
            float(mean.quantize(Decimal("0.1"), ROUND_HALF_UP)) + 0.0
        )


def test_aggregate_imputation_matches_row_level_regardless_of_partitioning(
    spark, medium_dir
):
    input_df = inputs.readings(spark, medium_dir)
    expected_df = rollups.rollup_of_filled(clean_daily(input_df.coalesce(1)))
    assert set(rows(rollups.monthly_rollup(input_df.repartition(7)))) == set(
        rows(expected_df)
    )


def test_wide_sum_and_mean_match_fraction_arithmetic(spark):
    rng = random.Random(2)
    suffixes = ["", "", "0001", "00000000001"]

    def random_decimal():
        return f"{rng.randint(-30, 30)}.{rng.randrange(0, 1000, 5):03}{rng.choice(suffixes)}"

    groups = [
        [random_decimal() for _ in range(rng.choice([1, 2, 4, 5]))] for _ in range(2000)
    ]
    groups += [["20.09", "1e-30"], ["20.11", "-1e-30"], ["1e-9"], ["999999999999.995"]]
    data = [
        (key, float(literal))
        for key, literals in enumerate(groups)
        for literal in literals
    ]
    input_df = make_df(spark, "key long, x double", data).repartition(5)
    aggregated_df = input_df.groupBy("key").agg(
        exact.wide_sum("x"), exact.wide_mean("x")
    )
    for key, total, mean in rows(aggregated_df):
        values = list(map(Fraction, groups[key]))
        assert mean == float(round(statistics.mean(values), 2)), groups[key]
        assert math.isclose(total, sum(values), rel_tol=1e-15)


def test_bucketed_median_is_exact_for_clustered_and_large_values(spark):
    rng = random.Random(3)
    groups = {
        "close": [
            round(50 + rng.random() / 10 ** rng.randint(1, 9), 12) for _ in range(4000)
        ],
        "huge": [10.0 ** rng.randint(7, 20) for _ in range(99)],
        "apart": [1.01, 1.02, 500.01, 500.02],
    }
    input_df = readings(
        spark, [(city, None, value) for city in groups for value in groups[city]]
    )
    expected = {
        city: float(statistics.median(Fraction(repr(value)) for value in values))
        for city, values in groups.items()
    }
    medians_df = compute_bucketed_medians(input_df, ["city"], "aqi").table
    assert dict(rows(medians_df.select("city", "median_aqi"))) == expected
