"""Tests that compare sketches and samples against exact results."""

from __future__ import annotations

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce

from airlytics.operators import quality, rollups
from airlytics.operators import sketches as sketch_operators
from airlytics.plans import inputs, sketches
from airlytics.standards import MEASURES
from tests.support import assert_same_rows, group_by_key, records, rows


def assert_near_in_rank(estimate, values, quantile):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values) <= (quantile + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.01) * len(values) - 1
    )


def assert_quantiles(result, values_by_key):
    actual = {(key1, key2): stats for key1, key2, *stats in rows(result)}
    assert actual.keys() == values_by_key.keys()
    for key, (count, *estimates) in actual.items():
        assert count == len(values_by_key[key]) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.98)):
            assert_near_in_rank(estimate, values_by_key[key], quantile)


def read_records_with_keys(data_dir):
    table = records(data_dir, "city_day")
    return [row for row in table if None not in (row.city, row.reading_date)]


def test_city_quantiles(spark, data_dir):
    values = group_by_key(
        ((row.city, measure), getattr(row, measure))
        for row in records(data_dir, "city_day")
        for measure in MEASURES
        if None not in (row.city, getattr(row, measure))
    )
    assert_quantiles(sketches.approx_city_quantiles(spark, data_dir), values)


def test_quantiles_are_accurate_for_large_city_across_partitions(spark):
    num_rows = 2_000_000
    large_df = spark.range(0, num_rows, numPartitions=64).selectExpr(
        "'A' AS city", *(f"double(id) AS {measure}" for measure in MEASURES)
    )
    actual = rows(sketch_operators.approx_city_quantiles(large_df))
    assert [row[2] for row in actual] == [num_rows] * 4
    for *_, p50, p90, p98 in actual:
        assert [p50 / num_rows, p90 / num_rows, p98 / num_rows] == pytest.approx(
            [0.5, 0.9, 0.98], abs=0.01
        )


def test_zone_quantiles(spark, data_dir):
    zones = {row.province_id: row.zone_name for row in records(data_dir, "provinces")}
    zone_by_city = {
        city.city: zones.get(city.province_id) for city in records(data_dir, "cities")
    }
    values = group_by_key(
        ((zone_by_city[row.city], row.reading_date.year), row.aqi)
        for row in read_records_with_keys(data_dir)
        if zone_by_city.get(row.city) and row.aqi is not None
    )
    assert_quantiles(sketches.approx_zone_quantiles(spark, data_dir), values)


def test_annual_rollup_is_exact_given_imputed_values(spark, data_dir):
    result = sketches.approx_annual_rollup(spark, data_dir).toArrow()
    fill_values_df = spark.createDataFrame(result).select("city", "fill_aqi").distinct()
    values = group_by_key(
        (r.city, r.aqi) for r in records(data_dir, "city_day") if r.aqi is not None
    )
    for city, fill_value in rows(fill_values_df):
        if city in values:
            assert_near_in_rank(fill_value, values[city], 0.5)
        else:
            assert fill_value is None
    joined_df = inputs.readings(spark, data_dir).join(fill_values_df, "city")
    monthly_df = rollups.monthly_rollup(
        joined_df.withColumn("aqi", coalesce("aqi", "fill_aqi"))
    )
    assert_same_rows(
        rows(result.drop(["fill_aqi"])), rows(rollups.compute_annual_rollup(monthly_df))
    )


def test_coverage_profile(spark, data_dir):
    rows_by_period = group_by_key(
        ((row.reading_date.year, month), row)
        for row in read_records_with_keys(data_dir)
        for month in (row.reading_date.month, None)
    )
    actual = rows(sketches.approx_coverage_profile(spark, data_dir))
    assert len(actual) == len(rows_by_period)
    for year, month, row_count, missing_count, *estimates in actual:
        group = rows_by_period[year, month]
        assert (row_count, missing_count) == (
            len(group),
            sum(row.aqi is None for row in group),
        )
        distinct_sets = [
            {row.city for row in group},
            {(row.city, row.reading_date) for row in group},
            {row.city for row in group if (row.aqi or 0) > 200},
        ]
        for estimate, members in zip(estimates, distinct_sets):
            assert abs(estimate - len(members)) <= max(0.05 * len(members), 2)


def test_coverage_profile_is_accurate_at_high_cardinality(spark):
    input_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS city",
        "make_date(2023, 1 + id % 3, 1) AS reading_date",
        "1D AS aqi",
    )
    annual_row = (
        sketch_operators.approx_coverage_profile(input_df)
        .filter("month IS NULL")
        .first()
    )
    assert math.isclose(annual_row.city_count, 200_000, rel_tol=0.05)
    assert math.isclose(annual_row.city_days, 600_000, rel_tol=0.05)


def test_audit_sample_is_uniform_and_deterministic(spark, data_dir):
    input_df = inputs.readings(spark, data_dir)
    sampled_rows = rows(quality.draw_audit_sample(input_df))
    assert_same_rows(
        rows(quality.draw_audit_sample(input_df.repartition(5))), sampled_rows
    )

    row_counts = Counter(
        (row.city, row.reading_date) for row in read_records_with_keys(data_dir)
    )
    dates = group_by_key(((city, date.year), date) for city, date in sorted(row_counts))
    samples = group_by_key(
        ((city, year), fields) for city, year, *fields in sorted(sampled_rows)
    )
    assert samples.keys() == dates.keys()
    relative_ranks = []
    for (city, year), all_dates in dates.items():
        sample_size = min(5, len(all_dates))
        sampled_dates = sorted({date for _, date, _, _ in samples[city, year]})
        weight = len(all_dates) / sample_size
        expected = [
            [n, d, row_counts[city, d], weight] for n, d in enumerate(sampled_dates, 1)
        ]
        assert len(sampled_dates) == sample_size and samples[city, year] == expected
        relative_ranks += [
            (all_dates.index(date) + 0.5) / len(all_dates) for date in sampled_dates
        ]
    assert abs(statistics.fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
