"""Tests for the distribution and reproducibility of synthetic readings."""

from __future__ import annotations

import pytest

from airlytics.session import session_settings
from tests.support import day, make_df, rows
from tests.synthetic import PROFILE_SCHEMA, synthesize_readings


@pytest.fixture
def profiles(spark):
    return make_df(spark, PROFILE_SCHEMA, [("Smoggy", 180, 40), ("Clean", 15, 20)])


def test_readings_match_profile_distributions(spark, profiles):
    synthetic_df = synthesize_readings(profiles, day(0), 10_000)
    pdf = synthetic_df.toPandas()
    assert len(pdf.drop_duplicates(["city", "reading_date"])) == len(pdf) == 20_000
    assert (pdf.reading_date.min(), pdf.reading_date.max()) == (day(0), day(9_999))
    assert pdf.aqi.min() == 10 and pdf.aqi.isna().mean() == pytest.approx(
        0.05, abs=0.005
    )
    assert pdf[["pm25", "pm10", "no2"]].notna().all(axis=None)
    assert (pdf.pm25 / pdf.aqi).dropna().between(0.345, 0.555).all()
    assert (pdf.pm10 / pdf.aqi).dropna().between(0.595, 0.905).all()
    assert (pdf.no2.mean(), pdf.no2.std()) == pytest.approx((40, 15), abs=0.4)
    assert abs(pdf.no2.corr(pdf.aqi)) < 0.03
    smoggy_aqi = pdf.aqi[pdf.city == "Smoggy"]
    assert (smoggy_aqi.mean(), smoggy_aqi.std()) == pytest.approx((180, 40), abs=1.5)


def test_readings_depend_on_seed_but_not_partitioning(spark, profiles):
    baseline_rows = set(rows(synthesize_readings(profiles, day(0), 50)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert set(rows(synthesize_readings(profiles, day(0), 50))) == baseline_rows
    assert (
        not set(rows(synthesize_readings(profiles, day(0), 50, seed=1))) & baseline_rows
    )
