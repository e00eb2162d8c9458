"""Tests for merging changes into the stored daily and monthly tables."""

from __future__ import annotations

import pytest

from airlytics.jobs.corrections import DailyTable, MonthlyTable
from airlytics.operators.changes import apply_changes
from airlytics.operators.rollups import monthly_rollup
from airlytics.storage.stored_tables import MergeTable
from airlytics.streaming.daily import ChangeStream
from tests.support import assert_same_rows, day, make_df, hour, readings, rows


@pytest.fixture
def stored(spark):
    data = [("A", day(0), 1), ("A", day(0), 2), ("A", day(400), 3), ("A", day(800))]
    return readings(
        spark, [*data, ("B", day(0), 4), ("Gone", day(0), 5), (None, None, 6)]
    )


@pytest.fixture
def daily(spark, tmp_path, stored):
    table = DailyTable(spark, str(tmp_path))
    table.load(stored)
    return table


def make_changes_df(spark, *changes):
    return make_df(spark, "city_day_changes", changes)


def get_city_a_first_day(daily):
    filtered_df = daily.read().filter("city = 'A' AND reading_date = '2023-01-01'")
    return rows(filtered_df.select("aqi", "change_id"))


def test_merge_is_idempotent(spark, daily):
    batch = make_changes_df(
        spark,
        (1, hour(0), "upsert", "A", day(0), 9),
        (2, hour(0), "delete", "Gone", day(0)),
        *[(3, hour(0), "review", "B", day(0), 9)] * 2,
        (4, hour(0), "delete", None, None),
    )
    daily.merge(batch)
    after_first_merge = rows(daily.read())
    daily.merge(batch)
    assert_same_rows(rows(daily.read()), after_first_merge)
    assert len(after_first_merge) == 5 and get_city_a_first_day(daily) == [(9, 1)]
    defects = daily.quarantined().select("change_id", "defect")
    assert_same_rows(rows(defects), [(3, "unknown_op"), (4, "no_city")])


@pytest.mark.parametrize("rewrite", [True, False])
def test_stale_change_does_not_overwrite_newer_change(spark, daily, rewrite):
    daily.merge(make_changes_df(spark, (5, hour(2), "delete", "A", day(0))), rewrite)
    daily.compact()
    daily.merge(make_changes_df(spark, (9, hour(1), "upsert", "A", day(0), 7)), rewrite)
    assert get_city_a_first_day(daily) == []
    daily.merge(make_changes_df(spark, (6, hour(2), "upsert", "A", day(0), 8)), rewrite)
    daily.merge(make_changes_df(spark, (5, hour(2), "delete", "A", day(0))), rewrite)
    assert get_city_a_first_day(daily) == [(8, 6)]


def test_stream_rewrites_readings_only_on_compaction(spark, tmp_path, daily):
    job = ChangeStream(spark, str(tmp_path), daily, 2)
    initial_files = set(daily.read().inputFiles())
    job.store(
        make_changes_df(spark, (1, hour(0), "upsert", "A", day(0), 7)), batch_id=0
    )
    assert get_city_a_first_day(daily) == [(7, 1)] and initial_files <= set(
        daily.read().inputFiles()
    )
    job.store(make_changes_df(spark, (2, hour(0), "delete", "B", day(0))), batch_id=1)
    assert get_city_a_first_day(daily) == [(7, 1)] and not initial_files <= set(
        daily.read().inputFiles()
    )
    assert not any("/recent/" in path for path in daily.read().inputFiles())


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path, stored, daily):
    batch = make_changes_df(
        spark,
        (1, hour(0), "upsert", "A", day(0), 90),
        (2, hour(0), "delete", "A", day(400)),
        (3, hour(0), "delete", "Gone", day(0)),
    )
    monthly = MonthlyTable(spark, str(tmp_path / "monthly"), daily)
    monthly.publish()
    rebuilt_rows = rows(monthly_rollup(apply_changes(stored, batch)))
    for _ in range(2):
        monthly.refresh(batch)
        assert_same_rows(rows(monthly.read().drop("refreshed")), rebuilt_rows)
    expected = [
        ("A", 2023, 90.0, True),
        ("A", 2025, 90.0, True),
        ("B", 2023, 4.0, False),
    ]
    assert_same_rows(
        rows(monthly.read().select("city", "year", "avg_aqi", "refreshed")), expected
    )


@pytest.mark.parametrize("rewrite", [True, False])
def test_successive_refreshes_match_full_rebuild(
    spark, tmp_path, stored, daily, rewrite
):
    changes = [
        (2, hour(2), "upsert", "A", day(0), 100),
        (3, hour(3), "upsert", "A", day(40), 20),
        (1, hour(1), "upsert", "A", day(0), 55),
    ]
    monthly = MonthlyTable(spark, str(tmp_path / "monthly"), daily)
    monthly.publish()
    for change in changes:
        monthly.refresh(make_changes_df(spark, change), rewrite)
    actual = rows(monthly.read().drop("refreshed"))
    assert ("A", 2023, 1, "Winter", 100.0) in [row[:5] for row in actual]
    assert_same_rows(
        actual,
        rows(monthly_rollup(apply_changes(stored, make_changes_df(spark, *changes)))),
    )
    assert_same_rows(actual, rows(monthly_rollup(daily.read())))


def test_merge_rewrites_only_affected_partitions_exactly_once(spark, tmp_path):
    def append_rows(stored, incoming):
        return stored.union(incoming)

    MergeTable(spark, str(tmp_path), "id long", "id div 10").replace(spark.range(30))
    # The table keeps its original partitioning even if a later caller passes another expression.
    table = MergeTable(spark, str(tmp_path), "id long", "id div 7")
    unaffected_files = set(table.read([0, 2]).inputFiles())
    for _ in range(2):
        assert table.merge(spark.range(15, 16), append_rows, batch_id=0) == [1]
    assert unaffected_files < set(table.read().inputFiles())
    assert sorted(row.id for row in table.read().collect()) == sorted([*range(30), 15])
