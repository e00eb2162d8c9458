"""Tests for late data, duplicate delivery and crash recovery in the streaming jobs."""

from __future__ import annotations

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airlytics.operators.rollups import monthly_rollup
from airlytics.sources.deliveries import watch_deliveries
from airlytics.sources.tables import watch_table
from airlytics.storage.scratch import unique_name
from airlytics.storage.stored_tables import MergeTable
from airlytics.streaming.alerts import PoorSessions, SpikeAlerts
from airlytics.streaming.daily import CsvIngest, MonthlyRollup
from airlytics.streaming.feed import DailyReadings, FeedLanding, SlidingMean
from airlytics.streaming.monitors import LatestStatus, MonitorOutages
from tests.support import make_arrow_table, assert_same_rows, day, hour, readings, rows


class Inbox:
    """A streaming source directory. Each delivery runs a new job instance to simulate a restart."""

    def __init__(self, spark, folder, make_job, table_name="live_readings"):
        self._spark = spark
        self._table = table_name
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self.new_job = partial(make_job, spark, str(folder / "job"))

    def put(self, *records):
        staging_path = self._inbox / "_incoming"
        pq.write_table(make_arrow_table(self._table, records), staging_path)
        staging_path.rename(self._inbox / unique_name("rows"))

    def stream(self):
        return watch_table(self._spark, str(self._inbox), self._table)

    def deliver(self, *records):
        self.put(*records)
        job = self.new_job()
        job.catch_up(self.stream())
        return job.read()


def crash_before_checkpoint_commit(job, stream_df):
    """Run a job and make it fail after writing a batch but before Spark commits the checkpoint."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("power cut")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)


def make_message(message_id, observed_hour, aqi=250):
    return message_id, 1, "A", hour(observed_hour), hour(observed_hour), aqi


@pytest.mark.parametrize(
    ("make_job", "total", "expected"),
    [
        (FeedLanding, "count(*)", 3),
        (DailyReadings, "sum(message_count)", 3),
        (SlidingMean, "sum(message_count)", 12),
        (PoorSessions, "sum(message_count)", 3),
        (
            lambda spark, folder: SpikeAlerts(spark, folder, readings(spark, [])),
            "count(*)",
            3,
        ),
    ],
)
def test_crash_replay_and_late_redelivery_are_idempotent(
    spark, tmp_path, make_job, total, expected
):
    inbox = Inbox(spark, tmp_path, make_job)
    inbox.put(make_message(1, 1), make_message(2, 2), make_message(2, 2))
    crash_before_checkpoint_commit(inbox.new_job(), inbox.stream())
    inbox.deliver(make_message(2, 2), make_message(3, 10_000))
    assert rows(inbox.deliver(make_message(1, 1)).selectExpr(total)) == [(expected,)]


def test_late_message_merges_two_alert_sessions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, PoorSessions)
    assert (
        inbox.deliver(
            make_message(1, 0), make_message(2, 6, 300), make_message(3, 3, 200)
        ).count()
        == 2
    )
    assert rows(inbox.deliver(make_message(4, 3))) == [("A", hour(0), hour(6), 3, 300)]


def test_late_messages_split_shorten_and_retract_outages(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, MonitorOutages)

    def deliver_and_collect_outages(*hours):
        outages_df = inbox.deliver(*(make_message(offset, offset) for offset in hours))
        return sorted(rows(outages_df.select("last_seen_at", "silent_hours")))

    assert deliver_and_collect_outages(0, 12) == [(hour(0), 12)]
    assert deliver_and_collect_outages(5) == [(hour(0), 5), (hour(5), 7)]
    assert deliver_and_collect_outages(3, 7) == [(hour(7), 5)]


def test_older_observation_does_not_overwrite_latest_status(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, LatestStatus)
    inbox.deliver(make_message(1, 5, 40))
    assert rows(inbox.deliver(make_message(2, 4, 400))) == [
        (1, 1, "A", hour(5), 40, "Good")
    ]


def test_median_change_recomputes_earlier_months(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, MonthlyRollup, "city_day")
    inbox.put(("A", day(0)), ("A", day(40), 100))
    crash_before_checkpoint_commit(inbox.new_job(), inbox.stream())
    monthly_df = inbox.deliver(("A", None, 400)).select(
        "month", "row_count", "avg_aqi", "days_poor"
    )
    assert_same_rows(rows(monthly_df), [(1, 1, 250.0, 1), (2, 1, 100.0, 0)])


def test_running_query_is_stateless_and_accepts_late_messages(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, DailyReadings)
    job = inbox.new_job()
    query = job.start(inbox.stream(), interval="100 milliseconds")
    try:
        for batch in (
            [make_message(1, 0), make_message(2, 100)],
            [make_message(3, 1), make_message(4, 99)],
        ):
            inbox.put(*batch)
            query.processAllAvailable()
        assert query.lastProgress.stateOperators == []
    finally:
        query.stop()
    assert [row.message_count for row in job.read().collect()] == [2, 2]


@pytest.mark.parametrize(
    "make_job", [PoorSessions, MonitorOutages, DailyReadings, SlidingMean]
)
def test_new_day_does_not_rewrite_existing_date_partitions(spark, tmp_path, make_job):
    def make_daily_messages(day_offset):
        events = [
            (monitor, hour(24 * day_offset + h))
            for monitor in range(20)
            for h in (1, 9)
        ]
        return [
            (100 * day_offset + n, m, str(m), ts, ts, 250)
            for n, (m, ts) in enumerate(events)
        ]

    inbox = Inbox(spark, tmp_path, make_job)
    before_df = inbox.deliver(*make_daily_messages(0), *make_daily_messages(1))
    after_df = inbox.deliver(*make_daily_messages(3))
    dated_files = {path for path in before_df.inputFiles() if "/part=20" in path}
    assert (
        dated_files
        and dated_files < set(after_df.inputFiles())
        and before_df.count() < after_df.count()
    )


def test_outages_across_days_are_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(4)
    inbox = Inbox(spark, tmp_path, MonitorOutages)
    events = []
    for min_hour, max_hour in [(80, 120), (200, 260), (0, 30), (100, 210)]:
        batch = [(rng.randrange(4), rng.randint(min_hour, max_hour)) for _ in range(25)]
        events = sorted({*events, *batch})
        outages_df = inbox.deliver(
            *((0, monitor, None, hour(offset)) for monitor, offset in batch)
        )
    expected = [
        (monitor, hour(start), hour(end), float(end - start))
        for (monitor, start), (next_monitor, end) in zip(events, events[1:])
        if monitor == next_monitor and end - start > 3
    ]
    assert_same_rows(rows(outages_df), expected)


def test_new_day_rewrites_only_months_imputed_with_changed_median(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, MonthlyRollup, "city_day")
    history = [
        (city, day(31 * month), 100)
        for city in ("Moved", "Still")
        for month in range(3)
    ]
    files_before = inbox.deliver(
        *history, ("Moved", day(32)), ("Still", day(63))
    ).inputFiles()
    files_after = inbox.deliver(
        *[("Moved", day(100), 300)] * 4, ("Still", day(100), 100)
    ).inputFiles()
    assert {path.split("/")[-2] for path in set(files_before) - set(files_after)} == {
        "part=202302"
    }


def test_monthly_rollup_matches_batch_after_compaction_and_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    inbox = Inbox(spark, tmp_path, partial(MonthlyRollup, compact_every=2), "city_day")
    data = [
        (rng.choice("ABC"), day(rng.randrange(200)), rng.choice([None, 5 * n]), n)
        for n in range(80)
    ]
    inbox.deliver(*data[:20])
    inbox.deliver(*data[20:40])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "upsert", None)
        inbox.deliver(*data[40:60])
    result_df = inbox.deliver(*data[60:]).drop("row_count")
    assert_same_rows(rows(result_df), rows(monthly_rollup(readings(spark, data))))


def test_csv_ingest_loads_each_file_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    inbox.mkdir()
    (inbox / "a.csv").write_text("City,Date,AQI,PM2.5\nA,2023-01-01,1,2\n")
    crash_before_checkpoint_commit(
        CsvIngest(spark, folder), watch_deliveries(spark, str(inbox))
    )
    (inbox / "b [1] 100%.csv").write_text("AQI,PM2.5,City,Date\n3,4,B,2023-01-02\n")
    job = CsvIngest(spark, folder)
    job.catch_up(watch_deliveries(spark, str(inbox)))
    assert_same_rows(rows(job.read().select("city", "aqi")), [("A", 1.0), ("B", 3.0)])


def test_landing_deduplicates_heavily_repeated_message(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, FeedLanding)
    inbox.deliver(*[make_message(1, 1)] * 30_000, make_message(2, 2))
    job = inbox.new_job()
    assert job.landed.read().count() == 2 and job.quarantine.read().isEmpty()
