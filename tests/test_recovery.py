"""Tests for repairing stored readings by quarantine replay. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from airlytics.functions.csv_fields import Dialect
from airlytics.jobs.recovery import DeliveryStore
from airlytics.plans.deliveries import SAMPLER_DIALECT
from airlytics.sources.deliveries import read_deliveries
from tests.support import day, rows

LINES = [
    "Date,City,AQI,PM2.5,SO2",
    "2023-01-01,N/A,1,1,1",
    "2023/1/2,A,2,1,2",
    "2023/1/2,A,2,1,2",
    "2023-01-03,A,--,1,3",
    "13/1/2023,NULL,>500,1,--",
    "1/4/2023,A",
    "2023/1/5,A,1,1,1,one too many",
]
STRICT_ROWS = [
    (2, "N/A", day(0), 1.0, "1"),
    (3, "A", None, 2.0, "2"),
    (4, "A", None, 2.0, "2"),
    (5, "A", day(2), None, "3"),
    (6, "NULL", None, None, "--"),
    (7, "A", None, None, None),
]
REPAIRED_ROWS = [
    (2, "N/A", day(0), 1.0, "1"),
    (3, "A", day(1), 2.0, "2"),
    (4, "A", day(1), 2.0, "2"),
    (5, "A", day(2), None, "3"),
    (6, None, day(12), None, None),
    (7, "A", day(3), None, None),
]


@pytest.fixture
def store(spark, tmp_path):
    """Load a delivery with strict parsing, truncate the source file and return the reopened store."""
    delivery_path = tmp_path / "delivery.csv"
    store_dir = str(tmp_path / "store")
    delivery_path.write_text("\n".join(LINES))
    DeliveryStore(spark, store_dir).load(read_deliveries(spark, str(delivery_path)))
    delivery_path.write_text("")
    return DeliveryStore(spark, store_dir)


def read_store_contents(store):
    """Return the daily rows and the quarantined line numbers, both in line order."""
    daily_df = store.daily.read().selectExpr(
        "line_no", "city", "reading_date", "aqi", "extras['SO2']"
    )
    quarantined_rows = store.quarantine.read().collect()
    return rows(daily_df.sort("line_no")), sorted(
        row.line_no for row in quarantined_rows
    )


def test_replay_repairs_rows_in_place_and_rerun_is_noop(store, tmp_path):
    assert {row.outcome for row in store.replay().collect()} == {"held"}
    assert read_store_contents(store) == (STRICT_ROWS, [3, 4, 5, 6, 7])

    outcomes_df = store.replay(SAMPLER_DIALECT).select("line_no", "outcome")
    assert dict(rows(outcomes_df)) == {
        6: "held",
        **dict.fromkeys([3, 4, 5, 7], "released"),
    }
    assert read_store_contents(store) == (REPAIRED_ROWS, [6])

    files_before = set(tmp_path.rglob("*"))
    assert rows(store.replay(SAMPLER_DIALECT).select("line_no", "outcome")) == [
        (6, "held")
    ]
    assert set(tmp_path.rglob("*")) == files_before

    store.replay(
        Dialect(
            (">500", *SAMPLER_DIALECT.missing_markers), SAMPLER_DIALECT.date_formats
        )
    )
    assert read_store_contents(store) == (REPAIRED_ROWS, [])


def test_replay_can_be_retried_after_failure_between_table_writes(store, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("the store is out of reach")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.quarantine, "merge", raise_storage_error)
        store.replay(SAMPLER_DIALECT)
    assert read_store_contents(store) == (REPAIRED_ROWS, [3, 4, 5, 6, 7])
    store.replay(SAMPLER_DIALECT)
    assert read_store_contents(store) == (REPAIRED_ROWS, [6])
