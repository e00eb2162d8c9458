"""Stored daily and monthly tables that apply corrections incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airlytics.jobs.parallel import run_concurrently
from airlytics.operators.changes import (
    VERSION_TYPES,
    as_versioned,
    get_current_readings,
    merge_versions,
    newest_versions,
    get_invalid_changes,
    get_valid_changes,
    get_latest_changes,
)
from airlytics.operators.joins import Lookup
from airlytics.operators.medians import compute_bucketed_medians
from airlytics.operators.rollups import monthly_rollup
from airlytics.sources.tables import SCHEMAS
from airlytics.storage.stored_tables import DEFAULT_BUCKETS, MergeTable, hash_buckets

MONTHLY_SCHEMA = (
    "city string, year int, month int, season string, avg_aqi double, max_aqi double, "
    "min_aqi double, days_poor bigint, avg_pm25 double, rolling_3m double"
)

# Partitioning by month avoids skew from the largest city, and recent changes touch few partitions.
MONTH_PARTITION_EXPR = "coalesce(year(reading_date) * 100 + month(reading_date), 0)"


class DailyTable:
    """Stored daily readings with idempotent, order-independent merges.

    ``partition`` is a SQL expression over the city and date columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition: str = MONTH_PARTITION_EXPR
    ) -> None:
        self._spark = spark
        version_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in VERSION_TYPES.items()
        )
        schema = f"{SCHEMAS['city_day']}, {version_ddl}"
        self._rows = MergeTable(
            spark, f"{folder}/readings", schema, partition, rebalance=False
        )
        self._recent = MergeTable(
            spark, f"{folder}/recent", schema, hash_buckets("city")
        )
        self._quarantine = MergeTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['city_day_changes']}, defect string",
            partition="unix_seconds(received_at) div (30 * 86400)",
        )

    def load(self, readings_df: DataFrame) -> None:
        """Overwrite the table with ``readings_df``."""
        self._rows.replace(as_versioned(readings_df))
        self._recent.clear()

    def merge(self, changes_df: DataFrame, rewrite: bool = True) -> None:
        """Apply valid changes and quarantine invalid ones. This operation is idempotent.

        By default the affected partitions are rewritten, which is too expensive for frequent small
        batches. With ``rewrite=False``, changes go to a small table of recent versions that is
        merged on read. They are visible immediately, and :meth:`compact` moves them to the base
        table.
        """
        target, merge_fn = (
            (self._rows, merge_versions) if rewrite else (self._recent, newest_versions)
        )
        run_concurrently(
            self._spark,
            lambda: target.merge(get_latest_changes(changes_df), merge_fn),
            lambda: self._quarantine.upsert(
                get_invalid_changes(changes_df), ["change_id"]
            ),
        )

    def compact(self) -> None:
        """Move recent versions into the base table partitions. Safe to interrupt."""
        self._rows.merge(self._recent.read(), merge_versions)
        self._recent.clear()

    def read(self) -> DataFrame:
        """Return the current readings, each with the ``change_id`` that set it, if any."""
        if not self._recent.partitions():
            return get_current_readings(self._rows.read())
        # Read recent versions first, so a concurrent compaction can only cause harmless duplicates.
        recent_df = self._recent.read()
        return get_current_readings(merge_versions(self._rows.read(), recent_df))

    def quarantined(self) -> DataFrame:
        """Return the quarantined changes, with the rejection reason in ``defect``."""
        return self._quarantine.read()


class MonthlyTable:
    """Stored monthly statistics for a daily table, refreshed incrementally per city.

    A city is the smallest unit of refresh, because changing one day can shift the median used to
    impute missing values in all of that city's months.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        daily: DailyTable,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        schema = f"{MONTHLY_SCHEMA}, refreshed boolean"
        self._rows = MergeTable(spark, folder, schema, hash_buckets("city", buckets))
        self._daily = daily

    def publish(self) -> None:
        """Fully rebuild the table from the daily table."""
        self._rows.replace(
            _compute_monthly_stats(self._daily.read()).withColumn(
                "refreshed", lit(False)
            )
        )

    def refresh(self, changes_df: DataFrame, rewrite: bool = True) -> None:
        """Merge ``changes_df`` into the daily table and recompute the affected cities from it.

        The daily table reflects all earlier changes, so batches can arrive out of order or be
        retried after a failure. Months with no remaining rows are deleted. See ``DailyTable.merge``
        for ``rewrite``.
        """

        def rebuild_cities(existing_df: DataFrame, cities_df: DataFrame) -> DataFrame:
            city_lookup = Lookup(cities_df, ["city"])
            rebuilt_df = _compute_monthly_stats(
                city_lookup.sift(self._daily.read(), "left_semi")
            )
            unaffected_df = city_lookup.join(existing_df, "left_anti")
            return unaffected_df.unionByName(
                rebuilt_df.withColumn("refreshed", lit(True))
            )

        self._daily.merge(changes_df, rewrite)
        self._rows.merge(
            get_valid_changes(changes_df).select("city").distinct(), rebuild_cities
        )

    def read(self) -> DataFrame:
        """Return the monthly rows. ``refreshed`` flags those rebuilt since the last full build."""
        return self._rows.read()


def _compute_monthly_stats(readings_df: DataFrame) -> DataFrame:
    """Compute the monthly statistics. Precomputing the medians saves one shuffle."""
    return monthly_rollup(
        readings_df, compute_bucketed_medians(readings_df, ["city"], "aqi").table
    )
