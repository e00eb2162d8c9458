"""Streaming jobs that update the daily and monthly tables from CSV deliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from airlytics.functions.csv_fields import Dialect
from airlytics.jobs.corrections import DailyTable
from airlytics.jobs.parallel import run_concurrently
from airlytics.operators.deliveries import select_loaded_readings
from airlytics.operators.medians import medians_from_counts, value_counts
from airlytics.operators.rollups import (
    MONTH_KEY,
    impute_monthly_totals,
    compute_monthly_totals,
    compute_monthly_statistics,
    with_monthly_means,
)
from airlytics.sources.deliveries import get_batch_paths, read_deliveries
from airlytics.sources.tables import SCHEMAS
from airlytics.storage.scratch import materialize
from airlytics.storage.stored_tables import (
    DEFAULT_BUCKETS,
    AppendTable,
    MergeTable,
    hash_buckets,
)
from airlytics.streaming.base import StreamJob

_TOTALS_SCHEMA = (
    "row_count bigint, aqi_count bigint, aqi_units bigint, max_aqi double, min_aqi double, "
    "days_poor bigint, pm25_count bigint, pm25_units bigint"
)
_METRIC_COLUMNS = ("avg_aqi", "max_aqi", "min_aqi", "days_poor", "avg_pm25")


class CsvIngest(StreamJob):
    """Appends the parsed rows of each file from ``deliveries.watch_deliveries`` exactly once.

    Unknown columns are stored in the ``extras`` map to allow for schema drift in later files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = Dialect()
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            f"file_id string, line_no bigint, {SCHEMAS['city_day']}, remarks string, "
            "extras map<string, string>"
        )
        self._table = AppendTable(spark, f"{folder}/readings", schema)
        self._dialect = dialect

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if paths := get_batch_paths(batch_df):
            parsed_df = read_deliveries(self.spark, paths, self._dialect)
            self._table.append(select_loaded_readings(parsed_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class ChangeStream(StreamJob):
    """Merges corrections into ``table``, tolerating out-of-order and duplicate delivery.

    The cost of a batch scales with the volume of recent changes. The table's large partitions are
    rewritten only during compaction, every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: DailyTable,
        compact_every: int = 100,
    ) -> None:
        super().__init__(spark, folder)
        self._table = table
        self._compact_every = compact_every

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df, rewrite=False)
        if (batch_id + 1) % self._compact_every == 0:
            self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()


class MonthlyRollup(StreamJob):
    """Incrementally maintains the monthly table so it matches a batch run over all readings.

    Any new reading can change the median used to impute earlier months. Each month therefore also
    stores its pre-imputation totals, and each city stores its median and its months with missing
    values. A batch rewrites only the months that receive new rows or need to be re-imputed.

    Medians are computed from per-city value counts. Each batch appends its own counts, which are
    compacted every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = DEFAULT_BUCKETS,
        compact_every: int = 50,
    ) -> None:
        super().__init__(spark, folder)
        counts_schema = "city string, aqi double, copies bigint, batch bigint"
        cities_schema = (
            "city string, median_aqi double, gaps array<struct<year: int, month: int>>"
        )
        monthly_schema = (
            "city string, year int, month int, avg_aqi double, max_aqi double, min_aqi double, "
            f"days_poor bigint, avg_pm25 double, median_aqi double, unfilled struct<{_TOTALS_SCHEMA}>"
        )
        self._counts = MergeTable(
            spark, f"{folder}/value_counts", counts_schema, "batch", rebalance=False
        )
        self._cities = MergeTable(
            spark, f"{folder}/cities", cities_schema, hash_buckets("city", buckets)
        )
        self._monthly = MergeTable(
            spark, f"{folder}/monthly", monthly_schema, "year * 100 + month"
        )
        self._compact_every = compact_every

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("city").isNotNull()).select(
            "city", "reading_date", "aqi", "pm25"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(compute_monthly_totals(batch_df)),
            lambda: self._count(batch_df, batch_id),
        )
        cities_df = materialize(self._changed_cities(totals_df, batch_id))
        stale_months_df = cities_df.filter("moved").select("city", inline("gaps"))
        months_df = totals_df.unionByName(stale_months_df, allowMissingColumns=True)
        medians_df = cities_df.select("city", col("median_aqi").alias("new_median"))
        self._monthly.merge(
            months_df.join(medians_df, "city"), _restate_months, batch_id
        )
        # Upsert cities last so that a retry after a failure detects the same median changes.
        self._cities.upsert(cities_df.drop("moved"), ["city"], batch_id)

    def read(self) -> DataFrame:
        return compute_monthly_statistics(
            self._monthly.read(), keep=["unfilled.row_count"]
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_partitions = [
            partition for partition in self._counts.partitions() if partition < batch_id
        ]
        if len(prior_partitions) >= self._compact_every:
            compacted_df = _sum_value_counts(self._counts.read(prior_partitions))
            self._counts.replace(
                compacted_df.withColumn("batch", lit(-1).cast("long")), prior_partitions
            )
        counts_df = value_counts(batch_df, ["city"], "aqi")
        batch_counts_df = counts_df.withColumn("batch", lit(batch_id).cast("long"))
        self._counts.replace(batch_counts_df, [batch_id])

    def _changed_cities(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each batch city's median, whether it changed (``moved``), and months to impute."""
        counts_df = self._counts.read().join(
            self._counts.read([batch_id]), "city", "left_semi"
        )
        medians_df = medians_from_counts(counts_df, ["city"], "aqi")
        new_gaps_df = (
            totals_df.filter(col("aqi_count") < col("row_count"))
            .groupBy("city")
            .agg(collect_list(struct("year", "month")).alias("new_gaps"))
        )
        stored_df = self._cities.read().withColumnRenamed("median_aqi", "old_median")
        gaps = array_union(*(coalesce(name, array()) for name in ("gaps", "new_gaps")))
        median_changed = ~col("median_aqi").eqNullSafe(col("old_median"))
        return (
            medians_df.join(stored_df, "city", "left")
            .join(new_gaps_df, "city", "left")
            .select(
                "city", "median_aqi", gaps.alias("gaps"), median_changed.alias("moved")
            )
        )


def _sum_value_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("city", "aqi").agg(F.sum("copies").alias("copies"))


def _restate_months(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming totals into stored months and re-impute, using ``new_median`` if present."""
    total_columns = stored.select("unfilled.*").columns
    agg_overrides = {"max_aqi": F.max, "min_aqi": F.min}
    merged_df = (
        stored.select(*MONTH_KEY, "median_aqi", "unfilled.*")
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*MONTH_KEY)
        .agg(
            *(
                agg_overrides.get(name, F.sum)(name).alias(name)
                for name in total_columns
            ),
            coalesce(F.max("new_median"), F.max("median_aqi")).alias("median_aqi"),
        )
        .withColumn("unfilled", struct(*total_columns))
    )
    imputed_df = with_monthly_means(impute_monthly_totals(merged_df))
    return imputed_df.select(*MONTH_KEY, *_METRIC_COLUMNS, "median_aqi", "unfilled")
