"""Load stage: publish the daily table, the monthly table and the annual view."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from airlytics.functions.exact import wide_sum
from airlytics.functions.labels import is_poor
from airlytics.operators.cleaning import clean_daily
from airlytics.operators.joins import Lookup
from airlytics.operators.rollups import MONTH_KEY, rollup_of_filled
from airlytics.session import small_tasks
from airlytics.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY = "raw_aqi"
MONTHLY = "monthly_aqi"
ANNUAL = "city_annual"
PREVIOUS_ANNUAL = "city_annual_previous"

# SQL equivalent of ``rollups.compute_annual_rollup``, since catalog views must be defined in SQL.
ANNUAL_VIEW = f"""
    SELECT city, year,
           round(avg(rint(avg_aqi * 100)) / 10) / 10 AS annual_avg_aqi,
           sum(days_poor) AS total_poor_days
    FROM {{database}}.{MONTHLY}
    GROUP BY city, year
"""

_MEANS_OF_PERIOD = f"""
    WITH months AS (
        SELECT city, year, month, avg_aqi
        FROM {MONTHLY}
        WHERE year BETWEEN year(:first_date) AND year(:last_date)
          AND make_date(year, month, 1) BETWEEN trunc(:first_date, 'month') AND :last_date
    )
    SELECT city, year, month, avg_aqi, annual_avg_aqi FROM months JOIN {ANNUAL} USING (city, year)
"""


def publish(
    warehouse: Warehouse,
    readings_df: DataFrame,
    *,
    load_id: str | None = None,
    stop_after: str = ANNUAL,
) -> list[str]:
    """Clean and roll up readings, overwrite the published relations, and return the names built.

    An interrupted load can be resumed with the same ``load_id``, even from a new session, and skips
    the completed stages. Use a new ID for new input.
    """

    def publish_daily() -> None:
        warehouse.replace_table(DAILY, clean_daily(readings_df), ["year"], load_id)

    def publish_monthly() -> None:
        # The stored daily rows are already imputed, so the medians are not recomputed.
        monthly_df = rollup_of_filled(warehouse.table(DAILY))
        # Each task keeps aggregation state per city-month: nearly one entry per row if unsorted.
        with small_tasks(warehouse.spark):
            warehouse.replace_table(MONTHLY, monthly_df, load_id=load_id)

    def publish_annual() -> None:
        warehouse.replace_view(ANNUAL, ANNUAL_VIEW, load_id)

    stages = {DAILY: publish_daily, MONTHLY: publish_monthly, ANNUAL: publish_annual}
    if stop_after not in stages:
        raise ValueError(f"stop_after must be one of {', '.join(stages)}")
    built_relations = []
    for relation, run_stage in stages.items():
        if load_id and not built_relations and warehouse.resume(relation, load_id):
            log.info("Load %s has already published %s", load_id, relation)
        else:
            run_stage()
            built_relations.append(relation)
            log.info("Published %s", warehouse.qualified(relation))
        if relation == stop_after:
            break
    return built_relations


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row, city and poor-day counts and the AQI total for each published relation.

    Each relation is read back from the catalog by name.
    """

    def compute_totals(relation: str, poor_days: Column, aqi_col: str) -> DataFrame:
        return warehouse.table(relation).agg(
            lit(relation).alias("relation"),
            count("*").alias("row_count"),
            count_distinct("city").alias("city_count"),
            zeroifnull(poor_days).alias("poor_days"),
            wide_sum(aqi_col).alias("aqi_total"),
        )

    return (
        compute_totals(DAILY, count_if(is_poor()), "aqi")
        .union(compute_totals(MONTHLY, F.sum("days_poor"), "avg_aqi"))
        .union(compute_totals(ANNUAL, F.sum("total_poor_days"), "annual_avg_aqi"))
    )


def reconcile_months(warehouse: Warehouse) -> DataFrame:
    """Full outer join daily row counts with monthly metrics for each city-month.

    Nulls on one side indicate a month missing from that table.
    """
    daily_df = warehouse.table(DAILY).dropna(subset=list(MONTH_KEY))
    counts_df = daily_df.groupBy(*MONTH_KEY).agg(count("*").alias("row_count"))
    monthly_df = warehouse.table(MONTHLY).select(*MONTH_KEY, "avg_aqi", "days_poor")
    return counts_df.join(monthly_df, list(MONTH_KEY), "full")


def reload(warehouse: Warehouse, readings_df: DataFrame) -> DataFrame:
    """Overwrite an earlier load and return the new annual metrics joined with the old ones.

    Years without new readings can also change, because the medians used for imputation may shift.
    """

    def read_metrics(relation: str, prefix: str) -> DataFrame:
        renames = {
            "annual_avg_aqi": f"{prefix}_avg_aqi",
            "total_poor_days": f"{prefix}_poor_days",
        }
        return warehouse.table(relation).withColumnsRenamed(renames)

    warehouse.replace_table(PREVIOUS_ANNUAL, warehouse.table(ANNUAL))
    publish(warehouse, readings_df)
    return (
        read_metrics(ANNUAL, "new")
        .join(read_metrics(PREVIOUS_ANNUAL, "old"), ["city", "year"], "left")
        .select(
            "city",
            "year",
            "old_avg_aqi",
            "new_avg_aqi",
            "old_poor_days",
            "new_poor_days",
        )
    )


def drilldown(
    warehouse: Warehouse, first_date: date, last_date: date, category: str
) -> DataFrame:
    """Return published readings for a date range and category, with monthly and annual means."""
    readings_df = warehouse.table(DAILY).filter(
        col("year").between(first_date.year, last_date.year)
        & col("reading_date").between(first_date, last_date)
        & (col("aqi_category") == category)
    )
    means_df = warehouse.sql(
        _MEANS_OF_PERIOD, {"first_date": first_date, "last_date": last_date}
    )
    return (
        Lookup(means_df, MONTH_KEY)
        .join(readings_df, "inner")
        .select("city", "reading_date", "aqi", "avg_aqi", "annual_avg_aqi")
    )
