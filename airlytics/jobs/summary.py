"""Write load summary tables alongside the published tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from airlytics.jobs.load import ANNUAL, DAILY
from airlytics.jobs.parallel import run_concurrently
from airlytics.operators import quality
from airlytics.operators.reports import filter_by_city, top_cities
from airlytics.session import small_tasks
from airlytics.storage.warehouse import Warehouse

SUMMARY = "run_summary"
WORST_CITIES = "summary_worst_cities"
HOME_CITY = "summary_home_city"


def profile_input(readings: DataFrame) -> Row:
    """Return the ``quality.profile`` row for the readings.

    Uses small tasks because each task keeps every city-day it reads in memory.
    """
    with small_tasks(readings.sparkSession):
        return quality.profile(readings).first()


def write_summary(warehouse: Warehouse, profile: Row, home_city: str) -> None:
    """Write coverage and data quality metrics, the three worst city-years, and home city stats.

    ``profile`` is the ``quality.profile`` row for the raw input, since cleaning hides the defects.
    """
    defects = {
        key: lit(profile[key]).cast("long") for key in ("missing_aqi", "duplicate_rows")
    }
    annual = warehouse.table(ANNUAL)
    tables = {
        SUMMARY: quality.summarize_coverage(warehouse.table(DAILY)).withColumns(
            defects
        ),
        WORST_CITIES: top_cities(annual),
        HOME_CITY: filter_by_city(annual, home_city),
    }
    writes = [partial(warehouse.replace_table, name, df) for name, df in tables.items()]
    run_concurrently(warehouse.spark, *writes)
