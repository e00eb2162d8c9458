"""End-to-end ETL pipeline from CSV deliveries to validated tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from airlytics.functions.csv_fields import Dialect
from airlytics.jobs.load import DAILY, publish
from airlytics.jobs.parallel import run_concurrently
from airlytics.jobs.summary import profile_input, write_summary
from airlytics.jobs.validation import ValidationResult, standard_reports, validate
from airlytics.operators.delivered_columns import (
    profile_columns,
    infer_delivered_columns,
    select_typed_readings,
)
from airlytics.operators.deliveries import (
    select_loaded_readings,
    select_quarantined_lines,
)
from airlytics.sources.deliveries import read_deliveries
from airlytics.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "csv_quarantine"


@dataclass(frozen=True)
class RunResult:
    """Input profile and report validation results of an ETL run."""

    profile: Row
    outcomes: list[ValidationResult]

    @property
    def passed(self) -> bool:
        """Whether every report ran successfully."""
        return all(outcome.passed for outcome in self.outcomes)


def extract(
    spark: SparkSession, source: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read a CSV file or directory into typed, uncleaned readings with all source columns."""
    return _to_readings(read_deliveries(spark, source, dialect))


def quarantine_lines(warehouse: Warehouse, parsed_df: DataFrame) -> DataFrame:
    """Publish rejected and malformed lines for their senders to correct, and return the table."""
    warehouse.replace_table(QUARANTINE, select_quarantined_lines(parsed_df))
    return warehouse.table(QUARANTINE)


def publish_all_columns(warehouse: Warehouse, parsed_df: DataFrame) -> DataFrame:
    """Overwrite the daily table with all source columns, and profile the stored result."""
    columns = infer_delivered_columns(parsed_df)
    publish(warehouse, select_typed_readings(parsed_df, columns), stop_after=DAILY)
    return profile_columns(warehouse.table(DAILY), columns)


def run_etl(
    source: str,
    warehouse: Warehouse,
    *,
    baseline_city: str,
    home_city: str,
    load_id: str | None = None,
    dialect: Dialect = Dialect(),
) -> RunResult:
    """Read, profile, clean, roll up, publish, validate and summarise the deliveries in ``source``.

    Reports compare against ``baseline_city`` and the summary highlights ``home_city``. Reruns are
    idempotent. See ``load.publish`` for ``load_id``.
    """
    spark = warehouse.spark
    parsed_df = read_deliveries(spark, source, dialect)
    profile, *_ = run_concurrently(
        spark,
        lambda: profile_input(select_loaded_readings(parsed_df)),
        lambda: quarantine_lines(warehouse, parsed_df),
        lambda: publish(warehouse, _to_readings(parsed_df), load_id=load_id),
    )
    log.info("Extracted %s", profile.asDict())
    outcomes, _ = run_concurrently(
        spark,
        lambda: validate(warehouse, standard_reports(baseline_city)),
        lambda: write_summary(warehouse, profile, home_city),
    )
    return RunResult(profile, outcomes)


def _to_readings(parsed_df: DataFrame) -> DataFrame:
    return select_typed_readings(parsed_df, infer_delivered_columns(parsed_df))
