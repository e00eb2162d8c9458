"""Post-load validation that runs the standard reports against the published data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from airlytics.jobs.load import ANNUAL, MONTHLY
from airlytics.jobs.parallel import run_concurrently
from airlytics.operators import reports
from airlytics.storage.files import Folder
from airlytics.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

VALIDATION_FILE = "validation.json"
VALIDATION_RESULT_SCHEMA = (
    "report string, status string, row_count bigint, error string"
)


class Report(NamedTuple):
    """A report's source relation and the function that builds the report from it."""

    relation: str
    build: Callable[[DataFrame], DataFrame]


class ValidationResult(NamedTuple):
    """The result of one report: ``PASS`` with a row count, or ``FAIL`` with an error message."""

    report: str
    status: str
    row_count: int | None
    error: str | None

    @property
    def passed(self) -> bool:
        """Whether the report completed successfully."""
        return self.status == "PASS"

    def __str__(self) -> str:
        return f"PASS ({self.row_count} rows)" if self.passed else f"FAIL: {self.error}"


def standard_reports(baseline_city: str) -> dict[str, Report]:
    """Return the nine reports every load must support, keyed by name in the validation file."""
    return {
        "1_basic_groupby": Report(MONTHLY, reports.city_average),
        "2_rank_window": Report(ANNUAL, reports.city_rank),
        "3_row_number_partition": Report(MONTHLY, reports.worst_month),
        "4_lag_trend": Report(
            MONTHLY, lambda df: reports.monthly_change(df, baseline_city)
        ),
        "5_cte": Report(ANNUAL, reports.versus_national),
        "6_pivot_case_when": Report(MONTHLY, reports.season_pivot),
        "7_ntile": Report(ANNUAL, reports.city_quartiles),
        "8_self_join": Report(
            ANNUAL, lambda df: reports.versus_baseline(df, baseline_city)
        ),
        "9_seasonal_rank": Report(MONTHLY, reports.season_summary),
    }


def validate(
    warehouse: Warehouse, checks: Mapping[str, Report]
) -> list[ValidationResult]:
    """Run all reports, even if some fail, and save the results in the warehouse folder."""
    tasks = [
        partial(_run_report, warehouse, name, report) for name, report in checks.items()
    ]
    results = run_concurrently(warehouse.spark, *tasks)
    summary = {
        "date": datetime.now(timezone.utc).date().isoformat(),
        "score": f"{sum(result.passed for result in results)}/{len(results)}",
        "results": {result.report: str(result) for result in results},
    }
    Folder(warehouse.spark, warehouse.folder).write_json(VALIDATION_FILE, summary)
    log.info("Validation score %s", summary["score"])
    return results


def _run_report(warehouse: Warehouse, name: str, report: Report) -> ValidationResult:
    observation = Observation()
    try:
        df = report.build(warehouse.table(report.relation))
        # Write to the noop sink: count() would let Spark prune the columns being validated.
        df.observe(observation, count("*").alias("rows")).write.save(
            format="noop", mode="append"
        )
    except Exception as error:
        log.exception("Report %s failed", name)
        return ValidationResult(name, "FAIL", None, str(error))
    return ValidationResult(name, "PASS", observation.get["rows"], None)
