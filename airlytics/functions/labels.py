"""Column expressions for AQI categories and seasons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from airlytics.standards import CATEGORY_BOUNDS, POOR_AQI_THRESHOLD, SEASON_MONTHS


def first_matching_label(cases: Iterable[tuple[str | None, Column]]) -> Column:
    """Return the label of the first matching ``(label, condition)`` pair; null if none match."""
    (label, condition), *remaining_cases = cases
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def aqi_category(
    column: str = "aqi",
    bounds: Mapping[str, float] = CATEGORY_BOUNDS,
    null_label: str | None = None,
) -> Column:
    """Return the first category whose upper bound is >= the AQI; ``null_label`` if AQI is null."""
    aqi = col(column)
    bands = [(label, aqi <= bound) for label, bound in bounds.items()]
    return first_matching_label([(null_label, aqi.isNull()), *bands])


def is_poor(column: str = "aqi") -> Column:
    """Return whether the AQI indicates poor air quality, including severe."""
    return col(column) > POOR_AQI_THRESHOLD


def season(
    month: Column, seasons: Mapping[str, Sequence[int]] = SEASON_MONTHS
) -> Column:
    """Map a month number (1-12) to its season."""
    return first_matching_label(
        (name, month.isin(*months)) for name, months in seasons.items()
    )


def column_name(label: str) -> str:
    """A label as a column name: ``Post-Monsoon`` becomes ``post_monsoon``."""
    return "".join(char if char.isalnum() else "_" for char in label.lower())
