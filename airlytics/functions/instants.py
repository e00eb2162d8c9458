"""UTC date expressions for timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: str) -> str:
    """Return a SQL expression for a timestamp's UTC date as days since the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})"


def utc_date(timestamp: str) -> Column:
    """Return a timestamp's UTC date, aliased as ``reading_date``."""
    return date_from_unix_date(expr(utc_day(timestamp)).cast("int")).alias(
        "reading_date"
    )
