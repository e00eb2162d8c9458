"""Consolidate daily filings, the live feed and CSV deliveries into one AQI per city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnotnull, least

from airlytics.functions.exact import exact_mean, wide_unrounded_mean
from airlytics.functions.instants import utc_date
from airlytics.functions.labels import aqi_category, first_matching_label
from airlytics.operators.rollups import measured
from airlytics.standards import DAY_KEY

# Maps each source to its mean AQI column, in order of precedence.
SOURCE_MEAN_COLUMNS = {"daily": "daily_aqi", "live": "live_aqi", "csv": "csv_aqi"}


def consolidate(
    filings: DataFrame, messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each source's unrounded mean per city and date, with the first non-null as ``aqi``.

    A day is ``disputed`` if two of its means fall into different categories. Messages are
    deduplicated and assigned to their UTC observation date. Rows with a null city, date or AQI
    are ignored.

    The sources are unioned rather than joined, so the filings are shuffled once, as partial sums.
    """
    observations = messages.select("message_id", "city", "aqi", utc_date("observed_at"))
    # CSV values may have any number of digits, so only they need the more expensive wide sums.
    csv = (
        measured(deliveries)
        .groupBy(*DAY_KEY)
        .agg(wide_unrounded_mean("aqi").alias("csv_aqi"))
    )
    live = (
        measured(observations)
        .distinct()
        .select(*DAY_KEY, F.col("aqi").alias("live_aqi"))
    )
    daily = measured(filings).select(*DAY_KEY, F.col("aqi").alias("daily_aqi"))

    mean_cols = SOURCE_MEAN_COLUMNS.values()
    source = first_matching_label(
        (name, isnotnull(col)) for name, col in SOURCE_MEAN_COLUMNS.items()
    )
    return (
        daily.unionByName(live, allowMissingColumns=True)
        .unionByName(csv, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            exact_mean("daily_aqi").alias("daily_aqi"),
            exact_mean("live_aqi").alias("live_aqi"),
            F.max("csv_aqi").alias("csv_aqi"),
        )
        .withColumns({"lowest": least(*mean_cols), "highest": greatest(*mean_cols)})
        .select(
            *DAY_KEY,
            coalesce(*mean_cols).alias("aqi"),
            source.alias("source"),
            *mean_cols,
            (aqi_category("lowest") != aqi_category("highest")).alias("disputed"),
        )
    )
