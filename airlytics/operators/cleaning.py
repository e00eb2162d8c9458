"""Cleaning and labelling of daily readings. No rows are dropped or added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, month, year

from airlytics.functions.labels import aqi_category, season
from airlytics.operators.medians import compute_bucketed_medians


def fill_with_group_median(
    df: DataFrame, keys: Sequence[str] = ("city",), value_col: str = "aqi"
) -> DataFrame:
    """Impute nulls in ``value_col`` with the exact group median.

    Values remain null if a grouping key is null or the group has no non-null values.
    """
    median_col = f"median_{value_col}"
    medians = compute_bucketed_medians(df, keys, value_col)

    def impute(input_df: DataFrame) -> DataFrame:
        return (
            medians.join(input_df)
            .withColumn(value_col, coalesce(value_col, median_col))
            .select(df.columns)
        )

    if medians.fits:
        return impute(df)
    # This join requires a shuffle and sort, so only join the rows that need imputation.
    return df.filter(isnotnull(value_col)).union(impute(df.filter(isnull(value_col))))


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add ``month``, ``year`` and ``season`` columns. December stays in its calendar year."""
    df = readings.withColumns(
        {"month": month("reading_date"), "year": year("reading_date")}
    )
    return df.withColumn("season", season(col("month")))


def clean_daily(readings: DataFrame, null_label: str | None = None) -> DataFrame:
    """Impute missing AQI with the city median, then add the AQI category and calendar columns.

    ``null_label`` is the category assigned when AQI is still null after imputation.
    """
    imputed_df = fill_with_group_median(readings)
    return with_calendar(
        imputed_df.withColumn("aqi_category", aqi_category(null_label=null_label))
    )
