"""Rankings, trends and comparisons over the monthly and annual rollups.

Annual reports compare all city-years together by default. Where a report takes ``by``, pass
``["year"]`` to compare within each year instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    inline,
    lag,
    struct,
    when,
)

from airlytics.functions.exact import (
    percent_difference,
    rounded_difference,
    rounded_mean,
)
from airlytics.functions.labels import column_name
from airlytics.operators.joins import Lookup
from airlytics.operators.pivots import pivot_table
from airlytics.operators.ranking import (
    equal_count_group,
    top_n_per_group,
    sort_result,
    with_row_number,
    with_descending_rank,
)
from airlytics.operators.rollups import MONTH_KEY
from airlytics.storage.scratch import materialize

ANNUAL_MEAN_COLUMNS = ("city", "year", "annual_avg_aqi")
AQI_ASCENDING_ORDER = ("annual_avg_aqi", "city", "year")


def worst_first() -> list[Column]:
    """Return sort expressions that order city-years by descending mean AQI, nulls last."""
    return [desc("annual_avg_aqi"), asc("city"), asc("year")]


def city_average(monthly: DataFrame) -> DataFrame:
    """Average each city's monthly mean AQI, sorted highest first."""
    means = monthly.groupBy("city").agg(rounded_mean("avg_aqi").alias("avg_aqi"))
    return sort_result(means, desc("avg_aqi"), "city")


def worst_month(monthly: DataFrame, count: int = 1) -> DataFrame:
    """Return each city's top ``count`` months by descending AQI. Ties favour the earlier month."""
    worst_months = top_n_per_group(
        monthly, ["city"], [desc("avg_aqi"), "year", "month"], count
    )
    return sort_result(
        worst_months.select(*MONTH_KEY, "avg_aqi"), desc("avg_aqi"), *MONTH_KEY
    )


def monthly_change(monthly: DataFrame, city: str) -> DataFrame:
    """Return one city's monthly means with the previous row's mean and the change from it."""
    city_window = Window.partitionBy("city").orderBy("year", "month")
    return (
        monthly.filter(col("city") == city)
        .select(*MONTH_KEY, "avg_aqi", lag("avg_aqi").over(city_window).alias("prev"))
        .withColumn("change", rounded_difference("avg_aqi", "prev"))
        .orderBy("year", "month")
    )


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Compare each monthly mean with the same month a year earlier to control for seasonality."""
    last_year_window = (
        Window.partitionBy("city", "month").orderBy("year").rangeBetween(-1, -1)
    )
    last_year_aqi = F.max("avg_aqi").over(last_year_window).alias("last_year_aqi")
    return monthly.select(*MONTH_KEY, "avg_aqi", last_year_aqi).withColumns(
        {
            "change": rounded_difference("avg_aqi", "last_year_aqi"),
            "pct_change": percent_difference("avg_aqi", "last_year_aqi"),
        }
    )


def season_pivot(
    monthly: DataFrame, seasons: Sequence[str] = ("Winter", "Monsoon")
) -> DataFrame:
    """Pivot each city's mean AQI by season, sorted by the first season descending."""
    pivoted_df = pivot_table(
        monthly, ["city"], "season", seasons, "avg_aqi", rounded_mean
    )
    return sort_result(pivoted_df, desc(column_name(seasons[0])), "city")


def season_summary(monthly: DataFrame) -> DataFrame:
    """Return the mean AQI and total poor days per season across all cities, highest mean first."""
    return (
        monthly.groupBy("season")
        .agg(
            rounded_mean("avg_aqi").alias("season_avg"),
            F.sum("days_poor").alias("poor_days"),
        )
        .orderBy(desc("season_avg"), "season")
    )


def city_rank(annual: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank city-years by descending mean AQI. Ties share a rank and null means rank last."""
    numbered_df = with_row_number(
        annual.select(*ANNUAL_MEAN_COLUMNS), AQI_ASCENDING_ORDER, by
    )
    return with_descending_rank(numbered_df, "annual_avg_aqi", by).select(
        *ANNUAL_MEAN_COLUMNS, "rank"
    )


def city_quartiles(
    annual: DataFrame, groups: int = 4, by: Sequence[str] = ()
) -> DataFrame:
    """Split city-years into ``groups`` equal-sized buckets by ascending mean AQI, nulls first."""
    numbered_df = with_row_number(
        annual.select(*ANNUAL_MEAN_COLUMNS), AQI_ASCENDING_ORDER, by
    )
    return numbered_df.select(
        *ANNUAL_MEAN_COLUMNS, equal_count_group(groups).alias("quartile")
    )


def versus_national(annual: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each city-year ``Above`` if it exceeds the rounded national mean, else ``Below``."""
    means = materialize(annual.select(*ANNUAL_MEAN_COLUMNS))
    label = when(col("annual_avg_aqi") > col("nat_avg"), "Above").otherwise("Below")
    return (
        _with_group_aggregates(means, by, nat_avg=rounded_mean("annual_avg_aqi"))
        .select(*ANNUAL_MEAN_COLUMNS, "nat_avg", label.alias("vs_nat"))
        .orderBy(*worst_first())
    )


def versus_baseline(
    annual: DataFrame, baseline_city: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage difference of other cities' annual means from each baseline year.

    The baseline city's years are collected into a small array and exploded to avoid a self-join.
    """
    means = materialize(annual.select(*ANNUAL_MEAN_COLUMNS))
    is_baseline = col("city") == baseline_city
    baseline = struct(
        col("year").alias("baseline_year"), col("annual_avg_aqi").alias("base")
    )
    pct_diff = percent_difference("annual_avg_aqi", "base").alias("pct_vs_baseline")
    return (
        _with_group_aggregates(
            means, by, baselines=collect_list(when(is_baseline, baseline))
        )
        .filter(~is_baseline)
        .select(*ANNUAL_MEAN_COLUMNS, inline("baselines"))
        .select("city", "year", "baseline_year", "annual_avg_aqi", pct_diff)
        .orderBy("pct_vs_baseline", "city", "year", "baseline_year")
    )


def yearly_scorecard(annual: DataFrame, baseline_city: str) -> DataFrame:
    """Compute rank, quartile, national mean and difference from the baseline city per year."""
    numbered_df = with_row_number(
        annual.select(*ANNUAL_MEAN_COLUMNS), AQI_ASCENDING_ORDER, ["year"]
    )
    enriched_df = _with_group_aggregates(
        with_descending_rank(numbered_df, "annual_avg_aqi", ["year"]),
        ["year"],
        nat_avg=rounded_mean("annual_avg_aqi"),
        base=F.max(when(col("city") == baseline_city, col("annual_avg_aqi"))),
    )
    return enriched_df.select(
        *ANNUAL_MEAN_COLUMNS,
        "rank",
        equal_count_group(4).alias("quartile"),
        "nat_avg",
        percent_difference("annual_avg_aqi", "base").alias("pct_vs_baseline"),
    )


def top_cities(annual: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` most polluted city-years."""
    return (
        annual.select(*ANNUAL_MEAN_COLUMNS, "total_poor_days")
        .orderBy(*worst_first())
        .limit(count)
    )


def filter_by_city(annual: DataFrame, city: str) -> DataFrame:
    """Return one city's annual statistics, or no rows if the city is unknown."""
    return annual.filter(col("city") == city).select(
        "year", "annual_avg_aqi", "total_poor_days"
    )


def _with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that sends a whole group to one task."""
    if not by:
        scalars = {name: df.agg(expr).scalar() for name, expr in aggregates.items()}
        return df.withColumns(scalars)
    aggregated_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return Lookup(aggregated_df, by).join(df)
