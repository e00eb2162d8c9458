"""Cross-tabulations of readings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    nullifzero,
    when,
    zeroifnull,
)

from airlytics.functions.labels import aqi_category, column_name, first_matching_label
from airlytics.operators.medians import compute_group_medians
from airlytics.operators.rollups import drop_null_keys, reading_year
from airlytics.standards import CATEGORY_BOUNDS

UNRATED = "Unrated"


def pivot_table(
    df: DataFrame,
    row_keys: Sequence[str],
    pivot_col: str,
    pivot_values: Iterable[object],
    measure: str,
    aggregate: Callable[[Column], Column] = avg,
) -> DataFrame:
    """Aggregate ``measure`` into one row per ``row_keys`` and one column per pivot value.

    The caller supplies the pivot values, so the schema does not depend on the data. Conditional
    aggregates need one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    key, value = col(pivot_col), col(measure)
    agg_exprs = [
        aggregate(when(key == pivot_value, value)).alias(column_name(str(pivot_value)))
        for pivot_value in pivot_values
    ]
    return df.groupBy(*row_keys).agg(*agg_exprs)


def category_counts(readings: DataFrame) -> DataFrame:
    """Count each city-year's readings per category, imputing missing AQI with the city median.

    ``main_category`` is the most frequent category. Ties go to the more severe one.
    """
    raw_counts = (
        drop_null_keys(readings)
        .groupBy("city", reading_year(), aqi_category().alias("category"))
        .count()
    )
    median_category = aqi_category("median_aqi", null_label=UNRATED)
    imputed_counts = raw_counts.join(
        compute_group_medians(readings), "city"
    ).withColumn("category", coalesce("category", median_category))
    counts = pivot_table(
        imputed_counts,
        ["city", "year"],
        "category",
        [*CATEGORY_BOUNDS, UNRATED],
        "count",
        lambda count: zeroifnull(F.sum(count)),
    )
    rated_counts = {
        label: col(column_name(label)) for label in reversed(CATEGORY_BOUNDS)
    }
    max_count = nullifzero(greatest(*rated_counts.values()))
    main_category = first_matching_label(
        (label, count == max_count) for label, count in rated_counts.items()
    )
    return counts.withColumn("main_category", main_category)
