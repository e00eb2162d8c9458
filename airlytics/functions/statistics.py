"""Statistical expressions that handle degenerate input safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def correlation(x_col: str, y_col: str, min_pairs: int) -> Column:
    """Aggregate: return the Pearson correlation over rows where both columns are non-null.

    Returns null if there are fewer than ``min_pairs`` such rows or either column is constant over
    them. Constant columns are detected by comparing min and max, because a variance merged across
    partitions is rarely exactly zero. ``F.corr`` is avoided because it raises on zero variance in
    ANSI mode.
    """
    both_present = col(x_col).isNotNull() & col(y_col).isNotNull()
    x = when(both_present, col(x_col))
    y = when(both_present, col(y_col))
    is_defined = (count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_defined, clamp(coefficient, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
