"""Exact medians from value counts.

Readings are first counted per group and value. This aggregates rows before the shuffle and
partitions a large group by value. A task then sees only a group's distinct values, whose number is
bounded by the one-decimal scale of stored measures regardless of the row count.

Values without a fixed scale are counted by *bucket* instead, and the bucket containing the median
is subdivided until the median is isolated. Small groups have few repeated values, so counting them
would shuffle nearly every row twice. Their raw values are shuffled once and sorted instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    get,
    isnotnull,
    lit,
    nanvl,
    rint,
    shiftright,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from airlytics.functions.exact import wide_midpoint
from airlytics.functions.statistics import clamp
from airlytics.operators.joins import Lookup
from airlytics.session import small_tasks
from airlytics.storage.formats import COMPACT_PARQUET
from airlytics.storage.scratch import materialize_and_measure, stage

# Initial buckets are 0.1 wide up to this magnitude, so each one-decimal value gets its own bucket.
_MAX_BUCKETED_VALUE = 1e6
_REFINEMENT_BUCKETS = 65_536
# Groups with at most this many rows are sorted as a single array.
SMALL_GROUP_ROWS = 50_000
# Target number of values per task, since a task holds all the values it sorts in memory.
VALUES_PER_TASK = 1_000_000


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group as ``copies``, including nulls."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("copies"))


def mark_median_rows(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Copy ``value_col`` to ``middle`` on the one or two rows whose mean is the group's median."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frequency = when(col(value_col).isNotNull(), col("copies"))
    ranked = counts.withColumns(
        {
            "through": F.sum(frequency).over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "total": F.sum(frequency).over(window.rowsBetween(start, end)),
        }
    )
    cumulative_count = col("through")
    is_median_row = col("total").between(
        2 * (cumulative_count - frequency), 2 * cumulative_count
    )
    return ranked.withColumn("middle", when(is_median_row, col(value_col))).drop(
        "through", "total"
    )


def medians_from_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``row_count``, ``missing_<value_col>`` and the exact ``median_<value_col>`` per group."""
    null_count = when(col(value_col).isNull(), col("copies")).otherwise(0)
    return (
        mark_median_rows(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(null_count).alias(f"missing_{value_col}"),
            wide_midpoint(F.min("middle"), F.max("middle")).alias(
                f"median_{value_col}"
            ),
        )
    )


def compute_group_medians(
    df: DataFrame, keys: Sequence[str] = ("city",), value_col: str = "aqi"
) -> DataFrame:
    """Return the row count, null count and exact median per group, excluding rows with a null key."""
    counts = value_counts(df.dropna(subset=list(keys)), keys, value_col)
    return medians_from_counts(counts, keys, value_col)


def compute_bucketed_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> Lookup:
    """Compute the exact ``median_<value_col>`` per group, for values of any cardinality."""

    def run_first_pass(groups: DataFrame) -> Lookup:
        # A task that writes to many shuffle partitions first buffers all its rows in memory.
        with small_tasks(df.sparkSession):
            return Lookup(groups, keys, "_rows")

    # A Parquet row group cannot be split across tasks, so small tasks need small row groups.
    options = {**COMPACT_PARQUET, "parquet.block.row.count.limit": VALUES_PER_TASK}
    values = stage(df.select(*keys, col(value_col).alias("value")), **options)
    small_df, large_df = _split_by_group_size(values, keys, small_group_rows)
    small_medians = _compute_small_group_medians(
        small_df, keys, tasks=values.count() // VALUES_PER_TASK + 1
    )
    if large_df is None:
        return run_first_pass(small_medians).renamed(median=f"median_{value_col}")

    value = col("value")
    low = col("_low")
    high = col("_high")
    initial_bucket = rint(10 * clamp(value, -_MAX_BUCKETED_VALUE, _MAX_BUCKETED_VALUE))
    # Each bound gets its own bucket, so that every pass narrows the search.
    fraction = nanvl(try_divide(value - low, high - low), lit(0.0))
    finer_bucket = (
        when(value < low, -2)
        .when(value == low, -1)
        .when(value < high, floor(fraction * _REFINEMENT_BUCKETS))
        .otherwise(_REFINEMENT_BUCKETS + 1 + (value > high).cast("int"))
    )
    medians = run_first_pass(
        small_medians.unionByName(_find_median_buckets(large_df, keys, initial_bucket))
    )
    is_resolved = low.isNull() | (low >= high)
    while not (unresolved := medians.table.filter(~is_resolved)).isEmpty():
        refined = _find_median_buckets(
            Lookup(unresolved, keys).join(large_df, "inner"), keys, finer_bucket
        )
        medians = Lookup(
            medians.table.filter(is_resolved).union(refined), keys, "_rows"
        )
    return medians.renamed(median=f"median_{value_col}")


def _split_by_group_size(
    values: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` and larger groups (``None`` if there are none)."""
    # Compare by hash so null keys can match. A collision only makes a small group count as large.
    key_hash = xxhash64(*keys)
    sizes = values.groupBy(key_hash.alias("_large")).count()
    large_hashes, stats = materialize_and_measure(
        sizes.filter(col("count") > max_rows).select("_large"), groups=count("*")
    )
    if not stats["groups"]:
        return values, None
    large_hashes = broadcast(large_hashes)
    is_large = key_hash == col("_large")
    return values.join(large_hashes, is_large, "anti"), values.join(
        large_hashes, is_large, "semi"
    )


def _compute_small_group_medians(
    values: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Compute small-group medians in one pass, with the same schema as :func:`_find_median_buckets`."""
    # Without an explicit partition count, adaptive execution coalesces partitions by compressed size.
    cores = values.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        values.repartition(max(tasks, cores), *keys)
        if tasks > 1
        else values.repartition(*keys)
    )
    groups = repartitioned.groupBy(*keys).agg(
        sort_array(collect_list("value")).alias("_sorted"), count("*").alias("_rows")
    )
    size = array_size("_sorted")
    return groups.select(
        *keys,
        get("_sorted", shiftright(size, 1)).alias("_low"),
        get("_sorted", shiftright(size - 1, 1)).alias("_high"),
        "_rows",
    ).withColumn("median", wide_midpoint(col("_low"), col("_high")))


def _find_median_buckets(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the bounds of each group's median bucket. ``median`` is exact unless ``_low < _high``.

    If the median falls between two buckets, the bounds are the nearest values on either side.
    """
    counts = values.groupBy(*keys, when(isnotnull("value"), bucket).alias("band")).agg(
        count("*").alias("copies"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    low, high = (when(isnotnull("middle"), col(bound)) for bound in ("_low", "_high"))
    return (
        mark_median_rows(counts, keys, "band")
        .groupBy(*keys)
        .agg(
            F.max(low).alias("_low"),
            F.min(high).alias("_high"),
            F.sum("copies").alias("_rows"),
        )
        .withColumn("median", wide_midpoint(col("_low"), col("_high")))
    )
