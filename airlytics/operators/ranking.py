"""Distributed row numbers, ranks and ntiles for groups too large for a single task.

A window sends a whole group to one task, and a national ranking has a single group. Here the rows
are range-partitioned and sorted instead. Each partition numbers its own rows, and only partition
row counts are shuffled to compute the offsets that convert these to global row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
)

from airlytics.operators.joins import Lookup
from airlytics.storage.scratch import materialize


def sort_result(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort an expensive result without recomputing it.

    A sort reads its input twice, first to sample range bounds. Rebalancing first makes it reread
    the small shuffle output instead of rerunning the large upstream stage.
    """
    return df.hint("rebalance").orderBy(*order_by)


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` and add the partition ID ``slice`` and ``slice_row``, consecutive within it.

    Range bounds are sampled, so the result is materialized to keep the partitioning stable.
    """
    id_cols = {
        "slice": spark_partition_id(),
        "slice_row": monotonically_increasing_id(),
    }
    return materialize(sort_result(df, *order_by).withColumns(id_cols))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number ``position`` and the ``group_size`` within each ``by`` group.

    The ``by`` columns must not be null. ``order_by`` should break all ties.
    """
    sorted_df = range_partition_and_sort(
        df.withColumn("all_rows", lit(True)), [*by, *order_by]
    )
    keys = ["slice", *(by or ["all_rows"])]
    partition_sizes = sorted_df.groupBy(keys).agg(
        count("*").alias("size"), F.min("slice_row").alias("first_row")
    )
    # These windows process one row per range partition, even when there is only one group.
    group_window = Window.partitionBy(keys[1:])
    preceding_rows = F.sum("size").over(group_window.orderBy("slice")) - col("size")
    offsets = partition_sizes.select(
        *keys,
        (preceding_rows + 1 - col("first_row")).alias("slice_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    position = (col("slice_row") + col("slice_offset")).alias("position")
    return (
        Lookup(offsets, keys)
        .join(sorted_df)
        .select(*df.columns, position, "group_size")
    )


def with_descending_rank(
    numbered_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a higher ``value_col``.

    Expects the output of :func:`with_row_number`, ordered first by ``value_col`` ascending.
    Ties share a rank and leave a gap, and nulls share the last rank.
    """
    keyed_df = numbered_df.withColumn("tie", coalesce(value_col, lit(float("-inf"))))
    rank = F.min(col("group_size") - col("position") + 1).alias("rank")
    rank_lookup = Lookup(keyed_df.groupBy(*by, "tie").agg(rank), [*by, "tie"])
    return rank_lookup.join(keyed_df).select(*numbered_df.columns, "rank")


def equal_count_group(groups: int) -> Column:
    """Compute SQL ``NTILE`` from the :func:`with_row_number` columns. Larger buckets come first."""
    row_index = col("position") - 1
    row_count = col("group_size")
    bucket_size = floor(row_count / groups)
    num_large_buckets = row_count % groups
    large_bucket_index = floor(row_index / (bucket_size + 1))
    small_bucket_index = floor(try_divide(row_index - num_large_buckets, bucket_size))
    return (greatest(large_bucket_index, small_bucket_index) + 1).cast("int")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``position``.

    Spark limits each group to ``n`` rows before the shuffle, so large groups are safe.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping one row with the greatest ``order_by`` values."""
    return top_n_per_group(df, keys, [desc(column) for column in order_by]).drop(
        "position"
    )
