"""Read text files with line numbers, even when a file is split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from airlytics.operators.joins import Lookup
from airlytics.storage.scratch import stage


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line under ``paths`` with its file URI (``file_id``), block and read order."""
    return spark.read.load(
        paths, "text", "line string", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        "line",
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Stage ``df`` (one row per :func:`read_lines` row) and add a 1-based ``line_no`` per file.

    Only per-block aggregates are shuffled. The lines themselves are not sorted or reread.
    """
    df = stage(df)
    block_keys = ["file_id", "block_start"]
    block_stats = df.groupBy(block_keys).agg(
        count("*").alias("size"), F.max("read_order").alias("last")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = Lookup(
        block_stats.select(*block_keys, (running_count - col("last")).alias("offset")),
        block_keys,
    )
    numbered = offsets.join(df).withColumn("line_no", col("read_order") + col("offset"))
    return numbered.drop("block_start", "read_order", "offset")
