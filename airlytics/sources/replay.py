"""Replay stored tables as incoming files to backfill file-based streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    pmod,
    rand,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from airlytics.storage.files import Folder
from airlytics.storage.scratch import scratch_folder

DEFAULT_WAVES = 2
_BYTE_ORDER_MARK = "\ufeff"


def restore_deliveries(lines: DataFrame, folder: str, num_waves: int = 1) -> None:
    """Restore each archived delivery as one CSV file, hashed across ``num_waves`` subfolders.

    Each file reads back as exactly its archived lines, with an empty first line if that is missing.
    """
    # Readers strip a leading BOM as an encoding marker, so double one that is part of the data.
    header = regexp_replace("line", f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK)
    headers = (
        lines.select("file_id")
        .distinct()
        .join(lines.filter(col("line_no") == 1), "file_id", "left")
        .select("file_id", lit(None), coalesce(header, lit("")))
    )
    data_lines = lines.filter(col("line_no") != 1).select("file_id", "line_no", "line")
    all_lines = data_lines.union(headers).select(
        pmod(xxhash64("file_id"), num_waves).alias("wave"),
        col("file_id").alias("delivery"),
        "line_no",
        "line",
    )
    sorted_lines = all_lines.repartition("delivery").sortWithinPartitions(
        "wave", "delivery", "line_no"
    )
    sorted_lines.drop("line_no").write.partitionBy("wave", "delivery").text(folder)


def with_archived_file_id(df: DataFrame) -> DataFrame:
    """Replace each restored file path in ``file_id`` with the original delivery ID."""
    archived_id = regexp_extract("file_id", r"/delivery=(-?\d+)/[^/]*$", 1)
    return df.withColumn("file_id", archived_id.cast("long"))


def replay_deliveries(
    lines: DataFrame, num_waves: int = DEFAULT_WAVES
) -> Iterator[str]:
    """Replay archived deliveries into a new folder in waves, yielding its path after each."""
    root = scratch_folder(lines.sparkSession, "replay")
    restore_deliveries(lines, f"{root}/pending", num_waves)
    yield from _release_waves(lines.sparkSession, root)


def replay_table(df: DataFrame, num_waves: int = DEFAULT_WAVES) -> Iterator[str]:
    """Replay ``df`` into a new folder in waves of Parquet files, yielding its path after each.

    Rows are assigned to waves at random, so they arrive out of order and duplicates can span waves.
    """
    root = scratch_folder(df.sparkSession, "replay")
    df_with_wave = df.withColumn("wave", floor(rand(seed=0) * num_waves))
    df_with_wave.write.partitionBy("wave").parquet(f"{root}/pending")
    yield from _release_waves(df.sparkSession, root)


def _release_waves(spark: SparkSession, root: str) -> Iterator[str]:
    for wave in Folder(spark, f"{root}/pending").subfolders():
        Folder(spark, root).move(f"pending/{wave}", f"inbox/{wave}")
        yield f"{root}/inbox"
