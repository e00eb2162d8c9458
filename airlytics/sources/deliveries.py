"""Read and parse CSV deliveries from files or from the archive table.

Each delivery has its own header, so files are read as text lines, which ``operators.deliveries``
then parses into the declared schema. Large files are split across tasks like any text file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl2

from airlytics.functions.csv_fields import Dialect
from airlytics.operators.deliveries import (
    mark_header_rows,
    has_known_header,
    parse_as_data,
    with_layout,
)
from airlytics.operators.joins import Lookup
from airlytics.sources.lines import read_lines, with_line_numbers
from airlytics.sources.tables import build_file_stream_reader, read_table
from airlytics.storage.scratch import stage
from airlytics.storage.task_files import with_first_line

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery lines archived in ``city_day_csv`` as input for ``parse_lines``."""
    lines = read_table(spark, data_dir, "city_day_csv")
    headers = lines.filter("line_no = 1").select("file_id", col("line").alias("header"))
    return Lookup(with_layout(headers), ["file_id"]).join(lines)


def read_archived_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived lines once and stage them, as :func:`read_deliveries` does for files."""
    parsed = parse_as_data(read_archived_lines(spark, data_dir), Dialect())
    return mark_header_rows(stage(_drop_valid_line_text(parsed)), col("line_no") == 1)


def read_deliveries(
    spark: SparkSession, paths: str | list[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Read and parse CSV files, searching folders recursively. ``file_id`` is the file's URI.

    Tasks first fetch only the header of each file. The text is then scanned once and staged as
    typed rows; only lines with an error ``reason`` keep their raw text. A first line with no known
    column names is not treated as a header and is rejected with the rest of its file.
    """
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    files = with_first_line(
        listing.select(col("_metadata.file_path").alias("file_id"), "path")
    )
    layouts = with_layout(files.select("file_id", col("first_line").alias("header")))
    parsed = parse_as_data(
        Lookup(layouts, ["file_id"]).join(read_lines(spark, paths)), dialect
    )
    numbered = with_line_numbers(_drop_valid_line_text(parsed))
    return mark_header_rows(numbered, has_known_header() & (col("line_no") == 1))


def watch_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives in ``folder``, without opening the file."""
    return (
        build_file_stream_reader(spark)
        .load(folder, "binaryFile", _BINARY_FILE_SCHEMA)
        .select("path")
    )


def get_batch_paths(batch_df: DataFrame) -> list[str]:
    """Return the file paths in a :func:`watch_deliveries` batch, with glob characters escaped."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()]


def _drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text unless the line has a ``reason``, as headers parsed as data do."""
    return parsed.withColumn("line", nvl2("reason", "line", lit(None)))
