"""CSV, JSON and Parquet readers and writers that round-trip data losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from airlytics.storage.scratch import unique_name

FILE_FORMATS = ("csv", "json", "parquet")

# Quoted fields may contain line breaks, so CSV files are not splittable. This keeps them small.
ROWS_PER_CSV_FILE = 2_000_000

# Parquet options for large files of readings. In date order, a city repeats only after all others,
# and Parquet falls back to plain encoding unless the first page has repeats and the dictionary fits.
# These sizes cover about 200,000 cities. Beyond that, zstd compresses the plain-encoded names.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 250_000,
    "parquet.page.size": 4 * 1024**2,
    "parquet.dictionary.page.size": 4 * 1024**2,
}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_files(
    frame: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``frame`` as a folder of part files, overwriting any previous export."""
    options = {
        "csv": {**_CSV_DIALECT, "maxRecordsPerFile": ROWS_PER_CSV_FILE},
        "json": {"ignoreNullFields": False},
        "parquet": {},
        "text": {},
    }[file_format]
    writer = frame.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.save(folder, file_format, mode="overwrite", **options)


def read_files(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a folder written by :func:`write_files`."""
    options = {}
    if file_format == "csv":
        # Empty fields are null regardless of nullValue. An unused sentinel keeps "" an empty string.
        options = {**_CSV_DIALECT, "multiLine": True, "nullValue": unique_name("null")}
    return spark.read.load(folder, file_format, schema, mode="FAILFAST", **options)


def read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if folders:
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )
