"""File exports for consumers outside the warehouse, each with a matching reader."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from airlytics.functions.exact import exact_sum
from airlytics.jobs.parallel import run_concurrently
from airlytics.operators.ranking import range_partition_and_sort
from airlytics.operators.reports import worst_first
from airlytics.sources.lines import read_lines, with_line_numbers
from airlytics.sources.tables import SCHEMAS
from airlytics.standards import DELIVERY_COLUMNS, MEASURES
from airlytics.storage.files import Folder
from airlytics.storage.formats import FILE_FORMATS, read_files, write_files
from airlytics.storage.scratch import materialize, scratch_folder

# Each export has its own path in the output directory and overwrites nothing else there.
MANIFEST_FILE = "manifest.json"
DAILY_EXPORT = "city_day.csv"
RANKED_EXPORT = "ranked_summary"

_ENTRY_SCHEMA = "City string, annual_avg_aqi double, total_poor_days bigint"


def export_table(
    df: DataFrame, folder: str, name: str, file_formats: Sequence[str] = FILE_FORMATS
) -> None:
    """Export ``df`` to ``<folder>/<name>.<format>`` in each format, overwriting earlier exports.

    The manifest status is ``RUNNING`` during the writes, and ``SUCCESS`` only once all complete.
    """
    spark = df.sparkSession
    df = materialize(df)
    manifest = {
        "job": f"export_{name}",
        "run_date": _utc_now_iso(),
        "schema": df.schema.toDDL(),
    }
    exports = {file_format: f"{name}.{file_format}" for file_format in file_formats}

    def write_manifest(status: str, completed_exports: Sequence[str] = ()) -> None:
        content = {**manifest, "status": status, "exports": list(completed_exports)}
        Folder(spark, folder).write_json(MANIFEST_FILE, content)

    write_manifest("RUNNING")
    writes = [
        partial(write_files, df, f"{folder}/{exports[fmt]}", fmt) for fmt in exports
    ]
    try:
        run_concurrently(spark, *writes)
    except Exception:
        write_manifest("FAILED")
        raise
    write_manifest("SUCCESS", list(exports.values()))


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union all exports listed in the manifest, adding a ``file_format`` column."""
    manifest = Folder(spark, folder).read_json(MANIFEST_FILE)
    if manifest["status"] != "SUCCESS":
        raise RuntimeError(f"The export in {folder} is {manifest['status']}")

    def read_export(export_name: str) -> DataFrame:
        file_format = export_name.rpartition(".")[2]
        df = read_files(
            spark, f"{folder}/{export_name}", file_format, manifest["schema"]
        )
        return df.select(lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.union, map(read_export, manifest["exports"]))


def export_daily_csv(readings_df: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/city_day.csv`` with ``readings_df`` in the delivery format."""
    columns = [col(column).alias(header) for header, column in DELIVERY_COLUMNS.items()]
    # The delivery format cannot distinguish an empty city name from null.
    normalised_df = readings_df.withColumn("city", nullif("city", lit("")))
    write_files(normalised_df.select(*columns), f"{folder}/{DAILY_EXPORT}", "csv")


def read_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the readings written by :func:`export_daily_csv`."""
    table_schema = StructType.fromDDL(SCHEMAS["city_day"])
    csv_schema = StructType()
    for header, column in DELIVERY_COLUMNS.items():
        csv_schema.add(header, table_schema[column].dataType)
    df = read_files(spark, f"{folder}/{DAILY_EXPORT}", "csv", csv_schema)
    return df.toDF(*DELIVERY_COLUMNS.values())


def city_control_totals(readings_df: DataFrame) -> DataFrame:
    """Return counts, date ranges and exact sums per city, so consumers can reconcile an export."""
    return readings_df.groupBy("city").agg(
        count("*").alias("row_count"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        count("aqi").alias("aqi_count"),
        *(exact_sum(measure).alias(f"{measure}_total") for measure in MEASURES),
    )


def write_ranked_documents(annual_df: DataFrame, folder: str) -> None:
    """Write one JSON document per year, listing all cities from most to least polluted.

    The output path is ``<folder>/ranked_summary/year=<year>/summary.json``. Cities are range
    partitioned, sorted and written in parallel, one per line. The part files are then concatenated
    as a byte stream, so the list is never held in memory and no task processes a whole year.
    """
    spark = annual_df.sparkSession
    export_dir = f"{folder}/{RANKED_EXPORT}"
    entry = struct(col("city").alias("City"), "annual_avg_aqi", "total_poor_days")
    line = concat(to_json(entry, {"ignoreNullFields": "false"}), lit(","))
    sorted_df = range_partition_and_sort(annual_df, ["year", *worst_first()])
    staging_dir = scratch_folder(spark, "ranked")
    lines_df = sorted_df.sortWithinPartitions("year", "slice", "slice_row").select(
        "year", "slice", line
    )
    lines_df.write.partitionBy("year", "slice").text(staging_dir, compression="none")

    json_prefix = lit(f'{{"generated_at": "{_utc_now_iso()}", "cities": [')
    write_files(
        sorted_df.select("year").distinct().select("year", json_prefix),
        export_dir,
        "text",
        ["year"],
    )
    for partition in Folder(spark, export_dir).subfolders():
        year_dir = Folder(spark, f"{export_dir}/{partition}")
        (prefix_file,) = year_dir.files()
        # Drop the trailing comma after the last entry.
        year_dir.extend(
            prefix_file,
            _list_part_files(spark, f"{staging_dir}/{partition}"),
            len(",\n"),
            "\n]}\n",
        )
        year_dir.move(prefix_file, "summary.json")


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return a year's part file paths in numeric order, by sorting on name length first."""
    sort_numerically = partial(sorted, key=lambda name: (len(name), name))
    return [
        f"{folder}/{partition}/{name}"
        for partition in sort_numerically(Folder(spark, folder).subfolders())
        for name in sort_numerically(Folder(spark, f"{folder}/{partition}").files())
    ]


def read_ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of the ranked documents, each with its year and ``position``.

    Documents are read line by line, so large files can be split across tasks.
    """
    lines_df = with_line_numbers(read_lines(spark, f"{folder}/{RANKED_EXPORT}"))
    entry = from_json(rtrim("line", lit(",")), _ENTRY_SCHEMA, {"mode": "FAILFAST"})
    return lines_df.filter((col("line_no") > 1) & (col("line") != "]}")).select(
        regexp_extract("file_id", r"/year=(-?\d+)/[^/]*$", 1).cast("int").alias("year"),
        (col("line_no") - 1).alias("position"),
        entry["City"].alias("city"),
        *(entry[name].alias(name) for name in ("annual_avg_aqi", "total_poor_days")),
    )


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="seconds")
