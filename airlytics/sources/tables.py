"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.streaming import DataStreamReader

from airlytics.session import fixed_partitions
from airlytics.standards import MEASURES

_MEASURES_SCHEMA = ", ".join(f"{measure} double" for measure in MEASURES)

SCHEMAS = {
    "city_day": f"city string, reading_date date, {_MEASURES_SCHEMA}",
    "city_day_csv": "file_id bigint, line_no bigint, line string",
    "city_day_changes": (
        "change_id bigint, received_at timestamp, op string, city string, reading_date date, "
        f"{_MEASURES_SCHEMA}, reason string"
    ),
    "live_readings": (
        "message_id bigint, monitor_id bigint, city string, observed_at timestamp, "
        f"received_at timestamp, {_MEASURES_SCHEMA}"
    ),
    "cities": (
        "city_id bigint, city string, province_id bigint, population bigint, "
        "aliases array<string>, notes string"
    ),
    "city_borders": "city_id bigint, neighbor_id bigint",
    "provinces": "province_id bigint, province string, zone_name string",
    "pollutant_limits": "province_id bigint, pollutant string, valid_from date, daily_limit double",
}

# Approximate input bytes per shuffle partition in each micro-batch when processing a backlog.
BATCH_BYTES_PER_PARTITION = 128 * 1024**2


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN measures with null, since Spark treats NaN as larger than any other number."""
    measure_cols = [name for name in df.columns if name in MEASURES]
    return df.withColumns({name: nanvl(name, lit(None)) for name in measure_cols})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN measures with null."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that processes every file under a folder once, regardless of age."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=BATCH_BYTES_PER_PARTITION * fixed_partitions(spark),
    )


def watch_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the named input table's schema."""
    return nan_to_null(
        build_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(folder)
    )
