"""Schema inference and column profiling for deliveries with differing headers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    every,
    explode,
    inline,
    isnull,
    length,
    lit,
    map_concat,
    struct,
)

from airlytics.functions.csv_fields import split_record, parse_strict_number
from airlytics.functions.exact import wide_sum
from airlytics.operators.deliveries import KNOWN_HEADERS, select_loaded_readings
from airlytics.standards import MEASURES

_DECLARED_TYPES = {
    "city": "string",
    "reading_date": "date",
    **dict.fromkeys(MEASURES, "double"),
}
# Ingestion and cleaning add these columns, so a delivery's extra columns cannot use their names.
_RESERVED_NAMES = ("extras", "aqi_category", "median_aqi", "month", "year", "season")
_PROFILE_SCHEMA = "column_name string, column_type string, value_count long, null_count long, total double"


@dataclass(frozen=True)
class DeliveredColumn:
    """A source header with the name and type of its target column."""

    header: str
    name: str
    type: str


def infer_delivered_columns(parsed: DataFrame) -> list[DeliveredColumn]:
    """Infer a column for each header name in the usable files, including files with no readings.

    A column with no declared type is numeric if all its values are. Unknown headers are lowercased,
    with punctuation replaced by underscores and trailing underscores added to avoid name collisions.
    """
    header_names = parsed.filter("is_usable_header").select(
        explode(split_record(col("line"))).alias("header"), lit(None).alias("value")
    )
    remarks = create_map(lit("Remarks"), col("remarks"))
    raw_fields = coalesce(map_concat("extras", remarks), remarks)
    values = parsed.filter("loaded").select(explode(raw_fields)).dropna()
    is_number = isnull("value") | parse_strict_number(col("value")).isNotNull()
    headers = (
        header_names.union(values)
        .filter("header != ''")
        .groupBy("header")
        .agg(every(is_number))
    )

    columns = []
    used_names = {*KNOWN_HEADERS.values(), *_RESERVED_NAMES}
    for header, all_numeric in sorted(headers.collect()):
        name = KNOWN_HEADERS.get(header) or _unique_column_name(header, used_names)
        used_names.add(name)
        inferred_type = "double" if all_numeric else "string"
        columns.append(
            DeliveredColumn(header, name, _DECLARED_TYPES.get(name, inferred_type))
        )
    return columns


def select_typed_readings(
    parsed: DataFrame, columns: Sequence[DeliveredColumn]
) -> DataFrame:
    """Return the loaded readings with all known and extra columns, null where not delivered."""

    def typed_value(column: DeliveredColumn) -> Column:
        is_known = column.header in KNOWN_HEADERS
        text = col(column.name) if is_known else col("extras")[column.header]
        return parse_strict_number(text) if column.type == "double" else text

    inferred_cols = {
        c.name: typed_value(c) for c in columns if c.name not in _DECLARED_TYPES
    }
    return (
        select_loaded_readings(parsed)
        .drop("file_id", "line_no")
        .withColumns(inferred_cols)
        .drop("extras")
    )


def profile_columns(table: DataFrame, columns: Sequence[DeliveredColumn]) -> DataFrame:
    """Return the stored type, non-null count, null count and ``total`` for each header.

    ``total`` is the sum of numeric values or of string lengths. All columns are profiled in one scan.
    """
    types = dict(table.dtypes)

    def build_profile(header: str, name: str) -> Column:
        totals = {"double": wide_sum(name), "string": F.sum(length(name))}
        total = totals.get(types[name], lit(None)).cast("double")
        counts = count(name), count_if(isnull(name))
        return struct(lit(header), lit(types[name]), *counts, total)

    profiles = array(*(build_profile(column.header, column.name) for column in columns))
    summary = table.agg(
        count("*"), profiles.cast(f"array<struct<{_PROFILE_SCHEMA}>>").alias("profiles")
    )
    return summary.select(inline("profiles"))


def _unique_column_name(header: str, used_names: set[str]) -> str:
    name = re.sub(r"\W+", "_", header.casefold()).strip("_") or "unnamed"
    while name in used_names:
        name += "_"
    return name
