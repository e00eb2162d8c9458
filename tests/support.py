"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlytics.sources.tables import SCHEMAS

# Make small inputs use the same execution paths as large ones by disabling automatic broadcast
# joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(number):
    """Return the date ``number`` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=number)


def hour(number):
    """Return the timestamp ``number`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=number)


def make_arrow_table(schema, data):
    """Build an Arrow table for a DDL schema or input table name. Omitted trailing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def make_df(spark, schema, data):
    return spark.createDataFrame(make_arrow_table(schema, data))


def readings(spark, data):
    return make_df(spark, "city_day", data)


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


@cache
def records(data_dir, name):
    """Read an input table as plain Python objects, replacing NaN with ``None``."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [
        SimpleNamespace(**{k: v if v == v else None for k, v in row.items()})
        for row in table
    ]


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a dict of lists."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


@cache
def exact_day_values(data_dir):
    """Return the mean measured AQI per ``(city, date)`` as exact fractions."""
    values = group_by_key(
        ((row.city, row.reading_date), Fraction(str(row.aqi)))
        for row in records(data_dir, "city_day")
        if None not in (row.city, row.reading_date, row.aqi)
    )
    return {key: statistics.mean(group) for key, group in values.items()}


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match in any order, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return found == wanted
