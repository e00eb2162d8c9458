"""Tests for all named queries, compared against their reference SQL where available."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from airlytics.cli import get_named_queries
from airlytics.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, rows, run_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
SETTINGS = {
    "small_dir": {},
    "odd_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty_dir": {},
}
DESCENDING_SORT_COLUMNS = {
    "city_average": "avg_aqi",
    "worst_month": "avg_aqi",
    "versus_national": "annual_avg_aqi",
    "season_pivot": "winter",
    "season_summary": "season_avg",
    "top_cities": "annual_avg_aqi",
}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Run the selected queries concurrently; return the data directory and futures by query name."""
    input_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name):
        return QUERIES[name](spark, input_dir).toArrow()

    with session_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return input_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(runs, name):
    input_dir, futures = runs
    actual = futures[name].result()
    expected = run_sql(input_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(rows(actual), rows(expected.cast(actual.schema)))


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_no_nan(runs, name):
    assert all(value == value for row in rows(runs[1][name].result()) for value in row)


@pytest.mark.parametrize("name", [*DESCENDING_SORT_COLUMNS, "versus_baseline"])
def test_report_is_sorted_with_nulls_as_lowest(runs, name):
    column = runs[1][name].result()[
        DESCENDING_SORT_COLUMNS.get(name, "pct_vs_baseline")
    ]
    values = column.fill_null(float("-inf")).to_pylist()
    assert values == sorted(values, reverse=name in DESCENDING_SORT_COLUMNS)
