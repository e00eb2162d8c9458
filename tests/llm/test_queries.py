"""Tests for all corpus queries on edge cases and empty tables, and against any reference SQL."""

from __future__ import annotations

import inspect

import duckdb
import pyarrow as pa
import pytest

from airlytics.llm import queries
from tests.llm.support import CONFLICTING_COLUMN_NAMES, random_text, write_corpus
from tests.support import assert_same_rows, rows

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}
TEXTS = [
    (1, random_text(1, 40)),
    (1, random_text(1, 40)),
    (2, random_text(1, 39)),
    (None, "x"),
    (3, ""),
    (4,),
    (),
]
EDGE_CASE_TABLES = {
    "documents": TEXTS,
    "benchmark": TEXTS,
    "labels": [(1, 1), (1, 1), (2, 0), (3, None), (None, 1), ()],
    "embeddings": [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [2, 1]),
        (2, [2, 1]),
        (None, [1, 1]),
        (20,),
        (),
    ],
    "pages": [(*row[:1], None, *row[1:]) for row in TEXTS],
}


@pytest.mark.parametrize("name", QUERIES)
def test_handles_nulls_duplicates_and_conflicting_column_names(
    spark, tmp_path_factory, name
):
    baseline_df, conflicting_df = (
        QUERIES[name](
            spark,
            write_corpus(
                tmp_path_factory.mktemp(name), extra_columns, **EDGE_CASE_TABLES
            ),
        )
        for extra_columns in ([], CONFLICTING_COLUMN_NAMES)
    )
    assert baseline_df.dtypes == conflicting_df.dtypes
    assert_same_rows(actual := rows(conflicting_df), rows(baseline_df))
    assert len(actual) == (2 if name == "embedding_neighbors" else len(TEXTS))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert rows(QUERIES[name](spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize("name", ["archived_pages", "benchmark_overlap"])
def test_query_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = pa.table(connection.sql(getattr(queries, f"{name.upper()}_SQL")))
    actual = getattr(queries, name)(spark, small_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))
