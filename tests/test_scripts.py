"""Tests for running analyst SQL scripts against the published tables and views."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from airlytics.jobs.load import publish
from airlytics.plans.publishing import BAD_MONTHS_SCRIPT
from airlytics.storage.scratch import unique_name
from airlytics.storage.warehouse import Warehouse
from tests.support import day, readings, rows


def test_nested_views_reflect_reload_and_persist_when_warehouse_is_reopened(spark):
    warehouse = Warehouse.scratch(spark)
    initial_rows = [("A", day(0), 100.1), ("Level", day(0), 0.3)]
    publish(warehouse, readings(spark, initial_rows))
    assert (
        rows(warehouse.run_script(f"{BAD_MONTHS_SCRIPT} TABLE bad_month_summary")) == []
    )

    new_rows = [
        ("A", day(31), 300.0),
        ("A", day(32), 200.1),
        ("A", day(59), 200.0),
        ("None", day(0)),
    ]
    publish(warehouse, readings(spark, initial_rows + new_rows))
    reopened = Warehouse(spark, unique_name("reopened"), warehouse.folder)
    for instance in (warehouse, reopened):
        assert rows(instance.table("bad_month_summary")) == [("A", 2023, 2, 2, 66.65)]
    assert (
        rows(reopened.run_script("DESCRIBE bad_month_summary;"))[-1][0] == "max_excess"
    )
    assert "monthly_aqi" in reopened.run_script("EXPLAIN TABLE bad_months").first().plan
    reopened.run_script("DROP VIEW bad_month_summary; DROP VIEW bad_months")
    assert reopened.names() == ["city_annual", "monthly_aqi", "raw_aqi"]


def test_semicolons_in_quotes_and_comments_do_not_split_statements(spark):
    script = r"""
        -- it's a comment; really
        CREATE VIEW marks AS SELECT 'a;\'' AS `b;`, "c;" AS d, r'\' AS e /* f; */;;
        SELECT *, :given FROM marks; -- the end
    """
    result_df = Warehouse.scratch(spark).run_script(script, {"given": 1})
    assert rows(result_df) == [("a;'", "c;", "\\", 1)]


def test_script_stops_at_first_error_without_rollback(spark):
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(AnalysisException):
        warehouse.run_script(
            "CREATE VIEW a AS SELECT 1 n; TABLE absent; CREATE VIEW b AS TABLE a"
        )
    assert warehouse.names() == ["a"]
    with pytest.raises(ValueError, match="no statement"):
        warehouse.run_script(" ; -- nothing")
