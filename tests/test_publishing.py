"""Tests for running, resuming and validating warehouse loads."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import assert_true, col, raise_error

from airlytics.cli import main
from airlytics.jobs import load
from airlytics.jobs.etl import QUARANTINE, run_etl
from airlytics.jobs.load import ANNUAL, DAILY, MONTHLY, publish
from airlytics.jobs.summary import HOME_CITY, SUMMARY, WORST_CITIES
from airlytics.jobs.validation import VALIDATION_FILE, Report, validate
from airlytics.storage.scratch import unique_name
from airlytics.storage.stored_tables import AppendTable, MergeTable
from airlytics.storage.versions import CommitLog
from airlytics.storage.warehouse import Warehouse
from tests.support import assert_same_rows, day, readings, rows


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the team's warehouse"


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, unique_name("test"), str(folder))


@pytest.fixture
def given(spark):
    return readings(
        spark, [("A", day(0), 250), ("A", day(1)), ("A", day(400), 50), ("B", None, 9)]
    )


def reopened(warehouse):
    """Simulate a new session by opening the same directory under a database not in the catalog."""
    return Warehouse(warehouse.spark, unique_name("test"), warehouse.folder)


def test_replace_table_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(3))
    previous_df = warehouse.table("numbers")
    replacement_df = spark.range(1).selectExpr("'x' AS name", "7 AS part")
    warehouse.replace_table("numbers", replacement_df, ["part"])
    assert rows(warehouse.table("numbers")) == [("x", 7)]
    assert previous_df.count() == 3


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace_table("numbers", failing_df)
    assert (
        warehouse.table("numbers").count()
        == reopened(warehouse).table("numbers").count()
        == 3
    )


def test_load_resumes_in_new_session_and_skips_completed_stages(
    warehouse, given, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        failing_df = given.select(raise_error("power cut").cast("int").alias("avg_aqi"))
        patch.setattr(load, "rollup_of_filled", lambda *_: failing_df)
        publish(warehouse, given, load_id="first")
    assert warehouse.names() == [DAILY]

    reopened_warehouse = reopened(warehouse)
    assert publish(reopened_warehouse, given, load_id="first") == [MONTHLY, ANNUAL]
    assert publish(reopened_warehouse, given, load_id="first") == []
    assert_same_rows(
        rows(reopened_warehouse.table(ANNUAL)),
        [("A", 2023, 200.0, 1), ("A", 2024, 50.0, 0)],
    )
    assert publish(reopened_warehouse, given.filter("aqi = 50"), load_id="second") == [
        DAILY,
        MONTHLY,
        ANNUAL,
    ]
    assert rows(reopened(warehouse).table(ANNUAL)) == [("A", 2024, 50.0, 0)]


def test_sql_supports_unqualified_table_names_and_parameters(warehouse, given):
    publish(warehouse, given)
    statement = """
        WITH overall AS (SELECT avg(annual_avg_aqi) AS mean FROM City_Annual)
        SELECT Year, gap FROM (
            SELECT City, Year, avg_aqi - (SELECT mean FROM overall) AS gap FROM monthly_aqi)
        WHERE City = :city ORDER BY gap;
    """
    assert rows(warehouse.sql(statement, {"city": "A"})) == [
        (2024, -75.0),
        (2023, 75.0),
    ]
    drilldown_df = load.drilldown(warehouse, day(1), day(500), "Moderate")
    assert rows(drilldown_df) == [("A", day(1), 150.0, 200.0, 200.0)]


def test_validation_evaluates_all_columns_and_continues_after_failure(
    spark, warehouse, folder
):
    warehouse.replace_table("numbers", spark.range(3))
    checks = {
        "no_table": Report("absent", lambda df: df),
        "bad_column": Report(
            "numbers", lambda df: df.withColumn("x", raise_error("oops"))
        ),
        "sound": Report("numbers", lambda df: df.orderBy("id")),
        "empty": Report("numbers", lambda df: df.filter("id < 0")),
    }
    results = validate(warehouse, checks)
    assert [result.status for result in results] == ["FAIL", "FAIL", "PASS", "PASS"]
    assert [result.row_count for result in results] == [None, None, 3, 0]
    saved_report = json.loads((folder / VALIDATION_FILE).read_text())
    assert saved_report["score"] == "2/4"
    assert saved_report["results"]["sound"] == "PASS (3 rows)"
    assert "oops" in saved_report["results"]["bad_column"]


def test_etl_preserves_decimal_precision_and_is_idempotent(warehouse, folder, tmp_path):
    source = tmp_path / "delivery.csv"
    lines = [
        "City,Date,AQI,PM2.5",
        "Capital,2023-01-01,200.004,1.005",
        "Capital,2023-01-01,200.014,1.005",
        "Capital,2023-01-02,,1.005",
        "Home,2023-06-01,30," + "9" * 40,
        "Home,2023-06-02,1,2,3",
    ]
    source.write_text("\n".join(lines))
    for _ in range(2):
        result = run_etl(
            str(source), warehouse, baseline_city="Capital", home_city="Home"
        )
        assert result.passed and tuple(result.profile) == (4, 1, 1)
        assert rows(warehouse.table(MONTHLY).filter("city = 'Capital'")) == [
            ("Capital", 2023, 1, "Winter", 200.01, 200.01, 200.0, 3, 1.0, 200.01)
        ]
        assert_same_rows(
            rows(warehouse.table(MONTHLY).select("avg_pm25")), [(1.0,), (1e40,)]
        )
        assert rows(warehouse.table(SUMMARY)) == [(4, 2, day(0), day(151), 1, 1)]
        assert {row.city for row in warehouse.table(WORST_CITIES).collect()} == {
            "Capital",
            "Home",
        }
        quarantined_row = (f"file:{source}", 6, "extra_fields", True, lines[-1])
        assert rows(warehouse.table(QUARANTINE)) == [quarantined_row]
        assert rows(warehouse.table(HOME_CITY)) == [(2023, 30.0, 0)]
        assert json.loads((folder / VALIDATION_FILE).read_text())["score"] == "9/9"


def test_etl_aggregates_extreme_values_and_preserves_extra_columns(warehouse, tmp_path):
    aqi_by_city = {
        "Mixed": ["100", "1" + "0" * 20],
        "Huge": ["95" + "0" * 15],
        "Fine": ["10.04500001"],
    }
    lines = [
        f"{city},2023-01-01,{aqi},1,7.5"
        for city in aqi_by_city
        for aqi in aqi_by_city[city]
    ]
    source = tmp_path / "delivery.csv"
    lines.append("Vast,2023-01-01," + "9" * 400)
    source.write_text("\n".join(["City,Date,AQI,PM2.5,SO2", *lines]))
    assert run_etl(
        str(source), warehouse, baseline_city="Huge", home_city="Fine"
    ).passed
    expected = [
        ("Mixed", 5e19),
        ("Huge", 9.5e16),
        ("Fine", 10.1),
        ("Vast", float("inf")),
    ]
    assert_same_rows(
        rows(warehouse.table(ANNUAL).select("city", "annual_avg_aqi")), expected
    )
    assert rows(warehouse.sql("SELECT sum(SO2) FROM raw_aqi")) == [(30.0,)]


def test_concurrent_reads_succeed_during_reloads(warehouse, given):
    publish(warehouse, given)
    with ThreadPoolExecutor(1) as pool:
        load_future = pool.submit(lambda: [publish(warehouse, given) for _ in range(4)])
        while not load_future.done():
            assert all(
                warehouse.table(name).columns for name in (DAILY, MONTHLY, ANNUAL)
            )
    assert load_future.result() and warehouse.table(DAILY).count() == 4
    assert warehouse.sql("SHOW TABLES LIKE 'raw_aqi_*'").count() == 2


def test_sql_supports_describe_explain_and_views(warehouse, given):
    publish(warehouse, given)
    assert "avg_aqi" in [
        row.col_name for row in warehouse.sql("DESCRIBE monthly_aqi").collect()
    ]
    plan = warehouse.sql("EXPLAIN SELECT aqi FROM raw_aqi WHERE year = 2024").first()[0]
    assert "PartitionFilters: [isnotnull(year" in plan
    warehouse.sql(
        "CREATE TEMP VIEW recent AS SELECT * FROM city_annual WHERE year = 2024"
    )
    assert warehouse.sql("TABLE recent").count() == 1
    warehouse.sql(
        "CREATE VIEW worst AS SELECT max(annual_avg_aqi) AS aqi FROM city_annual"
    )
    warehouse.sql("CREATE VIEW doubled AS SELECT 2 * aqi AS aqi FROM worst")
    assert rows(reopened(warehouse).table("doubled")) == [(400.0,)]
    warehouse.sql("DROP VIEW doubled")
    assert reopened(warehouse).names() == [ANNUAL, MONTHLY, DAILY, "worst"]
    assert warehouse.spark.catalog.currentDatabase() == "default"


def test_reload_restates_prior_years(spark, warehouse):
    initial_rows = [("A", day(0), 100), ("A", day(1))]
    publish(warehouse, readings(spark, initial_rows))
    comparison_df = load.reload(
        warehouse, readings(spark, [*initial_rows, ("A", day(400), 400)])
    )
    expected = [("A", 2023, 100.0, 175.0, 0, 1), ("A", 2024, None, 400.0, None, 1)]
    assert_same_rows(rows(comparison_df), expected)


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id long")
    table.append(spark.range(1), batch_id=0)
    spark.range(10, 15).write.parquet(str(tmp_path / "batch=1"))
    assert rows(table.read()) == [(0,)]
    table.append(spark.range(10, 11), batch_id=1)
    table.append(spark.range(20, 21), batch_id=1)
    assert sorted(rows(table.read())) == [(0,), (10,)]


def test_commit_log_returns_latest_commit_and_rejects_duplicate_version(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path / "log"))
    assert log.latest() == (0, None)
    for version in range(1, 12):
        log.commit(version, {"number": version})
        assert log.latest() == (version, {"number": version})
    with pytest.raises(FileExistsError):
        log.commit(11, {"number": 0})


def test_only_fully_superseded_versions_are_listed_as_unused(
    spark, warehouse, folder, capsys
):
    merge_table = MergeTable(spark, str(folder / "merged"), "id long", "id")
    warehouse.replace_table("numbers", spark.range(1))
    merge_table.replace(spark.range(1))
    superseded_paths = {str(path) for path in folder.glob("*/version_*")}
    warehouse.replace_table("numbers", spark.range(2))
    warehouse.replace_view("same", "TABLE {database}.numbers")
    merge_table.replace(spark.range(2))
    merge_table.upsert(spark.range(1), ["id"])
    (folder / "notes.txt").write_text("not a table")
    assert main(["unused", str(folder)]) == 0
    assert (
        set(capsys.readouterr().out.splitlines()) == superseded_paths
        and len(superseded_paths) == 2
    )
    assert reopened(warehouse).names() == ["numbers", "same"]


def test_unsafe_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.replace_table("../elsewhere", spark.range(1))
