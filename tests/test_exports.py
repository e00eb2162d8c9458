"""Tests for the format and overwrite behavior of exported and archived files."""

from __future__ import annotations

import csv
import json

import pytest

from airlytics.jobs import archive, exports
from airlytics.jobs.etl import extract
from airlytics.operators.cleaning import clean_daily
from airlytics.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    day,
    make_df,
    readings,
    rows,
)

ANNUAL_SCHEMA = "city string, year int, annual_avg_aqi double, total_poor_days long"


def read_exported_lines(export_dir, pattern):
    paths = sorted(export_dir.rglob(pattern))
    return [line for path in paths for line in path.read_text().splitlines()]


def test_export_overwrites_only_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for row in [("Old", 2020, 1, 1), (' A, "B"', 2023, None, 0)]:
        exports.export_table(
            make_df(spark, ANNUAL_SCHEMA, [row]), str(tmp_path), "annual"
        )

    assert (tmp_path / "notes.txt").read_text() == "keep me"
    header = ("city", "year", "annual_avg_aqi", "total_poor_days")
    csv_records = set(
        map(tuple, csv.reader(read_exported_lines(tmp_path, "part*.csv")))
    )
    assert csv_records == {header, (' A, "B"', "2023", "", "0")}
    json_records = list(map(json.loads, read_exported_lines(tmp_path, "part*.json")))
    assert json_records == [dict(zip(header, (' A, "B"', 2023, None, 0)))]
    manifest = json.loads((tmp_path / exports.MANIFEST_FILE).read_text())
    assert manifest["status"] == "SUCCESS" and manifest["job"] and manifest["run_date"]
    assert manifest["exports"] == ["annual.csv", "annual.json", "annual.parquet"]


def test_single_format_failure_marks_manifest_failed(spark, tmp_path):
    nested_df = spark.range(1).selectExpr("array(id) AS not_for_csv")
    with pytest.raises(Exception, match="CSV"):
        exports.export_table(nested_df, str(tmp_path), "nested")
    with pytest.raises(RuntimeError, match="FAILED"):
        exports.read_exports(spark, str(tmp_path))


def test_daily_csv_export_round_trips_through_extract(spark, tmp_path):
    data = [
        (' A, "B" ', day(0), 999999.9, -0.1, 0.0, None),
        ("Back\\slash", None, None, 1.0, 2.0, 3.0),
        (None, None, None, None, None, None),
    ]
    exports.export_daily_csv(readings(spark, data), str(tmp_path))
    assert_same_rows(
        rows(extract(spark, str(tmp_path))), [(*row, None) for row in data]
    )


def read_json_documents(export_dir):
    return [
        json.loads(path.read_text())
        for path in sorted(export_dir.glob("*/year=*/[!.]*"))
    ]


def test_writes_one_document_per_year_sorted_by_descending_aqi(spark, tmp_path):
    data = [
        ("B", 2023, 5, 0),
        ("A", 2023, 5, 0),
        ("C", 2023, None, 0),
        ("D\n]}", 2023, 9, 2),
    ]
    exports.write_ranked_documents(
        make_df(spark, ANNUAL_SCHEMA, [*data, ("A", 2024, 1, 0)]), str(tmp_path)
    )
    doc_2023, doc_2024 = read_json_documents(tmp_path)
    assert list(doc_2023) == ["generated_at", "cities"]
    assert doc_2023["generated_at"] == doc_2024["generated_at"]
    assert [entry["City"] for entry in doc_2023["cities"]] == ["D\n]}", "A", "B", "C"]
    assert doc_2023["cities"][-1] == {
        "City": "C",
        "annual_avg_aqi": None,
        "total_poor_days": 0,
    }


def test_year_split_across_partitions_produces_single_document(spark, tmp_path):
    row_count = 400_001
    annual_df = spark.range(row_count).selectExpr(
        "string(id) AS city",
        "2023 AS year",
        "double(-id) AS annual_avg_aqi",
        "id total_poor_days",
    )
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": "2m"}
    ):
        exports.write_ranked_documents(annual_df, str(tmp_path))
        entries_df = exports.read_ranked_documents(spark, str(tmp_path))
        assert (
            entries_df.filter("position = total_poor_days + 1").count()
            == entries_df.count()
            == row_count
        )
    (document,) = read_json_documents(tmp_path)
    assert [entry["City"] for entry in document["cities"]] == list(
        map(str, range(row_count))
    )


def test_part_files_are_written_in_parallel_and_concatenated_in_order(
    spark, tmp_path, monkeypatch
):
    exports.write_ranked_documents(
        make_df(spark, ANNUAL_SCHEMA, [("Old", 2020, 1, 1)]), str(tmp_path)
    )
    parts_dir = tmp_path / "scratch" / "parts"
    monkeypatch.setattr(
        exports, "scratch_folder", lambda *_: str(parts_dir), raising=False
    )
    data = [(f"é{i}", 2023, -i, 0) for i in range(600)]
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "20",
    }
    with session_settings(spark, settings):
        exports.write_ranked_documents(
            make_df(spark, ANNUAL_SCHEMA, data), str(tmp_path)
        )
    assert len({path.name.split("-")[1] for path in parts_dir.rglob("part-*")}) == 12
    (document,) = read_json_documents(tmp_path)
    assert [entry["City"] for entry in document["cities"]] == [
        city for city, *_ in data
    ]


def test_year_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def get_other_partition_mtimes():
        paths = (
            path
            for path in tmp_path.rglob("*.parquet")
            if "year=2024" not in path.parts
        )
        return {path: path.stat().st_mtime_ns for path in paths}

    initial_rows = [
        ("A", day(0), 1),
        ("A", day(400), 2),
        ("A", day(401), 3),
        ("A", None, 4),
    ]
    archive.write_year_partitions(
        clean_daily(readings(spark, initial_rows)), str(tmp_path)
    )
    mtimes_before = get_other_partition_mtimes()
    archive.write_year_partitions(
        clean_daily(readings(spark, [("A", day(402), 5)])), str(tmp_path)
    )
    assert mtimes_before and get_other_partition_mtimes() == mtimes_before
    archived_df = archive.read_archive(spark, str(tmp_path)).select("year", "aqi")
    assert_same_rows(rows(archived_df), [(2023, 1.0), (2024, 5.0), (None, 4.0)])
