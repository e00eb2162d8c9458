"""End-to-end CLI tests, from synthetic CSV input to exports."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from airlytics.cli import main, get_named_queries
from airlytics.jobs.exports import export_daily_csv
from airlytics.storage.scratch import unique_name
from tests.support import day, make_df
from tests.synthetic import PROFILE_SCHEMA, synthesize_readings


def test_etl_sql_and_export_end_to_end(spark, tmp_path, capsys):
    profiles = make_df(
        spark, PROFILE_SCHEMA, [(f"Town {n}", 70 + 12 * n, 30) for n in range(10)]
    )
    input_dir = str(tmp_path / "deliveries")
    export_daily_csv(synthesize_readings(profiles, day(0), 365), input_dir)
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        unique_name("cli"),
    ]

    city_args = ["--baseline-city", "Town 9", "--home-city", "Town 0"]
    assert main(["etl", input_dir, *warehouse_args, *city_args]) == 0
    results = json.loads((tmp_path / "warehouse" / "validation.json").read_text())[
        "results"
    ]
    row_counts = (10, 10, 10, 12, 10, 10, 10, 9, 4)
    assert list(results.values()) == [f"PASS ({count} rows)" for count in row_counts]

    capsys.readouterr()
    assert main(["sql", "SELECT count(aqi) FROM raw_aqi", *warehouse_args]) == 0
    assert "3650" in capsys.readouterr().out
    assert main(["export", str(tmp_path / "out"), *warehouse_args]) == 0
    assert pq.read_table(tmp_path / "out" / "city_annual.parquet").num_rows == 10


def test_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    assert main(["query", "top_cities", small_dir, "--output", str(tmp_path)]) == 0
    assert pq.read_table(tmp_path / "result.parquet").num_rows == 3


def test_watch_ingests_existing_files(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "City,Date,AQI,PM2.5\nAshby,2023-01-01,1,2\n"
    )
    assert (
        main(["watch", "csv_ingest", str(tmp_path / "inbox"), str(tmp_path / "job")])
        == 0
    )
    assert "Ashby" in capsys.readouterr().out


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)
