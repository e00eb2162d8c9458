"""Tests for CSV delivery ingestion. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
from itertools import product

from pyspark.sql.functions import col

from airlytics.functions.csv_fields import Dialect, split_record
from airlytics.jobs.etl import extract, publish_all_columns
from airlytics.operators.deliveries import (
    select_loaded_readings,
    parse_lines,
    select_quarantined_lines,
)
from airlytics.plans.deliveries import (
    csv_ingest,
    extract_profile,
    publish_evolving_schema,
)
from airlytics.plans.streams import stream_csv_ingest
from airlytics.session import session_settings
from airlytics.sources.deliveries import read_archived_lines, read_deliveries
from airlytics.sources.replay import restore_deliveries, with_archived_file_id
from airlytics.sources.tables import read_table
from airlytics.storage.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    day,
    make_df,
    rows,
    write_tables,
)


def parse_rfc4180_record(line):
    """Parse an RFC 4180 record into fields, or return ``None`` if its quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def test_split_record_matches_rfc4180_reference_parser(spark):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    lines += ['"' + '""a,' * 50_000 + '"', "," * 50_000 + '""']
    fields = split_record(col("line"))
    for line, actual in rows(
        make_df(spark, "line string", zip(lines)).select("line", fields)
    ):
        assert actual == parse_rfc4180_record(line), line


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "later on").mkdir()
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfCity,Date,AQI,PM2.5\r\nA,2023-01-01,1,2\r\n"
    )
    (tmp_path / "later on" / "b.csv").write_text(
        "PM2.5,NO2,AQI,Date,City\n3,4,NA,2023-02-30,B"
    )
    with_remarks = b"Date,City,AQI,PM2.5,Remarks\n2023-01-02,C,5,6,dusty\n"
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(with_remarks))
    (tmp_path / "no_index.csv").write_text("City,Date,PM2.5\nD,2023-01-01,1\n")
    (tmp_path / "no_header.csv").write_text("E,2023-01-01,1,2\n")
    (tmp_path / "empty.csv").write_text("")
    expected = [
        ("A", day(0), 1.0, 2.0, None, None, None),
        ("B", None, None, 3.0, None, 4.0, None),
        ("C", day(1), 5.0, 6.0, None, None, "dusty"),
    ]
    assert_same_rows(rows(extract(spark, str(tmp_path))), expected)
    assert rows(extract(spark, str(tmp_path / "a.csv"))) == expected[:1]
    quarantined_df = select_quarantined_lines(read_deliveries(spark, str(tmp_path)))
    assert sorted(row.reason for row in quarantined_df.collect()) == [
        "bad_date",
        *["bad_header"] * 2,
    ]


def test_file_split_across_partitions_skips_only_first_line(spark, tmp_path):
    header = "AQI,PM2.5,Date,City"
    lines = [
        header if n % 100 == 0 else f"{n},1,2023-01-01,Twin City" for n in range(2000)
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": "4096"}
    ):
        actual = rows(extract(spark, str(tmp_path)).select("city", "aqi"))
        quarantined_rows = select_quarantined_lines(
            read_deliveries(spark, str(tmp_path))
        ).collect()
    assert sorted(row.line_no for row in quarantined_rows) == list(
        range(101, 2000, 100)
    )
    expected = [("Twin City", float(n)) for n in range(2000) if n % 100]
    assert_same_rows(actual, expected + [("City", None)] * 19)


def test_restore_writes_one_file_per_delivery_and_matches_archive(
    spark, odd_dir, tmp_path
):
    lines_df = read_archived_lines(spark, odd_dir)
    restore_dir = tmp_path / "restored"
    restore_deliveries(read_table(spark, odd_dir, "city_day_csv"), str(restore_dir))
    assert (
        len(list(restore_dir.rglob("part-*")))
        == lines_df.select("file_id").distinct().count()
    )
    restored_df = with_archived_file_id(
        select_loaded_readings(read_deliveries(spark, str(restore_dir)))
    )
    archived_df = select_loaded_readings(parse_lines(lines_df))
    assert_same_rows(
        rows(restored_df.drop("line_no")), rows(archived_df.drop("line_no"))
    )


def test_both_readers_treat_bom_in_archived_text_as_data(spark, tmp_path):
    lines = [(1, 1, "\ufeffCity,Date,AQI,PM2.5"), (1, 2, "A,2023-01-01,1,2")]
    input_dir = write_tables(tmp_path, {"city_day_csv": lines})
    assert (
        csv_ingest(spark, input_dir).count()
        == extract_profile(spark, input_dir).first()[0]
        == 0
    )


def test_streaming_totals_preserve_precision(spark, tmp_path):
    lines = ["City,Date,AQI,PM2.5", *["A,,10.004,"] * 3, "B,,1" + "0" * 20]
    input_dir = write_tables(
        tmp_path, {"city_day_csv": [(1, *line) for line in enumerate(lines, 1)]}
    )
    totals_df = stream_csv_ingest(spark, input_dir).select("city", "aqi_total")
    assert_same_rows(rows(totals_df), [("A", 30.012), ("B", 1e20)])


def test_extra_columns_are_preserved_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "SO2,City,Date,AQI,PM2.5,Year,SO2\n1.5,A,,,,last,9\nNA,B\n"
    )
    (tmp_path / "b.csv").write_text("City,Date,AQI,PM2.5,Wind Speed,SO2\nC,,,,3,4\n")
    actual_df = extract(spark, str(tmp_path))
    assert actual_df.dtypes[7:] == [
        ("so2", "double"),
        ("wind_speed", "double"),
        ("year_", "string"),
    ]
    expected = [
        ("A", 1.5, None, "last"),
        ("B", None, None, None),
        ("C", 4.0, 3.0, None),
    ]
    assert_same_rows(rows(actual_df.select("city", *actual_df.columns[7:])), expected)


def test_custom_date_formats_and_null_markers_require_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "City,Date,AQI,PM2.5\nA,2023/01/05,N/A,1\nB,2023/1/45 x,1,1\n"
    )

    def read_dates_and_reasons(*dialect):
        parsed_df = (
            read_deliveries(spark, str(tmp_path), *dialect)
            .filter("loaded")
            .sort("line_no")
        )
        return rows(parsed_df.select("reading_date", "reason"))

    assert read_dates_and_reasons() == [(None, "bad_date")] * 2
    assert read_dates_and_reasons(Dialect(("N/A",), ("yyyy/MM/dd",))) == [
        (day(4), None),
        (None, "bad_date"),
    ]


def test_date_formats_are_tried_in_order_and_matched_strictly(spark):
    dialect = Dialect(date_formats=("yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "d MMM yyyy"))
    expected = {"2023-1-5": day(4), "01/02/2023": day(1), "13/1/2023": day(12)}
    expected |= {"3 Jan 2023": day(2)}
    expected |= dict.fromkeys(
        ["2023-001-5", "+12023-1-5", "0000-1-5", " 2023-1-5", "30/2/2023"]
    )
    input_df = make_df(spark, "text string", zip(expected))
    assert dict(rows(input_df.select("text", dialect.date(col("text"))))) == expected


def test_all_columns_of_valid_files_are_published_and_profiled(spark, tmp_path):
    files = [
        [
            "City,Date,AQI,PM2.5,SO2,,so2",
            "A,2023-01-01,10,x,0.1,lost,hé😀",
            "A,never,,2,0.2",
        ],
        [
            "AQI,PM2.5,Date,City,Remarks,hot hash",
            "21,,,A,7,1",
            ",,,,8,2",
            "1,,,B,too,many,fields",
        ],
        ["City,Date,AQI,PM2.5,O3"],
        ["City,Date,PM2.5,CO", "A,2023-01-01,1,2"],
    ]
    expected = [
        ("City", "string", 3, 1, 3.0),
        ("Date", "date", 1, 3, None),
        ("AQI", "double", 3, 1, 46.5),
        ("PM2.5", "double", 1, 3, 2.0),
        ("SO2", "double", 2, 2, 0.3),
        ("so2", "string", 1, 3, 3.0),
        ("Remarks", "double", 2, 2, 15.0),
        ("hot hash", "double", 2, 2, 3.0),
        ("O3", "double", 0, 4, None),
    ]
    archive_rows = [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, 1)
    ]
    archive_dir = write_tables(tmp_path, {"city_day_csv": archive_rows})
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert sorted(rows(publish_evolving_schema(spark, archive_dir))) == sorted(
            expected
        )

    (landing_dir := tmp_path / "inbox").mkdir()
    for file_id, lines in enumerate(files):
        (landing_dir / f"{file_id}.csv").write_text("\n".join(lines), encoding="utf-8")
    warehouse = Warehouse.scratch(spark)
    profile_df = publish_all_columns(
        warehouse, read_deliveries(spark, str(landing_dir))
    )
    assert sorted(rows(profile_df)) == sorted(expected)
    dated_df = warehouse.sql(
        "SELECT so2, so2_, o3, season FROM raw_aqi WHERE year = 2023"
    )
    assert rows(dated_df) == [(0.1, "hé😀", None, "Winter")]
