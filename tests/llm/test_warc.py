"""Exact round-trip tests for WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import gzip
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from airlytics.llm import queries
from airlytics.llm.warc import normalize_warc, read_warc
from tests.llm.support import random_text
from tests.support import assert_same_rows, make_df, rows


def make_warc_record(record_type, block):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        "Note: one",
        " two",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = {
        "warcinfo": b"",
        "resource": bytes(range(256)),
        "metadata": make_warc_record("nested", b"x"),
    }
    records = [
        make_warc_record(record_type, block) for record_type, block in blocks.items()
    ]
    for name in ("a b", "c"):
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(
            gzip.compress(b"".join(records))
        )
    output_dir = tmp_path / "out"
    for _ in range(2):
        index_df = normalize_warc(spark, str(tmp_path / "in"), str(output_dir))
    members = [
        (output_dir / name).read_bytes()[offset : offset + length]
        for name, offset, length in sorted(
            rows(index_df.select("archive", "offset", "length"))
        )
    ]
    assert list(map(gzip.decompress, members)) == records * 2
    assert b"".join(members) == b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("*.gz"))
    )
    resources_df = read_warc(
        index_df.filter("record_type = 'resource'"), str(output_dir)
    )
    assert (
        rows(resources_df.select("headers.note", "payload"))
        == [("one two", blocks["resource"])] * 2
    )


@pytest.mark.parametrize(
    "content", [make_warc_record("resource", b"cut short")[:-8], b"not an archive"]
)
def test_corrupt_archive_raises_with_filename_and_writes_no_index(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        normalize_warc(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/[!.]*"))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    page = "é" * 50
    short_page = "x" * 99
    long_page = random_text(1, 400_000)
    warc_like_page = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    cases = [
        *[
            (5, "http://a", page, 3),
            (3, "http://b", page, None),
            (None, "http://c", page, 3),
        ],
        *[
            (3, "http://b", page, None),
            (6, None, short_page, None),
            (7, "", short_page, None),
        ],
        *[(8, "http://d\r\n\r\nPage-ID: 1", None, None), (9, "http://e", "", None)],
        *[
            (10, "http://f", warc_like_page, None),
            (11, "http://g", long_page, None),
            (12, "http://h", long_page, 11),
        ],
        *[(None, "http://i", short_page * 2, None)] * 2,
    ]
    pages_df = make_df(
        spark, "page_id long, url string, html string, digest long", cases
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_same_rows(rows(queries.archived_pages(spark, str(tmp_path))), expected)
