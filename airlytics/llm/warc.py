"""Write pages to WARC archives, make whole-file gzip archives seekable, and read them back.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalization decompresses it once, recompresses each record as a separate gzip member, and
stores the member offsets in a sidecar index. Any subset of records can then be read in parallel.

Tasks stream archives through Arrow filesystems (shared mounts, HDFS, S3, Google Cloud Storage)
and keep one record in memory at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlytics.llm.arrays import slice_by_size
from airlytics.llm.tasks import (
    ARROW_BATCH_BYTES,
    SHUFFLE_CLEANUP_CONF,
    Batches,
    materialize,
    to_utf8_bytes,
)
from airlytics.llm.warc_format import BLANK_LINE, header_fields, records
from airlytics.operators.joins import spread
from airlytics.session import session_settings
from airlytics.storage.files import Folder
from airlytics.storage.task_files import locate

INDEX_SUFFIX = ".idx"
# Header fields copied into the index so that records can be filtered without reading the archive.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = (
    "archive string, offset long, length long, inflated long, "
    "record_type string, record_id string, url string"
)
_RECORDS_SCHEMA = (
    "archive string, offset long, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)
# Split size: gzip members that start in the same byte range of an archive are read by one task.
_RANGE_BYTES = 2 * 1024**2


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to whole-file gzip archives in ``folder``, which must not exist.

    The payload is the UTF-8 encoded page, or empty if the page is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest ID (nulls last) become
    ``response`` records, and the rest become ``revisit`` records that reference the original and
    have no payload. IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields, which are
    omitted when null. A null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Other columns are ignored. Empty input produces an archive with no records.
    """
    payload = to_utf8_bytes(html)
    payloads_df = pages.select(
        col(page_id).alias("id"),
        coalesce(url, lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates_df = materialize(
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    timestamp = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = payloads_df.join(duplicates_df, "digest", "left").select(
        _format_record(timestamp)
    )
    with session_settings(pages.sparkSession, SHUFFLE_CLEANUP_CONF):
        writer = records_df.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(folder, compression="gzip", lineSep=BLANK_LINE.decode())


def normalize_warc(
    spark: SparkSession, source: str, target: str, *, level: int = 4
) -> DataFrame:
    """Write a seekable copy of each ``*.gz`` under ``source`` to ``target`` and return the index.

    Record contents and order are preserved. Each archive and its sidecar are renamed to
    deterministic final names only once complete, so task retries are idempotent. A corrupt archive
    fails the job with an error that includes its path.
    """
    folder = Folder(spark, target)
    folder.create()
    files_df = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    normalize = partial(_normalize_archives, folder.uri(), level)
    files_df.select("path").mapInArrow(normalize, "path string").write.save(
        format="noop", mode="append"
    )
    return read_warc_index(spark, target)


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of normalized archives: one row per record with location, type, ID and URL."""
    return spark.read.json(folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}")


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in ``index``, which can be any subset of the index of ``folder``.

    ``headers`` and ``http_headers`` have lowercase keys. ``payload`` is the content block with any
    HTTP header removed. Transfer and content encodings are not decoded.
    """
    locations_df = index.select("archive", "offset", "length", "inflated")
    locations_df = locations_df.withColumn("range", floor(col("offset") / _RANGE_BYTES))
    sorted_df = spread(locations_df, "archive", "range").sortWithinPartitions(
        "archive", "offset"
    )
    root = Folder(index.sparkSession, folder).uri()
    read_partition = partial(
        _read_members, root, to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))
    )
    return sorted_df.mapInArrow(read_partition, _RECORDS_SCHEMA)


def _format_record(timestamp: str) -> Column:
    """Format a row as a WARC record, without the trailing record separator."""

    def build_record_id(id_col: str) -> Column:
        md5_hex = md5(concat_ws(":", id_col, "digest"))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), fields[name].cast("string")) for name in fields
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))

    is_revisit = isnotnull("original") & ~col("id").eqNullSafe(col("original"))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    revisit_profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("id"),
        "WARC-Date": lit(timestamp),
        "WARC-Target-URI": escaped_url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, revisit_profile),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Page-ID": col("id"),
        "Refers-To-Page-ID": when(is_revisit, col("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(format_header("WARC/1.1", fields), http_header, body)


def _normalize_archives(target: str, level: int, batches: Batches) -> Batches:
    for batch in batches:
        for path in batch["path"].to_pylist():
            try:
                _normalize_archive(path, target, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise ValueError(f"{path} is damaged: {exc}") from exc
        yield batch


def _normalize_archive(source: str, target: str, level: int) -> None:
    (source_fs, path), (target_fs, folder) = locate(source), locate(target)
    stem = re.sub(r"[^\w-]|^_", "-", path.rpartition("/")[2].partition(".")[0])
    archive_name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:12]}.warc.gz"
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with (
        source_fs.open_input_stream(path, compression=None) as compressed,
        target_fs.open_output_stream(temp_path, buffer_size=2**20) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, buffer_size=2**16
        ) as index,
    ):
        for record in records(gzip.GzipFile(fileobj=compressed)):
            content = record.header + record.block + BLANK_LINE
            member = gzip.compress(content, level, mtime=0)
            entry = {"archive": archive_name, "offset": archive.tell()}
            entry |= {"length": len(member), "inflated": len(content)}
            entry |= {
                column: record.fields.get(field)
                for column, field in _INDEXED_HEADERS.items()
            }
            archive.write(member)
            index.write(json.dumps(entry).encode() + b"\n")
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{folder}/{archive_name}{suffix}")


def _read_members(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    fs, root = locate(folder)
    for batch in batches:
        for chunk in slice_by_size(batch["inflated"].to_numpy(), ARROW_BATCH_BYTES):
            rows = batch[chunk].to_pylist()
            for archive_name, members in groupby(rows, lambda row: row["archive"]):
                with fs.open_input_file(f"{root}/{archive_name}") as archive:
                    for row in members:
                        row |= _parse_member(
                            archive.read_at(row["length"], row["offset"])
                        )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_member(member: bytes) -> dict[str, object]:
    (record,) = records(io.BytesIO(gzip.decompress(member)))
    http_header, payload = b"", record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    return {
        "headers": record.fields,
        "http_headers": header_fields(http_header),
        "payload": payload,
    }
