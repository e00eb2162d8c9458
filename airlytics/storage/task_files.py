"""Direct file access from executor tasks, for cases where a full Spark scan would be wasteful.

Uses Arrow filesystems, which support shared mounts, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from airlytics.functions.tasks import runs_in_tasks


@runs_in_tasks
def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, host, file_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), file_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + file_path


def with_first_line(files_df: DataFrame) -> DataFrame:
    """Add a ``first_line`` column read from the plain text, gzip or bzip2 file at each ``path``.

    A byte-order mark is stripped, as in Spark's text reader.
    """

    def append_first_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [_read_first_line(path) for path in batch["path"].to_pylist()]
            yield batch.append_column("first_line", pa.array(lines, pa.string()))

    return files_df.mapInArrow(
        append_first_lines, f"{files_df.schema.toNullable().toDDL()}, first_line string"
    )


def _read_first_line(path: str) -> str:
    filesystem, file_path = locate(path)
    with io.TextIOWrapper(
        filesystem.open_input_stream(file_path), "utf-8-sig", "replace"
    ) as reader:
        return reader.readline().removesuffix("\n")
