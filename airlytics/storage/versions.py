"""Table versioning: track which files make up a table's current snapshot.

A table's folder contains a commit log and one subfolder per write. A write is invisible to readers
until a commit record lists the new subfolder, or parts of it, in its ``locations``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from airlytics.storage.files import Folder
from airlytics.storage.scratch import unique_name

_LOG_DIR = "_log"
_VERSION = "version"


class CommitLog:
    """A log of numbered JSON commit records. The latest describes the table's current snapshot.

    Records are committed atomically by rename. Concurrent writers that start from the same version
    target the same file name, so the second commit fails.
    """

    def __init__(self, spark: SparkSession, table_folder: str) -> None:
        self._folder = Folder(spark, f"{table_folder}/{_LOG_DIR}")

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the current version and its record, or ``(0, None)`` before the first commit."""
        # Versions are contiguous, so binary search finds the latest without listing a long log.
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low, self._folder.read_json(self._name(low)) if low else None

    def commit(self, version: int, record: dict[str, Any]) -> None:
        """Commit ``record`` as ``version``, which must be the latest version plus one."""
        temp_name = unique_name("_draft")
        self._folder.write_json(temp_name, record)
        self._folder.move(temp_name, self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


def new_version_name() -> str:
    """Generate a unique subfolder name for a new write."""
    return unique_name(_VERSION)


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a commit log."""
    parent = Folder(spark, folder)
    return [name for name in parent.subfolders() if parent.has(f"{name}/{_LOG_DIR}")]


def find_unused_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of unreferenced versions for a table, or for all tables in a folder.

    Nothing is deleted. In-progress writes are included, and a running query may still be reading a
    superseded version, so any cleanup of these paths should skip recently modified tables.
    """
    for table_path in [
        folder,
        *(f"{folder}/{name}" for name in list_tables(spark, folder)),
    ]:
        _, record = CommitLog(spark, table_path).latest()
        if record:
            active_versions = {
                location.partition("/")[0] for location in record["locations"].values()
            }
            for name in Folder(spark, table_path).subfolders():
                if name.startswith(f"{_VERSION}_") and name not in active_versions:
                    yield f"{table_path}/{name}"
