"""Parquet-backed tables with exactly-once merges and batch appends."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from airlytics.session import unsorted_writes
from airlytics.storage.files import Folder
from airlytics.storage.formats import COMPACT_PARQUET, read_parquet_folders
from airlytics.storage.scratch import materialize_and_measure
from airlytics.storage.versions import CommitLog, new_version_name

DEFAULT_BUCKETS = 8


def hash_buckets(column: str, num_buckets: int = DEFAULT_BUCKETS) -> str:
    """Return a partition expression that hashes ``column`` evenly into buckets."""
    return f"pmod(xxhash64({column}), {num_buckets})"


class MergeTable:
    """A partitioned copy-on-write table in which a merge rewrites only the affected partitions.

    New partitions are written alongside the old ones and published by a single commit log record.
    Merges are therefore atomic for readers, and a failure at any point loses no data.

    ``partition`` is a SQL expression that evaluates to a non-null integer. It is fixed when the
    table is first written. ``rebalance`` shuffles rows into evenly sized files before writing;
    disable it if the input is already grouped by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: str,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._rebalance = rebalance
        self._log = CommitLog(spark, folder)
        self._empty = {"partition": partition, "locations": {}, "batch_id": -1}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(self._state()[1], partitions)

    def partitions(self) -> list[int]:
        """Return the non-empty partitions."""
        return list(map(int, self._state()[1]["locations"]))

    def clear(self) -> None:
        """Truncate the table by committing an empty snapshot."""
        version, state = self._state()
        if state["locations"]:
            self._log.commit(version + 1, {**state, "locations": {}})

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``."""
        self._commit(*self._state(), df, partitions)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[int]:
        """Rewrite the partitions affected by ``source_df`` with ``merge_fn(target_df, source_df)``.

        Streaming callers pass ``batch_id`` so that a batch retried after a failure is not merged
        twice. Returns the affected partitions.
        """
        version, state = self._state()
        source_df, metrics = materialize_and_measure(
            source_df, partitions=collect_set(expr(state["partition"]))
        )
        affected_partitions = list(metrics["partitions"])
        if affected_partitions and (batch_id is None or batch_id > state["batch_id"]):
            progress = {} if batch_id is None else {"batch_id": batch_id}
            merged_df = merge_fn(self._read(state, affected_partitions), source_df)
            self._commit(version, state | progress, merged_df, affected_partitions)
        return affected_partitions

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``, which must be unique in both ``df`` and the table."""

        def upsert_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return target_df.join(source_df, list(keys), "left_anti").unionByName(
                source_df
            )

        self.merge(df, upsert_rows, batch_id)

    def _state(self) -> tuple[int, dict[str, Any]]:
        version, record = self._log.latest()
        return version, record or self._empty

    def _read(
        self, state: dict[str, Any], partitions: Collection[int] | None
    ) -> DataFrame:
        folders = [
            f"{self._folder}/{path}"
            for path in _get_partition_locations(state, partitions).values()
        ]
        return read_parquet_folders(self._spark, folders, self._schema)

    def _commit(
        self,
        version: int,
        state: dict[str, Any],
        df: DataFrame,
        partitions: Collection[int] | None,
    ) -> None:
        """Write ``df`` to a new version folder and commit it, replacing the given partitions."""
        version_name = new_version_name()
        df = df.withColumn("part", expr(state["partition"]))
        if self._rebalance:
            df = df.hint("rebalance", "part")
        with nullcontext() if self._rebalance else unsorted_writes(df.sparkSession):
            writer = df.write.options(**COMPACT_PARQUET).partitionBy("part")
            writer.parquet(f"{self._folder}/{version_name}")
        partition_dirs = Folder(
            self._spark, f"{self._folder}/{version_name}"
        ).subfolders()
        new_locations = {
            name.removeprefix("part="): f"{version_name}/{name}"
            for name in partition_dirs
        }
        retained_locations = dict(
            state["locations"].items()
            - _get_partition_locations(state, partitions).items()
        )
        self._log.commit(
            version + 1, {**state, "locations": retained_locations | new_locations}
        )


def _get_partition_locations(
    state: dict[str, Any], partitions: Collection[int] | None
) -> dict[str, str]:
    """Map the given partitions, or all partitions if ``None``, to their folders."""
    locations = state["locations"]
    requested_keys = locations if partitions is None else map(str, partitions)
    return {key: locations[key] for key in requested_keys if key in locations}


class AppendTable:
    """An append-only table with one subfolder per micro-batch. Readers see only committed ones."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._log = CommitLog(spark, folder)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        version, last_batch_id = self._finished()
        if batch_id > last_batch_id:
            df.write.parquet(f"{self._folder}/batch={batch_id}", mode="overwrite")
            self._log.commit(version + 1, {"locations": {}, "batch_id": batch_id})

    def read(self) -> DataFrame:
        """Read all committed batches."""
        _, last_batch_id = self._finished()
        names = Folder(self._spark, self._folder).subfolders()
        folders = [
            f"{self._folder}/{n}"
            for n in names
            if int(n.partition("=")[2]) <= last_batch_id
        ]
        return read_parquet_folders(self._spark, folders, self._schema)

    def _finished(self) -> tuple[int, int]:
        """Return the current log version and the last committed batch ID (-1 if none)."""
        version, record = self._log.latest()
        return version, record["batch_id"] if record else -1
