"""Spark session creation and configuration helpers. The library works with any session."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat the same stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Writing a few year or month partitions concurrently is cheaper than sorting by them.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Enough for five years of monthly partitions.
OPEN_FILES_PER_TASK = 64
SMALL_TASK_BYTES = 16 * 1024**2

_OVERRIDE_LOCK = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_exit_stacks: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("airlytics")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot coalesce small partitions.

    This is the session's shuffle partition count, capped at the number of cores in local mode.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for tables whose size has been measured.

    An explicitly configured threshold takes precedence. Spark's default is ignored because it is
    set low to allow for sizes estimated from compressed files.
    """
    return _parse_byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "64m")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes keep one file open per partition, so tasks can skip sorting.

    Spark otherwise sorts all of a task's rows by partition first. A task that writes to more than
    ``OPEN_FILES_PER_TASK`` partitions falls back to sorting its remaining rows.
    """
    with _override_shared_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap scan and shuffle partition sizes for steps that hold most of their rows in memory.

    Rows take over ten times their compressed size in memory. Smaller configured sizes are kept.
    """
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with ExitStack() as stack:
        for key in keys:
            current_bytes = _parse_byte_size(spark.conf.get(key, str(SMALL_TASK_BYTES)))
            stack.enter_context(
                _override_shared_setting(
                    spark, key, min(current_bytes, SMALL_TASK_BYTES)
                )
            )
        yield


@contextmanager
def _override_shared_setting(
    spark: SparkSession, key: str, value: int
) -> Iterator[None]:
    """Apply a reference-counted override, restoring the setting when the last thread exits."""
    override_key = (spark, key)
    with _OVERRIDE_LOCK:
        if not _override_ref_counts[override_key]:
            _override_exit_stacks[override_key] = ExitStack()
            _override_exit_stacks[override_key].enter_context(
                session_settings(spark, {key: str(value)})
            )
        _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            _override_ref_counts[override_key] -= 1
            if not _override_ref_counts[override_key]:
                del _override_ref_counts[override_key]
                _override_exit_stacks.pop(override_key).close()


def _parse_byte_size(size_str: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", size_str.strip().lower()
    ).groups()
    return max(int(number), 0) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
