"""Utilities for running NumPy code in Spark tasks with bounded memory and staging results."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from airlytics.llm.arrays import iter_blocks
from airlytics.session import session_settings
from airlytics.storage.scratch import stage

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Batches = Iterator[pa.RecordBatch]

ARROW_BATCH_BYTES = 8 * 1024**2
# Makes Spark delete a write's shuffle files as soon as the write succeeds.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``ARROW_BATCH_BYTES`` unless the session already sets a limit."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(ARROW_BATCH_BYTES))


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even if the value's class is not importable."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def map_column(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a text or array column as an Arrow UDF, in blocks of bounded size."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_in_blocks(array: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(array[block]) for block in iter_blocks(array)])

    return arrow_udf(apply_in_blocks, return_type)(column)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(doc_id: str, text: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID."""
    return struct(
        coalesce(col(doc_id).cast("long"), lit(0)).alias("id"),
        xxhash64(isnull(doc_id), to_utf8_bytes(text)).alias("variant"),
    )
