"""Group large numbers of small records by packing them into compressed rows for the shuffle.

A 12-byte record takes several times that much space as a Spark row. To avoid this overhead, each
batch is packed into one row per bucket, and Spark groups those rows by bucket in a single exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlytics.llm.arrays import mix64, run_offsets
from airlytics.llm.tasks import Batches

_PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("parcel", pa.binary())])
_PACKED_DDL = "bucket int, parcel binary"
_BUCKETS_PER_TASK = 4

TableTransform = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffle records into a fixed number of ``buckets`` by their ``bucket`` column."""

    buckets: int

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit key to a bucket id."""
        return (mix64(keys) % np.uint64(self.buckets)).astype(np.int32)

    def send(
        self,
        df: DataFrame,
        key: list[str],
        make_records: Callable[[Batches], Iterator[pa.Table]],
    ) -> DataFrame:
        """Apply ``make_records`` to the batches of ``df`` and pack the output by bucket.

        Records may be pruned within their batch. Each task therefore sorts its rows by ``key``, so
        that a retry after executor loss produces the same records as the first attempt.
        """

        def pack_batches(batches: Batches) -> Batches:
            for records in make_records(batches):
                yield from _pack_by_bucket(records).to_batches()

        return df.sortWithinPartitions(key).mapInArrow(pack_batches, _PACKED_DDL)

    def relay(self, packed: DataFrame, transform: TableTransform) -> DataFrame:
        """Apply ``transform`` to each bucket's records and repack the output by bucket."""
        return self.receive(
            packed, lambda records: _pack_by_bucket(transform(records)), _PACKED_DDL
        )

    def receive(
        self, packed: DataFrame, reduce: TableTransform, schema: str
    ) -> DataFrame:
        """Shuffle packed rows by bucket and apply ``reduce`` to each bucket's unpacked records."""
        # Bucket ids are contiguous, so round-robin assignment balances partitions better than hashing.
        num_partitions = math.ceil(self.buckets / _BUCKETS_PER_TASK)
        groups = packed.repartitionById(num_partitions, "bucket").groupBy("bucket")
        return groups.applyInArrow(lambda group: reduce(_unpack(group)), schema)


def _pack_by_bucket(records: pa.Table) -> pa.Table:
    """Pack records into one compressed row per bucket."""
    records = records.sort_by("bucket")
    buckets = records["bucket"].to_numpy()
    offsets = run_offsets(buckets)
    payloads = [
        _compress(records[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table([buckets[offsets[:-1]], payloads], schema=_PACKED_SCHEMA)


def _compress(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(p.as_buffer(), options=options) for p in packed["parcel"]
    )
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()
