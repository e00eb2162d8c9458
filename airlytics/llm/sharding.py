"""Partition a table into size-bounded shards using extendible hashing.

Rows are bucketed by the leading bits of their hash. Only buckets over the byte limit are split on
the next bit. As a result, sharding needs no sort or running total, a row's shard is determined by
its hash, and adding data affects only the shards that it pushes over the limit.

The directory has one slot per fixed-length hash prefix, pointing to that prefix's bucket. A single
aggregation by slot gives the sizes of all buckets up to that depth. The few slots that are still
too large get an additional directory level, which avoids doubling the whole directory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from airlytics.llm.tasks import unique_column_name, materialize, to_utf8_bytes

HASH_BITS = 64
# The first level uses _SPARE_BITS more bits than an even split needs. Later levels add _LEVEL_BITS.
_SPARE_BITS = 2
_LEVEL_BITS = 16


@dataclass(frozen=True)
class BucketDirectory:
    """Extendible hash directory. Each level is a prefix length and a slot-to-bucket mapping."""

    levels: list[tuple[int, DataFrame]]
    row_hash: Column
    row_bytes: Column
    max_bytes: int
    total_bytes: int
    has_overflow: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column formatted as ``<bits>-<hex prefix>``.

        Rows with the same hash cannot be split by prefix. If together they exceed the limit, they
        go to overflow shards ``<bits>-<prefix>-<partition>-<page>``, paged per input partition.
        """
        slot, matched, bucket = (
            unique_column_name(df, name) for name in ("slot", "found", "bucket")
        )
        for level, (depth, slots) in enumerate(self.levels):
            join_condition = _hash_prefix(self.row_hash, lit(depth)) == col(slot)
            df = df.join(slots.toDF(slot, matched), join_condition, "left")
            df = df.withColumn(
                bucket, coalesce(bucket, matched) if level else col(matched)
            )
            df = df.drop(slot, matched)
        entry = col(bucket)
        shard_name = concat_ws("-", entry["depth"], F.hex(entry["prefix"]))
        if not self.has_overflow:
            return df.withColumn("shard", shard_name).drop(bucket)

        is_overflow = entry["bytes"] > self.max_bytes
        window = Window.partitionBy(entry["depth"], entry["prefix"], slot).orderBy(
            self.row_bytes
        )
        rows_per_page = greatest(floor(self.max_bytes / entry["widest"]), lit(1))
        page = floor((row_number().over(window) - 1) / rows_per_page)
        # row_number() breaks ties nondeterministically, so materialize before shuffling by shard.
        overflow_df = materialize(
            df.filter(is_overflow & (entry["rows"] > 1))
            .withColumn(slot, spark_partition_id())
            .withColumn("shard", concat_ws("-", shard_name, slot, page))
        )
        regular_df = df.filter(~is_overflow | (entry["rows"] == 1)).withColumn(
            "shard", shard_name
        )
        return regular_df.unionByName(overflow_df.drop(slot)).drop(bucket)


def build_directory(
    df: DataFrame, row_hash: Column, row_bytes: Column, max_bytes: int
) -> BucketDirectory:
    """Build a directory by splitting buckets until each fits in ``max_bytes`` or has one hash."""
    pending = materialize(
        df.select(row_hash.alias("hash"), row_bytes.cast("long").alias("bytes"))
    )
    total = pending.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = math.ceil(math.log2(max(total / max_bytes, 1))) + _SPARE_BITS
    levels, has_overflow = [], False
    while True:
        slots = materialize(_build_level(pending, min_depth, depth, max_bytes))
        levels.append((depth, slots))
        is_overflow = (col("bucket.bytes") > max_bytes) & (col("bucket.rows") > 1)
        n_pending, n_overflow = slots.agg(
            count_if(isnull("bucket")), count_if(is_overflow)
        ).first()
        has_overflow |= n_overflow > 0
        if not n_pending:
            return BucketDirectory(
                levels, row_hash, row_bytes, max_bytes, total, has_overflow
            )
        join_condition = _hash_prefix(col("hash"), lit(depth)) == col("slot")
        pending = pending.join(slots.filter(isnull("bucket")), join_condition, "semi")
        min_depth = depth + 1
        depth = min(depth + _LEVEL_BITS, HASH_BITS)


def write_shards(
    documents: DataFrame,
    output_dir: str,
    *,
    max_bytes: int = 256 * 1024**2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and read the result back.

    Each shard holds at most ``max_bytes`` of UTF-8 text, except that an oversized text gets its own
    shard. Rows are hashed by id and text, and none are dropped: null ids are treated like any other
    id, null texts count as zero bytes, and duplicates go to overflow shards if needed. Any existing
    ``shard`` column is overwritten. Empty input produces no shards.
    """
    row_hash = xxhash64(doc_id, text)
    row_bytes = length(to_utf8_bytes(text))
    directory = build_directory(documents, row_hash, row_bytes, max_bytes)
    sharded = directory.assign(documents)
    n_partitions = max(math.ceil(2 * directory.total_bytes / max_bytes), 1)
    writer = sharded.repartition(n_partitions, "shard").write
    writer.parquet(output_dir, partitionBy="shard", compression="zstd")
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _build_level(
    df: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty ``slot`` to its shallowest ``bucket`` that needs no split, or to null."""
    slots = df.groupBy(_hash_prefix(col("hash"), lit(depth)).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.max("bytes").alias("widest"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestors = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
    ancestors = ancestors.withColumn("prefix", _hash_prefix(col("low"), col("depth")))
    buckets = (
        ancestors.groupBy("depth", "prefix")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.max("widest").alias("widest"),
            (F.min("low") == F.max("high")).alias("one_hash"),
        )
        .filter((col("bytes") <= max_bytes) | col("one_hash"))
        .withColumn("bucket", struct("depth", "prefix", "bytes", "rows", "widest"))
    )
    candidates = ancestors.select("slot", "depth", "prefix").join(
        buckets, ["depth", "prefix"]
    )
    slot_buckets = candidates.groupBy("slot").agg(F.min("bucket").alias("bucket"))
    return slots.select("slot").join(slot_buckets, "slot", "left")


def _hash_prefix(hash_col: Column, n_bits: Column) -> Column:
    prefix = call_function("shiftrightunsigned", hash_col, HASH_BITS - n_bits)
    return when(n_bits > 0, prefix).otherwise(0)
