"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from airlytics.session import broadcast_threshold, fixed_partitions
from airlytics.storage.scratch import materialize, materialize_and_measure, stage

# Maximum total size of the lookup rows broadcast for hot keys.
MAX_HOT_BYTES = 64 * 1024**2
_WORD_BYTES = 8
# At 16 bits per key, the Bloom filter's false positive rate is about 1 in 200. The rate rises once
# the filter reaches its maximum size, which shuffles more rows but does not change the result.
_KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 2**21


class Lookup:
    """A materialized lookup table with one row per key, whose size determines the join strategy.

    A table within ``session.broadcast_threshold`` is broadcast. Otherwise, only its rows for hot
    keys are: the other side's most frequent keys, up to the number of shuffle partitions. Rows with
    hot keys avoid the shuffle, and no remaining key can have more rows than an average partition.
    Finding hot keys takes a pass over the other side, unless the table has a row for each of that
    side's keys, including null, with its row count in ``frequency_col``.

    Columns may be strings, fixed-width values, or arrays of fixed-width values or of structs of them.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], frequency_col: str | None = None
    ) -> None:
        spark = table.sparkSession
        self.keys = list(keys)
        self._frequency = frequency_col
        row_bytes = _estimate_row_bytes(table.schema)
        self.table, stats = materialize_and_measure(
            table, rows=count("*"), bytes=F.sum(row_bytes), widest=F.max(row_bytes)
        )
        self.row_count: int = stats["rows"]
        self.fits: bool = (stats["bytes"] or 0) <= broadcast_threshold(spark)
        self._hot_keys = min(
            fixed_partitions(spark), MAX_HOT_BYTES // (stats["widest"] or 1)
        )

    def renamed(self, **new_names: str) -> Lookup:
        """Return a copy with columns renamed, given as ``old="new"``."""
        other = copy.copy(self)
        other.table = self.table.toDF(
            *(new_names.get(name, name) for name in self.table.columns)
        )
        other.keys = [new_names.get(key, key) for key in self.keys]
        return other

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the table: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.fits:
            return rows.join(broadcast(self.table), self.keys, how)

        # Compare keys by hash so that null keys can be hot too. A collision only routes a cold
        # key to the broadcast join, and does so for both inputs.
        key_hash = self._key_hash()
        if self._frequency:
            counts = self.table.select(key_hash.alias("hot_hash"), self._frequency)
        else:
            counts = rows.groupBy(key_hash.alias("hot_hash")).count()
        hot_hashes = materialize(
            counts.orderBy(counts[1].desc()).limit(self._hot_keys).select("hot_hash")
        )

        def split_hot_cold(df: DataFrame) -> list[DataFrame]:
            is_hot = key_hash == hot_hashes["hot_hash"]
            return [
                df.join(broadcast(hot_hashes), is_hot, join_type)
                for join_type in ("semi", "anti")
            ]

        (hot_rows, cold_rows), (hot_table, cold_table) = split_hot_cold(
            rows
        ), split_hot_cold(self.table)
        return hot_rows.join(broadcast(hot_table), self.keys, how).unionByName(
            cold_rows.join(cold_table.hint("merge"), self.keys, how)
        )

    def sift(self, rows: DataFrame, how: str) -> DataFrame:
        """Run a ``left_semi`` or ``left_anti`` :meth:`join` on a large input with few matches.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Rows
        that the filter rules out avoid the shuffle, and only the others go through the exact join.
        """
        if how not in ("left_semi", "left_anti"):
            raise ValueError("how must be left_semi or left_anti")
        if self.fits:
            return self.join(rows, how)

        num_words = min(self.row_count // _KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
        bit_masks = (
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
        bloom_cols = {
            "_word": pmod("_hash", num_words),
            "_bits": expr(" | ".join(bit_masks)),
        }

        def with_bloom_cols(df: DataFrame) -> DataFrame:
            return df.withColumn("_hash", self._key_hash()).withColumns(bloom_cols)

        bloom = (
            with_bloom_cols(self.table)
            .groupBy("_word")
            .agg(bit_or("_bits").alias("_set"))
        )
        probed = with_bloom_cols(rows).join(
            broadcast(materialize(bloom)), "_word", "left"
        )
        may_match = col("_set").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
        joined = self.join(stage(probed.filter(may_match).select(rows.columns)), how)
        if how == "left_semi":
            return joined
        return joined.unionByName(probed.filter(~may_match).select(rows.columns))

    def _key_hash(self) -> Column:
        schema = self.table.schema
        return xxhash64(*(col(key).try_cast(schema[key].dataType) for key in self.keys))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame before it is exploded into many rows.

    Adaptive execution sizes tasks by their input, so it would otherwise use too few tasks.
    """
    return df.repartition(fixed_partitions(df.sparkSession), *keys)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size of a row in Spark's binary format, to within a word per field."""
    size = lit(2 * _WORD_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            words_per_element = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            size += zeroifnull(array_size(field.name)) * (
                words_per_element * _WORD_BYTES
            )
    return size
