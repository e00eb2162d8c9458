"""Tests for sharding by extendible hashing, using recursive bucket splitting as the reference."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, lit, octet_length, xxhash64, zeroifnull

from airlytics.llm import queries
from airlytics.llm.sharding import build_directory, write_shards
from tests.llm.support import read_table_rows
from tests.support import assert_same_rows, make_df, group_by_key, rows


def split(records, max_bytes, depth=0, prefix=0):
    """Recursively split oversized buckets and return ``(hash, size, shard)`` for each record."""
    if sum(size for _, size in records) <= max_bytes or len(records) == 1:
        return [(*record, f"{depth}-{prefix:X}") for record in records]
    records_by_bit = group_by_key(
        (record[0] >> 63 - depth & 1, record) for record in records
    )
    return sum(
        (
            split(records_by_bit[bit], max_bytes, depth + 1, 2 * prefix + bit)
            for bit in records_by_bit
        ),
        [],
    )


def test_splits_only_oversized_buckets_at_any_depth(spark):
    rng = random.Random(1)
    records = [
        (rng.getrandbits(64) - 2**63, int(rng.paretovariate(1))) for _ in range(2000)
    ]
    records += [(-2, 400), (-1, 400), (2**40, 400), (2**41, 400)]
    df = make_df(spark, "hash long, bytes long", records)
    directory = build_directory(df, col("hash"), col("bytes"), 500)
    assert_same_rows(rows(directory.assign(df)), split(records, 500))


def test_writes_each_row_once_and_one_file_per_shard_within_size_limit(spark, tmp_path):
    input_rows = [
        *((i, "é" * (i % 40), "a", "b") for i in range(200)),
        *[(7, "the same row again", "c", "d")] * 300,
        *(
            (*row, "e", "f")
            for row in [(None, None), (None, "no id"), (1, ""), (2, "x" * 5000)]
        ),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, slot string, bucket string, shard int",
        input_rows,
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), max_bytes=1000)
    assert_same_rows(rows(written_df.drop("shard")), input_rows)
    sizes_by_shard = group_by_key(
        rows(written_df.select("shard", zeroifnull(octet_length("text"))))
    )
    assert all(
        sum(sizes) <= 1000 or sizes == [5000] for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [(doc_id, len(text.encode())) for doc_id, text in docs]
    assert_same_rows(
        rows(queries.document_shards(spark, small_dir).drop("shard")), expected
    )


def test_overflow_shard_assignment_is_independent_of_input_order(spark):
    def permute_rows(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )

    permuted_df = spark.range(0, 200, 1, 1).mapInArrow(permute_rows, "id long")
    assigned_df = build_directory(permuted_df, xxhash64(lit(0)), lit(10), 100).assign(
        permuted_df
    )
    assert sorted(rows(assigned_df.select("id", "shard"))) == sorted(rows(assigned_df))
