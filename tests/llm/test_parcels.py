"""Tests for the batched bucket shuffle, including retried tasks that receive reordered input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airlytics.llm.parcels import BucketShuffle
from tests.llm.support import get_executed_plan
from tests.support import rows


def test_destination_bucket_is_independent_of_input_order(spark):
    shuffle = BucketShuffle(buckets=9)

    def assign_buckets(batches):
        for batch in batches:
            yield pa.table(
                {"bucket": shuffle.bucket_of(batch["id"].to_numpy()), "id": batch["id"]}
            )

    def get_destinations(seed):
        def permute_and_rebucket(table):
            ids = np.random.default_rng(seed).permutation(table["id"].to_numpy())
            return pa.table({"bucket": shuffle.bucket_of(ids + 1), "id": ids})

        relayed_df = shuffle.relay(
            shuffle.send(spark.range(500), ["id"], assign_buckets), permute_and_rebucket
        )
        return sorted(
            (record_id, bucket)
            for bucket, payload in rows(relayed_df)
            for record_id in pa.ipc.open_stream(payload).read_all()["id"].to_pylist()
        )

    first = get_destinations(1)
    second = get_destinations(2)
    assert first == second and [record_id for record_id, _ in first] == list(range(500))


def test_shuffles_to_thousands_of_buckets_in_one_exchange(spark, monkeypatch):
    monkeypatch.setattr("airlytics.llm.parcels._BUCKETS_PER_TASK", 500)
    shuffle = BucketShuffle(buckets=2000)

    def assign_buckets(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.table({"bucket": (ids % 2000).astype(np.int32), "id": ids})

    def collect_ids(table):
        return pa.table({"ids": [sorted(table["id"].to_pylist())]})

    serialized_df = shuffle.send(spark.range(4000), ["id"], assign_buckets)
    grouped_df = shuffle.receive(serialized_df, collect_ids, "ids array<long>")
    assert get_executed_plan(grouped_df).count("Exchange") == 1
    assert sorted(rows(grouped_df)) == [([i, i + 2000],) for i in range(2000)]
