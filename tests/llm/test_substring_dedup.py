"""Tests for suffix sorting and substring deduplication, using brute force as the reference."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from airlytics.llm import queries
from airlytics.llm.substring_dedup import remove_repeated_passages
from airlytics.llm.suffix_sort import sort_suffixes
from tests.llm.support import documents, random_text, read_table_rows
from tests.support import assert_same_rows, make_df, rows


def brute_force(docs, min_bytes=50):
    """Yield ``(doc_id, removed_spans, kept_bytes)`` for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            min_id_by_window.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + min_bytes]] < doc_id
            ):
                removed_mask[offset : offset + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


@pytest.mark.parametrize("depth", [3, 16, 50, 77])
@pytest.mark.parametrize("alphabet", [[0] * 30 + [255], [97, 98], list(range(256))])
def test_sorts_suffixes_and_groups_equal_prefixes_into_runs(alphabet, depth):
    rng = random.Random(depth)
    data = bytes(rng.choices(alphabet, k=1500))
    data += data[200:900] + data[500:700]
    suffixes = np.array(rng.sample(range(len(data) - depth + 1), 2000))
    bucket_offsets = np.array([0, 1, 300, 2000])
    order, run_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, bucket_offsets, depth
    )
    keys = [
        (i > 0, i >= 300, data[start : start + depth])
        for i, start in enumerate(suffixes)
    ]
    assert sorted(order) == list(range(2000))
    assert [keys[i] for i in order] == sorted(keys)
    assert list(np.diff(run_offsets)) == [
        len(list(run)) for _, run in groupby(sorted(keys))
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 20_000}, {"hot_fragments": 3}, {"min_bytes": 7}],
)
def test_edge_cases_match_brute_force(spark, options):
    rng = random.Random(1)
    base = random_text(1, 400)
    long_text = random_text(2, 12_000)
    spliced_texts = [
        "".join(
            base[(offset := rng.randrange(2000)) : offset + rng.randint(30, 90)]
            for _ in range(8)
        )
        for _ in range(60)
    ]
    docs = [
        *enumerate(spliced_texts, 100),
        *((doc_id, base[:700]) for doc_id in range(200, 260)),
        *[
            (1, None),
            (2, ""),
            (None, base),
            (None, None),
            (0, base[:49]),
            (-5, base[1000:1050]),
        ],
        *[
            (3, random_text(3, 40) * 3),
            (3, random_text(3, 40)),
            *[(4, random_text(3, 20))] * 2,
            (4, base),
        ],
        *[
            (5, "a" * 70_000),
            (6, "b" + "a" * 40_000),
            (7, long_text),
            (8, "x" + long_text[9:-9] + "y"),
        ],
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, docs).repartition(5), **options
    )
    actual = rows(deduped_df.select("doc_id", "removed_spans", "kept_bytes"))
    assert_same_rows(actual, list(brute_force(docs, options.get("min_bytes", 50))))


def test_considers_all_texts_with_same_id_across_partitions(spark):
    # The third text shares most anchors with the first, but a full window only with the second.
    shared_text = random_text(1, 20).encode("ascii", "ignore").decode()[:49]
    first = (1, f"<{shared_text}>")
    second = (1, f"{shared_text}!")
    third = (2, f"{shared_text}!")
    partitioned_df = (
        documents(spark, [first, third]).coalesce(1).union(documents(spark, [second]))
    )
    deduped_df = remove_repeated_passages(partitioned_df).select("doc_id", "kept_text")
    assert_same_rows(rows(deduped_df), [first, second, (2, "")])


def test_no_bucket_skew_when_all_documents_share_a_passage(spark, monkeypatch):
    df_class = type(spark.range(0))
    shared_text = random_text(1, 10)
    max_bucket_fractions = []
    original_repartition = df_class.repartitionById

    def repartition_spy(df, *args):
        sizes = (
            df.groupBy("bucket").agg(F.sum(length("parcel"))).toArrow()[1].to_numpy()
        )
        max_bucket_fractions.append(sizes.max() / sizes.sum())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    docs = [
        (n, f"{random_text(10 + n, 6)} {shared_text} {random_text(9000 + n, 6)}")
        for n in range(4000)
    ]
    remove_repeated_passages(
        documents(spark, docs), bucket_bytes=16_000, hot_fragments=256
    )
    assert max(max_bucket_fractions) < 0.06


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    shared_text = "x" * 50
    docs_df = make_df(
        spark,
        "doc_id long, text string, found string, id string, kept_text int",
        [(1, f"¤{shared_text}é", "a", "b", 0), (2, f"<ä{shared_text}è>", "c", "d", 0)],
    )
    deduped_df = remove_repeated_passages(docs_df).filter("doc_id = 2")
    actual = rows(deduped_df.select("found", "id", "kept_text", "kept_bytes"))
    assert actual == [("c", "d", "<>", b"<\xc3\xa8>")]


def test_query_matches_brute_force(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(docs, brute_force(docs))
    ]
    assert_same_rows(rows(queries.repeated_passages(spark, small_dir)), expected)
