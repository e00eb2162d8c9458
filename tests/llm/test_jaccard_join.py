"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airlytics.llm import queries
from airlytics.llm.jaccard_join import drop_near_duplicates, similarity_classes
from airlytics.llm.minhash import SimilarityConfig
from tests.llm.support import documents, random_text, read_table_rows, split_words
from tests.support import assert_same_rows, make_df, rows


def shingles(text):
    words = split_words(text) or [text or ""]
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(docs):
    shingle_sets = [shingles(text) for _, text in docs]
    classes = [{i} for i in range(len(docs))]
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    class_ids = [
        min({docs[i][0] for i in members} - {None}, default=None) for members in classes
    ]
    return [
        (doc_id, class_id, count)
        for (doc_id, _), class_id, count in zip(docs, class_ids, link_counts)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def make_edge_case_rows():
    base = random_text(1, 150)
    boundary_words = random_text(2, 104).split()
    long_text = random_text(3, 30_000)
    return [
        *((100 + i, apply_random_edits(base, i, 1 + i % 4)) for i in range(120)),
        *((300 + i, random_text(4, 50)) for i in range(60)),
        *(
            (400 + size, " ".join(boundary_words[: size + 4]))
            for size in (100, 80, 64, 51)
        ),
        *[(1, None), (2, ""), (3, "?!"), (4, "?!"), (5, "..."), (6, "Two words")],
        *[
            (7, "two, WORDS"),
            (8, "words two"),
            (None, base),
            (None, random_text(5, 20)),
        ],
        *[
            (0, random_text(6, 20)),
            (9, random_text(7, 30)),
            (9, random_text(7, 30)),
            (9, random_text(8, 30)),
        ],
        *[
            (10, long_text),
            (11, apply_random_edits(long_text, 1, 200)),
            (12, apply_random_edits(long_text, 2, 1500)),
        ],
    ]


@pytest.mark.parametrize("chunk_nodes", [1024, 16])
def test_classes_and_link_counts_match_brute_force(spark, chunk_nodes):
    classes_df = similarity_classes(
        documents(spark, make_edge_case_rows()), chunk_nodes=chunk_nodes
    )
    assert_same_rows(rows(classes_df), brute_force(make_edge_case_rows()))


@pytest.mark.parametrize("chunk_nodes", [1, 16])
def test_skipping_connected_nodes_preserves_classes(spark, chunk_nodes):
    docs = [
        (i, apply_random_edits(random_text(1, 150), i, 1 + i % 4)) for i in range(120)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, docs), chunk_nodes=chunk_nodes
    ).select("doc_id")
    assert sorted(rows(deduped_df)) == sorted(
        {(class_id,) for _, class_id, _ in brute_force(docs)}
    )


def test_deduplication_keeps_one_row_per_class_with_all_columns(spark):
    base = random_text(1, 200)
    other = random_text(2, 50)
    expected = [
        (*row, "a", "b")
        for row in [(3, base), (3, other), (None, random_text(3, 9)), (6, None)]
    ]
    duplicates = [
        expected[0],
        (4, apply_random_edits(base, 1, 1)),
        (None, other),
        (7, ""),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, key string, node string",
        duplicates + expected,
    )
    assert_same_rows(rows(drop_near_duplicates(docs_df)), expected)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, num_pairs = SimilarityConfig(), 2000
    word_lists = [random_text(seed, 104).split() for seed in range(num_pairs)]
    texts = [
        " ".join(words[: size + 4]).encode()
        for size in (100, 80, 40)
        for words in word_lists
    ]
    signatures = config.sketch(pa.array(texts)).field("signature").to_pylist()
    minhashes = np.array(
        [np.frombuffer(signature, np.uint16) for signature in signatures]
    )
    left = np.arange(num_pairs)
    assert len(config.survivors(minhashes, left, left + num_pairs)) == num_pairs
    assert len(config.survivors(minhashes, left, left + 2 * num_pairs)) == 0
    jaccard_estimates = (minhashes[left] == minhashes[left + num_pairs]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert jaccard_estimates.var() == pytest.approx(0.8 * 0.2 / config.values, rel=0.15)


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert any(link_count for _, _, link_count in expected)
    assert_same_rows(rows(queries.near_duplicate_classes(spark, small_dir)), expected)
