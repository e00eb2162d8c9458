"""Tests for cross-polytope LSH and nearest-neighbor search, using brute force as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from airlytics.llm import queries
from airlytics.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from airlytics.llm.neighbors import SearchSettings, nearest_neighbors
from tests.llm.support import read_table_rows
from tests.support import make_df, group_by_key, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(result_df, vectors, k):
    """Assert that scores and rank order are exact, then return recall@k."""
    hits_by_query = group_by_key(
        (query_id, (rank, vec_id, score))
        for query_id, rank, vec_id, score in rows(result_df)
    )
    assert sorted(hits_by_query) == list(range(0, len(vectors), 20))
    true_positives = 0
    for query_id, hits in hits_by_query.items():
        exact_scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")
            if vec_id != query_id
        ]
        ranks, neighbor_ids, actual_scores = zip(*sorted(hits))
        assert ranks == tuple(range(1, k + 1))
        assert list(actual_scores) == list(exact_scores[list(neighbor_ids)])
        assert list(neighbor_ids) == [
            vec_id for vec_id in exact_ranking if vec_id in neighbor_ids
        ]
        true_positives += len(set(neighbor_ids) & set(exact_ranking[:k]))
    return true_positives / (k * len(hits_by_query))


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    hash_family = CrossPolytopeHash(dimension=5, bits=7, tables=3)
    vectors = np.random.default_rng(1).normal(size=(40, 5))
    all_probes = hash_family.probes(vectors, 128)
    assert (np.sort(all_probes.reshape(40, -1)) == np.arange(3 * 128)).all()
    assert (hash_family.probes(vectors, 9) == all_probes[:, :, :9]).all()
    assert (hash_family.buckets(7 * vectors) == all_probes[:, :, 0]).all()


def test_recall_holds_with_varying_norms_skew_and_small_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(bucket_rows=16, tile_rows=64, tuning_queries=60)
    neighbors_df = nearest_neighbors(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, settings=settings
    )
    assert recall(neighbors_df, vectors, 10) >= 0.9


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = make_df(
        spark,
        f"{VECTORS_SCHEMA}, score string, id string",
        [
            *[
                (0, [1.0, 2.0]),
                (0, [1.0, 2.0]),
                (5, [1.0, 1.0]),
                (4, [3.0]),
                (None, [9.0, 9.0]),
            ],
            *[(6, [-1.0, -2.0]), (7, [0.0, 1.0]), (7, [0.0, 4.0])],
            *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    neighbors_df = nearest_neighbors(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20
    )
    assert sorted(rows(neighbors_df)) == [
        (0, 1, 7, 8.0),
        (0, 2, 4, 3.0),
        (0, 3, 5, 3.0),
        (0, 4, 6, -5.0),
    ]


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    embeddings = sorted(
        read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    result_df = queries.embedding_neighbors(spark, medium_dir)
    assert (
        "query_id:bigint,rank:int,vec_id:bigint,score:double"
        in result_df.schema.simpleString()
    )
    assert recall(result_df, np.array([vector for _, vector in embeddings]), 20) >= 0.9
