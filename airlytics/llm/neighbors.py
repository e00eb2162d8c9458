"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Each corpus vector is assigned to one bucket per hash table, and each query probes its nearest
buckets in every table. Both sides are shuffled by bucket, and candidates in the same bucket are
scored exactly. The number of buckets grows with the data. An oversized bucket is split into a grid
of tiles, each holding a bounded share of its vectors and queries.

The probe count is tuned empirically: the exact neighbours of a sample of queries are found by
brute force, and the smallest count that reaches the target recall on that sample is used.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from airlytics.llm.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from airlytics.llm.cross_polytope import CrossPolytopeHash, padded_width
from airlytics.llm.tasks import (
    Batches,
    limit_arrow_batch_size,
    materialize,
    share,
    rebatch_by_key,
)
from airlytics.operators.joins import spread
from airlytics.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)

# Approximate limit on the number of elements in a task's working arrays.
_MAX_BATCH_CELLS = 2**21
_HITS_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Index parameters and the target recall used to tune the search."""

    tables: int = 8
    # Maximum mean bucket size, and the size above which a bucket is split into tiles.
    bucket_rows: int = 512
    tile_rows: int = 8192
    target_recall: float = 0.97
    # Maximum number of queries sampled for the brute-force ground truth.
    tuning_queries: int = 200
    seed: int = 0


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, the id column and ``score``. The score is the
    inner product of the input vectors in double precision. Ranks start at 1, with ties broken by
    the smaller id. A query never matches a row with its own id.

    Rows on either side are dropped if the id is null, or if the vector is null, empty, all zeros or
    has a null or non-finite component. Shorter vectors are zero-padded. Rows that share an id are
    deduplicated, keeping the highest score. Other columns are ignored, and empty input produces
    no rows.
    """
    limit_arrow_batch_size(corpus.sparkSession)
    queries = _filter_valid_vectors(queries, vec_id, vector).withColumn(
        "asks", lit(True)
    )
    corpus = _filter_valid_vectors(corpus, vec_id, vector).withColumn(
        "asks", lit(False)
    )
    combined = queries.union(corpus)
    corpus_size, dimension = combined.agg(
        count_if(~col("asks")), F.max(size("vector"))
    ).first()
    dimension = dimension or 1
    bits = max(
        padded_width(dimension), corpus_size // settings.bucket_rows
    ).bit_length()
    hash_family = CrossPolytopeHash(dimension, bits, settings.tables, settings.seed)
    num_probes = _tune_probes(queries, corpus, hash_family, dimension, k, settings)

    # Identical vectors always tie, so keeping only their k smallest ids (plus one, in case the
    # query is among them) does not change the result.
    pruned_corpus = top_n_per_group(corpus.distinct(), ["vector"], ["id"], k + 1).drop(
        "position"
    )
    bucketed_corpus = _assign_buckets(pruned_corpus, hash_family, dimension, 1)
    bucketed_queries = _assign_buckets(
        queries.distinct(), hash_family, dimension, num_probes
    )
    tiles = _assign_tiles(
        materialize(bucketed_corpus.union(bucketed_queries)), settings.tile_rows
    )
    sorted_tiles = spread(tiles, "tile").sortWithinPartitions("tile")
    top_k = _rank_top_k(
        sorted_tiles.mapInArrow(partial(_search_tiles, dimension, k), _HITS_SCHEMA), k
    )
    return top_k.select("query_id", "rank", col("id").alias(vec_id), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = forall(vector_col, lambda component: F.abs(component) < math.inf)
    is_valid = (
        isnotnull(id_col)
        & is_finite
        & exists(vector_col, lambda component: component != 0)
    )
    return (
        df.filter(is_valid)
        .select(col(id_col).cast("long"), vector_col)
        .toDF("id", "vector")
    )


def _tune_probes(
    queries: DataFrame,
    corpus: DataFrame,
    hash_family: CrossPolytopeHash,
    dimension: int,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the fewest probes per table that reach the target recall on a sample of queries."""
    shuffled_queries = queries.distinct().orderBy(xxhash64("id", "vector"))
    sample = shuffled_queries.limit(settings.tuning_queries).toArrow()
    query_ids, first_indices = np.unique(sample["id"], return_index=True)
    query_vectors = _to_matrix(sample["vector"].combine_chunks(), dimension)[
        first_indices
    ]
    broadcast_queries = share(corpus.sparkSession, (query_ids, query_vectors))

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dimension)
            yield from _score_top_k(
                *broadcast_queries.value, batch["id"].to_numpy(), vectors, k
            )

    ground_truth = _rank_top_k(corpus.mapInArrow(search_brute_force, _HITS_SCHEMA), k)
    neighbors = (
        corpus.join(broadcast(ground_truth), "id")
        .dropDuplicates(["query_id", "id"])
        .toArrow()
    )
    if not len(neighbors):
        return 1
    neighbor_buckets = hash_family.buckets(
        _to_matrix(neighbors["vector"].combine_chunks(), dimension)
    )
    query_indices = np.searchsorted(query_ids, neighbors["query_id"])

    def compute_recall(num_probes: int) -> float:
        batch_size = _vector_batch_size(dimension, num_probes)
        num_hits = 0
        for start in range(0, len(query_vectors), batch_size):
            batch_probes = hash_family.probes(
                query_vectors[start : start + batch_size], num_probes
            )
            for i, probed_buckets in enumerate(batch_probes, start):
                num_hits += (
                    np.isin(neighbor_buckets[query_indices == i], probed_buckets)
                    .any(axis=1)
                    .sum()
                )
        return num_hits / len(neighbor_buckets)

    # Require full recall when a query has fewer than k candidates.
    target_recall = (
        settings.target_recall if len(neighbors) == k * len(query_vectors) else 1.0
    )
    upper_bound = 1
    while (
        upper_bound < 2**hash_family.bits
        and compute_recall(upper_bound) < target_recall
    ):
        upper_bound *= 2
    min_probes = bisect_left(
        range(upper_bound), target_recall, upper_bound // 2 + 1, key=compute_recall
    )
    log.info(
        "%d probes a table find %.3f of the sample's neighbours",
        min_probes,
        compute_recall(min_probes),
    )
    return min_probes


def _vector_batch_size(dimension: int, num_probes: int) -> int:
    return max(_MAX_BATCH_CELLS // (16 * max(dimension, num_probes)), 1)


def _assign_buckets(
    df: DataFrame, hash_family: CrossPolytopeHash, dimension: int, num_probes: int
) -> DataFrame:
    """Add a ``buckets`` column with each vector's ``num_probes`` nearest buckets per table."""
    batch_size = _vector_batch_size(dimension, num_probes)

    def find_nearest_buckets(vectors: pa.Array) -> pa.Array:
        chunks = (
            _to_matrix(vectors[i : i + batch_size], dimension)
            for i in range(0, len(vectors), batch_size)
        )
        buckets = np.concatenate(
            [hash_family.probes(chunk, num_probes).ravel() for chunk in chunks]
        )
        return to_list_array(
            np.arange(len(vectors) + 1) * hash_family.tables * num_probes, buckets
        )

    return df.withColumn(
        "buckets", arrow_udf(find_nearest_buckets, "array<long>")("vector")
    )


def _assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Explode rows by ``tile`` so each query-vector pair in a bucket shares exactly one tile."""
    exploded = df.select("id", "vector", "asks", explode("buckets").alias("bucket"))
    side_filters = {"query_parts": col("asks"), "row_parts": ~col("asks")}
    split_counts = exploded.groupBy("bucket").agg(
        *(
            (floor(count_if(condition) / tile_rows) + 1).alias(name)
            for name, condition in side_filters.items()
        )
    )
    oversized_buckets = materialize(split_counts.filter(greatest(*side_filters) > 1))

    def explode_salts(name: str) -> Column:
        num_splits = coalesce(name, lit(1))
        salt = array(pmod(xxhash64("id", "vector"), num_splits))
        return explode(
            when(side_filters[name], salt).otherwise(sequence(lit(0), num_splits - 1))
        )

    salted = exploded.join(oversized_buckets, "bucket", "left")
    for name in side_filters:
        salted = salted.withColumn(name, explode_salts(name))
    return salted.select(
        xxhash64("bucket", *side_filters).alias("tile"), "asks", "id", "vector"
    )


def _search_tiles(dimension: int, k: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        ids = batch["id"].to_numpy()
        is_query = np.asarray(batch["asks"])
        vectors = _to_matrix(batch["vector"], dimension)
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        for rows in map(np.arange, tile_offsets[:-1], tile_offsets[1:]):
            query_rows = rows[is_query[rows]]
            corpus_rows = rows[~is_query[rows]]
            if len(corpus_rows):
                yield from _score_top_k(
                    ids[query_rows],
                    vectors[query_rows],
                    ids[corpus_rows],
                    vectors[corpus_rows],
                    k,
                )


def _score_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Batches:
    """Yield exact scores for each query's top ``k`` ids among ``vectors``."""
    # Keep enough rows to leave k ids after deduplication.
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    batch_size = max(_MAX_BATCH_CELLS // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        batch_query_ids = query_ids[start : start + batch_size]
        batch_queries = queries[start : start + batch_size]
        approx_scores = batch_queries @ vectors.T
        different_id = batch_query_ids[:, None] != ids
        approx_scores[~different_id] = -np.inf
        # A matrix product may round identical vectors differently, so rescore the top candidates.
        tolerance = 1e-12 * np.abs(batch_queries) @ np.abs(vectors).max(axis=0)
        cutoff = np.partition(approx_scores, -limit, axis=1)[:, -limit] - tolerance
        left, right = np.nonzero((approx_scores >= cutoff[:, None]) & different_id)
        scores = np.zeros(len(left))
        for query_components, components in zip(batch_queries.T, vectors.T):
            scores += query_components[left] * components[right]
        order = np.lexsort((ids[right], -scores, left))
        order = order[concat_ranges(0, np.diff(run_offsets(left))) < limit]
        hits = {"query_id": batch_query_ids[left], "id": ids[right], "score": scores}
        yield pa.record_batch(hits).take(order)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct ids for each query, with their ``rank``."""
    deduplicated = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return deduplicated.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded float64 matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    if (lengths == dimension).all():
        return components.astype(np.float64).reshape(-1, dimension)
    matrix = np.zeros((len(vectors), dimension))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = components
    return matrix
