"""Detect evaluation benchmark contamination in a training corpus.

The benchmark's word n-grams are compiled into Wu-Manber tables and broadcast, so documents are
searched without a shuffle. A benchmark too large for one broadcast is split into size-limited
shards. The corpus is then scanned once per shard, and only the hits are materialized between scans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from airlytics.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from airlytics.llm.sharding import build_directory
from airlytics.llm.tasks import (
    unique_column_name,
    map_column,
    materialize,
    share,
    to_utf8_bytes,
)
from airlytics.llm.words import Words
from airlytics.llm.wu_manber import PatternSet


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_broadcast_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Flag the words in each document that are part of a benchmark n-gram match.

    An n-gram is ``window`` consecutive words of an item, or all words of a shorter item. Every row
    is returned with these columns, which overwrite existing columns of the same name:

    - ``n_words``: the word count, as tokenized by ``words``. Zero for null text.
    - ``hit_words``: the sorted, zero-based positions of the matched words.
    - ``item_ids``: the distinct ids of the matched items, in no guaranteed order.

    Rows are processed independently, so duplicates get the same result. Items without words and
    empty benchmarks match nothing. Items with a null id contribute to ``hit_words`` but not to
    ``item_ids``. Empty input gives empty output. ``max_broadcast_bytes`` limits the benchmark text
    per shard; the broadcast lookup tables can be up to 30 times that size.
    """
    items = benchmark.select(
        col(item_id).alias("id"), to_utf8_bytes(item_text).alias("text")
    )
    *prior_shards, last_shard = _shard_benchmark(items, max_broadcast_bytes)
    matches = _search_shard(last_shard, window, to_utf8_bytes(text))
    output_cols = {name: matches[name] for name in ("n_words", "hit_words", "item_ids")}
    if not prior_shards:
        return documents.withColumns(output_cols)

    prior_col = unique_column_name(documents, "before")
    hits = _hits_by_digest(documents, prior_shards, window, to_utf8_bytes(text))
    for name in ("hit_words", "item_ids"):
        prior_values = coalesce(col(prior_col)[name], array())
        output_cols[name] = sort_array(array_union(matches[name], prior_values))
    join_condition = sha2(to_utf8_bytes(text), 256) == col(prior_col)["digest"]
    joined = documents.join(
        hits.select(struct("*").alias(prior_col)), join_condition, "left"
    )
    return joined.withColumns(output_cols).drop(prior_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options: Any
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_overlap` and return the rest unchanged."""
    packed = documents.select(struct("*").alias("row"), col(text).alias("text"))
    annotated = find_benchmark_overlap(packed, benchmark, **options)
    return annotated.filter(size("hit_words") == 0).select("row.*")


class WindowIndex:
    """An inverted index from word n-grams to the ids of the benchmark items containing them."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = Words(texts)
        encoded_ids = ids.dictionary_encode()
        self._ids = encoded_ids.dictionary
        id_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        vocabulary = words.spelled(np.arange(len(words.hashes))).dictionary_encode()
        word_ids = vocabulary.indices.to_numpy()
        hashes = np.zeros_like(words.hashes)
        hashes[word_ids] = words.hashes

        # The shortest pattern limits every Wu-Manber shift, so build separate tables per length.
        self._by_length = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            items = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.offsets[items], words.counts[items] - length + 1
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = id_codes[words.rows[starts]]
            pattern_ids, postings = _distinct_pairs(
                pattern_ids[postings >= 0], postings[postings >= 0]
            )
            offsets = lengths_to_offsets(
                np.bincount(pattern_ids, minlength=len(patterns))
            )
            pattern_set = PatternSet(patterns, vocabulary.dictionary, hashes)
            self._by_length.append((pattern_set, offsets, postings))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words(texts)
        is_hit = np.zeros(len(words.hashes), bool)
        rows = [words.rows[:0]]
        id_codes = [words.rows[:0]]
        for pattern_set, offsets, postings in self._by_length:
            starts, pattern_ids = pattern_set.search(words)
            for pos in range(pattern_set.length):
                is_hit[starts + pos] = True
            hit_rows, pattern_ids = _distinct_pairs(words.rows[starts], pattern_ids)
            counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            rows.append(np.repeat(hit_rows, counts))
            id_codes.append(postings[concat_ranges(offsets[pattern_ids], counts)])
        hit_rows, hit_codes = _distinct_pairs(
            np.concatenate(rows), np.concatenate(id_codes)
        )
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[words.rows[hits]]).astype(np.int32)
        columns = [
            pa.array(words.counts),
            to_list_array(np.searchsorted(hits, words.offsets), positions),
            to_list_array(
                np.searchsorted(hit_rows, np.arange(len(texts) + 1)),
                self._ids.take(hit_codes),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _shard_benchmark(items: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield shards of at most ``max_bytes``, except where a single item exceeds the limit."""
    item_size = F.length("text") + 1
    if (items.agg(F.sum(item_size)).first()[0] or 0) <= max_bytes:
        yield items
        return
    items = materialize(items.distinct())
    directory = build_directory(items, xxhash64("id", "text"), item_size, max_bytes)
    sharded = materialize(directory.assign(items))
    for (shard_id,) in sharded.select("shard").distinct().collect():
        yield sharded.filter(col("shard") == shard_id).drop("shard")


def _search_shard(items: DataFrame, window: int, text: Column) -> Column:
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = share(items.sparkSession, WindowIndex(ids, texts, window))
    return_type = (
        f"n_words long, hit_words array<int>, item_ids array<{items.dtypes[0][1]}>"
    )
    return map_column(lambda block: index.value.search(block), text, return_type)


def _hits_by_digest(
    documents: DataFrame, shards: list[DataFrame], window: int, text: Column
) -> DataFrame:
    """Aggregate the hits from all shards into one row per distinct text, keyed by its digest."""

    def find_shard_hits(shard: DataFrame) -> DataFrame:
        results = documents.select(sha2(text, 256), _search_shard(shard, window, text))
        matches = results.toDF("digest", "found").select("digest", "found.*")
        return materialize(matches.filter(size("hit_words") > 0).distinct())

    hits = reduce(DataFrame.union, map(find_shard_hits, shards))
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("hit_words", "item_ids")
    )
    # Materialize so the aggregation and join run in separate stages and Spark can split skewed keys.
    return materialize(hits.groupBy("digest").agg(*agg_exprs))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
