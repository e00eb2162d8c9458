"""Self-join documents on the Jaccard similarity of their word shingles using MinHash LSH.

1. Documents with identical shingle sets are deduplicated into one *node* to avoid repeated work.
2. Nodes whose MinHash signatures match in a band share a bucket. Large buckets are split into
   chunks, and each pair of chunks forms a *tile* of bounded size. Buckets are never truncated.
3. Within a tile, pairs that match in an earlier band are skipped and the rest pruned by signature.
4. Texts are fetched only for the remaining candidate pairs, which are verified on full shingle sets.

Pairs exist only inside a task. For each node, a tile emits a link count and one edge to the lowest
node it is connected to in that tile. The similarity classes are the connected components of those
edges.

Counting the links among ``n`` distinct, mutually similar texts takes ``O(n^2)`` comparisons,
distributed evenly across tiles. Finding only their class is cheaper: pairs are first compared within
each chunk, and nodes that are already connected are not compared again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from airlytics.llm.jaccard_tiles import (
    PRUNED_SCHEMA,
    VERIFIED_SCHEMA,
    prune_tiles,
    verify_tiles,
)
from airlytics.llm.minhash import SKETCH_SCHEMA, VALUE_BYTES, SimilarityConfig
from airlytics.llm.tasks import (
    document_key,
    unique_column_name,
    map_column,
    materialize,
    to_utf8_bytes,
)
from airlytics.operators.components import connected_components
from airlytics.operators.joins import spread

# Approximate maximum number of nodes and shingles per bucket chunk.
CHUNK_NODES = 1024
CHUNK_SHINGLES = 500_000
# Smaller chunks reduce comparisons when most chunk pairs are skipped.
SMALL_CHUNK_NODES = 192
# Maximum number of rows, one 64-bit word each, in the broadcast bitmap used to prefilter texts.
BITMAP_WORDS = 2**21


def similarity_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_nodes: int = CHUNK_NODES,
) -> DataFrame:
    """Return each row's id, ``class_id`` and ``n_links`` (the number of rows similar to it).

    A class is a connected component of similar rows, identified by its smallest integer id. Null
    text is treated as empty, and empty texts are duplicates of each other. Rows are counted
    separately even if their ids are duplicated or null; a class with only null ids has a null
    ``class_id``. Other columns are ignored, and empty input gives empty output.
    """
    graph = _CandidateGraph(documents, similarity, doc_id, text, chunk_nodes)
    links = graph.links(
        graph.members,
        own=_assign_chunk("chunks"),
        others=_index_sequence(col("chunks")),
    )
    link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = _shuffle_join(
        graph.with_leaders(_find_components(links)), link_counts, "node", "left"
    )
    return _shuffle_join(graph.rows, nodes, "digest").select(
        col("id").alias(doc_id),
        col("leader.id").alias("class_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_nodes: int = SMALL_CHUNK_NODES,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`similarity_classes` class."""
    graph = _CandidateGraph(documents, similarity, doc_id, text, chunk_nodes)
    chunk = _assign_chunk("chunks")
    links = graph.links(graph.members, own=chunk, others=array(chunk))
    components = _find_components(links)
    if (cross_chunk_links := graph.links_across_chunks(components)) is not None:
        components = _find_components(links.union(cross_chunk_links))

    key = unique_column_name(documents, "key")
    leaders = graph.with_leaders(components).filter(
        col("leader.key") == col("first.key")
    )
    deduped = documents.withColumn(key, document_key(doc_id, text)).dropDuplicates(
        [key]
    )
    return _shuffle_join(
        deduped, leaders.select(col("first.key").alias(key)), key, "semi"
    ).drop(key)


class _CandidateGraph:
    """LSH candidate graph: sketched ``rows``, deduplicated ``nodes`` and bucket ``members``."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig,
        doc_id: str,
        text: str,
        chunk_nodes: int,
    ) -> None:
        self._similarity = similarity
        columns = col(doc_id), document_key(doc_id, text), to_utf8_bytes(text)
        self._texts = documents.select(*columns).toDF("id", "key", "text")
        sketch = map_column(similarity.sketch, col("text"), SKETCH_SCHEMA)
        self.rows = materialize(
            self._texts.withColumn("sketch", sketch).select("id", "key", "sketch.*")
        )
        first_row = F.min(struct(isnull("id").alias("unnamed"), "id", "key"))
        self.nodes = materialize(
            self.rows.groupBy("digest", "size", "signature")
            .agg(F.count("*").alias("copies"), first_row.alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )
        self.members = materialize(self._shared_buckets(chunk_nodes))

    def links(self, members: DataFrame, own: Column, others: Column) -> DataFrame:
        """Return verified links from tiles pairing each member's ``own`` chunk with ``others``."""
        other = col("other")
        tiles = (
            _shuffle_join(members, self.nodes.select("node", "signature"), "node")
            .withColumn("other", explode(others))
            .select(
                xxhash64("bucket", least(own, other), greatest(own, other)).alias(
                    "tile"
                ),
                when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
                *("band", "node", "signature"),
            )
        )
        prune, verify = (
            partial(fn, self._similarity) for fn in (prune_tiles, verify_tiles)
        )
        candidates = materialize(
            _partition_by_tile(tiles, "side", "node").mapInArrow(prune, PRUNED_SCHEMA)
        )
        node_keys = self.nodes.select("node", "copies", "first.key")
        candidate_keys = materialize(
            _shuffle_join(node_keys, candidates, "node", "semi")
        )
        texts = _shuffle_join(
            _prefilter_by_key(self._texts, candidate_keys), candidate_keys, "key"
        ).drop("id", "key")
        with_texts = _shuffle_join(candidates, texts.distinct(), "node")
        return materialize(
            _partition_by_tile(with_texts, "place").mapInArrow(verify, VERIFIED_SCHEMA)
        )

    def links_across_chunks(self, components: DataFrame) -> DataFrame | None:
        """Return cross-chunk links that could merge components, or ``None`` if none are possible.

        Each bucket's largest component is chunked separately and compared only with the bucket's
        remaining nodes.
        """
        members = self.members.filter(col("chunks") > 1)
        if members.isEmpty():
            return None
        members = _shuffle_join(members, components, "node", "left")
        members = materialize(
            members.withColumn("component", coalesce("component", "node"))
        )
        rest_share = 1 - F.max("count") / F.sum("count")
        multi_component_buckets = materialize(
            members.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                max_by("component", "count").alias("largest"),
                rest_share.alias("rest_share"),
            )
            .filter(col("rest_share") > 0)
        )
        if multi_component_buckets.isEmpty():
            return None
        rest_chunks = ceil(col("chunks") * col("rest_share"))
        in_rest = col("component") != col("largest")
        return self.links(
            _shuffle_join(members, multi_component_buckets, "bucket"),
            own=when(in_rest, _assign_chunk(rest_chunks)).otherwise(
                rest_chunks + _assign_chunk("chunks")
            ),
            others=_index_sequence(
                when(in_rest, rest_chunks + col("chunks")).otherwise(rest_chunks)
            ),
        )

    def with_leaders(self, components: DataFrame) -> DataFrame:
        """Return the nodes with a ``leader`` column identifying their class's lowest-id row."""
        linked_nodes = _shuffle_join(self.nodes, components, "node")
        leaders = materialize(
            linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
        )
        joined = _shuffle_join(
            self.nodes, _shuffle_join(components, leaders, "component"), "node", "left"
        )
        return joined.withColumn("leader", coalesce("leader", "first"))

    def _shared_buckets(self, chunk_nodes: int) -> DataFrame:
        band_bytes = VALUE_BYTES * self._similarity.band_values
        band_hashes = (
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self._similarity.bands)
        )
        bucketed = self.nodes.select(
            "*", posexplode(array(*band_hashes)).alias("band", "bucket")
        )
        chunks_needed = greatest(
            F.count("*") / chunk_nodes, F.sum("size") / CHUNK_SHINGLES
        )
        shared_buckets = (
            bucketed.groupBy("bucket")
            .agg(
                F.count("*").alias("nodes"),
                least(ceil(chunks_needed), F.count("*")).alias("chunks"),
            )
            .filter(col("nodes") > 1)
        )
        # Materialize so the aggregation and join run in separate stages and Spark can split
        # skewed buckets.
        return _shuffle_join(bucketed, materialize(shared_buckets), "bucket").select(
            "node", "band", "bucket", "chunks"
        )


def _shuffle_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, since both sides grow with the corpus and must not be broadcast."""
    return left.join(right.hint("merge"), key, how)


def _prefilter_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys``, using a broadcast single-hash Bloom filter.

    False positives are rare unless the key count is on the order of 100 million.
    """
    word = pmod(shiftright(xxhash64("key"), 6), BITMAP_WORDS).alias("word")
    bit = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap = broadcast(keys.groupBy(word).agg(bit_or(bit).alias("bits")))
    filtered = (
        df.select("*", word)
        .join(bitmap, "word")
        .filter(bit.bitwiseAND(col("bits")) != 0)
    )
    return filtered.select(df.columns)


def _assign_chunk(num_chunks: Column | str) -> Column:
    """Hash a node to a chunk. The hash includes the band so that a class's chunks overlap."""
    return pmod(xxhash64("node", "band"), num_chunks)


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _partition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    return spread(df, "tile").sortWithinPartitions("tile", *sort_cols)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.filter(col("a") != col("b")).select("a", "b"))
