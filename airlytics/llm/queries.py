"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
toxic). Large outputs are reported as SHA-256 digests; the underlying operators return full values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    length,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from airlytics.llm.decontamination import find_benchmark_overlap
from airlytics.llm.inputs import (
    TOXICITY_THRESHOLD,
    load_byte_tokenizer,
    held_out,
    read,
    load_token_counter,
    train_toxicity_model,
)
from airlytics.llm.jaccard_join import similarity_classes
from airlytics.llm.licenses import scan_licenses
from airlytics.llm.neighbors import nearest_neighbors
from airlytics.llm.sharding import write_shards
from airlytics.llm.substring_dedup import remove_repeated_passages
from airlytics.llm.tasks import to_utf8_bytes
from airlytics.llm.warc import normalize_warc, read_warc, write_warc
from airlytics.storage.scratch import scratch_folder

QUERY_EVERY = 20
NEIGHBORS = 20
CONTEXT_TOKENS = 2048
SHARD_BYTES = 16 * 1024**2


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbors by inner product of every 20th vector."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbors(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBORS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = load_byte_tokenizer(spark).round_trip("text", packed=True)
    return read(spark, data_dir, "documents").select(
        "doc_id",
        (length(round_trip["ids"]) / 4).cast("long").alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similarity_classes(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MB of text and return the shard assignments."""
    documents = read(spark, data_dir, "documents")
    sharded = write_shards(
        documents, scratch_folder(spark, "shards"), max_bytes=SHARD_BYTES
    )
    return sharded.select(
        "doc_id", "shard", length(to_utf8_bytes("text")).cast("long").alias("n_bytes")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many of its characters fit in 2,048 tokens."""
    token_stats = load_token_counter(spark).measure("text", [CONTEXT_TOKENS])
    return read(spark, data_dir, "documents").select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        token_stats["n_tokens"].alias("n_tokens"),
        (token_stats["n_tokens"] > CONTEXT_TOKENS).alias("over_limit"),
        token_stats["fitting_chars"][0].alias("fitting_chars"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the best match and its passage."""
    top_match = get("license_matches", 0)
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(top_match[name].alias(name) for name in ("license", "dice", "passage")),
        "licenses",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, make the files seekable, and read records back via the index."""
    folder = scratch_folder(spark, "warc")
    write_warc(read(spark, data_dir, "pages"), f"{folder}/whole")
    index = normalize_warc(spark, f"{folder}/whole", f"{folder}/seekable")
    headers = col("headers")
    # Revisit records have no payload; their headers give the original payload's size and digest.
    is_revisit = headers["warc-type"] == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(index, f"{folder}/seekable").select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    compared AS (
        SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER equal, page_id), NULL) AS first
        FROM payloads WINDOW equal AS (PARTITION BY payload_digest))
    SELECT page_id, payload_bytes, payload_digest,
           if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to
    FROM compared"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing passages of 50+ bytes seen in earlier documents."""
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document benchmark 10-gram overlap: matched word counts and matching items."""
    documents, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT *, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                  'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
              UNION ALL SELECT item_id, text, true FROM benchmark)),
    runs AS (
        SELECT id, is_item, generate_subscripts(words, 1) AS place,
               unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS run
        FROM texts),
    windows AS (FROM runs WHERE is_item AND (place = 1 OR len(run) = 10)),
    hits AS (
        SELECT runs.id, CAST(windows.id AS VARCHAR) AS item,
               unnest(range(runs.place, runs.place + len(windows.run))) AS word
        FROM runs JOIN windows
          ON runs.run[1] = windows.run[1] AND runs.run[:len(windows.run)] = windows.run
        WHERE NOT runs.is_item),
    found AS (
        SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
        FROM hits GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN found USING (id) WHERE NOT is_item"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the documents held out from training."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return read(spark, data_dir, "documents").select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
