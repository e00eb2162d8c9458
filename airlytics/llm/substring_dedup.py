"""Exact substring deduplication: use suffix sorting to remove passages seen in earlier documents.

One task cannot sort the suffixes of a whole corpus, but it is enough to co-locate identical
windows. Texts are therefore split into fragments (see ``anchors``) and bucketed by anchor.

1. Shuffle short anchor hashes (tags) to find fragments that share an anchor with another document.
   Only these can contain duplicates, which filters out most of the text.
2. Shuffle the bytes of the candidate fragments. Each bucket sorts their suffixes to group identical
   windows; all occurrences outside the earliest document are duplicates.

The bucket count scales with corpus size, and even a passage shared by a third of all documents
causes no skew. Duplicate fragments are combined both before and after the shuffle. Hot anchors with
many distinct fragments, as at the boundary of such a passage, are partitioned by window instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    isnotnull,
    length,
    struct,
)

from airlytics.llm.anchors import Fragments
from airlytics.llm.arrays import (
    HashTable,
    PackedTexts,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from airlytics.llm.parcels import BucketShuffle
from airlytics.llm.suffix_sort import sort_suffixes
from airlytics.llm.tasks import (
    Batches,
    limit_arrow_batch_size,
    document_key,
    unique_column_name,
    materialize,
    share,
    to_utf8_bytes,
)
from airlytics.llm.words import hash_ranges

# Maximum number of hot anchors to broadcast. The most frequent ones are kept.
MAX_HOT_ANCHORS = 1_000_000
_FRAGMENT_BATCH_BYTES = 2 * 1024**2
_SORT_BATCH_SIZE = 2**17
_KEY = ["id", "variant"]
_SPANS_SCHEMA = "id long, variant long, spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 6 * 1024**2,
    hot_fragments: int = 16_384,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower id.

    Texts are compared as UTF-8 bytes against the original input, and matches never span document
    boundaries. Every row is returned with these columns, overwriting any of the same name:

    - ``removed_spans``: the maximal removed byte ranges ``[start, end)``, in order.
    - ``kept_bytes``: the exact remaining bytes.
    - ``kept_text``: the remaining text, dropping partial characters at span boundaries.

    Ids must be integers. Null texts are treated as empty. A text is not deduplicated against itself
    or other rows with the same id. Rows with a null id are excluded from matching and keep their
    full text. Empty input produces empty output.

    ``bucket_bytes`` (corpus bytes per bucket) and ``hot_fragments`` (the number of distinct
    fragments that makes an anchor hot) only tune performance and never affect the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    key = document_key(doc_id, text)
    texts = documents.filter(isnotnull(doc_id)).select(
        key["id"].alias("id"),
        key["variant"].alias("variant"),
        to_utf8_bytes(text).alias("data"),
    )
    corpus_bytes = texts.agg(F.sum(length("data"))).first()[0] or 1
    route = BucketShuffle(math.ceil(corpus_bytes / bucket_bytes))

    tags = route.send(texts, _KEY, partial(_emit_anchor_tags, route, min_bytes))
    candidates = route.relay(tags, partial(_find_shared_tag_ranges, route, min_bytes))
    regions = materialize(
        route.receive(candidates, _merge_ranges, _SPANS_SCHEMA).drop("variant")
    )

    hot_anchors = share(
        documents.sparkSession, _find_hot_anchors(texts, min_bytes, hot_fragments)
    )
    emit_fragments = partial(_emit_region_fragments, route, min_bytes, hot_anchors)
    fragments = route.send(texts.join(regions, "id"), _KEY, emit_fragments)
    duplicates = route.relay(
        fragments, partial(_find_repeated_ranges, route, min_bytes)
    )
    spans = materialize(route.receive(duplicates, _merge_ranges, _SPANS_SCHEMA))

    match_col = unique_column_name(documents, "found")
    join_condition = (key["id"] == col(match_col)["id"]) & (
        key["variant"] == col(match_col)["variant"]
    )
    joined = documents.join(
        spans.select(struct("*").alias(match_col)), join_condition, "left"
    )
    removed = coalesce(col(match_col)["spans"], array())
    deduped = arrow_udf(_remove_spans, "bytes binary, text string")(
        to_utf8_bytes(text), removed
    )
    outputs = {
        "removed_spans": removed,
        "kept_bytes": deduped["bytes"],
        "kept_text": deduped["text"],
    }
    return joined.withColumns(outputs).drop(match_col)


def _find_hot_anchors(texts: DataFrame, width: int, hot_fragments: int) -> HashTable:
    """Estimate from a sample which anchors have at least ``hot_fragments`` distinct fragments."""
    modulus = math.isqrt(max(hot_fragments // 16, 1))

    def sample_fragments(batches: Batches) -> Batches:
        for batch in batches:
            data = PackedTexts.of(batch["data"])
            starts, windows, anchors = Fragments.of(data, width)
            hashes = hash_ranges(
                data.data, starts, starts + windows + (width - 1)
            ).view(np.int64)
            mask = hashes % modulus == 0
            yield pa.record_batch(
                {"anchor": anchors[mask].view(np.int64), "hash": hashes[mask]}
            )

    sampled = texts.filter(col("variant") % modulus == 0)
    by_anchor = (
        sampled.mapInArrow(sample_fragments, "anchor long, hash long")
        .distinct()
        .groupBy("anchor")
    )
    frequent = by_anchor.count().filter(col("count") * modulus**2 >= hot_fragments)
    return HashTable.of(
        frequent.orderBy(desc("count")).limit(MAX_HOT_ANCHORS).toArrow()[0]
    )


def _emit_anchor_tags(
    route: BucketShuffle, width: int, batches: Batches
) -> Iterator[pa.Table]:
    """Emit a metadata-only record per fragment. Tag collisions only cause extra sorting."""
    for batch in map(_distinct_rows, batches):
        texts = PackedTexts.of(batch["data"])
        starts, windows, anchors = Fragments.of(texts, width)
        rows = texts.row_of(starts)
        records = {
            "bucket": route.bucket_of(anchors),
            "tag": anchors.astype(np.uint32),
            "shared": np.zeros(len(rows), bool),
            "id": batch["id"].take(rows),
            "start": (starts - texts.offsets[rows]).astype(np.int32),
            "windows": windows.astype(np.uint16),
        }
        yield _combine_tags(route, pa.table(records))


def _combine_tags(route: BucketShuffle, records: pa.Table) -> pa.Table:
    """Flag tags shared within the batch. Only the lowest id needs to go to the tag's bucket."""
    buckets, tags, is_shared, ids = _columns_to_numpy(records, "bucket tag shared id")
    min_ids, max_ids = _id_range(buckets.astype(np.int64) << 32 | tags, ids)
    buckets = np.where(ids > min_ids, route.bucket_of(ids ^ tags), buckets)
    return _replace_columns(
        records, bucket=buckets, shared=is_shared | (min_ids < max_ids)
    )


def _find_shared_tag_ranges(
    route: BucketShuffle, width: int, records: pa.Table
) -> pa.Table:
    """Return the byte ranges of a bucket's fragments whose tag occurs under multiple ids."""
    tags, is_shared, ids = _columns_to_numpy(records, "tag shared id")
    min_ids, max_ids = _id_range(tags, ids)
    shared = records.filter(
        HashTable.of(tags[is_shared]).get(tags.astype(int)) | (min_ids < max_ids)
    )
    ids, starts, windows = _columns_to_numpy(shared, "id start windows")
    return _build_range_records(
        route, ids, np.zeros_like(ids), starts, windows + np.int32(width - 1)
    )


def _emit_region_fragments(
    route: BucketShuffle, width: int, hot: Broadcast, batches: Batches
) -> Iterator[pa.Table]:
    """Emit a record with the bytes of each fragment in the candidate regions (``spans``)."""
    for batch in map(_distinct_rows, batches):
        texts = PackedTexts.of(batch["data"])
        rows = parent_indices(batch["spans"].value_lengths().to_numpy())
        # Regions are keyed by id only, so they may exceed a text's length when texts share an id.
        lengths = np.diff(texts.offsets)[rows]
        span_starts, span_ends = (
            np.minimum(bound, lengths) for bound in batch["spans"].flatten().flatten()
        )
        for chunk in slice_by_size(span_ends - span_starts, _FRAGMENT_BATCH_BYTES):
            text_offsets = texts.offsets[rows[chunk]]
            regions = texts.cut(
                text_offsets + span_starts[chunk], text_offsets + span_ends[chunk]
            )
            starts, windows, anchors = Fragments.of(regions, width).split(
                hot.value, regions, width
            )
            region_idx = regions.row_of(starts)
            starts_in_text = (
                starts - regions.offsets[region_idx] + span_starts[chunk][region_idx]
            )
            records = {
                "bucket": route.bucket_of(anchors),
                "tag": anchors.astype(np.uint16),
                "id": batch["id"].take(rows[chunk][region_idx]),
                "variant": batch["variant"].take(rows[chunk][region_idx]),
                "start": starts_in_text.astype(np.int32),
                "windows": windows.astype(np.uint16),
                "data": regions.cut(starts, starts + windows + (width - 1)).to_arrow(),
            }
            yield _combine_fragments(route, pa.table(records))


def _combine_fragments(route: BucketShuffle, records: pa.Table) -> pa.Table:
    """Null out and rebucket exact duplicates of a lower-id fragment, which need no sorting."""
    data, (buckets, ids, starts) = records["data"].chunk(0), _columns_to_numpy(
        records, "bucket id start"
    )
    is_duplicate = (
        ids
        > _id_range(data.dictionary_encode().indices.fill_null(-1).to_numpy(), ids)[0]
    )
    deduped = data.take(pa.array(np.arange(len(data)), mask=is_duplicate))
    buckets = np.where(is_duplicate, route.bucket_of(ids ^ starts), buckets)
    return _replace_columns(records, bucket=buckets, data=deduped)


def _find_repeated_ranges(
    route: BucketShuffle, width: int, records: pa.Table
) -> pa.Table:
    """Return the duplicate byte ranges in a bucket's fragments."""
    tags, ids, variants, starts, windows = _columns_to_numpy(
        records, "tag id variant start windows"
    )
    data = _combine_fragments(route, records)["data"].chunk(0)
    windows = windows.astype(np.int64)
    duplicates = np.flatnonzero(data.is_null())
    distinct = np.flatnonzero(data.is_valid())
    matches = [np.stack([duplicates, np.zeros_like(duplicates), windows[duplicates]])]

    distinct = distinct[np.argsort(tags[distinct], kind="stable")]
    tag_offsets = run_offsets(tags[distinct])
    tag_sizes = np.diff(lengths_to_offsets(windows[distinct])[tag_offsets])
    for chunk in slice_by_size(tag_sizes, _SORT_BATCH_SIZE):
        rows = distinct[tag_offsets[chunk.start] : tag_offsets[chunk.stop]]
        texts = PackedTexts.of(data.take(rows))
        suffix_rows = np.repeat(rows, windows[rows])
        suffixes = concat_ranges(texts.offsets[:-1], windows[rows])
        order, runs = sort_suffixes(
            texts.data, suffixes, lengths_to_offsets(tag_sizes[chunk]), width
        )
        sorted_ids, is_duplicate = ids[suffix_rows[order]], np.zeros(len(order), bool)
        min_ids = np.minimum.reduceat(sorted_ids, runs[:-1])
        is_duplicate[order] = sorted_ids > np.repeat(min_ids, np.diff(runs))
        bounds = run_offsets(suffix_rows, is_duplicate)
        run_starts, counts = (
            arr[is_duplicate[bounds[:-1]]] for arr in (bounds[:-1], np.diff(bounds))
        )
        matches.append(
            np.stack(
                [
                    suffix_rows[run_starts],
                    concat_ranges(0, windows[rows])[run_starts],
                    counts,
                ]
            )
        )

    idx, offsets, counts = np.concatenate(matches, axis=1)
    return _build_range_records(
        route, ids[idx], variants[idx], starts[idx] + offsets, counts + (width - 1)
    )


def _build_range_records(
    route: BucketShuffle,
    ids: np.ndarray,
    variants: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    """Build byte range records, bucketed by document key."""
    key_columns = {
        "bucket": route.bucket_of(ids ^ variants),
        "id": ids,
        "variant": variants,
    }
    range_columns = {
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    return pa.table(key_columns | range_columns)


def _merge_ranges(records: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent ranges, returning one row per document in the bucket."""
    records = records.sort_by([(name, "ascending") for name in (*_KEY, "start")])
    ids, variants, starts, lengths = _columns_to_numpy(
        records, "id variant start length"
    )
    doc_offsets = run_offsets(ids, variants)
    # Put the document index in the high bits so one running maximum works across all documents.
    bases = parent_indices(np.diff(doc_offsets)) << 32
    max_ends = np.maximum.accumulate(bases + starts + lengths)
    span_rows = np.flatnonzero(bases + starts > np.r_[-1, max_ends[:-1]])
    ends = (max_ends - bases)[np.r_[span_rows[1:], len(max_ends)] - 1].astype(np.int32)
    spans = pa.StructArray.from_arrays([starts[span_rows], ends], ["start", "end"])
    spans_by_doc = to_list_array(np.searchsorted(span_rows, doc_offsets), spans)
    doc_starts = doc_offsets[:-1]
    return pa.table(
        {"id": ids[doc_starts], "variant": variants[doc_starts], "spans": spans_by_doc}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduped_bytes, deduped_texts = [], []
    for data, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span.values()),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        deduped_bytes.append(b"".join(parts))
        deduped_texts.append("".join(part.decode(errors="ignore") for part in parts))
    columns = [
        pa.array(deduped_bytes, pa.binary()),
        pa.array(deduped_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["bytes", "text"])


def _distinct_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.column_stack(_columns_to_numpy(batch, "id variant"))
    return batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _id_range(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each record, the minimum and maximum id among records with the same key."""
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    result = np.empty((2, len(ids)), np.int64)
    for i, ufunc in enumerate((np.minimum, np.maximum)):
        result[i, order] = ufunc.reduceat(ids[order], runs[:-1]).repeat(np.diff(runs))
    return result


def _columns_to_numpy(
    records: pa.Table | pa.RecordBatch, names: str
) -> list[np.ndarray]:
    return [np.asarray(records[name]) for name in names.split()]


def _replace_columns(records: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(records.column_names, records.columns)) | columns)
