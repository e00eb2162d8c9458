"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal on a bounded sample of labeled rows. Per-feature learning
rates let it learn rare slurs as well as common ones, and L1 regularization keeps nearly all weights
at zero. The nonzero weights are broadcast, so scoring needs no shuffle.

Features are not normalized by text length, so an insult is not diluted in a long document. Hashes
keep all 64 bits, since long clean texts would otherwise collide with toxic features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from airlytics.llm.arrays import HashTable, iter_blocks
from airlytics.llm.ftrl import TrainingExample, Ftrl, sigmoid
from airlytics.llm.tasks import map_column, materialize, share, to_utf8_bytes
from airlytics.llm.words import Words

# Feature weight by word offset pattern: unigrams, bigrams and skip-grams with a one-word gap.
NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.5}
# Prefix lengths in bytes. Longer words also emit these stems, so inflected forms share features.
STEM_BYTES = (5, 7)
# A feature has a scale of 1 when it is e ** 3 times as frequent in toxic texts as in clean ones.
_MAX_LOG_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that stores its nonzero weights by feature hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, using only the bias if null or empty.

        Rows are scored independently: duplicates get the same score and other columns are ignored.
        """
        model_bc = share(
            SparkSession.active(),
            (_build_feature_index(self.features), self.weights, self.bias),
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            feature_index, weights, bias = model_bc.value
            rows, feature_ids, values = _vectorize(texts, feature_index)
            weighted_sums = np.bincount(rows, weights[feature_ids] * values, len(texts))
            return pa.array(sigmoid(bias + weighted_sums))

        return map_column(predict_proba, to_utf8_bytes(text), "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_class: int = 10_000,
    bytes_per_class: int = 12 * 1024**2,
    solver: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on documents whose ID is labeled 0 or 1, using only the text as input.

    Each class is sampled by hash, up to ``rows_per_class`` distinct texts and ``bytes_per_class``
    bytes, and the bias is corrected for the true class proportions. Null IDs and labels are
    ignored, an ID with both labels counts as toxic, and null text is treated as empty. If either
    class has no examples, no weights are learned. With no examples at all, every score is 0.5.
    """
    texts_df = documents.select(
        col(doc_id).alias("id"), to_utf8_bytes(text).alias("text")
    )
    labeled_ids = materialize(
        labels.filter(col(label).isin(0, 1))
        .groupBy(col(doc_id).alias("id"))
        .agg(F.max(label).alias("label"))
        .join(texts_df.select("id").distinct(), "id")
    )
    clean_ids, toxic_ids = (
        labeled_ids.filter(col("label") == value)
        .orderBy(xxhash64("id"))
        .limit(rows_per_class)
        for value in (0, 1)
    )
    sample_df = texts_df.join(broadcast(clean_ids.union(toxic_ids)), "id")
    sample_df = materialize(
        sample_df.select("label", "text", xxhash64("text").alias("lot"))
    )
    samples = [
        _limit_sample(
            sample_df.filter(col("label") == value), rows_per_class, bytes_per_class
        )
        for value in (0, 1)
    ]
    class_counts = labeled_ids.agg(
        *(count_if(col("label") == value) for value in (0, 1))
    ).first()
    downsampling_factors = [
        (count + 1) / (len(sample) + 1) for count, sample in zip(class_counts, samples)
    ]
    model = _fit(*samples, solver)
    # Release training memory, which the allocator would otherwise hold until the session ends.
    pa.system_memory_pool().release_unused()
    return replace(
        model,
        bias=model.bias + math.log(downsampling_factors[1] / downsampling_factors[0]),
    )


def _limit_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Array:
    """Collect distinct texts in ascending hash (``lot``) order, up to the row and byte limits."""
    df = df.filter(F.length("text") <= max_bytes)
    candidates = (
        df.select("lot", F.length("text"))
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = np.asarray(candidates[0])[np.cumsum(candidates[1]) <= max_bytes]
    if not len(selected_hashes):
        return pa.array([], pa.binary())
    sample = df.filter(col("lot") <= int(selected_hashes[-1])).distinct().toArrow()
    return sample.sort_by("lot")["text"].combine_chunks()


def _fit(clean: pa.Array, toxic: pa.Array, solver: Ftrl) -> ToxicityModel:
    """Fit on features that recur in toxic texts, scaled by toxic-to-clean log frequency ratio."""
    features = _find_recurring_features(toxic if len(clean) else clean)
    feature_index = _build_feature_index(features)
    examples: list[TrainingExample] = []
    doc_freqs = np.zeros((2, len(features)))
    for label, texts in enumerate((clean, toxic)):
        for block in iter_blocks(texts):
            rows, feature_ids, values = _vectorize(texts[block], feature_index)
            doc_freqs[label] += np.bincount(feature_ids, minlength=len(features))
            row_offsets = np.searchsorted(rows, np.arange(1, block.stop - block.start))
            examples += zip(
                np.split(feature_ids, row_offsets),
                np.split(values, row_offsets),
                repeat(label),
            )
    # Additive smoothing: a pseudocount of two per feature, split in proportion to class size.
    rates = doc_freqs / np.maximum([[len(clean)], [len(toxic)]], 1) + 2 / max(
        len(examples), 1
    )
    scales = np.maximum(np.log(rates[1] / rates[0]), 0) / _MAX_LOG_RATIO
    for i, (feature_ids, values, label) in enumerate(examples):
        is_positive = scales[feature_ids] > 0
        examples[i] = (
            feature_ids[is_positive],
            (values * scales[feature_ids])[is_positive],
            label,
        )
    weights, bias = solver.fit(examples, len(features))
    return ToxicityModel(features[weights != 0], (weights * scales)[weights != 0], bias)


def _find_recurring_features(texts: pa.Array) -> np.ndarray:
    """Return the hashes of features that occur more than once."""
    chunks = (
        hashes
        for block in iter_blocks(texts)
        for _, hashes, _ in _extract_features(texts[block])
    )
    hashes = np.concatenate([np.zeros(0, np.uint64), *chunks])
    hashes.sort()
    return np.unique(hashes[1:][hashes[1:] == hashes[:-1]])


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each feature type, yield its occurrences' row indices and hashes, and its weight."""
    words = Words(texts)
    for pattern, weight in NGRAM_WEIGHTS.items():
        starts, hashes = words.grams(pattern)
        yield words.rows[starts], hashes, weight
    for length in STEM_BYTES:
        word_indices, hashes = words.stems(length)
        yield words.rows[word_indices], hashes, 1.0


def _build_feature_index(features: np.ndarray) -> HashTable:
    return HashTable(features, np.arange(len(features), dtype=np.int32), -1)


def _vectorize(
    texts: pa.Array, feature_index: HashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return weighted, log-scaled counts of known features as sparse COO arrays sorted by row."""
    packed_keys, values = [], []
    for rows, hashes, weight in _extract_features(texts):
        indices = feature_index.get(hashes)
        known = np.flatnonzero(indices >= 0)
        unique_keys, counts = np.unique(
            rows[known] << 32 | indices[known], return_counts=True
        )
        packed_keys.append(unique_keys)
        values.append(weight * (1 + np.log(counts, dtype=np.float32)))
    order = np.argsort(np.concatenate(packed_keys), kind="stable")
    rows, feature_ids = np.divmod(np.concatenate(packed_keys)[order], 1 << 32)
    return rows, feature_ids.astype(np.int32), np.concatenate(values)[order]
