"""Input tables, vocabularies and model shared by the built-in corpus queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from airlytics.llm.bpe import ByteBpe
from airlytics.llm.token_counts import TokenCounter
from airlytics.llm.toxicity import ToxicityModel, fit_toxicity

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# Minimum score for a document to be classified as toxic.
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_byte_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load the multilingual byte-level BPE tokenizer."""
    return ByteBpe(spark, vocabulary_path(RANKS_FILE, tokenizer_dir))


def load_token_counter(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenCounter:
    """Load the token counter for the lowercasing tokenizer with end-of-word markers."""
    return TokenCounter(spark, vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir))


def held_out(doc_id: str) -> Column:
    """Return whether a document is in the one-third evaluation holdout. False for null ids."""
    return (crc32(col(doc_id).cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    train_labels = read(spark, data_dir, "labels").filter(~held_out("doc_id"))
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)
