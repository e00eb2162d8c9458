"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input
tables. Each stage's output is materialized to shared storage and read by the next, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the columns of
``docs``, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from airlytics.llm.decontamination import drop_contaminated
from airlytics.llm.inputs import (
    TOXICITY_THRESHOLD,
    load_byte_tokenizer,
    read,
    train_toxicity_model,
)
from airlytics.llm.jaccard_join import drop_near_duplicates
from airlytics.llm.substring_dedup import remove_repeated_passages
from airlytics.llm.tasks import materialize, to_utf8_bytes


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any other."""
    return docs.filter(
        train_toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each near-duplicate cluster.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Those with no removed passages are left
    unchanged, including null and empty texts and rows with a null id.
    """
    # Pack the other columns into a struct to avoid column name collisions.
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_unchanged = size("removed_spans") == 0
    row = col("row")
    kept_text = col("kept_text")
    first_span = get("removed_spans", 0)
    text = when(is_unchanged, col("text")).otherwise(kept_text)
    n_chars = when(is_unchanged, row["n_chars"]).otherwise(length(kept_text))
    return (
        remove_repeated_passages(packed_df)
        .filter(
            is_unchanged
            | (first_span["end"] - first_span["start"] < octet_length("text"))
        )
        .select(row.withField("text", text).withField("n_chars", n_chars).alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. A null text has no token ids."""
    encoded = load_byte_tokenizer(spark).round_trip("text")
    return docs.select(
        "doc_id",
        encoded["ids"].alias("token_ids"),
        size(encoded["ids"]).cast("long").alias("n_tokens"),
        (encoded["decoded"] == to_utf8_bytes("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
