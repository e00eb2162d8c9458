"""Tests for the toxicity classifier's accuracy on held-out data. All insults are synthetic."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql.functions import col, lit, when

from airlytics.llm import queries
from airlytics.llm.inputs import held_out, read, train_toxicity_model
from airlytics.llm.toxicity import fit_toxicity
from tests.llm.support import documents, random_text
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(rows(scored_df))]


def test_classifies_held_out_documents_accurately(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(read(spark, data_dir, "labels"), "doc_id")
    toxic, predicted, score = np.array(
        rows(labeled_df.select("toxic", "predicted", "score"))
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
    # ROC AUC, with ties counted as 0.5.
    assert (
        np.sign(score[toxic == 1][:, None] - score[toxic == 0]).mean() + 1
    ) / 2 > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = when(held_out("doc_id"), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df, docs_df = (
        read(spark, small_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    baseline = train_toxicity_model(spark, small_dir)
    retrained = train_toxicity_model(spark, str(tmp_path))
    assert baseline.bias == retrained.bias and list(baseline.weights) == list(
        retrained.weights
    )


def test_learns_sparse_skip_gram_model_from_bounded_sample(spark):
    phrases = ["turnip {} you", "you {} turnip"]
    texts = [
        f"{random_text(n, 8)} {phrases[n % 2].format(random_text(-n - 1000, 1))} {random_text(n + 500, 8)}"
        for n in range(400)
    ]
    edge_case_docs = [(None, "x"), (400, None), (401, ""), (1, texts[1])]
    edge_case_labels = [(None, 1), (2, None), (400, 0), (1, 0)]
    model = fit_toxicity(
        documents(spark, [*enumerate(texts), *edge_case_docs]).withColumn(
            "label", lit("clash")
        ),
        make_df(
            spark, LABELS_SCHEMA, [*((n, n % 2) for n in range(400)), *edge_case_labels]
        ),
        rows_per_class=150,
        bytes_per_class=15_000,
    )
    unseen_texts = [
        "YOU soggy turnip!",
        "turnip for you",
        f"{random_text(7, 20_000)} you old turnip",
        None,
        "",
    ]
    insult_score, reversed_score, long_text_score, null_score, empty_score = (
        score_texts(spark, model, unseen_texts)
    )
    assert (
        min(insult_score, long_text_score) > 0.9 > 0.3 > reversed_score
        and null_score == empty_score < 0.3
    )
    assert len(model.weights) < 20


def test_scores_are_neutral_without_training_examples(spark):
    model = fit_toxicity(
        documents(spark, [(1, "a b a b")]), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_texts(spark, model, ["a b", None]) == [0.5, 0.5]
