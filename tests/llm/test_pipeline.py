"""End-to-end pipeline tests with injected bad records, edge cases and conflicting column names."""

from __future__ import annotations

from pyspark.sql.functions import col, size

import corpus_pipeline
from airlytics.llm.inputs import load_byte_tokenizer, read
from airlytics.llm.tasks import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, random_text, write_corpus
from tests.support import assert_same_rows, rows


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [(doc_id, random_text(doc_id, 120)) for doc_id in range(100, 160)]
    clean += [
        (None, random_text(1, 40)),
        (1, None),
        (2, random_text(2, 30_000)),
        (2, random_text(3, 40)),
    ]
    # The insult is synthetic test data.
    toxic = [
        (doc_id, f"{random_text(doc_id, 30)} turnip brain")
        for doc_id in range(200, 240)
    ]
    duplicates = [clean[0], (300, clean[1][1]), (301, clean[2][1] + " more"), (302, "")]
    unique_text, benchmark_text = random_text(4, 90) + "#", random_text(5, 15)
    partial_overlap = (400, unique_text + clean[3][1][:400])
    full_overlap = (401, clean[4][1][:200])
    contaminated = (
        500,
        f"{random_text(6, 50)} {benchmark_text.upper().replace('Ä', 'ä').replace('É', 'é')}.",
    )
    data_dir = write_corpus(
        tmp_path,
        CONFLICTING_COLUMN_NAMES,
        documents=[
            *clean,
            *toxic,
            *duplicates,
            partial_overlap,
            full_overlap,
            contaminated,
        ],
        labels=[(doc_id, int(doc_id >= 200)) for doc_id in range(100, 230)],
        benchmark=[(1, benchmark_text)],
    )
    expected_by_stage = [
        [*clean, *duplicates, partial_overlap, full_overlap, contaminated],
        [*clean, partial_overlap, full_overlap, contaminated],
        [*clean, (400, unique_text), contaminated],
        [*clean, (400, unique_text)],
    ]
    docs_df = input_df = read(spark, data_dir, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(rows(docs_df.select("doc_id", "text")), expected)
    assert rows(docs_df.filter("doc_id = 400").select("n_chars")) == [
        (len(unique_text),)
    ]

    decoded = load_byte_tokenizer(spark).decode("token_ids").cast("string")
    is_consistent = col("decodes_to_text") & (size("token_ids") == col("n_tokens"))
    result_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", decoded, is_consistent
    )
    assert_same_rows(
        rows(result_df),
        [(doc_id, text or "", True) for doc_id, text in expected_by_stage[-1]],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
