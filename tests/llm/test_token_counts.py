"""Tests for total and per-prefix token counts, using the tokenizers library as the reference."""

from __future__ import annotations

import unicodedata

import pytest
from tokenizers import Tokenizer

from airlytics.llm import queries
from airlytics.llm.inputs import (
    WORD_TOKENIZER_FILE,
    load_token_counter,
    vocabulary_path,
)
from airlytics.llm.token_counts import TokenCounter
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def count():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER_FILE))
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def counter(spark):
    return load_token_counter(spark)


def test_prefix_counts_match_encoding_each_prefix(spark, counter, count):
    texts = [
        None,
        "",
        "They're UNBELIEVABLY tall",
        "a" * 300,
        random_text(1, 60),
        *make_edge_case_texts(1500),
    ]
    actual = rows(
        documents(spark, enumerate(texts)).select("text", counter.prefix_counts("text"))
    )
    for text, counts in actual:
        normalized = unicodedata.normalize("NFC", text or "")
        assert counts == [
            count(normalized[:end]) for end in range(len(normalized) + 1)
        ], text


def test_totals_match_reference_for_long_and_unicode_texts(spark, counter, count):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    unicode_texts = [
        " ".join(f"a{chr(p)}b" for p in code_points[offset::64]) for offset in range(64)
    ]
    long_words = [random_text(3, 15_000).replace(" ", ""), "a" * 100_001]
    # Outside a special token, NFC would compose this combining mark with the preceding ">".
    combining_texts = ["<|endoftext|>\u0338", "e\u0301 >\u0338 <|startoftext|>\u0338 x"]
    texts = [
        random_text(2, 700_000),
        *long_words,
        "same",
        "same",
        *combining_texts,
        *unicode_texts,
    ]
    totals_df = documents(spark, enumerate(texts)).select(
        "doc_id", counter.measure("text").n_tokens
    )
    assert_same_rows(rows(totals_df), list(enumerate(map(count, texts))))


@pytest.mark.parametrize("budget", [0, 1, 7, 1000])
def test_truncation_keeps_longest_prefix_within_budget(spark, counter, count, budget):
    texts = [None, "", "international understanding", random_text(4, 30)]
    truncated_df = documents(spark, enumerate(texts)).select(
        "text",
        counter.truncate("text", budget),
        counter.measure("text", [budget]).fitting_chars,
    )
    for text, truncated_text, fitting_chars in rows(truncated_df):
        prefixes = [(text or "")[:end] for end in range(len(text or "") + 1)]
        assert (
            truncated_text
            == [prefix for prefix in prefixes if count(prefix) <= budget][-1]
        )
        assert fitting_chars == [len(truncated_text)]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        TokenCounter(spark, vocabulary_path("byte_bpe_50k.json"))


def test_query_counts_tokens_for_every_document(spark, small_dir, count):
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 2048)
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        rows(queries.token_counts(spark, small_dir).drop("fitting_chars")), expected
    )
