"""Tests for byte-level BPE encoding, using tiktoken as the reference."""

from __future__ import annotations

import base64
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken

from airlytics.llm import queries
from airlytics.llm.inputs import RANKS_FILE, load_byte_tokenizer, vocabulary_path
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, rows

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(vocabulary_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_byte_tokenizer(spark)


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, library):
    long_texts = [
        "a" * 30_001,
        " " * 3000 + "x",
        random_text(1, 3000).replace(" ", ""),
        random_text(2, 800_000),
    ]
    vocab_tokens = [library.decode([rank]) for rank in range(library.n_vocab)]
    texts = [
        None,
        "",
        "twice",
        "twice",
        *long_texts,
        *make_edge_case_texts(3000),
        *vocab_tokens,
    ]
    ids_col = tokenizer.encode("text")
    actual = rows(
        documents(spark, enumerate(texts)).select(
            "text", ids_col, tokenizer.decode(ids_col)
        )
    )
    assert len(actual) == len(texts)
    for text, token_ids, decoded in actual:
        assert token_ids == library.encode_ordinary(text or ""), text
        assert decoded == (text or "").encode()


def test_decode_skips_null_and_unknown_ids(spark, tokenizer, library):
    (known_id,) = library.encode_ordinary("a")
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([None, known_id, -1, 10**6],)]
    )
    assert rows(ids_df.select(tokenizer.decode("ids"))) == [(b"",), (b"",), (b"a",)]


def test_query_hashes_every_document_without_shuffle(spark, small_dir, library):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode())
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    result_df = queries.bpe_round_trip(spark, small_dir)
    assert_same_rows(rows(result_df), expected)
    assert "Exchange" not in get_executed_plan(result_df)
