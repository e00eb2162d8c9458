"""Tests for benchmark overlap detection, using a brute-force n-gram lookup as the reference."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import sort_array

from airlytics.llm import queries
from airlytics.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, make_df, group_by_key, rows

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(docs, items):
    item_ids_by_ngram = group_by_key(
        (tuple(words[start : start + 10]), item_id)
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - 9, 1))
    )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 600}])
def test_edge_cases_match_brute_force(spark, options):
    rng = random.Random(1)
    passage = random_text(1, 25)
    words = passage.split()

    def make_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B", "é"], [6, 3, 1], k=num_words))

    items = [
        *((100 + i, make_repetitive_text(rng.randint(6, 14))) for i in range(20)),
        *[
            (1, passage),
            (1, passage),
            (2, " ".join(words[5:17])),
            (3, "Solo!"),
            (4, "two words"),
        ],
        *[(5, None), (6, ""), (7, "?!"), (None, "nameless item"), (8, "Ébène")],
    ]
    docs = [
        *((100 + i, make_repetitive_text(rng.randint(0, 400))) for i in range(30)),
        *[
            (1, None),
            (2, ""),
            (None, passage),
            (3, "solo"),
            (3, "solo"),
            (4, "a NAMELESS item"),
        ],
        *[
            (5, " ".join(words[:9])),
            (6, " ".join(words[9:18])),
            (7, ",\n".join(words[:10])),
        ],
        *[(8, "ébène solos two_words"), (9, f"{random_text(2, 50_000)} {passage}")],
    ]
    docs_df = documents(spark, docs).coalesce(2)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    overlap_df = find_benchmark_overlap(docs_df, benchmark_df, **options)
    overlap_df = overlap_df.select(
        "doc_id", "n_words", "hit_words", sort_array("item_ids")
    )
    assert_same_rows(rows(overlap_df), list(brute_force(docs, items)))


def test_drop_contaminated_preserves_columns_with_conflicting_names(spark):
    contaminated_row = ("a leak", "x", 1)
    clean_row = ("fine", "y", 2)
    docs_df = make_df(
        spark, "text string, n_words string, row int", [contaminated_row, clean_row]
    )
    assert rows(
        drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "leak")]))
    ) == [clean_row]
    assert drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [])).count() == 2


def test_query_matches_brute_force_without_shuffle(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, hit_positions, item_ids in brute_force(docs, items):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    result_df = queries.benchmark_overlap(spark, medium_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(rows(result_df), expected)
    assert "Exchange" not in get_executed_plan(result_df)
