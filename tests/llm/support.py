"""Shared test data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string"
CORPUS_SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
# The operators' intermediate and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """id ids key row found slot bucket shard node digest sketch size data variant
    spans vector asks tile score rank query_id label payload original copies class_id n_links
    n_tokens n_bytes token_ids kept_text kept_bytes removed_spans hit_words item_ids n_words
    licenses license_matches held_out a.b""".split()
)
# Fragments on which tokenizers are known to differ: contractions, whitespace, diacritics and casing.
EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "l",
        "ll",
        "v",
        "e",
        "A",
        "the",
        "1",
        "!",
        "<|endoftext|>",
        "<|",
    ],
    *[" ", " ", "\n", "\t", "\xa0", "\u3000", "\x1c", "\0"],
    *["é", "e\u0301", "İ", "Σ", "٣", "中", "😀"],
]


def documents(spark, records):
    return make_df(spark, DOCUMENTS_SCHEMA, records)


def write_corpus(folder, extra_columns=(), **tables):
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir, name, *columns):
    return rows(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))


def random_text(seed, num_words):
    """Generate words of random letters, so texts with different seeds do not overlap."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzäé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
