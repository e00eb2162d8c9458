"""Tests for license detection, using known license texts and unpruned Dice coefficients."""

from __future__ import annotations

import random
import re
import textwrap
from importlib.resources import files
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import get, inline

from airlytics.llm import queries
from airlytics.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from airlytics.llm.licenses import scan_licenses
from tests.llm.support import documents, get_executed_plan, random_text, read_table_rows
from tests.support import assert_same_rows, make_df, rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def bigrams(words):
    return set(zip(words, words[1:]))


def dice(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def brute_force(text, templates, threshold):
    """Return ``(license, score, passage)`` for each match by scoring windows of every length."""
    words, candidates, selected = text.split(), [], []
    for name, template in templates:
        template_bigrams = bigrams(template.split())
        hits = {
            pos
            for pos, bigram in enumerate(zip(words, words[1:]))
            if bigram in template_bigrams
        }
        for start in (pos for pos in hits if pos - 1 not in hits):
            ends = range(start + 1, len(words))
            neg_score, end = min(
                (-dice(bigrams(words[start : end + 1]), template_bigrams), end)
                for end in ends
            )
            candidates += [(neg_score, name, start - end, start, end)] * (
                -neg_score >= threshold
            )
    for neg_score, name, _, start, end in sorted(candidates):
        span = set(range(start, end))
        if all(
            3 * len(span & other) <= max(len(span), len(other)) for other, _ in selected
        ):
            selected.append(
                (span, (name, -neg_score, " ".join(words[start : end + 1])))
            )
    return {match for _, match in selected}


def test_each_template_is_its_own_best_match_inside_a_comment(spark):
    comments = (
        textwrap.indent(textwrap.fill(template, 60), " * ") for _, template in TEMPLATES
    )
    texts = [f"Copyright 2020 Somebody.\n{comment}" for comment in comments]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    best_match_df = scanned_df.select("doc_id", get("license_matches", 0)["license"])
    assert_same_rows(
        rows(best_match_df),
        [(doc_id, name) for doc_id, (name, _) in enumerate(TEMPLATES)],
    )


def test_scan_handles_edge_cases(spark):
    cases = [
        (None, []),
        ("", []),
        ("license", []),
        ("The MIT License is older than the Apache License, they say.", []),
        ("DISTRIBUTED UNDER THE MIT LICENCE", ["MIT"]),
        ("DISTRIBUTED UNDER THE MIT LICENCE", ["MIT"]),
        (
            "(c) Somebody. All rights reserved. Licensed under CC BY 4.0.",
            ["CC-BY-4.0", ALL_RIGHTS_RESERVED],
        ),
        (
            f"{random_text(1, 100_000)}\nLicensed under the ISC License\n{random_text(2, 50)}",
            ["ISC"],
        ),
    ]
    docs_df = make_df(
        spark, "text string, expected array<string>, licenses int, doc_id long", cases
    )
    assert_same_rows(rows(scan_licenses(docs_df).select("text", "licenses")), cases)


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(1)
    samples = [" ".join(rng.choices("abcd", k=rng.randint(2, 25))) for _ in range(330)]
    templates = [(f"t{n:02}", samples[n]) for n in range(30)]
    texts = samples[30:]

    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force(text, templates, 0.7)
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)), templates, threshold=0.7
    )
    assert_same_rows(
        rows(scanned_df.select("doc_id", inline("license_matches"))), expected
    )

    # The first match must be the best-scoring window at any offset, including the full text.
    expected_best = []
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [
            bigrams(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        ]
        template_bigrams = [
            (name, bigrams(template.split())) for name, template in templates
        ]
        neg_score, name = min(
            (-dice(window, grams), name)
            for window in windows
            for name, grams in template_bigrams
        )
        expected_best += [(doc_id, name, -neg_score)] * (-neg_score >= 0.7)
    first_match_df = scanned_df.select(
        "doc_id", inline(F.slice("license_matches", 1, 1))
    )
    assert_same_rows(rows(first_match_df.drop("passage")), expected_best)


def test_detects_multi_paragraph_license_in_long_text(spark):
    bsd2, bsd3 = (
        re.sub(
            r"\s(?=\d\.\s|THIS SOFTWARE IS)",
            "\n\n",
            dict(TEMPLATES)[f"BSD-{clauses}-Clause"],
        )
        for clauses in (2, 3)
    )
    modified_bsd2 = bsd2.replace(
        "COPYRIGHT HOLDERS AND CONTRIBUTORS", random_text(3, 30)
    )
    cases = [
        (bsd2, ["BSD-2-Clause"]),
        (bsd3, ["BSD-3-Clause"]),
        (modified_bsd2, ["BSD-2-Clause"]),
        (bsd2.replace("\n\nTHIS", f"\n\n{'x ' * 2000}\n\nTHIS"), ["BSD-2-Clause"]),
        (
            bsd2.replace("\n\nTHIS", " All rights reserved.\n\nTHIS"),
            ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        ),
        (f"{bsd3}\n\n{random_text(4, 40)}\n\n{bsd3}", ["BSD-3-Clause"]),
        (f"{bsd3}\n\n{modified_bsd2}", ["BSD-2-Clause", "BSD-3-Clause"]),
    ]
    texts = [
        f"{random_text(1, 500)}\n\n{text}\n\n{random_text(2, 500)}" for text, _ in cases
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "licenses"
    )
    assert_same_rows(
        rows(result_df), [(doc_id, names) for doc_id, (_, names) in enumerate(cases)]
    )


def test_detects_full_license_texts_without_notices(spark):
    names = (
        "Apache-2.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0 Unlicense".split()
    )
    cases = []
    for name in names:
        full_text = (
            files("airlytics.llm") / "license_texts" / f"{name}.txt"
        ).read_text("utf-8")
        terms = re.split(r"END OF TERMS AND CONDITIONS|\nExhibit A - ", full_text)[0]
        cases.append((f"{random_text(1, 3000)}\n{terms}\n{random_text(2, 3000)}", name))
    scanned_df = scan_licenses(make_df(spark, "text string, name string", cases))
    assert_same_rows(
        rows(scanned_df.select("name", "licenses")), [(name, [name]) for name in names]
    )


def test_long_license_name_matches_declarations_but_not_mentions(spark):
    name = "GNU Affero General Public License, version 3"
    # These sentences are synthetic test data.
    cases = [
        (f"We compared the {name} with others.", []),
        (f"Some title\n * {name}\nSome words", ["AGPL-3.0"]),
        (f"Foo is offered under the terms of the {name} to all.", ["AGPL-3.0"]),
    ]
    scanned_df = scan_licenses(
        make_df(spark, "text string, expected array<string>", cases)
    )
    assert_same_rows(rows(scanned_df.select("text", "licenses")), cases)


def test_detects_notice_inside_sentence(spark):
    # These notices and their copyright holders are fictional.
    cases = [
        ("The code is released under the MIT License.", "MIT"),
        ("Photo by Ann, licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 2020 Foo, all rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "Foo is now available under the GNU General Public License, version 3, too.",
            "GPL-3.0",
        ),
    ]
    scanned_df = scan_licenses(make_df(spark, "text string, expected string", cases))
    matches_df = scanned_df.select("text", inline("license_matches")).drop("passage")
    assert_same_rows(rows(matches_df), [(*case, 1.0) for case in cases])


def test_query_detects_notices_without_udfs_or_shuffle(spark, medium_dir):
    expected = [
        (
            doc_id,
            sorted(
                {name for notice, name in NOTICES.items() if notice in text.split("\n")}
            ),
        )
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.license_findings(spark, medium_dir)
    assert_same_rows(rows(result_df.select("doc_id", "licenses")), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
