"""Tests for licence matching against a reference cosine similarity, and for inheritance in a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    LONG_DOC_ID,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from trug.llm.licence_templates import TEMPLATES
from trug.llm.licences import match_notices, scan_licences
from trug.operators.summaries import create_local_df

FILES_SCHEMA = "doc_id bigint, path string, text string"


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "x": ["red green blue", "red red sky"],
        "y": ["green sea and blue sky"],
        "z": ["red wine"],
    }
    texts = ["red green blue", "blue sky blue sky", "a red wine list", "nothing alike"]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter(words + list(pairwise(words)))

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term
            for variants in templates.values()
            for term in set().union(*map(count_terms, variants))
        )
        tf_idf = {
            term: (1 + math.log(n)) * (1 + math.log(3 / max(doc_freq[term], 1)))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*tf_idf.values())
            for term, weight in tf_idf.items()
        }

    expected = []
    for notice_id, text in enumerate(texts[:3]):
        similarities = [
            (
                sum(
                    weight * vectorize(template).get(term, 0)
                    for term, weight in vectorize(text).items()
                ),
                name,
            )
            for name, variants in templates.items()
            for template in variants
        ]
        similarity, licence = max(similarities)
        expected.append((notice_id, licence, round(similarity, 9), [licence]))
    notices_df = create_local_df(
        spark,
        [(i, [text]) for i, text in enumerate(texts)],
        "notice int, passages array<string>",
    )
    assert_same_rows(match_notices(notices_df, templates, 0.01), expected)


def test_detects_every_template_in_line_wrapped_header(spark):
    rows = []
    for licence, variants in TEMPLATES.items():
        for notice in [*variants, f"SPDX-License-Identifier: {licence}"]:
            header = textwrap.indent(
                f"Copyright (c) 2020 Example Ltd\n{textwrap.fill(notice, 60)}", "// "
            )
            rows.append((len(rows), licence, f"{header}\nint main() {{}}"))
    result_df = scan_licences(create_local_df(spark, rows, FILES_SCHEMA))
    assert_same_rows(result_df.select("doc_id", "licence"), [row[:2] for row in rows])


def test_detects_header_in_any_leading_comment_or_docstring(spark):
    mit_text = textwrap.fill(TEMPLATES["MIT"][-1], 60)
    delimiters = [
        ("/*", "*/"),
        ("\ufeff/*", ""),
        ('<?xml version="1.0"?>\n<!--', "-->"),
        ("(*", "*)"),
        ("{-", "-}"),
    ]
    delimiters += [
        ("#!/usr/bin/env python\r\n" + quote * 3, quote * 3) for quote in "\"'"
    ]
    delimiters.append(("// generated\n" * 50_000 + "\n/*", "*/"))
    cases = [
        (f"{opening}\n{mit_text}\n{closing}\nx = 1", "MIT")
        for opening, closing in delimiters
    ]
    cases.append((f"/* A sample of legal prose. */\nsample = `{mit_text}`", None))
    files_df = create_local_df(
        spark, [(i, "r/file", text) for i, (text, _) in enumerate(cases)], FILES_SCHEMA
    )
    assert_same_rows(
        scan_licences(files_df).select("doc_id", "licence"),
        enumerate(licence for _, licence in cases),
    )


def test_all_declared_licences_are_listed_and_inherited(spark):
    tree = [
        ("r/LICENSE-MIT", TEMPLATES["MIT"][-1], ["MIT"]),
        ("r/LICENSE-APACHE", TEMPLATES["Apache-2.0"][-1], ["Apache-2.0"]),
        ("r/src/a.rs", "fn main() {}", ["Apache-2.0", "MIT"]),
        (
            "r/b.py",
            f"# {TEMPLATES['MIT'][-1]}\nx = 1\n# Licensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            "r/c.c",
            textwrap.indent(textwrap.fill(TEMPLATES["GPL-3.0"][-1], 70), "// "),
            ["GPL-3.0"],
        ),
        ("r/vendor/LICENSE", "Ask us first.", ["NOASSERTION"]),
        ("r/vendor/d.py", "x = 1", ["NOASSERTION"]),
        ("other/e.py", "x = 1", None),
    ]
    result_df = scan_licences(
        create_local_df(
            spark, [(i, *row[:2]) for i, row in enumerate(tree)], FILES_SCHEMA
        )
    )
    assert_same_rows(
        result_df.select("path", "licences"),
        [(path, licences) for path, _, licences in tree],
    )


def test_files_inherit_from_nearest_licence_file(spark):
    bsd_text = f"Copyright 2020 Example Ltd.\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][-1]}"
    tree = [
        ("r/LICENSE", bsd_text, "BSD-3-Clause", "own", "r/LICENSE"),
        ("r/a.py", "x = 1", "BSD-3-Clause", "inherited", "r/LICENSE"),
        (
            "r/deep/er/license.py",
            "We renew your driving license.",
            "BSD-3-Clause",
            "inherited",
            "r/LICENSE",
        ),
        ("r/lib/COPYING.txt", TEMPLATES["MIT"][-1], "MIT", "own", "r/lib/COPYING.txt"),
        (
            "r/lib/LICENSE-APACHE",
            TEMPLATES["Apache-2.0"][0],
            "Apache-2.0",
            "own",
            "r/lib/LICENSE-APACHE",
        ),
        ("r/lib/sub/b.py", None, "MIT", "inherited", "r/lib/COPYING.txt"),
        (
            "r/lib/c.py",
            "x = 1\n# Licensed under the ISC License.",
            "ISC",
            "own",
            "r/lib/c.py",
        ),
        ("r/library/d.py", "", "BSD-3-Clause", "inherited", "r/LICENSE"),
        ("r/vendor/LICENSE", "Ask us first.", "NOASSERTION", "own", "r/vendor/LICENSE"),
        ("r/vendor/e.py", "x = 1", "NOASSERTION", "inherited", "r/vendor/LICENSE"),
        ("other/r/f.py", "x = 1", None, None, None),
    ]
    result_df = scan_licences(
        create_local_df(
            spark, [(i, *row[:2]) for i, row in enumerate(tree)], FILES_SCHEMA
        )
    )
    assert_same_rows(
        result_df.select("path", "licence", "origin", "declared_in"),
        [(row[0], *row[2:]) for row in tree],
    )


def test_handles_edge_case_rows(spark):
    notice = F.when(F.col("doc_id") == LONG_DOC_ID, "\nAll rights reserved.").otherwise(
        ""
    )
    df = with_conflicting_columns(table(spark, edge_case_rows())).withColumn(
        "path", F.col("source")
    )
    df = df.withColumn("text", F.concat("text", notice))
    expected = [
        (doc_id, "LicenseRef-All-Rights-Reserved" if doc_id == LONG_DOC_ID else None)
        for doc_id, *_ in edge_case_rows()
    ]
    assert_same_rows(scan_licences(df).select("doc_id", "licence"), expected)
    assert scan_licences(df.limit(0)).isEmpty()
