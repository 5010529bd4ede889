"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read, tuples
from tests.llm.corpus import (
    LONG_DOC_ID,
    create_documents_df,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from trug.llm import queries
from trug.llm.personal_data import (
    PII_TYPES,
    SkipChainField,
    find_personal_data,
    fit_skip_chain_crf,
    redact_personal_data,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    doubled = [
        int(digit) for value in extract_digits(text)[-2::-2] for digit in str(2 * value)
    ]
    return sum(extract_digits(text)[::-2] + doubled) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_PATTERNS.values())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def find_model_only_spans(text: str, crf: SkipChainField | None = None) -> list[str]:
    _, spans = (crf or SkipChainField.prior()).tag(pa.array([text]), 0.75)
    return [f"{PII_TYPES[span.kind]} {text[span.start : span.end]}" for span in spans]


TEXT_FRAGMENTS = [
    *'@._+-( )é😀a\n"',
    "b@c.d",
    "0000",
    "255",
    "1.2.",
    "256",
    "4111 1111 1111 1111",
    "+1 (202) ",
    "Dr. ",
    "Ada's",
]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=3
    )
)
def test_regex_spans_match_reference_and_do_not_overlap_model_spans(texts):
    regex_spans, model_spans = SkipChainField.prior().tag(
        pa.array(texts, pa.string()), 0.75
    )
    assert regex_spans == [
        (i, *span) for i, text in enumerate(texts) for span in reference_spans(text)
    ]
    assert all(span.start < span.end for span in model_spans)
    assert not any(
        a.text == b.text and a.start < b.end and b.start < a.end
        for a in regex_spans
        for b in model_spans
    )


@pytest.mark.parametrize("run", ["a", "1", "1 ", "+1", "a@"])
def test_tags_long_repetitive_input_in_linear_time(run):
    text = run * 300_000 + " x ada@example.org"
    regex_spans, _ = SkipChainField.prior().tag(pa.array([text]), 0.75)
    assert [text[span.start : span.end] for span in regex_spans] == ["ada@example.org"]


@pytest.mark.parametrize(
    ("evidence", "elsewhere", "expected"),
    [
        (
            "Dr. Ada Quill came.",
            "We met Quill in Paris. Quill's hat fell.",
            ["name Quill", "name Quill"],
        ),
        (
            "Write to ben.okafor@example.org.",
            "We met Okafor in Lagos.",
            ["name Okafor"],
        ),
        (
            "It is +1 (202) 555-0147.",
            "Try 202-555-0147 about order 555-0199.",
            ["phone 202-555-0147"],
        ),
        ("Paid by 4111 1111 1111 1111.", "It ends in 1111 since 2020.", ["card 1111"]),
    ],
)
def test_evidence_propagates_to_distant_mentions_only_within_document(
    evidence, elsewhere, expected
):
    assert find_model_only_spans(elsewhere) == []
    assert find_model_only_spans(
        f"{elsewhere} {'and so on. ' * 5000}{evidence}"
    ) == expected + find_model_only_spans(evidence)
    _, model_spans = SkipChainField.prior().tag(pa.array([evidence, elsewhere]), 0.75)
    assert all(span.text == 0 for span in model_spans)


def test_repetition_does_not_affect_name_detection():
    assert find_model_only_spans("We saw New York and " * 300 + "Der " * 300) == []
    assert (
        find_model_only_spans("Mr. Quill left. " + "Quill slept. " * 300)
        == ["name Quill"] * 301
    )


def test_crf_learns_from_annotations(spark):
    names = ["Abara", "Birch", "Costa", "Dunne"] * 20
    span = F.struct(
        F.lit("name").alias("kind"), F.lit(7).alias("start"), F.lit(12).alias("end")
    )
    annotated_df = create_documents_df(
        spark, [f"we met {name} today" for name in names]
    ).withColumn("marked", F.array(span))
    assert find_model_only_spans("so did Evans") == []
    assert find_model_only_spans(
        "so did Evans", fit_skip_chain_crf(annotated_df, "marked", spread=3)
    ) == ["name Evans"]


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (8, "é😀 Mr. Quill: +12025550147@example.org, 10.0.0.1", None, None),
    ]
    df = with_conflicting_columns(table(spark, rows))
    crf = fit_skip_chain_crf(df)
    expected_kinds = {LONG_DOC_ID: ["email"], 8: ["name", "email", "phone", "ip"]}
    detected_df = find_personal_data(df, crf).select("doc_id", "personal_spans.kind")
    assert tuples(detected_df) == [
        (doc_id, expected_kinds.get(doc_id, [])) for doc_id, *_ in rows
    ]
    expected = [
        text and text.replace("ada@example.org", "[EMAIL]") for _, text, *_ in rows[:-1]
    ]
    redacted_df = redact_personal_data(df, crf)
    assert redacted_df.columns == df.columns
    assert [text for (text,) in tuples(redacted_df.select("text"))] == [
        *expected,
        "é😀 Mr. [NAME]: [EMAIL], [IP]",
    ]
    assert find_personal_data(df.limit(0), fit_skip_chain_crf(df.limit(0))).isEmpty()


def test_corpus_report_matches_reference_and_does_not_flag_clean_documents(
    spark, larger_tables
):
    expected = []
    actual = tuples(queries.personal_data_report(spark, larger_tables))
    for doc_id, text in read(larger_tables, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{PII_TYPES[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [
            sum(span_kind == kind for _, span_kind, _ in spans) for kind in range(4)
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(bool(row[6]) == any(row[1:5]) for row in actual)
