"""Tests for language identification using synthetic languages."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import read, tuples
from tests.llm.corpus import (
    LONG_DOC_ID,
    SYLLABLES,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from trug.llm import queries
from trug.llm.language import fit_language_model, identify_languages


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang, None)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return fit_language_model(table(spark, rows), documents_per_language=10)


def test_spans_match_language_boundaries(model):
    rng = random.Random(1)
    first = generate_text(rng, 90, "aa")
    second = generate_text(rng, 18, "bb")
    third = generate_text(rng, 27, "cc")
    result = model.identify(pa.array([f"{first}\n{second} 123 {third}"]), 12.0)
    starts = [0, len(first) + 1, len(first) + len(second) + 6]
    expected = [
        (start, start + len(text), lang)
        for start, text, lang in zip(starts, [first, second, third], SYLLABLES)
    ]
    assert [
        tuple(span.values()) for span in result["lang_spans"][0].as_py()
    ] == expected
    assert result["lang_pred"].to_pylist() == ["aa"] and 0.5 < result["score"][0] < 0.8


def test_switch_penalty_ignores_single_foreign_word_unless_script_differs(model):
    text = generate_text(random.Random(2), 18)
    spans = model.identify(pa.array([f"{text} zu {text}", f"{text} я {text}"]), 12.0)[
        "lang_spans"
    ].to_pylist()
    assert [[span["lang"] for span in doc_spans] for doc_spans in spans] == [
        ["aa"],
        ["aa", "ru", "aa"],
    ]


def test_mixed_script_word_uses_majority_script(model):
    assert model.identify(pa.array(["the-простониколя"]), 12.0)[
        "lang_pred"
    ].to_pylist() == ["ru"]


def test_unknown_script_scores_all_languages_equally(model):
    result = model.identify(pa.array(["αβγ δεζ"]), 12.0)
    assert (result["lang_pred"].to_pylist(), result["score"].tolist()) == (
        ["aa"],
        [0.25],
    )


def test_handles_edge_case_rows(spark):
    df = with_conflicting_columns(table(spark, edge_case_rows()))
    result_df = identify_languages(df, fit_language_model(df)).select(
        "doc_id", "lang_pred", F.round("score"), "label"
    )
    langs = {1: "aa", 2: "aa", 7: "bb", None: "aa", LONG_DOC_ID: "aa"}
    assert tuples(result_df) == [
        (doc_id, langs.get(doc_id, "und"), doc_id in langs, "mine")
        for doc_id, *_ in edge_case_rows()
    ]


def test_predicts_undetermined_without_training_data(spark):
    df = table(spark, edge_case_rows())
    model = fit_language_model(df.limit(0))
    assert tuples(
        identify_languages(df, model).select("lang_pred", "score").distinct()
    ) == [("und", 0.0)]
    assert identify_languages(df.limit(0), model).isEmpty()


def test_held_out_accuracy(spark, larger_tables):
    labels = dict(read(larger_tables, "documents", "doc_id", "lang"))
    actual = tuples(queries.document_languages(spark, larger_tables))
    assert sorted(row[:2] for row in actual) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    correct = [
        lang == labels[doc_id] and 0 <= score <= 1
        for doc_id, held_out, lang, score, _ in actual
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
