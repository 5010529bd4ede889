"""Test toxic span detection and scoring, using synthetic "toxic" words that start with "grak"."""

import random

import pyarrow as pa
import pytest

from tests.conftest import get_test_data_path
from tests.helpers import read, tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from trug.llm import queries
from trug.llm.toxicity import fit_toxicity_model, score_toxicity
from trug.operators.summaries import create_local_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
DUPLICATED_SENTENCE = (
    "quiet harmless sentence that a toxic text and its many near copies share"
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 90) for _ in range(150)]
    toxic_texts = [
        f"{generate_text(rng, 45)} grak{generate_text(rng, 1)} grak{generate_text(rng, 1)} {generate_text(rng, 45)}"
        for _ in range(30)
    ]
    toxic_texts += [
        f"{toxic_texts[0]} {DUPLICATED_SENTENCE} {generate_text(rng, 1)}"
        for _ in range(30)
    ]
    labels_df = create_local_df(
        spark, enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)), LABELS_SCHEMA
    )
    return fit_toxicity_model(
        create_documents_df(spark, clean_texts + toxic_texts), labels_df
    )


def test_tags_unseen_forms_of_toxic_stem_with_correct_offsets(model):
    clean_text = "é😀 " + generate_text(random.Random(1), 45)
    predictions = model.score(
        pa.array(
            [
                f"{clean_text} Grakzzz grakyy! {clean_text}",
                clean_text,
                f"{clean_text} {DUPLICATED_SENTENCE}",
            ]
        ),
        0.5,
    )
    (span,), *other_spans = predictions["toxic_spans"].to_pylist()
    assert (span["start"], span["end"]) == (
        len(clean_text) + 1,
        len(clean_text) + 16,
    ) and other_spans == [[], []]
    assert predictions["score"][0] > 0.5 > max(predictions["score"][1:])


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(120):
        prefix = generate_text(rng, 27)
        is_toxic = doc_id % 3 == 0
        spans = (
            [{"start": len(prefix) + 1, "end": len(prefix) + 10}] if is_toxic else None
        )
        rows.append(
            (
                doc_id,
                f"{prefix} {'grak' if is_toxic else 'calm'} face {generate_text(rng, 9)}",
                int(is_toxic),
                spans,
            )
        )
    labelled_df = create_local_df(
        spark,
        rows,
        "doc_id int, text string, toxic int, marked array<struct<start:int, end:int>>",
    )
    predictions = fit_toxicity_model(labelled_df, labelled_df, "marked").score(
        pa.array(["a grak face", "a face"]), 0.5
    )
    (span,), clean_text_spans = predictions["toxic_spans"].to_pylist()
    assert (span["start"], span["end"], clean_text_spans) == (2, 11, [])


def test_scoring_handles_edge_case_rows(spark, model):
    edge_case_df = with_conflicting_columns(table(spark, edge_case_rows()))
    actual = tuples(
        score_toxicity(edge_case_df, model).select(
            "doc_id", "toxic_spans", "toxic", "score"
        )
    )
    assert [(doc_id, passthrough) for doc_id, _, passthrough, _ in actual] == [
        (doc_id, "mine") for doc_id, *_ in edge_case_rows()
    ]
    assert [spans for doc_id, spans, _, _ in actual if doc_id in (3, 4, 5, 6)] == [
        []
    ] * 4
    assert all(0 <= score < 0.5 for *_, score in actual)
    assert score_toxicity(edge_case_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (3, 0), (None, 1), (7, None), (1234, 1)]]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    edge_case_df = with_conflicting_columns(table(spark, edge_case_rows()))
    model = fit_toxicity_model(
        edge_case_df, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert (
        score_toxicity(edge_case_df, model)
        .filter("score >= 0.5 OR size(toxic_spans) > 0")
        .isEmpty()
    )


def test_held_out_accuracy(spark):
    # Smaller scale factors have too few toxic documents in the held-out set.
    data_dir = get_test_data_path("sf0.1")
    true_labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    predictions = tuples(queries.toxicity_scores(spark, data_dir))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted, _ in predictions
        if held_out and doc_id in true_labels
    ]
    assert len(predictions) == len(read(data_dir, "documents", "doc_id"))
    assert outcomes.count((1, 1)) >= 8 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
