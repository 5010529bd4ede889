"""Tests for quality signals against reference counts, and for the label model against known accuracies."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read, tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from trug.llm import queries
from trug.llm.quality import assess_quality, estimate_accuracies

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    random_rows = [
        (100 + i, "".join(rng.choices("ab#é  \n\r", k=rng.randrange(40))), None, None)
        for i in range(300)
    ]
    rows = edge_case_rows() + random_rows
    scored_df = assess_quality(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counts(text)) for doc_id, text, *_ in rows],
    )
    assert tuples(scored_df.filter("n_words = 0").select("quality").distinct()) == [
        (0.0,)
    ]


@pytest.mark.parametrize("texts", [[], [None], ["one"], ["two words"]])
def test_handles_empty_and_minimal_input(spark, texts):
    assert tuples(
        assess_quality(create_documents_df(spark, texts)).select(COUNT_COLUMNS)
    ) == [counts(text) for text in texts]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, labels, -labels) * (
        rng.random((50_000, 5)) < 0.6
    )
    estimated, positive_prior = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [*estimated, positive_prior] == pytest.approx([*accuracies, 0.7], abs=0.02)


def test_single_negative_vote_does_not_reject_high_quality_text(spark):
    rng = random.Random(0)
    dup_lines_text = "\n".join([generate_text(rng, 200), *["Note."] * 3])
    # Inject symbols to create low-quality texts.
    noisy_texts = [generate_text(rng, 80).replace(" ", "### ") for _ in range(10)]
    scored_df = assess_quality(
        create_documents_df(
            spark,
            [
                dup_lines_text,
                *noisy_texts,
                *[generate_text(rng, 80) for _ in range(40)],
            ],
        )
    )
    actual = sorted(tuples(scored_df.select("doc_id", "against", "quality")))
    assert actual[0][1] == ["repeated_lines"]
    assert [doc_id for doc_id, _, quality in actual if quality < 0.5] == list(
        range(1, 11)
    )


def test_predictions_match_held_out_labels(spark, larger_tables):
    labels = dict(read(larger_tables, "labels", "doc_id", "quality"))
    actual = tuples(queries.quality_verdicts(spark, larger_tables))
    stats_by_id = {
        doc_id: counts(text)
        for doc_id, text in read(larger_tables, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, *stats, stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        for doc_id, stats in stats_by_id.items()
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    correct = [
        row[7] == labels[row[0]] for row in actual if row[0] in labels and not row[6]
    ]
    assert sum(correct) >= 0.98 * len(correct) and not any(
        row[6] and row[7] for row in actual
    )
