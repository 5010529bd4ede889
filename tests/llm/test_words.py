"""Test tokenization and inference on chains and graphs against brute-force references."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trug.llm import chains
from trug.llm.beliefs import Edges, propagate_beliefs
from trug.llm.columns import text_slices
from trug.llm.words import WORD_PATTERN, Spelling, Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c aBé😀.", max_size=12), max_size=6
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_tokens_and_offsets_match_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    word_indices = np.arange(len(words.codes))
    actual = zip(
        words.texts,
        words.vocabulary.take(words.codes).to_pylist(),
        *words.offsets(word_indices, word_indices)
    )
    assert list(actual) == [
        (i, m[0], *m.span())
        for i, text in enumerate(texts)
        for m in re.finditer(WORD_PATTERN, text or "")
    ]


@given(TEXTS_STRATEGY, st.integers(1, 20))
@settings(deadline=None, database=None, derandomize=True)
def test_slices_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for batch_slice in text_slices(pa.array(texts, pa.string()), size)
        for text in texts[batch_slice]
    ] == texts


def test_normalized_word_hash_is_independent_of_position():
    spelling = Spelling.of(pa.array(["Été,", "42", "other", "(éTÉ)"]))
    hashes = spelling.buckets(spelling.starts, spelling.ends, 20)
    assert (spelling.ends - spelling.starts).tolist() == [3, 0, 5, 3]
    assert hashes[0] == hashes[3] != hashes[2]


@pytest.mark.parametrize("lane", [2, 128])
@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_finds_highest_scoring_path(monkeypatch, lane, penalty):
    monkeypatch.setattr(chains, "LANE", lane)
    sequence_lengths = np.array([0, 7, 1, 0, 6])
    scores = np.random.default_rng(lane).normal(size=(3, sequence_lengths.sum()))
    expected = []
    for sequence_scores in np.split(scores, np.cumsum(sequence_lengths)[:-1], axis=1):
        path_scores = {
            path: sum(sequence_scores[label, t] for t, label in enumerate(path))
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=sequence_scores.shape[1])
        }
        expected += max(path_scores, key=path_scores.get)
    assert chains.viterbi(scores, sequence_lengths, penalty).tolist() == expected


@pytest.mark.parametrize("lane", [2, 128])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, lane):
    monkeypatch.setattr(chains, "LANE", lane)
    scores = np.random.default_rng(0).normal(size=11)
    sequence_lengths = np.array([7, 0, 4])
    tags = np.array(list(product([0, 1], repeat=11)))
    pairs = tags * np.roll(tags, -1, axis=1) * ~np.isin(np.arange(11), [6, 10])
    weights = np.exp(tags @ scores + 1.3 * pairs.sum(axis=1))
    marginals, pair_marginals = chains.forward_backward(scores, sequence_lengths, 1.3)
    assert marginals == pytest.approx(weights @ tags / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())


@pytest.mark.parametrize(("edge_count", "tolerance"), [(5, 1e-3), (7, 0.05)])
def test_belief_propagation_is_exact_on_trees_and_approximate_with_cycles(
    edge_count, tolerance
):
    rng = np.random.default_rng(1)
    edges = np.array(
        [(0, 1, 0), (1, 2, 0), (2, 3, 0), (0, 4, 1), (0, 5, 1), (4, 5, 0), (0, 3, 1)]
    )[:edge_count]
    unary = rng.normal(size=(3, 6))
    pairwise = rng.normal(scale=0.6, size=(2, 3, 3))
    labels = np.array(list(product(range(3), repeat=6)))
    pairwise_scores = sum(
        pairwise[edge_type, labels[:, a], labels[:, b]] for a, b, edge_type in edges
    )
    weights = np.exp(unary[labels, range(6)].sum(axis=1) + pairwise_scores)
    weights, exact_pair_counts = weights / weights.sum(), np.zeros_like(pairwise)
    for a, b, edge_type in edges:
        np.add.at(exact_pair_counts[edge_type], (labels[:, a], labels[:, b]), weights)
    marginals, pair_counts = propagate_beliefs(unary, pairwise, Edges(*edges.T))
    assert marginals == pytest.approx(
        np.array([weights @ (labels == label) for label in range(3)]), abs=tolerance
    )
    assert pair_counts == pytest.approx(exact_pair_counts, abs=2 * tolerance)
