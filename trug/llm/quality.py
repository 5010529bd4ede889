"""Quality filtering by weak supervision.

Each rule votes for or against a document, or abstains. Expectation-maximisation (EM) estimates each rule's accuracy
from the agreement between rules across the corpus, without labels. A document's quality score is the resulting
posterior probability, so a single unreliable rule cannot override the others and filter it out.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import list_sizes
from trug.llm.columns import with_text_analysis
from trug.llm.words import (
    WORD_PATTERN,
    Words,
    code_points,
    factorize,
    regex_match_mask,
    group_indices,
)
from trug.operators.summaries import collect_bounded
from trug.workspace import materialize_as_parquet

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# Each rule has three possible votes, so this limit keeps the vote pattern table below two million rows.
MAX_RULES = 13
# Prior on each rule's accuracy, equivalent to PRIOR_VOTES pseudo-observations at PRIOR_ACCURACY.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
ACCURACY_RANGE = (0.5, 0.99)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_short_words",
    "n_sentences",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function based on the ratio ``part / whole`` of two signals.

    Votes negative if the ratio is outside the inclusive range ``tolerated``, otherwise positive if it is within
    ``typical``. Abstains in all other cases, including when ``whole`` is zero.
    """

    name: str
    part: str
    whole: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self) -> Column:
        """Return the vote as a column: 1 (positive), -1 (negative) or 0 (abstain)."""
        ratio = F.try_divide(F.col(self.part), F.col(self.whole))
        is_typical = ratio.between(*self.typical) if self.typical else F.lit(False)
        return (
            F.when(~ratio.between(*self.tolerated), -1).when(is_typical, 1).otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", (0, 0.1)),
    Rule("letters", "n_letters", "word_chars", (0.75, 1), (0.92, 1)),
    Rule("capitals", "n_capitals", "n_letters", (0, 0.3)),
    Rule("plain_words", "n_plain_words", "n_words", (0.65, 1), (0.85, 1)),
    Rule("function_words", "n_short_words", "n_words", (0.08, 0.8), (0.2, 0.6)),
    Rule("word_length", "word_chars", "n_words", (3, 10)),
    Rule("sentences", "n_sentences", "n_words", (0.005, 0.5)),
    Rule("variety", "n_distinct_words", "n_words", (0.05, 1)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0, 0.4)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.3)),
)


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    """Count the distinct words and the words covered by repeated n-grams in each text."""
    text_indices = words.texts
    num_texts = len(words.counts)
    vocab_size = len(words.vocabulary)
    ngram_ids = factorize(text_indices * vocab_size + words.codes)
    is_first_occurrence = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
    for shift in range(1, REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids[:-1] * vocab_size + words.codes[shift:])
    starts = np.flatnonzero(
        text_indices[: len(ngram_ids)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    in_repeated_ngram = np.zeros(len(text_indices), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_distinct_words": np.bincount(
            text_indices[is_first_occurrence], minlength=num_texts
        ),
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_ngram], minlength=num_texts
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the lines containing a word in each text, and how many of them duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = regex_match_mask(lines, WORD_PATTERN)
    text_indices = group_indices(list_sizes(lines_per_text))[has_word]
    unique_line_text_indices = np.unique(
        text_indices * len(lines) + factorize(lines)[has_word]
    ) // len(lines)
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(unique_line_text_indices, minlength=len(texts)),
    }


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    char_codes = code_points(words.vocabulary)
    word_indices = group_indices(word_lengths)
    char_masks = {
        "n_symbols": np.isin(char_codes, [ord(symbol) for symbol in SYMBOLS]),
        "n_letters": np.strings.isalpha(char_codes.view("U1")),
        "n_capitals": np.strings.isupper(char_codes.view("U1")),
    }
    per_word = {
        name: np.bincount(word_indices[mask], minlength=len(word_lengths))
        for name, mask in char_masks.items()
    }
    per_word["word_chars"] = word_lengths
    per_word["n_plain_words"] = regex_match_mask(
        words.vocabulary, r"""^[("'«“„¿¡]?\pL[\pL\pM'’-]*[)"»”]?[.,;:!?]?["»”]?$"""
    )
    # Function words are short in most languages, so no stop word list is needed.
    per_word["n_short_words"] = per_word["n_plain_words"] & (per_word["n_letters"] <= 3)
    per_word["n_sentences"] = regex_match_mask(
        words.vocabulary, r"""[^.!?][.!?。][)"»”]?$"""
    )
    totals = {name: words.totals(values) for name, values in per_word.items()}
    return (
        {"n_words": words.counts}
        | totals
        | _repetition_counts(words)
        | _line_counts(texts)
    )


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` count columns, computed over the full ``text``. All are zero for null or empty text."""
    return with_text_analysis(
        documents, _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )


@dataclass(frozen=True)
class VoteModel:
    """A label model with the class prior ``good_share`` and each rule's accuracy when it does not abstain."""

    rules: Sequence[Rule]
    accuracies: np.ndarray
    good_share: float

    def quality(self) -> Column:
        """Return the posterior probability that a row is good, given its votes. Requires the ``SIGNALS`` columns."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, accuracy in zip(self.rules, self.accuracies):
            log_odds += rule.vote() * math.log(accuracy / (1 - accuracy))
        return 1 / (1 + F.exp(-log_odds))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> tuple[np.ndarray, float]:
    """Estimate rule accuracies and the fraction of good documents by EM, from vote patterns and their counts."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    class_prior = 0.5
    is_positive, is_negative = votes > 0, votes < 0
    total_votes = counts @ (is_positive | is_negative)
    for _ in range(max_iterations):
        log_odds = math.log(class_prior / (1 - class_prior)) + votes @ np.log(
            accuracies / (1 - accuracies)
        )
        expected_good = counts / (1 + np.exp(-log_odds))
        expected_correct = (
            expected_good @ is_positive + (counts - expected_good) @ is_negative
        )
        previous_params = np.append(accuracies, class_prior)
        accuracies = np.clip(
            (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES)
            / (total_votes + PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
        class_prior = float(
            np.clip((expected_good.sum() + 1) / (counts.sum() + 2), 0.01, 0.99)
        )
        if np.allclose(
            previous_params, np.append(accuracies, class_prior), rtol=0, atol=1e-9
        ):
            break
    return accuracies, class_prior


def fit_vote_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Fit the label model on all rows of ``signals``. EM only needs counts per vote pattern, aggregated in Spark."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are supported, got {len(rules)}"
        )
    pattern_counts = signals.groupBy(
        *[rule.vote().cast("byte").alias(rule.name) for rule in rules]
    ).count()
    patterns = collect_bounded(
        pattern_counts, 3 ** len(rules), "vote patterns"
    ).sort_by([(rule.name, "ascending") for rule in rules])
    votes = np.stack([patterns[rule.name].to_numpy() for rule in rules], axis=1)
    return VoteModel(rules, *estimate_accuracies(votes, patterns["count"].to_numpy()))


def assess_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``SIGNALS``, failed rule names (``against``) and ``quality`` score.

    The text column is scanned once. Text without words, including null, has quality 0. Null ids are preserved, and
    duplicate rows are all counted and returned. Empty input yields no rows. Other columns are ignored.
    """
    signals = materialize_as_parquet(
        with_signals(documents.select("doc_id", "text")).drop("text")
    )
    quality = F.when(
        F.col("n_words") > 0, fit_vote_model(signals, rules).quality()
    ).otherwise(0.0)
    failed_rules = F.array_compact(
        F.array(*[F.when(rule.vote() < 0, rule.name) for rule in rules])
    )
    return signals.withColumns({"against": failed_rules, "quality": quality})
