"""Language identification with support for mixed-language text.

A word's script determines its candidate languages, which are scored by character n-grams. Viterbi decoding with
a switching penalty then turns these scores into monolingual spans.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.llm.chains import first_word_mask, find_label_runs, viterbi
from trug.llm.columns import (
    SLICE_BYTES,
    build_span_lists,
    text_slices,
    sanitized_text,
    with_text_analysis,
)
from trug.llm.training import SAMPLING_HASH_BITS, draw
from trug.llm.words import SPACE, Spelling, Words, group_indices
from trug.operators.summaries import collect_bounded, sum_over_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = (1, 2, 3, 4)
HASH_BITS = 16
# Smoothing floor for every n-gram in every language, so that a single foreign letter cannot dominate the score.
FLOOR_FREQUENCY = 1e-6
# Minimum fraction of a language's words that must use a script for the script to be associated with it.
MIN_SCRIPT_SHARE = 0.01
EXCLUDED_LOG_PROB = -1000.0

# Inclusive Unicode code point ranges by script. All other letters map to a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"


def _build_script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for low, high in ranges:
            table[low : high + 1] = script_id
    return table


def _detect_scripts(spelling: Spelling) -> np.ndarray:
    """Return each word's most frequent script. In scripts without spaces, a word may be a whole sentence."""
    letter_scripts = _build_script_table()[spelling.points[spelling.points != SPACE]]
    keys = group_indices(spelling.ends - spelling.starts) * NUM_SCRIPTS + letter_scripts
    return (
        np.bincount(keys, minlength=len(spelling.starts) * NUM_SCRIPTS)
        .reshape(-1, NUM_SCRIPTS)
        .argmax(axis=1)
    )


def _hash_ngrams(spelling: Spelling, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram. The spaces around a word count as characters."""
    is_space = spelling.points[:-1] == SPACE
    word_ids = np.cumsum(is_space) - 1
    fits_in_word = (
        np.arange(len(word_ids)) + order - 1
        <= np.where(spelling.ends > spelling.starts, spelling.ends, -1)[word_ids]
    )
    starts = np.flatnonzero(fits_in_word if order > 1 else ~is_space)
    return word_ids[starts], spelling.buckets(starts, starts + order, HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A script mask (``written_in``) and n-gram log frequencies for each of the sorted ``languages``."""

    languages: list[str]
    written_in: np.ndarray
    log_frequencies: np.ndarray

    def word_scores(self, spelling: Spelling) -> np.ndarray:
        """Return each word's log likelihood relative to its best-scoring language, with one row per language."""
        scores = np.zeros((len(self.languages), len(spelling.starts)), np.float32)
        for order in NGRAM_ORDERS:
            word_ids, buckets = _hash_ngrams(spelling, order)
            for row, log_frequencies in zip(scores, self.log_frequencies):
                row += np.bincount(word_ids, log_frequencies[buckets], len(row)) / len(
                    NGRAM_ORDERS
                )
        is_candidate = self.written_in[:, _detect_scripts(spelling)]
        scores = np.where(is_candidate, scores, -np.inf)
        scores[:, ~is_candidate.any(axis=0) | (spelling.starts == spelling.ends)] = 0
        return np.maximum(scores - scores.max(axis=0), EXCLUDED_LOG_PROB)

    def identify(self, texts: pa.Array, switch_penalty: float) -> dict:
        """Identify the languages in a batch of texts and return the ``RESULT_SCHEMA`` columns."""
        num_texts = len(texts)
        num_languages = len(self.languages)
        words = Words.of(texts)
        spelling = Spelling.of(words.vocabulary)
        letter_counts = spelling.ends - spelling.starts
        positions = np.flatnonzero(letter_counts[words.codes])
        word_counts = words.totals(letter_counts > 0)
        codes = words.codes[positions]
        text_ids = words.texts[positions]

        scores = self.word_scores(spelling).take(codes, axis=1)
        path = viterbi(scores, word_counts, switch_penalty)
        coverage = np.bincount(
            text_ids * num_languages + path,
            letter_counts[codes],
            num_texts * num_languages,
        ).reshape(num_texts, num_languages)
        main_language = coverage.argmax(axis=1)
        in_main_language = path == main_language[text_ids]
        log_likelihood = np.stack(
            [
                np.bincount(text_ids, row * in_main_language, num_texts)
                for row in scores
            ],
            axis=1,
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        main_fraction = coverage.max(axis=1) / np.maximum(coverage.sum(axis=1), 1)

        names = pa.array([*self.languages, UNDETERMINED])
        first, last = find_label_runs(path, first_word_mask(word_counts))
        start, end = words.offsets(positions[first], positions[last])
        return {
            "lang_pred": names.take(
                np.where(word_counts > 0, main_language, num_languages)
            ),
            "score": main_fraction
            * likelihood[np.arange(num_texts), main_language]
            / likelihood.sum(axis=1),
            "lang_spans": build_span_lists(
                text_ids[first],
                num_texts,
                start=start,
                end=end,
                lang=names.take(path[first]),
            ),
        }


def _count_features(total: np.ndarray, batch: pa.RecordBatch) -> None:
    """Accumulate script counts, followed by n-gram bucket counts, into each language's row of ``total``."""
    labels = batch["label"].to_numpy()
    for label in np.unique(labels):
        texts = batch["text"].filter(labels == label)
        for text_slice in text_slices(texts):
            words = Words.of(texts[text_slice])
            spelling = Spelling.of(words.vocabulary)
            word_frequencies = np.bincount(words.codes) * (
                spelling.ends > spelling.starts
            )
            np.add.at(total[label], _detect_scripts(spelling), word_frequencies)
            for order in NGRAM_ORDERS:
                word_ids, buckets = _hash_ngrams(spelling, order)
                np.add.at(
                    total[label], NUM_SCRIPTS + buckets, word_frequencies[word_ids]
                )


def fit_language_model(
    labelled: DataFrame, documents_per_language: int = 5000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns in one distributed counting pass.

    Samples about ``documents_per_language`` whole documents per language by ``doc_id``, or all if there are fewer.
    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    doc_counts = (
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        .sort_by("lang")
        .to_pydict()
    )
    label = (
        F.array_position(
            F.lit(doc_counts["lang"]).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    sample_fraction = F.get(
        F.lit([documents_per_language / count for count in doc_counts["count"]]).cast(
            "array<double>"
        ),
        label,
    )
    sample = labelled.filter(
        draw(seed) < sample_fraction * 2**SAMPLING_HASH_BITS
    ).select(sanitized_text().alias("text"), label.alias("label"))
    feature_counts = sum_over_batches(
        sample, _count_features, (len(doc_counts["lang"]), NUM_SCRIPTS + 2**HASH_BITS)
    )

    nonempty_rows = np.flatnonzero(feature_counts.any(axis=1))
    script_freqs, ngram_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(feature_counts[nonempty_rows], [NUM_SCRIPTS])
    )
    log_frequencies = np.log(ngram_freqs + FLOOR_FREQUENCY).astype(np.float32)
    return LanguageModel(
        [doc_counts["lang"][row] for row in nonempty_rows],
        script_freqs >= MIN_SCRIPT_SHARE,
        log_frequencies,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add the main language ``lang_pred``, its ``score`` and monolingual ``lang_spans`` for each full ``text``.

    The main language covers the most letters, with ties broken by name. The score is its fraction of the letters
    times its probability given the words assigned to it. Each language switch costs ``switch_penalty`` nats.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the same names as the results are replaced; all others pass through.
    """

    def identify(texts: pa.Array) -> dict:
        if model.languages:
            return model.identify(texts, switch_penalty)
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0.0] * len(texts),
            "lang_spans": [[]] * len(texts),
        }

    # The score matrix has one row per language, so use smaller slices to bound memory when there are many languages.
    return with_text_analysis(
        documents,
        identify,
        RESULT_SCHEMA,
        SLICE_BYTES * 16 // max(len(model.languages), 16),
    )
