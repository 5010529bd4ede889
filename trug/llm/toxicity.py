"""Toxic span detection with a linear-chain conditional random field (CRF), and document scoring from its marginals.

Each word is tagged toxic or non-toxic. Its unary potential sums the weights of its whole-word, prefix and suffix
features, and one transition weight links adjacent words. If only document labels are available, word labels are
derived first: in a toxic document, words with a feature significantly more common in toxic documents are tagged toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import list_sizes
from trug.llm.chains import first_word_mask, forward_backward, find_label_runs
from trug.llm.columns import build_span_lists, text_slices, with_text_analysis
from trug.llm.training import fetch_texts, sample_rows
from trug.llm.words import Spelling, Words, group_indices

HASH_BITS = 22
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)
# Sentinel bucket for an affix that a word is too short to have. Its weight stays zero.
MISSING_FEATURE_BUCKET = 2**HASH_BITS
# Minimum toxic-to-clean frequency ratio and G statistic for a feature to be selected as toxic.
MIN_LIFT = 16
MIN_SIGNIFICANCE = 22
# MinHashes per document. Documents that share any are treated as near duplicates, and only the first is trained on.
NUM_DEDUP_HASHES = 3
# The CRF is trained with AdaGrad on mini-batches of texts.
NUM_BATCHES = 16
NUM_EPOCHS = 4
LEARNING_RATE = 3.0
# Initial AdaGrad accumulator value. It damps updates to rare features, so that shared features get more weight.
INERTIA = 10.0
# Window size, in words, for measuring toxic word density.
DENSITY_WINDOW_WORDS = 100

RESULT_SCHEMA = "score double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class Passage:
    """A featurized batch of texts: its ``words``, and one row of hash buckets per template over their vocabulary."""

    words: Words
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passage":
        """Extract hashed word and affix features, ignoring case and non-letter characters."""
        words = Words.of(texts)
        spelling = Spelling.of(words.vocabulary)
        starts, ends = spelling.starts, spelling.ends
        templates = [(0, starts, ends, 0)]
        templates += [
            (size, starts, np.minimum(starts + size, ends), 1)
            for size in PREFIX_LENGTHS
        ]
        templates += [
            (size, np.maximum(ends - size, starts), ends, 2) for size in SUFFIX_LENGTHS
        ]
        feature_rows = [
            np.where(
                ends - starts > size,
                spelling.buckets(start, end, HASH_BITS, salt),
                MISSING_FEATURE_BUCKET,
            )
            for size, start, end, salt in templates
        ]
        return cls(words, np.stack(feature_rows))

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and features of each word, deduplicated by normalized spelling within each text."""
        _, first_idx = np.unique(
            self.words.texts * (MISSING_FEATURE_BUCKET + 1)
            + self.features[0, self.words.codes],
            return_index=True,
        )
        return (
            self.words.texts[first_idx],
            self.features[:, self.words.codes[first_idx]],
        )


@dataclass
class SpanTagger:
    """A CRF tagger with feature ``weights``, a ``bias`` shared by all words and a transition weight (``coupling``)."""

    weights: np.ndarray
    bias: float = -6.0
    coupling: float = 0.0

    def marginals(self, passage: Passage) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities that each word is toxic (unary) and that it and the next both are (pairwise)."""
        scores = self.weights[passage.features].sum(axis=0) + self.bias
        return forward_backward(
            scores[passage.words.codes], passage.words.counts, self.coupling
        )

    @classmethod
    def fit(cls, examples: list[tuple[Passage, np.ndarray]]) -> "SpanTagger":
        """Fit the CRF by maximum conditional likelihood on passages with one boolean tag per word."""
        tagger = cls(np.zeros(MISSING_FEATURE_BUCKET + 1, np.float32))
        grad_sq_sums = np.full_like(tagger.weights, INERTIA)
        shared_grad_sq_sums = np.full(2, INERTIA)
        for passage, tags in examples * NUM_EPOCHS:
            unary_probs, pairwise_probs = tagger.marginals(passage)
            word_gradient = np.bincount(
                passage.words.codes, tags - unary_probs, passage.features.shape[1]
            )
            buckets, inverse_idx = np.unique(
                passage.features.ravel(), return_inverse=True
            )
            gradient = np.bincount(
                inverse_idx, np.tile(word_gradient, len(passage.features))
            ) * (buckets != MISSING_FEATURE_BUCKET)
            grad_sq_sums[buckets] += gradient**2
            tagger.weights[buckets] += (
                LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[buckets])
            )

            num_toxic_pairs = np.sum(
                tags[:-1] & tags[1:] & ~first_word_mask(passage.words.counts)[1:]
            )
            shared_gradient = np.array(
                [word_gradient.sum(), num_toxic_pairs - pairwise_probs.sum()]
            )
            shared_grad_sq_sums += shared_gradient**2
            steps = LEARNING_RATE * shared_gradient / np.sqrt(shared_grad_sq_sums)
            tagger.bias, tagger.coupling = (
                tagger.bias + steps[0],
                tagger.coupling + steps[1],
            )
        return tagger


def _toxic_density_features(words: Words, toxic_probs: np.ndarray) -> np.ndarray:
    """Return document features: an intercept and the log1p of max and mean toxic words per ``DENSITY_WINDOW_WORDS``.

    Neither density grows with the length of a clean text. Marginals are squared so low probabilities add little.
    """
    prefix_sums = np.insert(np.cumsum(toxic_probs**2), 0, 0)
    ends = np.cumsum(words.counts)
    window_starts = np.maximum(
        np.arange(1, len(prefix_sums)) - DENSITY_WINDOW_WORDS,
        (ends - words.counts)[words.texts],
    )
    max_density = np.zeros(len(ends))
    np.maximum.at(
        max_density, words.texts, prefix_sums[1:] - prefix_sums[window_starts]
    )
    mean_density = (
        (prefix_sums[ends] - prefix_sums[ends - words.counts])
        * DENSITY_WINDOW_WORDS
        / np.maximum(words.counts, DENSITY_WINDOW_WORDS)
    )
    return np.stack(
        [np.ones(len(ends)), np.log1p(max_density), np.log1p(mean_density)], axis=1
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A span ``tagger``, and the logistic ``calibration`` that turns its marginals into a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def score(self, texts: pa.Array, threshold: float) -> dict:
        """Score a batch of texts and return the ``RESULT_SCHEMA`` columns."""
        passage = Passage.of(texts)
        words, (toxic_probs, _) = passage.words, self.tagger.marginals(passage)
        first_idx, last_idx = find_label_runs(
            toxic_probs >= threshold, first_word_mask(words.counts)
        )
        max_probs = np.maximum.reduceat(toxic_probs, first_idx)
        is_toxic = toxic_probs[first_idx] >= threshold
        start, end = words.offsets(first_idx[is_toxic], last_idx[is_toxic])
        text_idx = words.texts[first_idx[is_toxic]]
        return {
            "score": _sigmoid(
                _toxic_density_features(words, toxic_probs) @ self.calibration
            ),
            "toxic_spans": build_span_lists(
                text_idx,
                len(texts),
                start=start,
                end=end,
                probability=max_probs[is_toxic],
            ),
        }


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask that drops near duplicates of earlier texts, whose rare words would otherwise look significant."""
    minhashes = np.full((NUM_DEDUP_HASHES, len(texts)), np.iinfo(np.int64).max)
    for batch_slice in text_slices(texts):
        words = Words.of(texts[batch_slice])
        spelling = Spelling.of(words.vocabulary)
        has_previous = ~first_word_mask(words.counts)
        for salt, row in enumerate(minhashes):
            word_hashes = shingle_hashes = spelling.buckets(
                spelling.starts, spelling.ends, 31, salt
            ).astype(np.int64)[words.codes]
            for _ in range(2):
                shingle_hashes = (
                    word_hashes + has_previous * np.roll(shingle_hashes, 1)
                ) * 0x2545F4914F6CDD1D
            np.minimum.at(row[batch_slice], words.texts, shingle_hashes)
    first_idx = [np.unique(row, return_index=True)[1] for row in minhashes]
    return (
        np.bincount(np.concatenate(first_idx), minlength=len(texts)) == NUM_DEDUP_HASHES
    )


def _select_toxic_features(batches: list[tuple[Passage, np.ndarray]]) -> np.ndarray:
    """Return a mask of feature buckets that occur in at least two toxic documents and pass the lift and G-test cutoffs.

    Each word is counted once per document, so repetition adds no evidence, but different forms of a stem do.
    """
    feature_counts = np.zeros((2, MISSING_FEATURE_BUCKET + 1), np.int32)
    class_totals = np.zeros(2)
    toxic_doc_freq = np.zeros(MISSING_FEATURE_BUCKET + 1, np.int32)
    for passage, labels in batches:
        text_idx, features = passage.uses()
        np.add.at(
            feature_counts.ravel(),
            (labels[text_idx] * (MISSING_FEATURE_BUCKET + 1) + features).ravel(),
            np.int32(1),
        )
        class_totals += np.bincount(labels[text_idx], minlength=2)
        doc_feature_keys = (
            pa.array(
                (text_idx * (MISSING_FEATURE_BUCKET + 1) + features)[
                    :, labels[text_idx] == 1
                ].ravel()
            )
            .unique()
            .to_numpy()
        )
        np.add.at(
            toxic_doc_freq, doc_feature_keys % (MISSING_FEATURE_BUCKET + 1), np.int32(1)
        )
    candidates = np.flatnonzero(toxic_doc_freq[:MISSING_FEATURE_BUCKET] > 1)
    observed = feature_counts[:, candidates]
    expected = observed.sum(axis=0) * class_totals[:, None] / max(class_totals.sum(), 1)
    g_statistic = 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9)), axis=0
    )
    feature_mask = np.zeros(MISSING_FEATURE_BUCKET + 1, bool)
    feature_mask[candidates] = (
        observed[1] * class_totals[0] >= MIN_LIFT * observed[0] * class_totals[1]
    ) & (g_statistic >= MIN_SIGNIFICANCE)
    return feature_mask


def _calibrate(doc_features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a weak L2 prior that toxic words raise the document score."""
    prior = np.array([-3.0, 1.0, 2.0])
    l2_penalty = 0.3
    weights = prior
    for _ in range(50):
        probs = _sigmoid(doc_features @ weights)
        hessian = (
            doc_features.T * probs * (1 - probs)
        ) @ doc_features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(
            hessian, doc_features.T @ (labels - probs) - l2_penalty * (weights - prior)
        )
        weights = weights + step / max(np.abs(step).max(), 1)
    return weights


def _annotated_word_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap an annotated span in their text."""
    word_idx = np.arange(len(words.codes))
    flat_spans = spans.flatten()
    word_starts, word_ends = (
        (words.texts << 32) + offsets for offsets in words.offsets(word_idx, word_idx)
    )
    span_starts, span_ends = (
        (group_indices(list_sizes(spans)) << 32) + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    start_idx = word_ends.searchsorted(span_starts, "right")
    end_idx = word_starts.searchsorted(span_ends)
    return np.sort(start_idx).searchsorted(word_idx, "right") > np.sort(
        end_idx
    ).searchsorted(word_idx, "right")


def _fit_sample(sample: pa.RecordBatch, spans: str | None) -> ToxicityModel:
    sample = sample.filter(_near_dedup_mask(sample["text"]))
    chunks = [
        sample[batch_slice]
        for batch_slice in text_slices(
            sample["text"], sample["text"].nbytes // NUM_BATCHES + 1
        )
    ]
    batches = [
        (Passage.of(chunk["text"]), chunk["toxic"].to_numpy()) for chunk in chunks
    ]
    if spans is None:
        feature_mask = _select_toxic_features(batches)
        tags = [
            feature_mask[p.features].any(axis=0)[p.words.codes]
            & (labels[p.words.texts] == 1)
            for p, labels in batches
        ]
    else:
        tags = [
            _annotated_word_mask(passage.words, chunk[spans])
            for (passage, _), chunk in zip(batches, chunks)
        ]
    tagger = SpanTagger.fit(
        [(passage, batch_tags) for (passage, _), batch_tags in zip(batches, tags)]
    )
    doc_features = [
        np.empty((0, 3)),
        *[
            _toxic_density_features(passage.words, tagger.marginals(passage)[0])
            for passage, _ in batches
        ],
    ]
    return ToxicityModel(
        tagger, _calibrate(np.concatenate(doc_features), sample["toxic"].to_numpy())
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    documents_per_class: int = 2000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``spans`` may name a column of ``labels`` that lists the ``start`` and ``end`` of each text's toxic words. Training
    uses a sample of at most ``documents_per_class`` whole documents of each class and ``max_bytes`` of text.
    Null ids and labels are ignored. Without examples of both classes, the model flags nothing as toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int"), *filter(None, [spans]))
    clean, toxic = (
        sample_rows(labels.filter(F.col("toxic") == label), documents_per_class, seed)
        for label in (0, 1)
    )
    training_docs = documents.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic).distinct()), "doc_id"
    )
    return _fit_sample(
        fetch_texts(training_docs, 2 * documents_per_class, max_bytes, seed), spans
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``toxic_spans`` for each row's full ``text``.

    A span is a run of consecutive words whose marginals reach ``threshold``. Its probability is their maximum.

    A null or empty text has no spans and scores the same as a text without toxic words. Rows are scored independently,
    so duplicates are preserved and empty input returns no rows. Existing ``score`` and ``toxic_spans`` columns are
    replaced, and all other columns pass through.
    """
    return with_text_analysis(
        documents, lambda texts: model.score(texts, threshold), RESULT_SCHEMA
    )
