"""Detect and redact personal data (PII) with a skip-chain conditional random field (CRF).

Validated regex matches fix the labels of the words they cover. The CRF labels the remaining capitalised words, numbers
and addresses from their shape, preceding cue and neighbours. Skip edges link repeated or similar words at any
distance, and loopy belief propagation passes evidence along them. For example, "Quill" is tagged as a name throughout
a text containing "Dr. Quill" or "ada.quill@...", and a phone number is also detected where it lacks its prefix.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.llm.beliefs import propagate_beliefs
from trug.llm.chains import find_label_runs
from trug.llm.columns import build_span_lists, temp_column_name, with_text_analysis
from trug.llm.mentions import (
    COMMON_WORD,
    CUES,
    EDGE_TYPES,
    INNER_WORD,
    OPENING_WORD,
    SHAPES,
    Mentions,
)
from trug.llm.personal_patterns import PATTERNS, Span, find_pattern_spans
from trug.llm.training import fetch_texts, sample_rows_approx

PII_TYPES = (*PATTERNS, "name")
LABELS = ("none", *PII_TYPES)
# Log potentials used to clamp a known label and to rule out labels that are invalid for a shape.
CERTAIN_LOG_POTENTIAL = 1e4
IMPOSSIBLE_LOG_POTENTIAL = -1e3
FIT_STEPS = 15
# Initial step size, as a fraction of the prior's standard deviation.
LEARNING_RATE = 0.6

# Prior log odds relative to "none" by shape and by cue, and penalties for linked words with different labels.
SHAPE_PRIORS = {
    "common_word": {"name": -6},
    "opening_word": {"name": -5},
    "inner_word": {"name": -1.5},
    "card_number": {"card": 2},
    "address": {"email": -1},
    "dotted_quad": {"ip": -3},
    "international": {"phone": -2},
    "local_number": {"phone": -2},
    "few_digits": {"phone": -4, "card": -4},
    "some_digits": {"phone": -3, "card": -5},
    "many_digits": {"phone": -6, "card": -4},
}
CUE_PRIORS = {
    "title": {"name": 10},
    "greeting": {"name": 5},
    "mail": {"email": 4},
    "host": {"ip": 5},
    "card": {"card": 6},
    "phone": {"phone": 6},
}
DISAGREEMENT_PRIORS = {
    "next": {"card": 5, "phone": 5, "name": 4.5},
    "same": {"email": 8, "ip": 8, "card": 6, "phone": 6, "name": 8},
    "similar": {"email": 4, "card": 6, "phone": 6},
}

RESULT_SCHEMA = "personal_spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"


def _build_prior_matrix(
    features: tuple, priors: dict[str, dict[str, float]], default: float
) -> np.ndarray:
    return np.array(
        [
            [0, *[priors.get(feature, {}).get(kind, default) for kind in PII_TYPES]]
            for feature in features
        ],
        np.float32,
    )


@dataclass(frozen=True)
class SkipChainField:
    """A skip-chain CRF with log potentials indexed by (shape, label), (cue, label) and (edge type, label, label)."""

    shapes: np.ndarray
    cues: np.ndarray
    pairs: np.ndarray

    @classmethod
    def prior(cls) -> "SkipChainField":
        """Return an untrained CRF initialized from the priors."""
        penalties = _build_prior_matrix(EDGE_TYPES, DISAGREEMENT_PRIORS, 0)
        pairwise = -(penalties[:, :, None] + penalties[:, None, :]) * (
            1 - np.eye(len(LABELS), dtype=np.float32)
        )
        email_idx = LABELS.index("email")
        name_idx = LABELS.index("name")
        pairwise[
            EDGE_TYPES.index("similar"), [email_idx, name_idx], [name_idx, email_idx]
        ] = 0
        return cls(
            _build_prior_matrix(SHAPES, SHAPE_PRIORS, IMPOSSIBLE_LOG_POTENTIAL),
            _build_prior_matrix((None, *CUES), CUE_PRIORS, 0),
            pairwise,
        )

    def infer(
        self, mentions: Mentions, known_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return marginals by label and mention, and expected label pair counts, given ``known_labels`` (-1: unknown).

        The shape potential is divided among repeated mentions, so a name is not penalized for occurring often.
        """
        unary = self.shapes.T.take(mentions.shape, axis=1)
        np.multiply(
            unary, mentions.share, out=unary, where=unary > IMPOSSIBLE_LOG_POTENTIAL / 2
        )
        unary += self.cues.T.take(mentions.cue, axis=1)
        unary[
            known_labels[known_labels >= 0], np.flatnonzero(known_labels >= 0)
        ] += CERTAIN_LOG_POTENTIAL
        return propagate_beliefs(unary, self.pairs, mentions.edges)

    def expected_features(
        self, mentions: Mentions, known_labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return expected feature counts for ``shapes``, ``cues`` and ``pairs``, in that order."""
        marginals, pair_counts = self.infer(mentions, known_labels)
        shape_counts = [
            np.bincount(mentions.shape, row * mentions.share, len(self.shapes))
            for row in marginals
        ]
        cue_counts = [
            np.bincount(mentions.cue, row * (mentions.cue > 0), len(self.cues))
            for row in marginals
        ]
        return [np.transpose(shape_counts), np.transpose(cue_counts), pair_counts]

    def fitted(
        self, mentions: Mentions, known_labels: np.ndarray, spread: float
    ) -> "SkipChainField":
        """Fit a new CRF to ``known_labels`` with AdaGrad, using a Gaussian prior centred on this model's weights.

        Edges may only penalize disagreement. A positive potential would accumulate over a word's occurrences and tag
        it without any other evidence.
        """
        priors = [self.shapes, self.cues, self.pairs]
        weights = [prior.copy() for prior in priors]
        accumulators = [np.ones(prior.shape) for prior in priors]
        crf = SkipChainField(*weights)
        for _ in range(FIT_STEPS):
            clamped, unclamped = (
                crf.expected_features(mentions, labels)
                for labels in (known_labels, np.full_like(known_labels, -1))
            )
            for weight, prior, sum_sq_grad, observed, expected in zip(
                weights, priors, accumulators, clamped, unclamped
            ):
                gradient = observed - expected - (weight - prior) / spread**2
                sum_sq_grad += gradient**2
                weight += LEARNING_RATE * spread * gradient / np.sqrt(sum_sq_grad)
            crf.shapes[:, 0] = crf.cues[:, 0] = 0
            crf.pairs[:] = np.minimum(crf.pairs, 0) * (1 - np.eye(len(LABELS)))
        return crf

    def tag(self, texts: pa.Array, threshold: float) -> tuple[list[Span], list[Span]]:
        """Return the pattern-matched spans and the additional spans that the CRF predicts outside them."""
        pattern_spans = find_pattern_spans(texts)
        mentions = Mentions.of(texts)
        pattern_labels = mentions.covered(pattern_spans)
        marginals, _ = self.infer(
            mentions, np.where(pattern_labels > 0, pattern_labels, -1)
        )
        labels = np.where(
            (marginals.max(axis=0) >= threshold) & (pattern_labels == 0),
            marginals.argmax(axis=0),
            0,
        )
        is_chain_start = np.ones(len(labels), bool)
        is_chain_start[
            mentions.edges.right[mentions.edges.family == EDGE_TYPES.index("next")]
        ] = False
        first, last = (
            bounds[labels[bounds] > 0]
            for bounds in find_label_runs(labels, is_chain_start)
        )
        crf_spans = np.stack(
            [
                mentions.text[first],
                mentions.start[first],
                labels[first] - 1,
                mentions.end[last],
            ],
            axis=1,
        )
        return pattern_spans, [Span(*row) for row in crf_spans.tolist()]


def _pattern_labels(texts: pa.Array, mentions: Mentions) -> np.ndarray:
    """Derive weak labels: the PII type for pattern matches, "none" where there is no evidence of PII, otherwise -1."""
    labels = mentions.covered(find_pattern_spans(texts))
    may_be_pii = (labels > 0) | (mentions.cue > 0)
    for _ in range(3):
        incident_edges = (
            may_be_pii[mentions.edges.left] | may_be_pii[mentions.edges.right]
        )
        may_be_pii[mentions.edges.left[incident_edges]] = may_be_pii[
            mentions.edges.right[incident_edges]
        ] = True
    may_be_name = np.isin(mentions.shape, (COMMON_WORD, OPENING_WORD, INNER_WORD))
    return np.where((labels == 0) & (may_be_pii | may_be_name), -1, labels)


def fit_skip_chain_crf(
    documents: DataFrame,
    spans_col: str | None = None,
    max_documents: int = 1000,
    max_bytes: int = 4 << 20,
    spread: float = 0.5,
    seed: int = 0,
) -> SkipChainField:
    """Fit the CRF on a sample of at most ``max_documents`` complete documents and ``max_bytes`` of text.

    ``spans_col`` optionally names an annotation column with the ``kind``, ``start`` and ``end`` of all PII in each
    text. Without it, pattern matches provide weak labels and unknown labels are marginalized out. ``spread`` is the
    standard deviation of the weights' priors. Weights with no evidence in the sample keep their prior values, so
    empty input leaves all weights unchanged.
    """
    sample = sample_rows_approx(
        documents.select("doc_id", "text", *filter(None, [spans_col])),
        max_documents,
        seed,
    )
    sample = fetch_texts(sample, max_documents, max_bytes, seed)
    mentions = Mentions.of(sample["text"])
    if spans_col is None:
        return SkipChainField.prior().fitted(
            mentions, _pattern_labels(sample["text"], mentions), spread
        )
    annotated_spans = [
        Span(row, span["start"], PII_TYPES.index(span["kind"]), span["end"])
        for row, row_spans in enumerate(sample[spans_col].to_pylist())
        for span in row_spans or []
    ]
    return SkipChainField.prior().fitted(
        mentions, mentions.covered(annotated_spans), spread
    )


def find_personal_data(
    documents: DataFrame, crf: SkipChainField, threshold: float = 0.75
) -> DataFrame:
    """Add ``personal_spans``, with the ``kind``, ``start`` and ``end`` of all PII detected in the full ``text``.

    Spans are sorted by start, then in ``PII_TYPES`` order. Pattern matches (``by_pattern``) are always included and
    may overlap if their types differ. The CRF adds runs of other words whose label has a marginal probability of at
    least ``threshold``.

    Null or empty text has no spans. Rows are processed independently, so duplicates are preserved and empty input
    yields no rows. An existing ``personal_spans`` column is replaced, and other columns pass through.
    """

    def detect_spans(texts: pa.Array) -> dict:
        pattern_spans, crf_spans = crf.tag(texts, threshold)
        sorted_spans = sorted(
            [(*span, True) for span in pattern_spans]
            + [(*span, False) for span in crf_spans]
        )
        text_indices, start, kind, end, by_pattern = (
            np.array(sorted_spans, np.int64).reshape(-1, 5).T
        )
        fields = {
            "kind": pa.array(PII_TYPES).take(kind),
            "start": start,
            "end": end,
            "by_pattern": by_pattern == 1,
        }
        return {"personal_spans": build_span_lists(text_indices, len(texts), **fields)}

    return with_text_analysis(documents, detect_spans, RESULT_SCHEMA)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for _, start, kind, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{PII_TYPES[kind].upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_personal_data(
    documents: DataFrame, crf: SkipChainField, threshold: float = 0.75
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's type. Texts without spans, including nulls, and all other
    columns are unchanged.
    """
    redacted_col = temp_column_name()

    def redact(texts: pa.Array) -> dict:
        pattern_spans, crf_spans = crf.tag(texts, threshold)
        results = [None] * len(texts)
        for row, spans in groupby(
            sorted(pattern_spans + crf_spans), lambda span: span.text
        ):
            results[row] = _redact_spans(texts[row].as_py(), list(spans))
        return {redacted_col: results}

    redacted = with_text_analysis(documents, redact, f"{redacted_col} string")
    return redacted.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )
