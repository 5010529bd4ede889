"""Mention graph for tagging personal data (PII): candidate words, their features and the edges between them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trug.llm.beliefs import Edges
from trug.llm.chains import first_word_mask
from trug.llm.personal_patterns import Span, extract_digits, is_card_number
from trug.llm.words import Words, factorize, regex_match_mask

LEADING_PUNCTUATION = "\"'([{<«“„‘¿¡*"
TRAILING_PUNCTUATION = "\"')]}>»”’.,;:!?*#$%&"

# Cue words that typically precede personal data, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof sir herr frau mme mlle monsieur madame señor señora".split(),
    "greeting": "dear hello regards sincerely signed named name liebe lieber chère estimado estimada".split(),
    "mail": "email e-mail mail courriel correo".split(),
    "host": "ip host server".split(),
    "card": "card visa mastercard kreditkarte carte tarjeta".split(),
    "phone": "phone telephone tel fax mobile call telefon téléphone teléfono".split(),
}
# Abbreviated cues whose trailing full stop does not end the sentence.
ABBREVIATION_PATTERN = r"^(?:mr|mrs|ms|dr|prof|mme|mlle|tel)$"
# Shape patterns for words containing a digit or an at sign. The first match is used.
NUMBER_SHAPES = {
    "address": r"[^@]+(?:@|\[at\]|\(at\))[^@]+",
    "dotted_quad": r"[0-9]{1,3}(?:\.[0-9]{1,3}){2}\.(?:[0-9]{1,3}|x+)",
    "international": r"\+[0-9][0-9().-]*",
    "local_number": r"(?:[0-9]{2,5}[)./-]{1,2})?[0-9]{3}[.-][0-9]{4}",
    "few_digits": r"[0-9]{1,4}",
    "some_digits": r"[0-9][0-9/-]{4,11}",
    "many_digits": r"[0-9][0-9-]{12,}",
}
# A capitalised word is common if it also occurs in lower case in its text; otherwise sentence position sets its shape.
SHAPES = (
    "common_word",
    "opening_word",
    "inner_word",
    "card_number",
    *NUMBER_SHAPES,
    "other",
)
COMMON_WORD, OPENING_WORD, INNER_WORD = range(3)
# Edges connect adjacent words or numbers, repeated occurrences of a word or number, and partial matches.
EDGE_TYPES = ("next", "same", "similar")
# Maximum distance in words from a cue to its mention, as in "call me on ...".
MAX_CUE_DISTANCE = 3


def _extract_shape_and_keys(word: str) -> tuple[int, str, str, str]:
    """Return the shape, exact-match key and two similarity keys of a word containing a digit or an at sign.

    Similarity keys are the last four digits of a number, or the first and last name in an email's local part.
    """
    matching_shapes = (
        name for name, pattern in NUMBER_SHAPES.items() if re.fullmatch(pattern, word)
    )
    shape = (
        "card_number"
        if re.fullmatch("[0-9./-]+", word) and is_card_number(word)
        else next(matching_shapes, "other")
    )
    if shape == "address":
        word = re.sub(r"\[at\]|\(at\)", "@", word)
        names = re.findall(r"[^\W\d_]{3,}", word.partition("@")[0]) or [word]
        return (
            SHAPES.index(shape),
            word,
            names[0],
            names[-1] if len(names) > 1 else word,
        )
    key = word if shape in ("dotted_quad", "other") else extract_digits(word)
    return SHAPES.index(shape), key, key, key[-4:] if key.isdigit() else key


def _build_star_edges(
    nodes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Connect the first node with each key to the later ones. The star topology needs only one edge per duplicate."""
    groups = factorize(keys)
    is_first = np.diff(np.maximum.accumulate(groups), prepend=-1) > 0
    return nodes[is_first][groups[~is_first]], nodes[~is_first]


def _find_preceding_cues(
    words: Words,
    positions: np.ndarray,
    cue_by_code: np.ndarray,
    is_boundary: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the type (1-based) and distance of the nearest preceding cue in the same sentence for each position."""
    cues, distances = np.zeros((2, len(positions)), np.int64)
    pending = np.arange(len(positions))
    is_first = first_word_mask(words.counts)
    for distance in range(1, MAX_CUE_DISTANCE + 1):
        pending = pending[~is_first[positions[pending] - distance + 1]]
        codes = words.codes[positions[pending] - distance]
        cues[pending], distances[pending] = cue_by_code[codes], distance
        pending = pending[(cue_by_code[codes] == 0) & ~is_boundary[codes]]
    return cues, distances


@dataclass(frozen=True)
class Mentions:
    """The capitalised words, numbers and addresses in a batch of texts. Other words are assumed not to be PII.

    Each mention has a ``text`` index, ``start`` and ``end`` offsets excluding punctuation, a ``shape``, a preceding
    ``cue`` (1-based, or 0 for none) and a ``share``, the reciprocal of its occurrence count in the text.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    cue: np.ndarray
    share: np.ndarray
    edges: Edges

    @classmethod
    def of(cls, texts: pa.Array) -> "Mentions":
        """Extract and link the mentions in each full text. Edges never cross text boundaries."""
        words = Words.of(texts)
        left_trimmed = pc.utf8_ltrim(words.vocabulary, LEADING_PUNCTUATION)
        trimmed = pc.utf8_rtrim(left_trimmed, TRAILING_PUNCTUATION)
        trimmed = pc.if_else(
            regex_match_mask(trimmed, "['’]s$"),
            pc.utf8_slice_codeunits(trimmed, 0, -2),
            trimmed,
        )
        lowercased = pc.utf8_lower(trimmed)
        raw_len, left_trimmed_len, trimmed_len = (
            pc.utf8_length(part).to_numpy()
            for part in (words.vocabulary, left_trimmed, trimmed)
        )

        cue_words = pa.array([word for group in CUES.values() for word in group])
        cue_types = np.array(
            [cue_type for cue_type, group in enumerate(CUES.values(), 1) for _ in group]
            + [0]
        )
        cue_by_code = cue_types[
            pc.index_in(lowercased, value_set=cue_words).fill_null(-1).to_numpy()
        ]
        ends_sentence = regex_match_mask(
            words.vocabulary, r"[.!?][^\pL\pN]*$"
        ) & ~regex_match_mask(lowercased, ABBREVIATION_PATTERN)
        cue_by_code[ends_sentence] = 0
        is_number = regex_match_mask(trimmed, r"[0-9@]|\[at\]|\(at\)")
        is_mention = is_number | regex_match_mask(
            trimmed, r"^\p{Lu}[\pL\pM'’-]*\p{Ll}$"
        ) & (cue_by_code == 0)

        # Each distinct word has three keys: one for exact matches and two for similar mentions.
        number_features = [
            _extract_shape_and_keys(word)
            for word in lowercased.filter(is_number).to_pylist()
        ]
        number_keys = pa.array(
            [key for row in number_features for key in row[1:]], pa.string()
        )
        key_codes = factorize(pa.concat_arrays([lowercased, number_keys]))
        keys = np.tile(key_codes[: len(lowercased)], (3, 1))
        shapes = np.full(len(lowercased), INNER_WORD)
        keys[:, is_number], shapes[is_number] = key_codes[len(lowercased) :].reshape(
            -1, 3
        ).T, [row[0] for row in number_features]

        positions = np.flatnonzero(is_mention[words.codes])
        mention_codes = words.codes[positions]
        text_ids = words.texts[positions]
        nodes = np.arange(len(positions))
        exact_keys, *similarity_keys = (
            text_ids * len(key_codes) + keys[:, mention_codes]
        )
        is_lowercase_variant = pc.utf8_is_lower(trimmed).to_numpy(
            zero_copy_only=False
        ) & np.isin(keys[0], keys[0, is_mention])
        variant_positions = np.flatnonzero(is_lowercase_variant[words.codes])
        is_common = pc.is_in(
            exact_keys,
            pa.array(
                words.texts[variant_positions] * len(key_codes)
                + keys[0, words.codes[variant_positions]]
            ),
        )
        starts_sentence = (
            first_word_mask(words.counts)[positions]
            | ends_sentence[words.codes[positions - 1]]
        )
        conditions = [
            is_number[mention_codes],
            is_common.to_numpy(zero_copy_only=False),
            starts_sentence,
        ]
        shape = np.select(
            conditions, [shapes[mention_codes], COMMON_WORD, OPENING_WORD], INNER_WORD
        )
        cue, distance = _find_preceding_cues(
            words, positions, cue_by_code, ends_sentence | is_mention
        )
        # A name must directly follow a title. Other cues allow one word in between, as in "name is ...".
        cue[~is_number[mention_codes] & (distance > np.where(cue == 1, 1, 2))] = 0

        can_link_next = (left_trimmed_len == trimmed_len) | regex_match_mask(
            words.vocabulary, r"[0-9]\)$"
        )
        is_adjacent = (np.diff(positions) == 1) & (np.diff(text_ids) == 0)
        predecessors = np.flatnonzero(
            is_adjacent
            & can_link_next[mention_codes[:-1]]
            & ~np.diff(is_number[mention_codes])
        )
        first_nodes, repeat_nodes = _build_star_edges(nodes, exact_keys)
        unique_nodes = np.delete(nodes, repeat_nodes)
        edge_groups = [
            (predecessors, predecessors + 1),
            (first_nodes, repeat_nodes),
            *[
                _build_star_edges(unique_nodes, key[unique_nodes])
                for key in similarity_keys
            ],
        ]
        family = np.repeat([0, 1, 2, 2], [len(left) for left, _ in edge_groups])
        occurrence_counts = np.bincount(first_nodes, minlength=len(nodes)) + 1
        occurrence_counts[repeat_nodes] = occurrence_counts[first_nodes]

        start, end = words.offsets(positions, positions)
        start = start + (raw_len - left_trimmed_len)[mention_codes]
        end = end - (left_trimmed_len - trimmed_len)[mention_codes]
        return cls(
            text_ids,
            start,
            end,
            shape,
            cue,
            1 / occurrence_counts,
            Edges(*np.concatenate(edge_groups, axis=1), family),
        )

    def covered(self, spans: Sequence[Span]) -> np.ndarray:
        """Label each mention with ``kind + 1`` of an overlapping span, or 0 if there is none."""
        labels = np.zeros(len(self.text), np.int64)
        starts = (self.text << 32) + self.start
        ends = (self.text << 32) + self.end
        for text_id, start, kind, end in spans:
            first = ends.searchsorted((text_id << 32) + start, "right")
            stop = starts.searchsorted((text_id << 32) + end)
            labels[first:stop] = kind + 1
        return labels
