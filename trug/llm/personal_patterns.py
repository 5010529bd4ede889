"""High-confidence PII detection using regex patterns and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trug.llm.words import regex_match_mask


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_phone_number(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


# PII type -> (regex, character class of the match's leading run, validator).
PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "A-Za-z0-9._%+-",
        bool,
    ),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "0-9", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", None, is_card_number),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", None, _is_phone_number),
}
# Every valid match contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = r"@|[0-9](?:[\x20().-]*[0-9]){3}"


class Span(NamedTuple):
    """A character range in a batch of texts. ``text`` is the row index and ``kind`` indexes a list of types."""

    text: int
    start: int
    kind: int
    end: int


def _iter_leftmost_matches(
    pattern: str, leading_chars: str | None, text: str
) -> Iterator[re.Match]:
    """Yield the same matches as ``finditer``, but in linear time.

    A pattern that fails at the start of a run of ``leading_chars`` fails throughout it, so the rest is skipped.
    """
    regex = re.compile(pattern)
    run_start_regex = (
        re.compile(f"(?<![{leading_chars}]){pattern}") if leading_chars else regex
    )
    position = 0
    while match := regex.match(text, position) or run_start_regex.search(
        text, position
    ):
        yield match
        position = match.end()


def find_pattern_spans(texts: pa.Array) -> list[Span]:
    """Return sorted spans for the leftmost non-overlapping matches of each PII type that pass validation."""
    candidate_rows = np.flatnonzero(regex_match_mask(texts, PREFILTER_PATTERN))
    return sorted(
        Span(row, match.start(), kind, match.end())
        for row, text in zip(
            candidate_rows.tolist(), texts.take(candidate_rows).to_pylist()
        )
        for kind, (pattern, leading_chars, is_valid) in enumerate(PATTERNS.values())
        for match in _iter_leftmost_matches(pattern, leading_chars, text)
        if is_valid(match[0])
    )
