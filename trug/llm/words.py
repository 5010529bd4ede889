"""Vectorized tokenization of text batches, for use on executors.

Words are dictionary-encoded: each distinct word is processed once per batch, and its occurrences look up the result.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
# An odd 64-bit multiplier, for polynomial hashes modulo 2 ** 64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of all texts."""
    return np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def factorize(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


def regex_match_mask(words: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the words that contain a match for an RE2 pattern."""
    return (
        pc.match_substring_regex(words, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class Words:
    """A tokenized text batch: ordered word ``codes`` that index into ``vocabulary``, and word ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    _data: np.ndarray
    _bounds: np.ndarray
    _edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace. Null texts produce no words."""
        data, bounds = utf8_bytes(texts)
        is_word_byte = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        spans = np.stack([starts, ends], axis=1)
        offsets = pa.py_buffer(np.append(spans, len(data)))
        words_and_separators = pa.LargeStringArray.from_buffers(
            spans.size, offsets, pa.py_buffer(data)
        )
        encoded = words_and_separators.take(
            np.arange(0, spans.size, 2)
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, bounds))
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            counts,
            data,
            bounds,
            spans,
        )

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the source text for each word."""
        return group_indices(self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one integer per vocabulary entry."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.codes], dtype=np.int64)]
        )
        return np.diff(prefix_sums[np.cumsum(self.counts)], prepend=0)

    def offsets(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to start and end character offsets within their texts."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = (
            self._bounds[self.texts[first_word]],
            self._edges[first_word, 0],
            self._edges[last_word, 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start


@dataclass(frozen=True)
class Spelling:
    """Lowercased, letters-only words as a flat array of code ``points``, with a space on each side of every word."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spelling":
        """Normalize and encode words. A word with no letters keeps its index and gets an empty span."""
        chars = code_points(pc.binary_join_element_wise(pc.utf8_lower(words), "", " "))
        chars = np.insert(
            chars[np.strings.isalpha(chars.view("U1")) | (chars == SPACE)], 0, SPACE
        )
        space_offsets = np.flatnonzero(chars == SPACE)
        return cls(chars, space_offsets[:-1] + 1, space_offsets[1:])

    def buckets(
        self, starts: np.ndarray, ends: np.ndarray, num_bits: int, salt: int = 0
    ) -> np.ndarray:
        """Hash each span of code points into one of ``2 ** num_bits`` buckets."""
        prefix_hashes, inverse_powers = self._polynomial
        hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[
            starts
        ] + np.uint64(salt)
        return (
            (hashes ^ (hashes >> 29)) * np.uint64(HASH_MULTIPLIER) >> (64 - num_bits)
        ).astype(np.int32)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.points), base, np.uint64))
            for base in (HASH_MULTIPLIER, pow(HASH_MULTIPLIER, -1, 2**64))
        )
        return np.insert(np.cumsum(powers * self.points), 0, 0), inverse_powers
