"""Turning texts into token ids inside tasks."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trug.functions.arrays import list_sizes, to_lists
from trug.llm.words import Words

# The words whose ids a worker remembers, and how many new ones are given to the tokenizer as one sequence.
REMEMBERED_WORDS = 2_000_000
WORDS_PER_CALL = 256
# A rare word of a single id, which marks where each word of such a sequence ends.
SEPARATOR = "^"
# Remembered words are gathered into parts of at least this many.
WORDS_PER_PART = 30_000
# A tokenizer that encodes this like its single words in a row is taken to ignore white space.
WHITESPACE_PROBE = " It's  a\ttest,\r\nof 12 (wörds) .\n\nend "


class Encoder:
    """A tokenizer of the ``tokenizers`` library, given by the text of its JSON file. No special ids are added.

    If the tokenizer ignores white space, each distinct word is encoded once and remembered, which is many times
    faster and gives the same ids. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered: list[pa.RecordBatch] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator(self) -> int | None:
        """The id of ``SEPARATOR``, or ``None`` if this tokenizer cannot work word by word."""
        ids = self._encode_text(SEPARATOR)
        by_word = self._encode_each(WHITESPACE_PROBE.split()).flatten().to_pylist()
        return (
            ids[0]
            if len(ids) == 1 and self._encode_text(WHITESPACE_PROBE) == by_word
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number that each text has."""
        if self._separator is None:
            ids = self._encode_each(texts.to_pylist())
            return ids.flatten().to_numpy(), list_sizes(ids)
        words = Words.of(texts)
        ids = self._word_ids(words.vocabulary)
        return ids.take(words.codes).flatten().to_numpy(), words.totals(list_sizes(ids))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._encode_text, texts), pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word from a single call, unless one of the words itself yields the separator's id."""
        ids = np.array(
            self._encode_text(f" {SEPARATOR} ".join([*words, ""])), np.uint32
        )
        ends = np.flatnonzero(ids == self._separator)
        if len(ends) != len(words):
            return self._encode_each(words)
        return to_lists(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        """The ids of distinct words. The first ``REMEMBERED_WORDS`` that a worker meets are kept."""
        known = pa.chunked_array(
            [part["word"] for part in self._remembered], vocabulary.type
        )
        found = pc.index_in(known, value_set=vocabulary).fill_null(-1).to_numpy()
        wanted = np.split(
            found >= 0,
            np.cumsum([part.num_rows for part in self._remembered], dtype=int),
        )
        ids = [part["ids"].filter(own) for part, own in zip(self._remembered, wanted)]

        found = found[found >= 0]
        missing = np.delete(np.arange(len(vocabulary)), found)
        words = vocabulary.take(missing)
        calls = [
            words[first : first + WORDS_PER_CALL]
            for first in range(0, len(words) + 1, WORDS_PER_CALL)
        ]
        ids.append(
            pa.concat_arrays([self._encode_words(call.to_pylist()) for call in calls])
        )
        if len(known) < REMEMBERED_WORDS:
            self._remember(pa.record_batch({"word": words, "ids": ids[-1]}))
        return pa.concat_arrays(ids).take(np.argsort(np.append(found, missing)))

    def _remember(self, part: pa.RecordBatch) -> None:
        if self._remembered and self._remembered[-1].num_rows < WORDS_PER_PART:
            part = pa.concat_batches([self._remembered.pop(), part])
        self._remembered.append(part)
