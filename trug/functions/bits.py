"""Bitsets over a small, ordered item vocabulary, stored in an ``array<bigint>`` column.

Bit ``p`` represents the item at position ``p``. Bitsets are cheap to shuffle, compare and merge.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trug.functions.arrays import (
    WORD_BITS,
    find_vocabulary_indices,
    pack_bits,
    to_lists,
    num_words_for_bits,
)


def items_to_bitset(
    items: Column | str, vocabulary: Sequence, positions: Sequence[int] | None = None
) -> Column:
    """Encode an item array as a bitset over ``vocabulary``, ignoring unknown items, nulls and duplicates.

    ``positions`` maps each vocabulary item to a bit, allowing several items to share one. This uses an Arrow UDF
    because Spark's array and map lookups are linear scans, which take about three times as long.
    """
    vocab_array = pa.array(vocabulary)
    bit_positions = (
        np.arange(len(vocabulary))
        if positions is None
        else np.array(positions, dtype=int)
    )
    num_bits = int(bit_positions.max(initial=0)) + 1

    @F.arrow_udf("array<bigint>")
    def item_bits(lists: pa.Array) -> pa.Array:
        row_indices, vocab_indices = find_vocabulary_indices(lists, vocab_array)
        words = pack_bits(
            row_indices, bit_positions[vocab_indices], (len(lists), num_bits)
        ).view(np.int64)
        return to_lists(words.ravel(), np.full(len(lists), words.shape[1]))

    return item_bits(items)


def single_bit_word(position: Column, word_index: int) -> Column:
    """Return word ``word_index`` of the bitset containing only ``position``, or zero for a negative position."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
    return F.when(F.shiftright(position, 6) == word_index, bit).otherwise(0)


def singleton_bitset(position: Column, num_bits: int) -> Column:
    """Return the bitset containing only ``position``."""
    return F.array(
        *[
            single_bit_word(position, word_index)
            for word_index in range(num_words_for_bits(num_bits))
        ]
    )


def bitset_words(bitset_col: str, num_bits: int) -> list[Column]:
    """Return the 64-bit words of a bitset as separate columns."""
    return [
        F.col(bitset_col)[word_index]
        for word_index in range(num_words_for_bits(num_bits))
    ]


def bitset_union_agg(bitset_col: str, num_bits: int) -> Column:
    """Aggregate the bitsets in a group into their union."""
    return F.array(*[F.bit_or(word) for word in bitset_words(bitset_col, num_bits)])


def bitset_difference(left_col: str, right_col: str, num_bits: int) -> Column:
    """Return the bitset ``left_col`` minus ``right_col``, treating a null ``right_col`` as empty."""
    word_pairs = zip(
        bitset_words(left_col, num_bits), bitset_words(right_col, num_bits)
    )
    return F.array(
        *[
            left.bitwiseAND(F.bitwise_not(F.coalesce(right, F.lit(0))))
            for left, right in word_pairs
        ]
    )


def has_bit(bitset_col: str, position: Column) -> Column:
    """Return whether the bit at ``position`` is set, or null if either input is null."""
    return (
        F.bit_get(F.get(bitset_col, F.shiftright(position, 6)), position % WORD_BITS)
        == 1
    )


def bitset_cardinality(
    bitset_col: str, num_bits: int, among: Iterable[int] | None = None
) -> Column:
    """Count the set bits, optionally restricted to the positions in ``among``."""
    positions = np.fromiter(range(num_bits) if among is None else among, dtype=int)
    masks = (
        pack_bits(np.zeros_like(positions), positions, (1, num_bits))
        .view(np.int64)[0]
        .tolist()
    )
    words = [
        word.bitwiseAND(F.lit(mask).cast("bigint"))
        for word, mask in zip(bitset_words(bitset_col, num_bits), masks)
    ]
    return sum(F.bit_count(word) for word in words)
