"""Conversions between Arrow list columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 64


def num_words_for_bits(bits: int) -> int:
    """The 64-bit words needed for ``bits`` bits; at least one."""
    return max(1, -(-bits // WORD_BITS))


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows each, which bounds the matrices made from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def group_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """The batches in lists, each of which ends with the batch that brings it to ``size`` bytes."""
    bundle, held = [], 0
    for batch in batches:
        bundle.append(batch)
        held += batch.nbytes
        if held >= size:
            yield bundle
            bundle, held = [], 0
    if bundle:
        yield bundle


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def find_vocabulary_indices(
    lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """The row and the vocabulary position of every list element that is in the vocabulary."""
    found = pc.index_in(
        lists.flatten(), value_set=vocabulary.cast(lists.type.value_type)
    )
    positions = found.fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(lists)), list_sizes(lists))
    known = positions >= 0
    return rows[known], positions[known]


def pack_bits(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """A 0/1 matrix with ones at the given places, each of its rows packed into 64-bit words."""
    words = np.zeros((shape[0], num_words_for_bits(shape[1])), np.int64)
    places = rows.astype(np.int64) * words.shape[1] + columns // WORD_BITS
    np.bitwise_or.at(words.ravel(), places, np.int64(1) << (columns % WORD_BITS))
    return words.view(np.uint64)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` columns of the 0/1 matrix that :func:`pack` packed."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8),
        axis=1,
        count=width,
        bitorder="little",
    )


def build_item_bitmaps(lists: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """One bitmap per vocabulary item with a bit per list, and a last bitmap in which every list is set."""
    rows, positions = find_vocabulary_indices(lists, vocabulary)
    everyone = pack_bits(
        np.zeros(len(lists), dtype=int), np.arange(len(lists)), (1, len(lists))
    )
    return np.vstack(
        [pack_bits(positions, rows, (len(vocabulary), len(lists))), everyone]
    )


def intersect_bitmaps(bitmaps: np.ndarray, itemsets: np.ndarray) -> np.ndarray:
    """For each row of item positions, the bitmap of the lists that hold all of them."""
    common = bitmaps[itemsets[:, 0]]
    for positions in itemsets.T[1:]:
        common &= bitmaps[positions]
    return common


def to_matrix(lists: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists without nulls, as a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
