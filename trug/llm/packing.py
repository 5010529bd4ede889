"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows plus one remainder. Each task packs pools
of documents from its own partition, so text and tokens are never shuffled or written to intermediate storage.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.llm.columns import (
    build_span_lists,
    text_slices,
    limit_arrow_batch_size,
    sanitized_text,
)
from trug.llm.tokens import Encoder
from trug.llm.words import group_indices

ID_TYPE = np.dtype("<u4")
SEQUENCES_PER_BATCH = 256
SEQUENCE_SCHEMA = (
    "tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

# A document's id and its token ids.
_Document = tuple[int | None, np.ndarray]


class OpenWindows:
    """Open windows indexed by remaining capacity. A segment tree counts the windows in each capacity range."""

    def __init__(self, window_size: int):
        self._leaves = 1 << window_size.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window_size + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with room for ``capacity`` more tokens."""
        self._windows[capacity].append(window_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens and return its id and capacity, or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._windows[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window id and offset assigned to each piece. Pieces of equal length are placed in input order."""
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = OpenWindows(window_size)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window_size,
        )
        window_ids[piece_idx], offsets[piece_idx], num_windows = (
            window_id,
            window_size - capacity,
            max(num_windows, window_id + 1),
        )
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            ids, sizes = encoder.encode(batch["text"][row_slice])
            ids_with_eos = np.insert(ids, np.cumsum(sizes), eos_id)
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(ids_with_eos, np.cumsum(sizes + 1)[:-1]),
            )
        pa.default_memory_pool().release_unused()


def _read_next_pool(
    documents: Iterator[_Document], token_budget: int
) -> list[_Document]:
    pool = []
    while token_budget > 0 and (document := next(documents, None)):
        pool.append(document)
        token_budget -= len(document[1])
    return pool


def _pack(pool: list[_Document], window_size: int) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array([doc_id for doc_id, _ in pool], pa.int64())
    sizes = np.array([len(ids) for _, ids in pool])
    piece_tokens = [
        ids[start : start + window_size]
        for _, ids in pool
        for start in range(0, len(ids), window_size)
    ]
    piece_counts = -(-sizes // window_size)
    doc_indices = group_indices(piece_counts)
    starts = window_size * (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    lengths = np.minimum(sizes[doc_indices] - starts, window_size)
    sequence_ids, offsets = best_fit_decreasing(lengths, window_size)

    order = np.lexsort((offsets, sequence_ids))
    for piece_indices in np.split(
        order, 1 + np.flatnonzero(np.diff(sequence_ids[order] // SEQUENCES_PER_BATCH))
    ):
        batch_rows = sequence_ids[piece_indices] % SEQUENCES_PER_BATCH
        batch_lengths = lengths[piece_indices]
        token_counts = np.bincount(batch_rows, batch_lengths).astype(np.int64)
        ids = np.concatenate(
            [piece_tokens[piece_idx] for piece_idx in piece_indices], dtype=ID_TYPE
        )
        byte_offsets = np.insert(
            np.cumsum(token_counts * ID_TYPE.itemsize), 0, 0
        ).astype(np.int32)
        piece_metadata = build_span_lists(
            batch_rows,
            len(token_counts),
            doc_id=doc_ids.take(doc_indices[piece_indices]),
            start=starts[piece_indices],
            length=batch_lengths,
            doc_tokens=sizes[doc_indices[piece_indices]],
            offset=offsets[piece_indices],
        )
        packed_ids = pa.Array.from_buffers(
            pa.binary(),
            len(token_counts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        yield pa.record_batch(
            {"tokens": token_counts, "ids": packed_ids, "pieces": piece_metadata}
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window_size: int,
    eos_id: int,
    pad_id: int = 0,
    pool_windows: int = 2048,
) -> DataFrame:
    """Return one row per training sequence, with ``sequence_id``, ``tokens`` (token count), ``ids`` and ``pieces``.

    Each document's full ``text`` is tokenized and terminated with ``eos_id``. ``ids`` holds little-endian uint32
    values, padded to ``window_size`` with ``pad_id`` unless ``tokens`` is a power of two. Each piece records its
    document (``doc_id``, ``doc_tokens``), its token range (``start``, ``length``) and its ``offset`` in the sequence.

    Tokens for about ``pool_windows`` sequences are packed at a time, which bounds memory per task. Sequence ids are
    unique but not consecutive, and the result depends on input partitioning and row order.

    Null or empty text encodes to just ``eos_id``. Null ids are preserved, duplicate rows are all packed, and ties in
    length keep their input order. Empty input yields no rows. Other columns are ignored.
    """
    check_at_least("window", window_size, 1)
    check_at_least("pool_windows", pool_windows, 1)
    limit_arrow_batch_size(documents.sparkSession)
    # Keep the encoder in a broadcast variable so its word cache is reused across tasks on the same worker.
    encoder_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_broadcast.value.setdefault(
            "encoder", Encoder(encoder_broadcast.value["definition"])
        )
        tokenized = _tokenize(batches, encoder, eos_id)
        while pool := _read_next_pool(tokenized, pool_windows * window_size):
            yield from _pack(pool, window_size)
            # Release this pool so it does not stay in memory while the next one is read.
            pool.clear()

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    padded_ids = F.rpad(
        "ids",
        window_size * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"),
        "tokens",
        F.when(F.bit_count("tokens") == 1, F.col("ids"))
        .otherwise(padded_ids)
        .alias("ids"),
        "pieces",
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    byte_offset, byte_length = (
        F.col(name).cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))
