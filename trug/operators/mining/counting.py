"""Itemset support counting with bitmaps.

Baskets are transposed into a vertical layout with one bitmap per item, so the baskets containing an itemset are the
intersection of a few bitmaps, at 64 baskets per machine instruction. Each task counts within its own partition and
only the partial counts are summed. Baskets are never shuffled, so neither hot items nor hot baskets can cause skew.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import (
    intersect_bitmaps,
    build_item_bitmaps,
    split_batches,
    to_lists,
)
from trug.operators.mining.strata import Strata
from trug.operators.summaries import cached, sum_over_batches
from trug.workspace import checkpointed

# The maximum numbers of items and itemsets to send to every task. Above these limits, callers fall back to a shuffle.
MAX_ITEMS = 1024
MAX_ITEMSETS = 600_000

BATCH_ROWS = 16_384
BLOCK_BYTES = 4 * 1024 * 1024
BLOCK_SCHEMA = "stratum bigint, weight bigint, bitmaps binary"
# Itemset bitmaps are intersected in chunks of about this many words, to fit in the CPU cache.
CACHE_WORDS = 32_768

# An itemset encoded as the sorted vocabulary indices of its items.
Positions = tuple[int, ...]


@dataclass(frozen=True)
class ItemCensus:
    """Per-stratum ``item`` occurrence counts (``mentions``, an upper bound on basket counts) and stratum ``sizes``."""

    mentions: DataFrame
    sizes: list[int]

    @classmethod
    def of(cls, strata: Strata) -> "ItemCensus":
        """Compute item counts and stratum sizes in one scan. Item arrays are not deduplicated, halving the cost."""
        exploded = strata.rows.select(
            "stratum", "weight", F.posexplode_outer("items").alias("place", "item")
        )
        is_first_in_basket = F.coalesce("place", F.lit(0)) == 0
        item_counts = checkpointed(
            exploded.groupBy("item").agg(
                strata.totals(F.col("weight")).alias("mentions"),
                strata.totals(F.when(is_first_in_basket, F.col("weight"))).alias(
                    "opened"
                ),
            )
        )
        sizes = item_counts.agg(
            *[F.sum(F.col("opened")[stratum]) for stratum in range(strata.count)]
        ).first()
        occurrences = item_counts.filter(F.col("item").isNotNull()).select(
            "item", "mentions"
        )
        return cls(occurrences, [size or 0 for size in sizes])


@dataclass(frozen=True)
class BitmapIndex:
    """Baskets encoded as ``blocks``, each with one bitmap per item in the ``vocabulary``."""

    strata: Strata
    vocabulary: pa.Array
    blocks: DataFrame

    @classmethod
    def of(cls, strata: Strata, items: pa.Array | pa.ChunkedArray) -> "BitmapIndex":
        """Build an index over ``items``, deduplicated and sorted in ascending order."""
        vocabulary = pc.unique(items).sort()
        blocks = strata.rows.mapInArrow(
            lambda batches: make_blocks(batches, vocabulary), BLOCK_SCHEMA
        )
        return cls(strata, vocabulary, blocks)

    @contextmanager
    def kept(self) -> Iterator["BitmapIndex"]:
        """Cache the index on the executors for reuse across counting passes."""
        with cached(self.blocks):
            yield self

    def count(self, itemsets: Sequence[Positions]) -> np.ndarray:
        """Count the baskets containing each itemset in one pass, returning a matrix with one column per stratum."""
        counter = BlockCounter(itemsets, len(self.vocabulary))
        return sum_over_batches(
            self.blocks, counter.add, (len(itemsets), self.strata.count)
        )

    def as_frame(self, itemsets: Sequence[Positions], counts: np.ndarray) -> DataFrame:
        """Convert itemsets and their counts to a DataFrame of ``items`` and per-stratum ``freq``."""
        flat_items = self.vocabulary.take(
            np.fromiter(chain.from_iterable(itemsets), np.int32)
        )
        items = to_lists(flat_items, np.array([len(itemset) for itemset in itemsets]))
        freq = to_lists(
            np.ravel(counts).astype(np.int64), np.full(len(itemsets), self.strata.count)
        )
        return self.blocks.sparkSession.createDataFrame(
            pa.table({"items": items, "freq": freq})
        )


def make_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's baskets as bitmap blocks of about ``BLOCK_BYTES``, each for one stratum and one weight."""
    buffers = defaultdict(list)

    def flush_block(key: tuple[int, int]) -> pa.RecordBatch:
        (stratum, weight), bitmaps = key, np.hstack(buffers.pop(key))
        return pa.record_batch(
            {"stratum": [stratum], "weight": [weight], "bitmaps": [bitmaps.tobytes()]}
        )

    for batch in split_batches(batches, BATCH_ROWS):
        for key, baskets in _split_by_stratum_and_weight(batch):
            buffers[key].append(build_item_bitmaps(baskets, vocabulary))
            if sum(chunk.nbytes for chunk in buffers[key]) >= BLOCK_BYTES:
                yield flush_block(key)
    yield from map(flush_block, list(buffers))


def _split_by_stratum_and_weight(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """Split a batch by stratum and power-of-two weight. A basket of weight 5 is emitted under weights 1 and 4."""
    strata = batch["stratum"].to_numpy()
    weights = batch["weight"].to_numpy()
    for stratum in np.unique(strata).tolist():
        for weight in (1 << power for power in range(int(weights.max()).bit_length())):
            mask = (strata == stratum) & (weights & weight != 0)
            if mask.any():
                yield (stratum, weight), (
                    batch["items"] if mask.all() else batch["items"].filter(mask)
                )


class BlockCounter:
    """Counts a fixed list of itemsets in bitmap blocks. ``items`` is the vocabulary size."""

    def __init__(self, itemsets: Sequence[Positions], items: int):
        self.bitmaps_per_block = items + 1
        # The empty itemset maps to a block's last bitmap, which has a bit set for every basket.
        positions = [itemset or (items,) for itemset in itemsets]
        sizes = np.array([len(itemset) for itemset in positions])
        indices_by_size = [np.flatnonzero(sizes == size) for size in np.unique(sizes)]
        self.groups = [
            (indices, np.array([positions[i] for i in indices], np.int32))
            for indices in indices_by_size
        ]

    def add(self, counts: np.ndarray, blocks: pa.RecordBatch) -> None:
        """Add the blocks' support counts to ``counts``, which has one row per itemset and one column per stratum."""
        for block in blocks.to_pylist():
            bitmaps = np.frombuffer(block["bitmaps"], np.uint64).reshape(
                self.bitmaps_per_block, -1
            )
            chunk_size = max(1, CACHE_WORDS // bitmaps.shape[1])
            for indices, positions in self.groups:
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(indices), chunk_size)
                ):
                    freq = np.bitwise_count(
                        intersect_bitmaps(bitmaps, positions[chunk])
                    ).sum(axis=1, dtype=np.int64)
                    counts[indices[chunk], block["stratum"]] += block["weight"] * freq
