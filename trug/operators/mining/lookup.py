"""Exact support counts for requested itemsets, frequent or not, for any number of requests and items.

Baskets are deduplicated and hash-partitioned into blocks, so each is shuffled once and never replicated. Each task
builds bitmaps for its block and streams the distinct requests in sorted order. Adjacent requests share prefixes, so
each prefix intersection is computed once; if it is empty, all requests with that prefix are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trug.functions.arrays import (
    WORD_BITS,
    list_sizes,
    pack_bits,
    split_batches,
    to_lists,
)
from trug.functions.baskets import item_set
from trug.functions.measures import share
from trug.operators.skew import salted_join
from trug.workspace import checkpointed, get_shuffle_partitions

# Target and minimum block sizes, in basket items. Blocks are not split below the minimum just to add parallelism.
CELLS_PER_BLOCK = 1_000_000
MIN_CELLS_PER_BLOCK = 100_000
# Per-task memory budget for bitmap intersections, in words.
HELD_WORDS = 1 << 21


@dataclass(frozen=True)
class _Block:
    """Inverted index from each ``vocabulary`` item to the bit positions (``places``) of its baskets.

    ``weights`` has one entry per bitmap word, shared by all bits in that word.
    """

    vocabulary: pa.Array
    places: pa.Array
    everyone: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, baskets: pa.Table) -> "_Block":
        """Build a bit-sliced block: a basket of weight 5 sets one bit in a weight-1 word and one in a weight-4 word."""
        weights = baskets["weight"].to_numpy()
        slices = [
            np.flatnonzero(weights >> power & 1)
            for power in range(int(weights.max()).bit_length())
        ]
        word_counts = np.array(
            [-(-len(bit_slice) // WORD_BITS) for bit_slice in slices]
        )
        offsets = WORD_BITS * (np.cumsum(word_counts) - word_counts)
        bits = np.concatenate(
            [
                offset + np.arange(len(bit_slice))
                for offset, bit_slice in zip(offsets, slices)
            ]
        )
        lists = baskets["items"].combine_chunks().take(np.concatenate(slices))
        items = lists.flatten().dictionary_encode()
        codes = items.indices.to_numpy()
        positions = to_lists(
            np.repeat(bits, list_sizes(lists))[np.argsort(codes, kind="stable")],
            np.bincount(codes),
        )
        all_baskets_mask = pack_bits(
            np.zeros_like(bits), bits, (1, WORD_BITS * word_counts.sum())
        )
        return cls(
            items.dictionary,
            positions,
            all_baskets_mask,
            np.repeat(1 << np.arange(len(slices)), word_counts),
        )

    def count(self, requests: pa.Array) -> np.ndarray:
        """Return the weighted count of baskets containing each of the sorted itemsets in ``requests``."""
        sizes = list_sizes(requests)
        items = requests.flatten().dictionary_encode()
        positions = self.places.take(
            pc.index_in(items.dictionary, value_set=self.vocabulary)
        )
        item_ids = np.repeat(np.arange(len(positions)), list_sizes(positions))
        bitmaps = pack_bits(
            item_ids,
            positions.flatten().to_numpy(),
            (len(positions), WORD_BITS * len(self.weights)),
        )

        counts = np.zeros(len(sizes), np.int64)
        codes = items.indices.to_numpy()
        offsets = np.cumsum(sizes) - sizes
        active = np.arange(len(sizes))
        prefix = np.zeros(len(sizes), np.int64)
        intersections = self.everyone
        for depth in range(sizes.max() + 1):
            prefix_counts = (np.bitwise_count(intersections) @ self.weights)[prefix]
            counts[active] = prefix_counts
            can_extend = (sizes[active] > depth) & (prefix_counts > 0)
            active = active[can_extend]
            prefix = prefix[can_extend]
            keys, prefix = np.unique(
                prefix * len(positions) + codes[offsets[active] + depth],
                return_inverse=True,
            )
            intersections = (
                intersections[keys // max(len(positions), 1)]
                & bitmaps[keys % max(len(positions), 1)]
            )
        return counts


def _split_by_section(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at ``section`` boundaries, yielding ``(section, batch)`` pairs."""
    for batch in batches:
        sections = batch["section"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(sections, prepend=-1)), batch.num_rows]
        ):
            yield int(sections[start]), batch.slice(start, end - start)


def _count_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count itemsets per block. Block ``b`` has its baskets in section ``2 * b`` and its requests in ``2 * b + 1``."""
    block, block_section = None, None
    for section, group in groupby(_split_by_section(batches), lambda pair: pair[0]):
        section_batches = (batch for _, batch in group)
        if section % 2 == 0:
            block = _Block.of(pa.Table.from_batches(section_batches))
            block_section = section
        elif section - 1 == block_section:
            for requests in split_batches(
                section_batches, HELD_WORDS // len(block.weights) + 1
            ):
                counts = block.count(requests["items"])
                yield pa.record_batch(
                    {"items": requests["items"], "freq": counts}
                ).filter(counts > 0)


@dataclass(frozen=True)
class SupportIndex:
    """Deduplicated ``baskets`` (``items``, ``weight``), their ``total`` weight and the number of ``blocks`` to use."""

    baskets: DataFrame
    total: int
    blocks: int

    @classmethod
    def of(cls, baskets: DataFrame) -> "SupportIndex":
        """Deduplicate baskets into weighted rows and checkpoint them for reuse across lookups."""
        deduped = checkpointed(
            baskets.groupBy(item_set("items").alias("items")).agg(
                F.count("*").alias("weight")
            )
        )
        total, cells = (
            value or 0
            for value in deduped.agg(
                F.sum("weight"), F.sum(F.size("items") + 1)
            ).first()
        )
        blocks = max(
            cells // CELLS_PER_BLOCK + 1,
            min(cells // MIN_CELLS_PER_BLOCK, get_shuffle_partitions(deduped)),
        )
        return cls(deduped, total, blocks)

    def count(self, itemsets: DataFrame) -> DataFrame:
        """Return each itemset's ``freq``, omitting zero counts. The ``items`` arrays must be distinct and sorted."""
        bucketed = self.baskets.withColumn(
            "section", 2 * F.pmod(F.hash("items"), F.lit(self.blocks))
        )
        request_sections = F.explode(
            F.sequence(F.lit(1), F.lit(2 * self.blocks), F.lit(2))
        ).alias("section")
        return (
            bucketed.unionByName(
                itemsets.select("items", request_sections), allowMissingColumns=True
            )
            .repartitionById(
                min(self.blocks, get_shuffle_partitions(bucketed)),
                F.shiftright("section", 1),
            )
            .sortWithinPartitions("section", "items")
            .mapInArrow(
                _count_sections,
                StructType([self.baskets.schema["items"]])
                .add("freq", "long")
                .toNullable(),
            )
            .groupBy("items")
            .agg(F.sum("freq").alias("freq"))
        )


def look_up_support(baskets: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace each request's ``items`` with ``freq`` (the number of baskets containing them all) and ``support``.

    The empty itemset matches every basket. Duplicate itemsets are only computed once.
    """
    index = SupportIndex.of(baskets)
    keyed = checkpointed(requests.withColumn("items", item_set("items")))
    with_counts = salted_join(
        keyed, index.count(keyed.select("items").distinct()), ["items"], "left"
    )
    return (
        with_counts.drop("items")
        .fillna(0, "freq")
        .withColumn("support", share("freq", index.total))
    )
