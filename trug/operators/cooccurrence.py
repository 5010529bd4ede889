"""Pairwise co-occurrence counts for high-cardinality items, without materializing or shuffling all pairs.

Items are hashed into blocks, and a *tile* is a pair of blocks. Each tile receives every basket's items from its two
blocks, so it can compute complete counts for its pairs and emit only what the caller needs. The shuffle size is
at most the input size times the number of blocks per basket. Two sources of skew are handled separately:

* The few very large baskets are encoded as one bit each in their items' ``giants`` bitmask and excluded from the tiles.
* The few *hot* (most frequent) items, which would skew their tiles, are encoded as one bit each in a per-basket bitset.
  Pairs of hot items are counted by bit matrix multiplication, and their pairs with any other item by a streaming sum
  over the bitsets of that item's baskets.

When only the top ``n`` most similar items are needed per item, each basket also carries a ``cutoff``: the maximum
frequency of its ``n + 1`` rarest items. Every item in the basket co-occurs with ``n`` others at least that rare, so
less similar pairs can be pruned in the task that counts them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trug.functions.arrays import (
    WORD_BITS,
    list_sizes,
    split_batches,
    to_matrix,
    unpack_bits,
)
from trug.functions.bits import singleton_bitset, single_bit_word, bitset_union_agg
from trug.operators.ordering import with_sorted_index
from trug.operators.overlaps import count_overlaps
from trug.operators.skew import cogroup_in_tiles, salted_join
from trug.operators.summaries import nested_literal
from trug.workspace import (
    checkpointed,
    checkpointed_by,
    get_shuffle_partitions,
    materialize_as_parquet,
)

# Baskets with more items than this are treated as large baskets, limited to the WORD_BITS largest.
GIANT = 2048
COMMONEST = 128
CELLS_PER_BLOCK = 1_000_000
# The number of pairs a task materializes at once, and the items per tile side when counting only large baskets.
HELD_PAIRS = 100_000
ITEMS_PER_TILE = 16_384
# The maximum number of cells (basket-item rows) whose basket bitsets a task unpacks at once.
MAX_BUFFERED_CELLS = 5000

# An item is encoded as three integers. ``node`` is its index in sort order, and ``giants`` its large-basket bitmask.
ITEM_FIELDS = ["node", "freq", "giants"]
NODE, FREQ, GIANTS = range(3)

# A batch of pairs: the left and right ``ITEM_FIELDS`` matrices (one row per field) and each pair's co-occurrence count.
PairBatch = tuple[np.ndarray, np.ndarray, np.ndarray]
# Consumes a stream of pair batches and incrementally yields the output rows.
PairReducer = Callable[[Iterator[PairBatch]], Iterator[pa.RecordBatch]]


def _to_field_matrix(items: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([items[name].to_numpy() for name in ITEM_FIELDS], np.int64).reshape(
        len(ITEM_FIELDS), -1
    )


def _add_large_basket_counts(
    left: np.ndarray, right: np.ndarray, shared: np.ndarray | int
) -> PairBatch:
    return (
        left,
        right,
        shared
        + np.bitwise_count((left[GIANTS] & right[GIANTS]).view(np.uint64)).astype(
            np.int64
        ),
    )


def _cutoff_column(closest: int | None) -> Column:
    """Return the cutoff of each cell's basket, or null if the basket has too few items or all pairs are needed."""
    if closest is None:
        return F.lit(None).cast("bigint")
    window = (
        Window.partitionBy("id")
        .orderBy("freq")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.nth_value("freq", closest + 1).over(window)


def _read_cutoffs(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["cutoff"].cast(pa.float64()).fill_null(np.inf).to_numpy()


def _min_cutoff_per_item(
    cutoffs: np.ndarray, codes: np.ndarray, items: int
) -> np.ndarray:
    """Return the minimum cutoff across each item's cells."""
    min_cutoffs = np.full(items, np.inf)
    np.minimum.at(min_cutoffs, codes, cutoffs)
    return min_cutoffs


def _prune_pairs(batch: PairBatch, cutoffs: np.ndarray) -> PairBatch:
    """Drop pairs whose Jaccard similarity is below that of one co-occurrence with an item of frequency ``cutoffs``."""
    left, right, shared = batch
    mask = shared / (left[FREQ] + right[FREQ] - shared) >= 1 / (
        left[FREQ] + cutoffs - 1
    )
    return batch if mask.all() else (left[:, mask], right[:, mask], shared[mask])


@dataclass(frozen=True)
class _Side:
    """One side of a tile: distinct ``items``, their ``cutoffs``, flattened item ``codes`` and per-basket ``sizes``."""

    items: np.ndarray
    cutoffs: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, baskets: pa.ChunkedArray, cutoffs: np.ndarray) -> "_Side":
        """Build a side from each basket's item list and cutoff. Codes are assigned in ascending node order."""
        cells = pa.Table.from_struct_array(pc.list_flatten(baskets))
        _, first_idx, codes = np.unique(
            cells["node"].to_numpy(), return_index=True, return_inverse=True
        )
        sizes = list_sizes(baskets)
        return cls(
            _to_field_matrix(cells.take(first_idx)),
            _min_cutoff_per_item(np.repeat(cutoffs, sizes), codes, len(first_idx)),
            codes,
            sizes,
        )


def _count_pairs_chunked(
    left: _Side, right: _Side, predicate: np.ufunc | None, chunk_size: int
) -> Iterator[PairBatch]:
    """Count pairs in chunks of left items. For a same-block tile, ``predicate`` filters the pairs by item code."""
    order = np.argsort(left.codes, kind="stable")
    codes = left.codes[order]
    basket_idx = np.repeat(np.arange(len(left.sizes)), left.sizes)[order]
    fanout = right.sizes[basket_idx]
    offsets = np.cumsum(right.sizes) - right.sizes
    first_idx = np.flatnonzero(np.diff(codes, prepend=-1))
    chunk_ids = (np.cumsum(fanout) - fanout)[first_idx] // chunk_size
    for start, end in pairwise([0, *first_idx[1:][np.diff(chunk_ids) > 0], len(codes)]):
        counts = fanout[start:end]
        right_idx = np.repeat(
            offsets[basket_idx[start:end]] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        keys = (
            np.repeat(codes[start:end], counts) * right.items.shape[1]
            + right.codes[right_idx]
        )
        keys, shared = np.unique(keys, return_counts=True)
        a, b = np.divmod(keys, right.items.shape[1])
        selection = predicate(a, b) if predicate else slice(None)
        a = a[selection]
        b = b[selection]
        shared = shared[selection]
        yield _prune_pairs(
            _add_large_basket_counts(left.items[:, a], right.items[:, b], shared),
            left.cutoffs[a],
        )


def _count_tile(
    batches: Iterator[pa.RecordBatch], both_ways: bool, chunk_size: int
) -> Iterator[PairBatch]:
    """Count a tile's pairs. Each row contains one basket's ``left`` and ``right`` items."""
    tile = pa.Table.from_batches(batches)
    left = _Side.of(tile["left"], _read_cutoffs(tile))
    if tile["left_block"][0] == tile["right_block"][0]:
        return _count_pairs_chunked(
            left, left, np.not_equal if both_ways else np.less, chunk_size
        )
    right = _Side.of(tile["right"], _read_cutoffs(tile))
    pair_batches = _count_pairs_chunked(left, right, None, chunk_size)
    return (
        chain(pair_batches, _count_pairs_chunked(right, left, None, chunk_size))
        if both_ways
        else pair_batches
    )


def _sum_bits(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of items, their cutoffs and their per-bit cell counts, given cells sorted by ``node``.

    The last item's partial sums carry over to the next batch, so an item's cells can span any number of batches.
    """
    last_item = np.zeros((len(ITEM_FIELDS), 0), np.int64)
    cutoffs = np.zeros(0)
    carry = np.zeros((0, width), np.int64)
    for batch in split_batches(batches, MAX_BUFFERED_CELLS):
        cells = np.hstack([last_item, _to_field_matrix(batch)])
        _, first_idx, codes = np.unique(
            cells[NODE], return_index=True, return_inverse=True
        )
        row_idx, bit_idx = np.nonzero(unpack_bits(to_matrix(batch["bits"]), width))
        sums = np.bincount(
            codes[row_idx + len(carry)] * width + bit_idx,
            minlength=len(first_idx) * width,
        )
        sums = sums.reshape(-1, width)
        sums[: len(carry)] += carry
        cutoffs = _min_cutoff_per_item(
            np.append(cutoffs, _read_cutoffs(batch)), codes, len(first_idx)
        )
        yield cells[:, first_idx[:-1]], cutoffs[:-1], sums[:-1]
        last_item = cells[:, -1:]
        cutoffs = cutoffs[-1:]
        carry = sums[-1:]
    yield last_item, cutoffs, carry


@dataclass(frozen=True)
class Cooccurrence:
    """``items`` with their ``ITEM_FIELDS``, and their ``cells`` (``id``, ``item``) excluding large baskets."""

    items: DataFrame
    cells: DataFrame
    has_giants: bool

    @classmethod
    def of(cls, records: DataFrame, min_freq: int = 1) -> "Cooccurrence":
        """Build from ``records`` (basket ``id``, ``item``), dropping duplicates, nulls and items below ``min_freq``."""
        cells = checkpointed(records.select("id", "item").dropna().distinct())
        sizes = cells.groupBy("id").count().filter(F.col("count") > GIANT)
        large_basket_ids = [
            basket_id
            for basket_id, _ in sizes.orderBy(F.desc("count"), "id").take(WORD_BITS)
        ]
        basket_bit = single_bit_word(
            F.array_position(F.lit(large_basket_ids), F.col("id")).cast("int") - 1, 0
        )
        item_counts = cells.groupBy("item").agg(
            F.count("*").alias("freq"), F.bit_or(basket_bit).alias("giants")
        )
        items, _ = with_sorted_index(
            item_counts.filter(F.col("freq") >= min_freq), ["item"], "node"
        )
        return cls(items, cells.filter(basket_bit == 0), bool(large_basket_ids))

    def _baskets(
        self, hot_positions: DataFrame, num_blocks: int, closest: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return each basket's hot-item bitset (``bits``) and its remaining ``items`` grouped by ``block``.

        Both tables are partitioned by ``id``, so joins between them and self-joins need no shuffle.
        """
        # Broadcast the hot items (at most COMMONEST rows) to keep their cells out of the shuffle on the item key.
        hot_positions = F.broadcast(checkpointed(hot_positions))
        # Reuse the partition count Spark derived from the data size. It would reshuffle a single-partition table.
        num_partitions = max(self.cells.rdd.getNumPartitions(), 2)
        bitsets = (
            self.cells.join(hot_positions, "item")
            .repartition(num_partitions, "id")
            .withColumn("bits", singleton_bitset(F.col("place"), COMMONEST))
            .groupBy("id")
            .agg(bitset_union_agg("bits", COMMONEST).alias("bits"))
        )
        item_lists = (
            salted_join(
                self.cells.join(hot_positions, "item", "left_anti"),
                self.items,
                ["item"],
            )
            .repartition(num_partitions, "id")
            .withColumn("cutoff", _cutoff_column(closest))
            .groupBy(
                "id",
                "cutoff",
                F.pmod(F.xxhash64("node"), F.lit(num_blocks))
                .cast("int")
                .alias("block"),
            )
            .agg(F.collect_list(F.struct(*ITEM_FIELDS)).alias("items"))
        )
        return checkpointed_by(
            bitsets, "id", partitions=num_partitions
        ), checkpointed_by(item_lists, "id", partitions=num_partitions)

    def reduce(
        self,
        reducer: PairReducer,
        schema: str,
        both_ways: bool = False,
        closest: int | None = None,
    ) -> DataFrame:
        """Pass each unordered item pair that co-occurs outside the large baskets to ``reducer`` once, in batches.

        With ``both_ways``, each pair is passed once in each direction. With ``closest``, a pair may be pruned if at
        least that many other items have a higher Jaccard similarity to its left item.
        """
        hot_rows = (
            self.items.orderBy(F.desc("freq"), "node")
            .select(ITEM_FIELDS)
            .take(COMMONEST)
        )
        hot_items = np.array(hot_rows, np.int64).reshape(-1, len(ITEM_FIELDS)).T
        position = (
            F.array_position(
                nested_literal(hot_items[NODE].tolist(), "array<bigint>"), F.col("node")
            ).cast("int")
            - 1
        )
        num_cells = self.items.agg(F.sum("freq")).first()[0] or 0
        num_blocks = max(
            num_cells // CELLS_PER_BLOCK,
            int((2 * get_shuffle_partitions(self.cells)) ** 0.5),
        )
        hot_positions = self.items.select("item", position.alias("place")).filter(
            "place >= 0"
        )
        bitsets, item_lists = self._baskets(hot_positions, num_blocks, closest)

        def reduce_hot_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = (
                [column.to_numpy() for column in batch.columns] for batch in batches
            )
            yield from reducer(
                _add_large_basket_counts(hot_items[:, a], hot_items[:, b], shared)
                for a, b, shared in counts
            )

        def count_cold_hot_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[PairBatch]:
            for items, cutoffs, sums in _sum_bits(batches, hot_items.shape[1]):
                a, b = np.nonzero(sums)
                cold, hot, shared = _add_large_basket_counts(
                    items[:, a], hot_items[:, b], sums[a, b]
                )
                yield _prune_pairs((cold, hot, shared), cutoffs[a])
                if both_ways:
                    yield hot, cold, shared

        def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from reducer(_count_tile(batches, both_ways, HELD_PAIRS))

        overlaps = count_overlaps(bitsets, COMMONEST, F.lit(1)).filter(
            "a != b" if both_ways else "a < b"
        )
        hot_pairs = overlaps.filter("shared > 0").select("a", "b", "shared")
        cells = item_lists.join(bitsets, "id").select(
            F.inline("items"), "cutoff", "bits"
        )
        sorted_cells = cells.repartition("node").sortWithinPartitions("node")
        left = item_lists.toDF("id", "cutoff", "left_block", "left")
        right = item_lists.drop("cutoff").toDF("id", "right_block", "right")
        return (
            left.join(right, "id")
            .filter(
                "left_block < right_block OR (left_block = right_block AND size(left) > 1)"
            )
            .drop("id")
            # A tile's cost is not proportional to its size in bytes, so AQE must not coalesce these partitions.
            .repartition(
                get_shuffle_partitions(item_lists), "left_block", "right_block"
            )
            .groupBy("left_block", "right_block")
            .applyInArrow(reduce_tile, schema)
            .union(
                sorted_cells.mapInArrow(
                    lambda batches: reducer(count_cold_hot_pairs(batches)), schema
                )
            )
            .union(hot_pairs.mapInArrow(reduce_hot_pairs, schema))
        )


def reduce_large_basket_pairs(
    left: DataFrame, right: DataFrame, reducer: PairReducer, schema: str
) -> DataFrame:
    """Apply ``reducer`` to co-occurring pairs of distinct ``left`` and ``right`` items, counting only large baskets.

    Items with the same large-basket bitmask are interchangeable here, so callers pass a few of each as ``right``.
    """

    def generate_pairs(
        left_table: pa.Table, right_table: pa.Table
    ) -> Iterator[PairBatch]:
        left_items = _to_field_matrix(left_table)
        right_items = _to_field_matrix(right_table)
        # A pair appears once per shared large basket. Deduplicate by emitting it only for the first.
        lower_bits = (1 << (left_table or right_table)["giant"][0].as_py()) - 1
        for chunk in np.array_split(
            left_items,
            left_items.shape[1] * right_items.shape[1] // HELD_PAIRS + 1,
            axis=1,
        ):
            is_first_shared = (
                chunk[GIANTS, :, None] & right_items[GIANTS] & lower_bits == 0
            )
            a, b = np.nonzero(
                is_first_shared & (chunk[NODE, :, None] != right_items[NODE])
            )
            yield _add_large_basket_counts(chunk[:, a], right_items[:, b], 0)

    def explode_large_baskets(items: DataFrame) -> DataFrame:
        exploded = items.select(
            *ITEM_FIELDS,
            F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))).alias("giant"),
        )
        return materialize_as_parquet(
            exploded.filter(
                (F.col("giants") != 0) & (F.bit_get("giants", "giant") == 1)
            )
        )

    tiles = cogroup_in_tiles(
        explode_large_baskets(left),
        explode_large_baskets(right),
        "giant",
        ITEMS_PER_TILE,
        ITEMS_PER_TILE,
    )
    return tiles.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches(reducer(generate_pairs(lhs, rhs))),
        schema,
    )
