"""Pairwise overlap counts for a short list of binary vectors, and the distances and scores derived from them.

The input has one row of ``bits`` per dimension. Each task computes the Gram matrix of its block of rows and the
partial results are summed, which avoids exploding each row into pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trug.functions.arrays import (
    group_batches_by_bytes,
    split_batches,
    to_matrix,
    unpack_bits,
    num_words_for_bits,
)
from trug.functions.bits import items_to_bitset
from trug.operators.summaries import nested_literal, collect_bounded, create_local_df

# Number of points (matrix columns) on each side of a block multiplication.
STRIP_POINTS = 1024
# Bytes of input that a task buffers before multiplying all pairs of column blocks.
MAX_BUFFER_BYTES = 64 << 20
# Sums of this many ones are exact in single precision.
MATMUL_CHUNK_ROWS = 8192
COUNT_COLUMNS = ["ones_a", "ones_b", "shared", "dimensions"]


def _multiply_blocks(
    batches: list[pa.RecordBatch], num_points: int, left: range, right: range
) -> pa.RecordBatch:
    """Compute ``COUNT_COLUMNS`` over ``batches`` for every pair of positions from ``left`` and ``right``."""
    # Append a column of ones to each side so the product also contains the column sums and the row count.
    total = np.zeros((len(left) + 1, len(right) + 1), np.int64)
    for batch in split_batches(batches, MATMUL_CHUNK_ROWS):
        block = unpack_bits(to_matrix(batch["bits"]), num_points)
        ones = np.ones(len(block), np.float32)
        lhs, rhs = (
            np.column_stack([block[:, col_range.start : col_range.stop], ones])
            for col_range in (left, right)
        )
        total += ((lhs.T * batch["sign"].to_numpy().astype(np.float32)) @ rhs).astype(
            np.int64
        )
    a, b = np.indices((len(left), len(right)), np.int32).reshape(2, -1)
    counts = [total[a, -1], total[-1, b], total[a, b], np.full(len(a), total[-1, -1])]
    return pa.record_batch(
        [a + left.start, b + right.start, *counts], names=["a", "b", *COUNT_COLUMNS]
    )


def count_overlaps(df: DataFrame, num_points: int, sign: Column) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for every ordered pair of positions ``a`` and ``b``."""
    col_ranges = [
        range(start, min(start + STRIP_POINTS, num_points))
        for start in range(0, num_points, STRIP_POINTS)
    ]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in group_batches_by_bytes(batches, MAX_BUFFER_BYTES):
            yield from (
                _multiply_blocks(buffer, num_points, left, right)
                for left in col_ranges
                for right in col_ranges
            )

    # A zero-weight sentinel row ensures that one task emits all pairs, even if the input is empty.
    sentinel_df = create_local_df(
        df.sparkSession,
        [([0] * num_words_for_bits(num_points), 0)],
        "bits array<bigint>, sign int",
    )
    schema = "a int, b int, " + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    products_df = (
        df.select("bits", sign.alias("sign"))
        .union(sentinel_df)
        .mapInArrow(multiply_partition, schema)
    )
    return products_df.groupBy("a", "b").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def overlap_table(
    df: DataFrame, points: Sequence[str], sign: Column | None = None
) -> DataFrame:
    """Return overlap counts for every (``point_a``, ``point_b``) pair, including self-pairs.

    Out of all ``dimensions``, ``ones_a`` and ``ones_b`` count those set for each point, ``shared`` those set for
    both, and ``dist2`` those set for exactly one. Rows with a ``sign`` of -1 are subtracted from the counts.
    """
    point_names = nested_literal(list(points), "array<string>")
    return count_overlaps(df, len(points), F.lit(1) if sign is None else sign).select(
        F.get(point_names, "a").alias("point_a"),
        F.get(point_names, "b").alias("point_b"),
        *COUNT_COLUMNS,
        (F.col("ones_a") + F.col("ones_b") - 2 * F.col("shared")).alias("dist2"),
    )


@dataclass(frozen=True)
class Overlaps:
    """Overlap counts of ``points`` as the matrix ``shared``, whose diagonal holds each vector's nonzero count."""

    points: Sequence[str]
    shared: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, points: Sequence[str]) -> "Overlaps":
        """Count overlaps from rows of ``bits``. The result size depends only on the number of points."""
        num_points = len(points)
        counts = collect_bounded(
            count_overlaps(df, num_points, F.lit(1)).select("a", "b", "shared"),
            num_points**2,
            "pairs",
        )
        sorted_counts = counts.sort_by([("a", "ascending"), ("b", "ascending")])
        return cls(
            points, sorted_counts["shared"].to_numpy().reshape(num_points, num_points)
        )

    @property
    def distances(self) -> np.ndarray:
        """The squared Euclidean distances between the points."""
        squared_norms = np.diag(self.shared)
        return squared_norms[:, None] + squared_norms[None, :] - 2 * self.shared


def rank_neighbours(overlaps_df: DataFrame) -> DataFrame:
    """Drop self-pairs from an :func:`overlap_table` and add a ``rank`` by distance within each ``point_a``."""
    distance_window = Window.partitionBy("point_a").orderBy("dist2", "point_b")
    neighbours_df = overlaps_df.filter(F.col("point_a") != F.col("point_b"))
    return neighbours_df.withColumn("rank", F.row_number().over(distance_window))


def pair_interest(baskets: DataFrame, listed: Sequence[str]) -> DataFrame:
    """Score every ordered pair of distinct items in ``listed``, including pairs that never co-occur.

    Columns: ``item_a``, ``item_b``, their support counts (``freq_a``, ``freq_b``, ``freq_both``), the
    ``confidence`` of a => b, and ``signed_interest``, which is negative where a makes b less likely.
    """
    overlaps_df = overlap_table(
        baskets.select(items_to_bitset("items", listed).alias("bits")), listed
    )
    confidence = F.try_divide("shared", "ones_a")
    return overlaps_df.filter(F.col("point_a") != F.col("point_b")).select(
        F.col("point_a").alias("item_a"),
        F.col("point_b").alias("item_b"),
        F.col("ones_a").alias("freq_a"),
        F.col("ones_b").alias("freq_b"),
        F.col("shared").alias("freq_both"),
        confidence.alias("confidence"),
        (confidence - F.try_divide("ones_b", "dimensions")).alias("signed_interest"),
    )
