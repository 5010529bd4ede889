"""Items as binary vectors over basket names: a short list of points with any number of dimensions.

The matrix is stored by dimension, as one small bitset per name, so no full vector is materialized on one node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.arrays import WORD_BITS, to_matrix, unpack_bits
from trug.functions.bits import (
    items_to_bitset,
    singleton_bitset,
    has_bit,
    bitset_union_agg,
)
from trug.operators.clustering.sparse import SparseVectors
from trug.operators.ordering import with_sorted_index
from trug.operators.overlaps import Overlaps, overlap_table
from trug.operators.skew import salted_join
from trug.operators.summaries import (
    nested_literal,
    collect_bounded,
    collect_if_small,
    create_local_df,
    sum_over_batches,
)
from trug.workspace import checkpointed

# Maximum length of a point list on the driver. Points derived from the data do not need a list.
MAX_LISTED_POINTS = 1_000_000
# Maximum number of points for a dense overlap matrix. Above this, distances and clustering use sparse vectors.
MAX_DENSE_POINTS = 1024


def collect_points(df: DataFrame, point_col: str, order_col: str) -> list[str]:
    """Collect the values of a short code list, sorted by ``order_col``."""
    return (
        collect_bounded(
            df.select(point_col, order_col), MAX_LISTED_POINTS, "listed points"
        )
        .sort_by(order_col)[point_col]
        .to_pylist()
    )


def point_table(spark: SparkSession, points: Sequence[str]) -> DataFrame:
    """Create a DataFrame of ``position`` and ``point`` from a list of points."""
    return create_local_df(spark, enumerate(points), "position int, point string")


@dataclass(frozen=True)
class ItemVectors:
    """One vector per listed point. ``columns`` has a row per dimension: its ``name`` and the points' ``bits``.

    A point that occurs in no basket has a zero vector. Items not in ``points`` have no vector.
    """

    points: Sequence[str]
    columns: DataFrame

    @classmethod
    def from_baskets(cls, baskets: DataFrame, points: Sequence[str]) -> "ItemVectors":
        """Transpose baskets (``name``, ``items``). Only a name and a small bitset per basket are shuffled."""
        return cls._merged(
            baskets.select("name", items_to_bitset("items", points).alias("bits")),
            points,
        )

    @classmethod
    def from_records(cls, records: DataFrame, points: Sequence[str]) -> "ItemVectors":
        """Build the vectors from individual records (``name``, ``item``)."""
        points_df = F.broadcast(point_table(records.sparkSession, points))
        indexed_df = records.select("name", F.col("item").alias("point")).join(
            points_df, "point"
        )
        return cls._merged(
            indexed_df.withColumn(
                "bits", singleton_bitset(F.col("position"), len(points))
            ),
            points,
        )

    @classmethod
    def _merged(cls, df: DataFrame, points: Sequence[str]) -> "ItemVectors":
        """Merge the bitsets of each non-null name with bitwise OR."""
        grouped = df.filter(F.col("name").isNotNull()).groupBy("name")
        return cls(
            points, grouped.agg(bitset_union_agg("bits", len(points)).alias("bits"))
        )

    def checkpointed(self) -> "ItemVectors":
        """Return a checkpointed copy that can be reused without recomputation."""
        return ItemVectors(self.points, checkpointed(self.columns))

    def overlaps(self) -> Overlaps:
        """Compute the pairwise overlap counts, which are sufficient for clustering the points."""
        return Overlaps.of(self.columns, self.points)

    def overlap_table(self) -> DataFrame:
        """Return all pairwise overlaps and distances; see :func:`trug.operators.overlaps.overlap_table`."""
        return overlap_table(self.columns, self.points)

    def ones(self) -> list[int]:
        """Count the nonzero entries in each point's vector."""
        num_points = len(self.points)

        def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            total += unpack_bits(to_matrix(batch["bits"]), num_points).sum(
                axis=0, dtype=np.int64
            )

        return sum_over_batches(
            self.columns.select("bits"), add_batch, (num_points,)
        ).tolist()

    def cells(self) -> DataFrame:
        """Return one (``point``, ``name``) row per nonzero entry."""
        point_names = nested_literal(list(self.points), "array<string>")
        return self._positions().select(
            F.get(point_names, "position").alias("point"), "name"
        )

    def sparse(self) -> SparseVectors:
        """Convert to sparse vectors, using the list index of each ``point`` as its ``id``."""
        points_df = point_table(self.columns.sparkSession, self.points).selectExpr(
            "bigint(position) AS id", "point"
        )
        return SparseVectors.from_cells(
            points_df,
            self._positions().selectExpr("bigint(position) AS id", "name AS item"),
        )

    def _positions(self) -> DataFrame:
        words_df = self.columns.select(
            "name", F.posexplode("bits").alias("word", "bits")
        ).filter(F.col("bits") != 0)
        bits_df = words_df.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
        )
        position = (F.col("word") * WORD_BITS + F.col("bit")).alias("position")
        return bits_df.filter(F.bit_get("bits", "bit") == 1).select("name", position)

    def with_distance(self, pairs_df: DataFrame) -> DataFrame:
        """Add the squared distance ``dist2`` to pairs (``point_a``, ``point_b``); it is null for an unlisted point."""
        if len(self.points) > MAX_DENSE_POINTS:
            return self.sparse().with_distance(pairs_df)
        distances_df = F.broadcast(
            self.overlap_table().select("point_a", "point_b", "dist2")
        )
        return pairs_df.join(distances_df, ["point_a", "point_b"], "left").select(
            *pairs_df.columns, "dist2"
        )

    def listing(self) -> DataFrame:
        """Return :meth:`cells` with each point's nonzero count ``ones``. Zero vectors get one row with a null name."""
        vectors = self.checkpointed()
        sizes_df = create_local_df(
            self.columns.sparkSession,
            zip(self.points, vectors.ones()),
            "point string, ones bigint",
        )
        nonzero_df = vectors.cells().join(F.broadcast(sizes_df), "point")
        return nonzero_df.unionByName(
            sizes_df.filter(F.col("ones") == 0), allowMissingColumns=True
        )

    def vector(self, point: str) -> DataFrame:
        """Return one dense vector as (``name``, ``coordinate``) rows, or no rows if the point is not listed."""
        is_listed = point in self.points
        coordinate = has_bit(
            "bits", F.lit(self.points.index(point) if is_listed else 0)
        )
        return self.columns.filter(F.lit(is_listed)).select(
            "name", coordinate.cast("int").alias("coordinate")
        )

    def contains(self, probes_df: DataFrame) -> DataFrame:
        """Add ``present``: whether the probe's ``point`` has a 1 at its ``name``. False if either is unknown."""
        points_df = F.broadcast(point_table(probes_df.sparkSession, self.points))
        joined_df = salted_join(probes_df, self.columns, ["name"], "left").join(
            points_df, "point", "left"
        )
        is_present = F.coalesce(has_bit("bits", F.col("position")), F.lit(False))
        return joined_df.select(*probes_df.columns, is_present.alias("present"))


def vectorize_all_items(baskets: DataFrame) -> ItemVectors | SparseVectors:
    """Build a vector per distinct item, in code point order. Uses sparse vectors above ``MAX_DENSE_POINTS`` items."""
    records = baskets.select(
        F.explode("items").alias("point"), F.col("name").alias("item")
    )
    items_df = checkpointed(records.select("point").dropna().distinct())
    if (collected_items := collect_if_small(items_df, MAX_DENSE_POINTS)) is not None:
        return ItemVectors.from_baskets(
            baskets, sorted(collected_items["point"].to_pylist())
        )
    points_df, _ = with_sorted_index(items_df, ["point"], "id")
    return SparseVectors.from_records(
        points_df, salted_join(records, points_df, ["point"])
    )
