"""Centroid and distance computations for large sets of high-dimensional sparse binary vectors.

Points and centroids are both stored as DataFrames with one row per non-zero entry. Joins between them are salted
to handle skew from dense points and frequent dimensions. Only a few values per cluster are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import to_matrix
from trug.operators.clustering.lloyd import DistanceCalculator
from trug.operators.skew import Spread, salted_join
from trug.operators.summaries import cached, collect_bounded
from trug.workspace import checkpointed


def per_cluster_array(
    template: str, num_clusters: int, element_type: str = "bigint"
) -> Column:
    """Build an array column by substituting each cluster ID for ``{0}`` in the SQL expression ``template``."""
    return F.expr(
        f"array({', '.join(map(template.format, range(num_clusters)))})"
    ).cast(f"array<{element_type}>")


def _cluster_value(values: Sequence[int]) -> Column:
    """Look up the value for each row's ``cluster``, as a double."""
    return F.get(
        F.lit([float(value) for value in values]).cast("array<double>"), "cluster"
    )


@dataclass(frozen=True)
class SparseMeans:
    """Centroids stored as cluster sizes (``counts``) and a ``table`` of per-cluster ``item`` counts (``holders``).

    ``norms`` holds each cluster's sum of squared item counts.
    """

    table: DataFrame
    counts: list[int]
    norms: list[int]

    @classmethod
    def of(cls, totals_df: DataFrame, counts: list[int]) -> "SparseMeans":
        """Checkpoint ``totals_df`` and compute each cluster's squared norm."""
        totals_df = checkpointed(totals_df)
        norm_template = (
            "coalesce(sum(cast(holders[{0}] AS decimal(18,0)) * holders[{0}]), 0)"
        )
        (norms,) = (
            totals_df.groupBy()
            .agg(per_cluster_array(norm_template, len(counts), "decimal(38,0)"))
            .first()
        )
        return cls(totals_df, counts, [int(norm) for norm in norms])

    @property
    def ruler(self) -> DistanceCalculator:
        """The calculator that tasks use to turn dot products into distances to these centroids."""
        return DistanceCalculator(self.counts, self.norms)

    def distance(self) -> Column:
        """Return each row's squared distance to its ``cluster`` centroid, computed from ``ones`` and ``dots``."""
        size = _cluster_value(self.counts)
        dot = F.get("dots", "cluster")
        scaled_distance = (
            size * size * F.col("ones") - 2 * size * dot + _cluster_value(self.norms)
        )
        return F.greatest(scaled_distance / (size * size), F.lit(0.0))


@dataclass(frozen=True)
class CellJoin:
    """Skew-aware join of ``cells`` to lookup tables that are unique on the join ``key``."""

    cells: DataFrame
    key: str
    known_spread: Spread | None = None

    @cached_property
    def spread(self) -> Spread:
        """The hot keys, detected on first access."""
        return self.known_spread or Spread.of(self.cells, [self.key])

    def __call__(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        return self.spread.join(self.cells, lookup_df, how)

    @contextmanager
    def kept(self) -> Iterator["CellJoin"]:
        """Cache the cells partitioned by the join key, so repeated joins shuffle only the other side."""
        with cached(self.spread.arranged(self.cells)) as cells:
            cells.count()
            yield CellJoin(cells, self.key, self.spread)


@dataclass(frozen=True)
class SparseVectors:
    """Binary vectors, one per row of ``points`` (unique ``id``); ``cells`` (``id``, ``item``) lists the non-zeros."""

    points: DataFrame
    cells: DataFrame
    cells_with_points: CellJoin
    cells_with_items: CellJoin

    @classmethod
    def from_cells(cls, points: DataFrame, cells: DataFrame) -> "SparseVectors":
        """Checkpoint distinct, non-null cells and build vectors from them. Cells of unknown points are ignored."""
        cells = checkpointed(cells)
        return cls(points, cells, CellJoin(cells, "id"), CellJoin(cells, "item"))

    @classmethod
    def from_records(cls, points: DataFrame, records: DataFrame) -> "SparseVectors":
        """Build vectors from records, dropping duplicates and nulls. Points with no records become zero vectors."""
        return cls.from_cells(points, records.select("id", "item").dropna().distinct())

    def means(self, labels: DataFrame, counts: list[int]) -> SparseMeans:
        """Compute centroids from ``labels`` (``id``, ``cluster``) and the cluster sizes in ``counts``."""
        item_counts = per_cluster_array("count_if(cluster = {0})", len(counts)).alias(
            "holders"
        )
        labelled_cells = self.cells_with_points(labels.select("id", "cluster"))
        return SparseMeans.of(labelled_cells.groupBy("item").agg(item_counts), counts)

    def measured(self, points: DataFrame, centroids: SparseMeans) -> DataFrame:
        """Add each point's non-zero count (``ones``) and dot products with the cluster sum vectors (``dots``)."""
        k = len(centroids.counts)
        stats_df = (
            self.cells_with_items(centroids.table, "left")
            .groupBy("id")
            .agg(
                F.count("*").alias("ones"),
                per_cluster_array("sum(holders[{0}])", k).alias("dots"),
            )
        )
        filled_cols = {
            "ones": F.coalesce("ones", F.lit(0)),
            "dots": per_cluster_array("coalesce(dots[{0}], 0)", k),
        }
        return points.join(stats_df, "id", "left").withColumns(filled_cols)

    def with_distance(self, pairs: DataFrame) -> DataFrame:
        """Add ``dist2`` to pairs (``point_a``, ``point_b``) of ``point`` keys; null if either point is unknown.

        Each distinct pair is computed once, by probing the larger vector with the cells of the smaller one.
        """
        pair_cols = ["point_a", "point_b"]
        sizes = self.points.join(self.cells.groupBy("id").count(), "id", "left")
        sizes = checkpointed(
            sizes.select("point", F.struct(F.zeroifnull("count").alias("ones"), "id"))
        )
        keys_df = pairs.select(pair_cols).distinct()
        for side in "ab":
            keys_df = salted_join(
                checkpointed(keys_df),
                sizes.toDF(f"point_{side}", side),
                [f"point_{side}"],
            )
        keys_df = checkpointed(
            keys_df.withColumns(
                {"id": F.least("a", "b")["id"], "other": F.greatest("a", "b")["id"]}
            )
        )
        probes = self.cells_with_points(keys_df.select("id", "other").distinct())
        matches = probes.join(
            self.cells.withColumnRenamed("id", "other"), ["other", "item"]
        )
        distances = keys_df.join(
            matches.groupBy("id", "other").count(), ["id", "other"], "left"
        ).select(
            *pair_cols,
            (F.col("a.ones") + F.col("b.ones") - 2 * F.zeroifnull("count")).alias(
                "dist2"
            ),
        )
        return salted_join(pairs, distances, pair_cols, "left").select(
            *pairs.columns, "dist2"
        )


def cluster_sizes(labels: DataFrame, num_clusters: int) -> list[int]:
    """Return the row count for each ``cluster`` ID."""
    sizes = collect_bounded(
        labels.groupBy("cluster").count(), num_clusters, "clusters"
    ).to_pydict()
    size_by_cluster = dict(zip(sizes["cluster"], sizes["count"]))
    return [size_by_cluster.get(cluster, 0) for cluster in range(num_clusters)]


def assign_nearest_centroids(
    vectors: SparseVectors, centroids: SparseMeans
) -> DataFrame:
    """Return each point's ``id`` and nearest ``cluster``."""
    calculator = centroids.ruler

    @F.arrow_udf("int")
    def find_nearest(dots: pa.Array) -> pa.Array:
        return pa.array(calculator.nearest(to_matrix(dots)), pa.int32())

    return vectors.measured(vectors.points.select("id"), centroids).select(
        "id", find_nearest("dots").alias("cluster")
    )


def distances_to_own_mean(
    vectors: SparseVectors, labels: DataFrame, num_clusters: int
) -> DataFrame:
    """Add each point's squared distance to its cluster centroid (``dist2``) to ``labels`` (``id``, ``cluster``)."""
    labels = checkpointed(labels.select("id", "cluster"))
    centroids = vectors.means(labels, cluster_sizes(labels, num_clusters))
    return vectors.measured(labels, centroids).select(
        "id", "cluster", centroids.distance().alias("dist2")
    )
