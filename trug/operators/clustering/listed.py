"""Cluster a small number of high-dimensional points.

Point-to-centroid distances can be computed from pairwise overlap counts alone (kernel k-means; Dhillon, Guan and
Kulis, 2004). Spark therefore scans the data once to count overlaps, and the counts are reused for every pass, seed
and choice of k. Each centroid is represented by the set of points it averages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.functions.bits import bitset_cardinality
from trug.operators.clustering.lloyd import Means, Iteration, DistanceCalculator, passes
from trug.operators.clustering.seeding import sample_positions
from trug.operators.overlaps import Overlaps
from trug.operators.summaries import create_local_df
from trug.operators.vectors import ItemVectors

MAX_PASSES = 100
# Relative tolerance for treating costs as equal when comparing runs with different seeds.
COST_TOLERANCE = 1e-9


def _prepare_distances(
    overlaps: Overlaps, centroids: Means
) -> tuple[DistanceCalculator, np.ndarray]:
    """Return a distance calculator and point-centroid dot products. ``centroids.sums`` is a membership matrix."""
    dot_products = overlaps.shared @ centroids.sums.T
    return (
        DistanceCalculator(
            centroids.counts.tolist(),
            (centroids.sums * dot_products.T).sum(axis=1).tolist(),
        ),
        dot_products,
    )


@dataclass(frozen=True)
class ClusterState:
    """The cluster assignments after a k-means pass."""

    overlaps: Overlaps
    last: Iteration[Means]

    @property
    def labels(self) -> np.ndarray:
        """The cluster index of each point."""
        return self.last.members.sums.argmax(axis=0)

    def distances(self, centroids: Means | None = None) -> np.ndarray:
        """Return each point's squared distance to its cluster's centroid, taken from ``centroids`` if given."""
        calculator, dot_products = _prepare_distances(
            self.overlaps, centroids or self.last.centres
        )
        return calculator.distances(
            np.diag(self.overlaps.shared), dot_products, self.labels
        )

    def cost(self, centroids: Means | None = None) -> float:
        """Return the sum of the squared distances from :meth:`distances`."""
        return float(self.distances(centroids).sum())

    def assignment(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each ``point`` and its ``cluster``."""
        return create_local_df(
            spark,
            zip(self.overlaps.points, self.labels.tolist()),
            "point string, cluster int",
        )


def compute_centroids(groups: Sequence[Sequence[int]], num_points: int) -> Means:
    """Return the centroid of each group of point indices."""
    membership = np.zeros((len(groups), num_points), np.int64)
    for cluster, indices in enumerate(groups):
        membership[cluster, list(indices)] = 1
    return Means(membership, membership.sum(axis=1))


def sample_centroids(overlaps: Overlaps, k: int, seed: int) -> Means:
    """Sample ``k`` points as centroids."""
    num_points = len(overlaps.points)
    return compute_centroids(
        [[index] for index in sample_positions(num_points, k, seed)], num_points
    )


def iterate_kmeans(
    overlaps: Overlaps, initial_state: Means | Iteration, max_passes: int = MAX_PASSES
) -> Iterator[ClusterState]:
    """Yield the cluster state after each pass, starting from initial centroids or resuming from a completed pass."""

    def assign_points(centroids: Means) -> Means:
        calculator, dot_products = _prepare_distances(overlaps, centroids)
        membership = (
            calculator.nearest(dot_products)
            == np.arange(len(centroids.counts))[:, None]
        ).astype(np.int64)
        return Means(membership, membership.sum(axis=1))

    return (
        ClusterState(overlaps, iteration)
        for iteration in passes(initial_state, assign_points, max_passes)
    )


def kmeans(
    overlaps: Overlaps, k: int, seed: int, max_passes: int = MAX_PASSES
) -> ClusterState:
    """Run k-means from sampled centroids until assignments stop changing or ``max_passes`` is reached."""
    *_, final_state = iterate_kmeans(
        overlaps, sample_centroids(overlaps, k, seed), max_passes
    )
    return final_state


def cluster_members(assignment_df: DataFrame) -> DataFrame:
    """Return each non-empty ``cluster`` with a sorted array of its ``members``."""
    return assignment_df.groupBy("cluster").agg(
        F.sort_array(F.collect_list("point")).alias("members")
    )


def select_best_seed(runs: dict[int, ClusterState]) -> int:
    """Return the seed of the lowest-cost run, breaking ties by the smallest seed."""
    costs = {seed: state.cost() for seed, state in runs.items()}
    return min(
        seed
        for seed, cost in costs.items()
        if cost <= min(costs.values()) * (1 + COST_TOLERANCE)
    )


def kmedoids(
    spark: SparkSession,
    overlaps: Overlaps,
    k: int,
    seed: int,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Run k-medoids and return each ``point`` with its ``cluster``, medoid (``centre``) and ``dist2`` to that medoid.

    Each pass selects the member with the smallest sum of squared distances within its cluster as the new medoid,
    breaking ties by lowest index. Stops when the medoids no longer change or ``max_passes`` is reached.
    """
    check_at_least("max_passes", max_passes, 1)
    distances = overlaps.distances
    names = overlaps.points
    medoids = sample_positions(len(names), k, seed)
    for _ in range(max_passes):
        labels, previous_medoids = distances[:, medoids].argmin(axis=1), list(medoids)
        for cluster in np.unique(labels):
            members = np.flatnonzero(labels == cluster)
            medoids[cluster] = members[
                distances[np.ix_(members, members)].sum(axis=1).argmin()
            ]
        if medoids == previous_medoids:
            break
    rows = [
        (
            names[point],
            cluster,
            names[medoids[cluster]],
            distances[point, medoids[cluster]],
        )
        for point, cluster in enumerate(labels.tolist())
    ]
    return create_local_df(
        spark, rows, "point string, cluster int, centre string, dist2 bigint"
    )


def cluster_means(vectors: ItemVectors, labels: np.ndarray) -> DataFrame:
    """Compute the non-zero entries of each cluster's mean vector without a shuffle.

    For each ``cluster`` and dimension ``name``, ``members`` is the cluster size and ``coordinate`` is the mean.
    ``holders`` and ``other_holders`` count the points with a 1 in that dimension inside and outside the cluster.
    """
    num_points = len(vectors.points)
    member_indices = [
        np.flatnonzero(labels == cluster) for cluster in range(labels.max() + 1)
    ]
    nonzero_counts = F.array(
        *[bitset_cardinality("bits", num_points, indices) for indices in member_indices]
    )
    cluster_size = F.get(F.lit([len(indices) for indices in member_indices]), "cluster")
    entries_df = vectors.columns.select(
        "*", F.posexplode(nonzero_counts).alias("cluster", "holders")
    )
    return entries_df.filter(F.col("holders") > 0).select(
        "cluster",
        "name",
        cluster_size.alias("members"),
        "holders",
        (F.col("holders") / cluster_size).alias("coordinate"),
        (bitset_cardinality("bits", num_points) - F.col("holders")).alias(
            "other_holders"
        ),
    )


def top_distinctive_dimensions(
    vectors: ItemVectors, labels: np.ndarray, n: int
) -> DataFrame:
    """Return the ``n`` most distinctive dimensions per cluster as ``cluster``, ``rank``, ``name`` and ``score``.

    The score is the dimension's relative frequency inside the cluster minus its relative frequency outside it.
    Only dimensions present in the cluster are ranked. Scores are compared as exact fractions, with ties broken by name.
    """
    num_other_points = F.greatest(len(vectors.points) - F.col("members"), F.lit(1))
    score_numerator = F.col("holders") * num_other_points - F.col(
        "other_holders"
    ) * F.col("members")
    scored_df = cluster_means(vectors, labels).select(
        "cluster",
        "name",
        score_numerator.alias("lead"),
        (score_numerator / (F.col("members") * num_other_points)).alias("score"),
    )
    # Filtering on rank lets Spark limit each partition to n rows per cluster before the shuffle (WindowGroupLimit).
    rank = F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.desc("lead"), "name")
    )
    return (
        scored_df.withColumn("rank", rank)
        .filter(F.col("rank") <= n)
        .select("cluster", "rank", "name", "score")
    )


def cluster_stability(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
    """Compare two assignments, returning ``point``, ``older_cluster``, ``newer_cluster`` and their Jaccard ``overlap``."""
    joined_df = older_df.withColumnRenamed("cluster", "older_cluster").join(
        newer_df.withColumnRenamed("cluster", "newer_cluster"), "point"
    )
    older_size, newer_size, intersection_size = (
        F.count("*").over(Window.partitionBy(*partition_cols))
        for partition_cols in (
            ["older_cluster"],
            ["newer_cluster"],
            ["older_cluster", "newer_cluster"],
        )
    )
    return joined_df.withColumn(
        "overlap", intersection_size / (older_size + newer_size - intersection_size)
    )
