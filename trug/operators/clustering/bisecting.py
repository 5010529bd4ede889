"""Bisecting k-means (Steinbach, Karypis and Kumar, 2000): divisive hierarchical clustering of baskets.

Candidate splits for all leaves are evaluated together, so the number of passes scales with tree depth, not leaf count.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.operators.clustering.baskets import (
    WeightedVectors,
    assign_clusters,
    make_nearest_assigner,
)
from trug.operators.clustering.lloyd import Means

PASSES_PER_LEVEL = 3


@dataclass(frozen=True)
class BisectingTree:
    """A binary tree mapping each internal node's path to the two centroids that route vectors to branch 0 or 1."""

    splits: dict[str, Means]

    @property
    def leaves(self) -> list[str]:
        """The leaf paths in ascending order."""
        return sorted(
            {"", *(path + branch for path in self.splits for branch in "01")}
            - self.splits.keys()
        )

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf as an index into :attr:`leaves`."""
        rows_by_path = {"": np.arange(len(vectors))}
        for path in sorted(self.splits):
            branches = make_nearest_assigner(self.splits[path])(
                vectors[rows_by_path[path]]
            )
            rows_by_path[path + "0"], rows_by_path[path + "1"] = (
                rows_by_path[path][branches == 0],
                rows_by_path[path][branches == 1],
            )
        leaf_indices = np.zeros(len(vectors), np.int64)
        for leaf_index, path in enumerate(self.leaves):
            leaf_indices[rows_by_path[path]] = leaf_index
        return leaf_indices


def _total_cost(totals: Means) -> float:
    return sum(totals.costs(totals))


def _initial_split(leaf: Means) -> Means:
    """Return two centroids that split a leaf on the item with frequency closest to 50%, so neither child is empty."""
    centroids = leaf.take([0, 0])
    centroids.sums[:, np.abs(2 * leaf.sums[0] - leaf.counts[0]).argmin()] = [
        0,
        leaf.counts[0],
    ]
    return centroids


def _try_splits(
    vectors: WeightedVectors, tree: BisectingTree, leaves: dict[str, Means], passes: int
) -> tuple[BisectingTree, dict[str, Means]]:
    """Run 2-means within all given leaves at once, and return the candidate tree and each leaf's child totals."""
    children = {path: _initial_split(totals) for path, totals in leaves.items()}
    for _ in range(passes):
        candidate_tree = BisectingTree(tree.splits | children)
        leaf_totals = vectors.tally(candidate_tree.route, len(candidate_tree.leaves))
        children = {
            path: leaf_totals.take(
                [candidate_tree.leaves.index(path + branch) for branch in "01"]
            )
            for path in leaves
        }
    return candidate_tree, children


def _build_tree(
    vectors: WeightedVectors, k: int, passes: int
) -> tuple[BisectingTree, Means]:
    """Build a tree with up to ``k`` leaves and return it with the vector totals for each leaf."""
    tree = BisectingTree({})
    totals = {"": vectors.tally(tree.route, 1)}
    while len(tree.leaves) < k:
        splittable_leaves = {
            path: totals[path] for path in tree.leaves if _total_cost(totals[path]) > 0
        }
        if not splittable_leaves:
            break
        candidate_tree, children = _try_splits(vectors, tree, splittable_leaves, passes)
        gains = {
            path: _total_cost(totals[path]) - _total_cost(children[path])
            for path in splittable_leaves
        }
        best_paths = heapq.nlargest(k - len(tree.leaves), gains, key=gains.get)
        tree = BisectingTree(
            tree.splits | {path: candidate_tree.splits[path] for path in best_paths}
        )
        totals |= {
            f"{path}{branch}": children[path].take([branch])
            for path in best_paths
            for branch in (0, 1)
        }
    leaves = [totals[path] for path in tree.leaves]
    return tree, Means(
        np.vstack([leaf.sums for leaf in leaves]),
        np.hstack([leaf.counts for leaf in leaves]),
    )


def bisecting_kmeans(
    baskets_df: DataFrame, vocabulary: Sequence, k: int, passes: int = PASSES_PER_LEVEL
) -> DataFrame:
    """Cluster baskets, replacing ``items`` with the root-to-leaf ``leaf_path`` and ``dist2`` to the leaf's centroid.

    The tree has ``k`` non-empty leaves, or one per distinct vector if there are fewer. When splitting every leaf
    would exceed ``k``, the splits with the largest cost reduction are chosen.
    """
    check_at_least("k", k, 1)
    check_at_least("passes", passes, 1)
    with WeightedVectors.of(baskets_df, vocabulary).kept() as vectors:
        tree, centroids = _build_tree(vectors, k, passes)
    assigned_df = assign_clusters(
        baskets_df, vocabulary, centroids, tree.route
    ).withColumnRenamed("cluster", "leaf_path")
    return assigned_df.withColumn("leaf_path", F.get(F.lit(tree.leaves), "leaf_path"))
