"""Centroid initialization in a few distributed passes, for use when no specific initial centroids are required.

Candidates are oversampled over several rounds, with probability proportional to each point's squared distance from
the existing candidates (k-means||; Bahmani et al., 2012). This finds even tiny clusters if they are well separated.
Candidate clusters are then merged, lowest cost first (Ward, 1963), and refined with Lloyd iterations.
"""

from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.operators.clustering.lloyd import C, run_lloyd

# Each round samples up to k candidates.
SAMPLING_ROUNDS = 3
REFINEMENT_PASSES = 3


class Points(Protocol[C]):
    """Dataset operations required to initialize centroids of type ``C``."""

    def draw(self, centroids: C | None, count: int, seed: int) -> C:
        """Extend ``centroids`` with up to ``count`` points, sampled by squared distance to the nearest centroid."""

    def around(self, centroids: C) -> C:
        """Assign points to their nearest centroid and return the per-cluster totals."""

    def products(self, centroids: C) -> np.ndarray:
        """Return the Gram matrix (pairwise dot products) of the cluster sum vectors."""

    def united(self, centroids: C, groups: list[list[int]]) -> C:
        """Merge each group of clusters and return the resulting centroids."""


def weighted_sample(
    df: DataFrame, key_col: str, weight: Column, count: int, seed: int
) -> list:
    """Sample up to ``count`` values of the unique ``key_col``, weighted by ``weight`` (Efraimidis and Spirakis, 2006).

    The random values depend only on the keys and the seed, and each task emits at most ``count`` rows.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 12) + 0.5) / 2**52
    ranked_df = df.select(key_col, (weight / -F.log(uniform)).alias("luck")).orderBy(
        F.desc("luck"), key_col
    )
    return [key for key, priority in ranked_df.take(count) if priority > 0]


def merge_clusters_by_cost(
    gram_matrix: np.ndarray, counts: np.ndarray, k: int
) -> list[list[int]]:
    """Merge non-empty clusters into at most ``k`` groups, choosing the lowest-cost pair each time (Ward linkage)."""
    groups = [[cluster] for cluster in np.flatnonzero(counts).tolist()]
    while len(groups) > k:
        membership = np.array(
            [np.isin(np.arange(len(counts)), group) for group in groups], float
        )
        sizes = membership @ counts
        dots = membership @ gram_matrix @ membership.T / np.outer(sizes, sizes)
        merge_costs = (np.diag(dots)[:, None] + np.diag(dots) - 2 * dots) / (
            1 / sizes[:, None] + 1 / sizes
        )
        merge_costs[np.tril_indices(len(groups))] = np.inf
        target_idx, source_idx = divmod(int(merge_costs.argmin()), len(groups))
        groups[target_idx] += groups.pop(source_idx)
    return groups


def init_parallel_centroids(points: Points[C], k: int, seed: int) -> C | None:
    """Initialize at most ``k`` centroids with k-means||, or return ``None`` if there are no points."""
    check_at_least("k", k, 1)
    candidates = points.draw(None, k, seed)
    if len(candidates.counts) == 0:
        return None
    for round_idx in range(1, SAMPLING_ROUNDS):
        candidates = points.draw(candidates, k, seed + round_idx)
    totals = points.around(candidates)
    initial = points.united(
        totals,
        merge_clusters_by_cost(points.products(totals), np.array(totals.counts), k),
    )
    return run_lloyd(initial, points.around, REFINEMENT_PASSES).centres
