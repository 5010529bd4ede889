"""Lloyd's algorithm: repeatedly assign each point to its nearest centroid and recompute the centroids.

Ties go to the lowest cluster ID, and an empty cluster keeps its previous centroid. For binary vectors, means are
stored as integer sums and counts, so results are exact and independent of how the data is partitioned.
"""

import logging
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import Generic, Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa

from trug.arguments import check_at_least

logger = logging.getLogger(__name__)

# Floating-point distances within this relative tolerance are compared again using exact integer arithmetic.
NEAR_TIE_TOLERANCE = 1e-12
ASSIGNMENT_SCHEMA = "cluster int, dist2 double"


def to_assignment_array(cluster_ids: np.ndarray, distances: np.ndarray) -> pa.Array:
    """Pack cluster IDs and squared distances into a struct array matching ``ASSIGNMENT_SCHEMA``."""
    return pa.StructArray.from_arrays(
        [cluster_ids.astype(np.int32), distances], ["cluster", "dist2"]
    )


class Centroids(Protocol):
    """Interface for the centroid representations used by Lloyd's algorithm."""

    def or_else(self, fallback: Self) -> Self:
        """Return these centroids, using ``fallback`` for empty clusters."""

    def repeats(self, previous: Self) -> bool:
        """Return whether all cluster assignments are unchanged from the previous iteration."""


C = TypeVar("C", bound=Centroids)


@dataclass(frozen=True)
class Iteration(Generic[C]):
    """Iteration ``number`` (1-based): its input centroids (``assigned_to``) and cluster totals (``members``)."""

    number: int
    assigned_to: C
    members: C
    converged: bool

    @cached_property
    def centres(self) -> C:
        """The updated centroids after this iteration."""
        return self.members.or_else(self.assigned_to)


def passes(
    initial: C | Iteration[C], step_fn: Callable[[C], C], max_passes: int
) -> Iterator[Iteration[C]]:
    """Yield iterations until convergence or ``max_passes``, starting from centroids or a completed iteration.

    ``step_fn`` assigns all points to the given centroids and returns the per-cluster totals.
    """
    check_at_least("max_passes", max_passes, 1)
    state = initial
    if not isinstance(state, Iteration):
        state = Iteration(1, initial, step_fn(initial), converged=False)
        yield state
    while not state.converged and state.number < max_passes:
        totals = step_fn(state.centres)
        state = Iteration(
            state.number + 1, state.centres, totals, totals.repeats(state.members)
        )
        logger.debug(
            "pass %d of at most %d; converged: %s",
            state.number,
            max_passes,
            state.converged,
        )
        yield state


def run_lloyd(initial: C, step_fn: Callable[[C], C], max_passes: int) -> Iteration[C]:
    """Run :func:`passes` to completion and return the final iteration."""
    return deque(passes(initial, step_fn, max_passes), maxlen=1)[0]


@dataclass(frozen=True)
class DistanceCalculator:
    """Computes distances from binary points to centroids using their dot products with each cluster's sum vector.

    ``counts`` holds the cluster sizes and ``norms`` the squared norms of the sum vectors.
    """

    counts: Sequence[int]
    norms: Sequence[int]

    def nearest(self, dots: np.ndarray) -> np.ndarray:
        """Return the nearest cluster for each row of ``dots``, resolving near ties with exact arithmetic."""
        counts = np.array(self.counts, float)
        centroid_norms = np.array(self.norms, float) / counts**2
        cross_terms = dots * (2 / counts)
        scores = centroid_norms - cross_terms
        nearest = scores.argmin(axis=1)
        tolerance = NEAR_TIE_TOLERANCE * (
            centroid_norms.max() + cross_terms.max(initial=0)
        )
        is_near_tie = (
            scores <= np.take_along_axis(scores, nearest[:, None], 1) + tolerance
        ).sum(axis=1) > 1
        if is_near_tie.any():
            sizes = np.array(self.counts, object)
            norms = np.array(self.norms, object)
            scale = (math.lcm(*self.counts) // sizes) ** 2
            exact_scores = norms * scale - dots[is_near_tie].astype(np.int64).astype(
                object
            ) * (2 * sizes * scale)
            nearest[is_near_tie] = exact_scores.argmin(axis=1)
        return nearest

    def distances(
        self, nonzero_counts: np.ndarray, dots: np.ndarray, cluster_ids: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each point to the centroid of its assigned cluster."""
        counts = np.array(self.counts, float)[cluster_ids]
        norms = np.array(self.norms, float)[cluster_ids]
        assigned_dots = dots[np.arange(len(cluster_ids)), cluster_ids]
        return np.maximum(
            (counts**2 * nonzero_counts - 2 * counts * assigned_dots + norms)
            / counts**2,
            0,
        )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Compute the row-wise dot products of two count matrices without integer overflow."""
    fits_int64 = (
        int(left.max(initial=0)) * int(right.max(initial=0)) * left.shape[1] < 2**63
    )
    return (
        (left.astype(np.int64 if fits_int64 else object) * right).sum(axis=1).tolist()
    )


@dataclass(frozen=True)
class Means:
    """Centroids stored as a matrix of ``sums`` (one row per cluster) and the cluster sizes (``counts``)."""

    sums: np.ndarray
    counts: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray) -> Self:
        """Create one centroid at each of the given points."""
        return cls(points, np.ones(len(points), np.int64))

    @property
    def coordinates(self) -> np.ndarray:
        """The centroid coordinates, with zeros for empty clusters."""
        return self.sums / np.maximum(self.counts, 1)[:, None]

    @cached_property
    def ruler(self) -> DistanceCalculator:
        """The calculator that tasks use to turn dot products into distances to these centroids."""
        return DistanceCalculator(
            self.counts.tolist(), _rowwise_dot(self.sums, self.sums)
        )

    def take(self, cluster_ids: Sequence[int]) -> "Means":
        """Select the centroids for ``cluster_ids``, in the given order."""
        return Means(self.sums[list(cluster_ids)], self.counts[list(cluster_ids)])

    def or_else(self, fallback: "Means") -> "Means":
        """Return these centroids, using ``fallback`` for empty clusters."""
        empty = self.counts == 0
        return Means(
            np.where(empty[:, None], fallback.sums, self.sums),
            np.where(empty, fallback.counts, self.counts),
        )

    def repeats(self, previous: "Means") -> bool:
        """Return whether all cluster assignments are unchanged, by comparing only the totals.

        Equal totals imply equal cost, so a point could only have been reassigned on a tie, and therefore only to
        a lower cluster ID. That would have changed the counts.
        """
        return np.array_equal(self.counts, previous.counts) and np.array_equal(
            self.sums, previous.sums
        )

    def costs(self, centroids: "Means") -> list[float]:
        """Return each cluster's sum of squared distances to its entry in ``centroids``. Assumes binary points."""
        terms = zip(
            self.sums.sum(axis=1).tolist(),
            self.counts.tolist(),
            _rowwise_dot(self.sums, centroids.sums),
            centroids.ruler.counts,
            centroids.ruler.norms,
        )
        return [
            (
                float(nonzero_count + Fraction(count * norm - 2 * size * dot, size**2))
                if count
                else 0.0
            )
            for nonzero_count, count, dot, size, norm in terms
        ]
