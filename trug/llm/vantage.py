"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a small Hamming distance.

Each node routes a fingerprint to its inner or outer child by Hamming distance to a vantage point. By the triangle
inequality, two fingerprints' distances to that point differ by at most the distance between them. If the children
overlap by the search radius, every matching pair shares a child, so the children can be processed independently.

The overlap replicates rows at each level, and a smaller radius replicates fewer. Two fingerprints within ``d`` bits
are within ``d // 2`` on at least one 32-bit half, so one tree is built per half using that smaller radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FULL_MASK = 2**64 - 1
HALF_MASKS = (2**32 - 1, FULL_MASK - (2**32 - 1))
VANTAGE_TRIALS = 4
# Minimum fraction of pairwise comparisons that a split must eliminate.
MIN_SAVING = 0.05
# Nodes with up to LEAF_SIZE fingerprints are searched by brute force. COMPARISONS is the target pair count per batch.
LEAF_SIZE = 256
COMPARISONS = 1 << 20


class Split(NamedTuple):
    """A node split: distances <= ``inner_to`` go to the inner child, and those >= ``outer_from`` to the outer."""

    vantage: int
    mask: int
    inner_to: int
    outer_from: int

    def children(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer children. Fields may be arrays with a value per fingerprint."""
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.mask)
        return distances <= self.inner_to, distances >= self.outer_from


def choose_split(
    fingerprints: np.ndarray, half: int, max_distance: int, rng: np.random.Generator
) -> Split | None:
    """Return the best of several candidate splits, or ``None`` if none eliminates enough comparisons.

    Every candidate keeps the matching pairs of this half's tree together. If the fingerprints are too similar on
    that half, the split falls back to all 64 bits.
    """
    for mask, radius in (
        (HALF_MASKS[half], max_distance // 2),
        (FULL_MASK, max_distance),
    ):
        vantage_points = fingerprints[
            rng.integers(len(fingerprints), size=VANTAGE_TRIALS)
        ]
        distances = np.bitwise_count((vantage_points[:, None] ^ fingerprints) & mask)
        cdf = np.cumsum(
            [np.bincount(row, minlength=65 + radius) for row in distances], axis=1
        ) / len(fingerprints)
        costs = cdf[:, radius:] ** 2 + (1 - cdf[:, :65]) ** 2
        trial, threshold = divmod(int(costs.argmin()), 65)
        if costs[trial, threshold] <= 1 - MIN_SAVING:
            return Split(
                int(vantage_points[trial]), mask, threshold + radius, threshold + 1
            )
    return None


@dataclass(frozen=True)
class ShardForest:
    """The top levels of both trees. Nodes 0 and 1 are the roots, and each leaf is a shard processed by one task.

    The arrays are indexed by node: ``half`` identifies its tree, ``splits`` holds its split parameters, and
    ``inner`` is the index of its inner child (0 for a leaf). The outer child is at ``inner + 1``.
    """

    half: np.ndarray
    splits: np.ndarray
    inner: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, samples_per_shard: int, max_distance: int
    ) -> "ShardForest":
        """Build the forest, splitting nodes with more than ``samples_per_shard`` samples where worthwhile.

        The sample affects only shard balance, not correctness.
        """
        rng = np.random.default_rng(0)
        halves = [0, 1]
        pending = {0: sample, 1: sample}
        splits = []
        inner = []
        for node, half in enumerate(halves):
            fingerprints = pending.pop(node)
            split = (
                choose_split(fingerprints, half, max_distance, rng)
                if len(fingerprints) > samples_per_shard
                else None
            )
            splits.append(split or Split(0, 0, 0, 0))
            inner.append(len(halves) if split else 0)
            for child_mask in split.children(fingerprints) if split else ():
                pending[len(halves)] = fingerprints[child_mask]
                halves.append(half)
        return cls(np.array(halves), np.array(splits, np.uint64), np.array(inner))

    def route(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield fingerprint indices and their shard IDs, one tree level at a time."""
        indices, nodes = np.divmod(
            np.arange(len(HALF_MASKS) * len(fingerprints)), len(HALF_MASKS)
        )
        while len(indices):
            is_leaf = self.inner[nodes] == 0
            yield indices[is_leaf], nodes[is_leaf]
            indices = indices[~is_leaf]
            nodes = nodes[~is_leaf]
            inner_mask, outer_mask = Split(*self.splits[nodes].T).children(
                fingerprints[indices]
            )
            indices = np.concatenate([indices[inner_mask], indices[outer_mask]])
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )


def iter_near_pairs(
    fingerprints: np.ndarray, half: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Build a shard's subtree and yield index pairs within ``max_distance`` as two-row arrays, lower index first.

    The output includes every such pair that is within ``max_distance // 2`` on ``half``. A pair in the overlap of
    two leaves is yielded twice.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        node_fingerprints = fingerprints[indices]
        if len(indices) > LEAF_SIZE and (
            split := choose_split(node_fingerprints, half, max_distance, rng)
        ):
            stack += [
                indices[child_mask] for child_mask in split.children(node_fingerprints)
            ]
            continue
        batch_size = COMPARISONS // max(len(indices), 1) + 1
        for start in range(0, len(indices), batch_size):
            is_match = (
                np.bitwise_count(
                    node_fingerprints[start : start + batch_size, None]
                    ^ node_fingerprints[start:]
                )
                <= max_distance
            )
            pairs = indices[
                start + np.array(np.divmod(np.flatnonzero(is_match), is_match.shape[1]))
            ]
            yield pairs[:, pairs[0] < pairs[1]]
