"""Brute-force reference implementations for validating the distributed algorithms."""

import random
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np


def as_set(items: list | None) -> frozenset:
    return frozenset(items or ()) - {None}


def count_all_itemsets(baskets: list) -> Counter:
    """Return the support count of every non-empty itemset that occurs in a basket."""
    sorted_baskets = [sorted(as_set(basket)) for basket in baskets]
    return Counter(
        subset
        for items in sorted_baskets
        for k in range(len(items))
        for subset in combinations(items, k + 1)
    )


def frequent_itemsets(baskets: list, min_count: int | Fraction) -> dict[tuple, int]:
    """Return the support counts of itemsets found in at least ``min_count`` baskets, using depth-first search."""
    support_counts = {}

    def extend_prefix(prefix: tuple, matching_baskets: list[frozenset]) -> None:
        for item, count in Counter(
            item for basket in matching_baskets for item in basket
        ).items():
            if count >= min_count and (not prefix or item > prefix[-1]):
                support_counts[(*prefix, item)] = count
                extend_prefix(
                    (*prefix, item),
                    [basket for basket in matching_baskets if item in basket],
                )

    extend_prefix((), [as_set(basket) for basket in baskets])
    return support_counts


def rules(counts: dict[tuple, int], min_confidence: str) -> list[tuple]:
    """Return association rules that meet ``min_confidence`` as (antecedent, consequent, support count, confidence)."""
    candidates = [
        (tuple(sorted({*items} - {item})), item, count)
        for items, count in counts.items()
        for item in items
    ]
    return [
        (antecedent, consequent, count, count / counts[antecedent])
        for antecedent, consequent, count in candidates
        if antecedent
        and Fraction(count, counts[antecedent]) >= Fraction(min_confidence)
    ]


def to_binary_matrix(sets: list, dimensions: list) -> np.ndarray:
    """Encode each set as a multi-hot row over ``dimensions``."""
    rows = [
        [int(dimension in members) for dimension in dimensions]
        for members in map(as_set, sets)
    ]
    return np.array(rows, np.int64).reshape(len(sets), len(dimensions))


def distances(points: np.ndarray, members: np.ndarray) -> list:
    """Return each point's squared distance to the centroid of ``members``, as exact fractions for integer points."""
    scaled_distances = (
        ((points * len(members) - members.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    return [Fraction(distance) / len(members) ** 2 for distance in scaled_distances]


def squared_distances_to_centroids(points: np.ndarray, labels: list) -> list[float]:
    """Return each point's squared distance to the centroid of its assigned cluster."""
    distances_by_label = {
        label: distances(points, points[[other == label for other in labels]])
        for label in set(labels)
    }
    return [float(distances_by_label[label][i]) for i, label in enumerate(labels)]


@dataclass
class KMeansResult:
    """Final ``labels``, the points defining each centroid (``centres``), and ``(reassigned, cost)`` per iteration."""

    labels: list[int]
    centres: list[np.ndarray]
    log: list[tuple[int, float]]

    @property
    def converged(self) -> bool:
        return self.log[-1][0] == 0


def kmeans_from_centroids(
    points: np.ndarray, initial_centroids: np.ndarray, max_iterations: int
) -> KMeansResult:
    result = KMeansResult(
        [-1] * len(points), [centroid[None, :] for centroid in initial_centroids], []
    )
    while len(result.log) < max_iterations and not (result.log and result.converged):
        sq_dists = list(
            zip(*[distances(points, members) for members in result.centres])
        )
        labels = [row.index(min(row)) for row in sq_dists]
        result.log.append(
            (
                sum(new != old for new, old in zip(labels, result.labels)),
                float(sum(map(min, sq_dists))),
            )
        )
        result.labels = labels
        for cluster in set(labels):
            result.centres[cluster] = points[np.array(labels) == cluster]
    return result


def kmeans(points: np.ndarray, k: int, seed: int, max_iterations: int) -> KMeansResult:
    return kmeans_from_centroids(
        points, np.array(random.Random(seed).sample(list(points), k)), max_iterations
    )
