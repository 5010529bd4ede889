"""Mini-batch k-means that gradually decays the weight of older baskets (based on Sculley, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.operators.clustering.baskets import (
    WeightedVectors,
    multi_hot_encode,
    make_nearest_assigner,
    quantize_centroids,
    fit_initial_centroids,
)
from trug.operators.summaries import cached, sum_over_batches

# Clusters with at most this fraction of the total weight are dropped and reinitialized.
MIN_CLUSTER_WEIGHT = 1e-6


@dataclass(frozen=True)
class Cluster:
    """Cluster state: its ID, ``centre``, decayed ``weight`` and cumulative count of assigned ``baskets``."""

    cluster: int
    centre: list[float]
    weight: float = 0.0
    baskets: int = 0

    def absorb(self, sums: np.ndarray, weight: float, count: int) -> "Cluster":
        """Return the cluster updated with ``count`` new baskets, given their total ``weight`` and weighted ``sums``."""
        total = self.weight + weight
        centroid = (
            (np.array(self.centre) * self.weight + sums) / total
            if total > 0
            else np.array(self.centre)
        )
        return Cluster(self.cluster, centroid.tolist(), total, self.baskets + count)


def _weighted_totals(
    baskets: DataFrame, vocabulary: Sequence, model: Sequence[Cluster], weight: Column
) -> np.ndarray:
    """Aggregate baskets by nearest cluster in one pass. Each row holds the weighted sums, total weight and count."""
    assign_nearest = make_nearest_assigner(
        quantize_centroids(np.array([state.centre for state in model]))
    )

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = multi_hot_encode(batch["items"], vocabulary)
        weights = batch["weight"].to_numpy()
        membership = assign_nearest(vectors) == np.arange(len(acc))[:, None]
        acc += membership @ np.column_stack(
            [vectors * weights[:, None], weights, np.ones(len(weights))]
        )

    weighted_df = baskets.select("items", weight.cast("double").alias("weight"))
    return sum_over_batches(
        weighted_df, accumulate, (len(model), len(vocabulary) + 2), np.float64
    )


def update_centroids(
    model: Sequence[Cluster],
    baskets: DataFrame,
    vocabulary: Sequence,
    k: int,
    fading: float,
    seed: int,
    weight: Column | None = None,
) -> list[Cluster]:
    """Multiply cluster weights by the decay factor ``fading``, then update each centroid from its nearest ``baskets``.

    Each basket contributes its own ``weight`` (default 1). Any of the ``k`` clusters that is missing or has
    negligible weight is initialized with a centroid fitted on all the baskets.
    """
    total_weight = sum(state.weight for state in model)
    model = [
        replace(state, weight=state.weight * fading)
        for state in model
        if state.weight > MIN_CLUSTER_WEIGHT * total_weight
    ]
    if missing_ids := sorted(set(range(k)) - {state.cluster for state in model}):
        with cached(
            WeightedVectors.of(baskets, vocabulary).merged().rows
        ) as distinct_df:
            centroids = fit_initial_centroids(
                WeightedVectors(distinct_df, len(vocabulary)), len(missing_ids), seed
            )
        model += map(Cluster, missing_ids, centroids.coordinates.tolist())
    if not model:
        return []
    model.sort(key=lambda state: state.cluster)
    totals = _weighted_totals(
        baskets, vocabulary, model, F.lit(1) if weight is None else weight
    )
    updated = [
        state.absorb(row[:-2], float(row[-2]), round(row[-1]))
        for state, row in zip(model, totals)
    ]
    return [state for state in updated if state.baskets]
