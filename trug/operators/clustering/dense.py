"""Seeded k-means on real-valued vectors, held in an array column ``vector``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import to_matrix
from trug.operators.clustering.lloyd import (
    ASSIGNMENT_SCHEMA,
    Means,
    run_lloyd,
    to_assignment_array,
)
from trug.operators.clustering.seeding import sample_rows
from trug.operators.summaries import cached, collect_bounded, sum_over_batches

MAX_PASSES = 20
# Distances that a matrix product puts closer than this, relatively, are measured again directly.
NEAR_TIE_TOLERANCE = 1e-9


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """The rows whose vector is all finite numbers and has the commonest such length (the shorter on a tie)."""
    rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    # NaN is the greatest of all doubles, and looking for an absent value gives null if an element is null.
    finite = rows.filter(
        (F.array_max("vector") < float("inf"))
        & ~F.array_contains("vector", float("-inf"))
    )
    lengths = finite.groupBy(F.size("vector").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), "length").first()
    return finite.filter(F.size("vector") == (commonest["length"] if commonest else 0))


def kmeans(
    points: DataFrame, key: str, k: int, seed: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Each point's ``key``, ``cluster`` and ``dist2`` to its cluster's final mean.

    The vectors must be finite and equally long; see :func:`usable_vectors`. Centres start at ``k`` points
    drawn in the order of ``key``. A pass sends the centres to the tasks and gets back their totals.
    """
    with cached(points.select(key, F.col("vector").cast("array<double>"))) as kept:
        drawn = collect_bounded(
            sample_rows(kept, key, k, seed), k, "drawn rows"
        ).sort_by("cluster")
        fit = run_lloyd(
            Means.at(to_matrix(drawn["vector"].combine_chunks())),
            _ClusterAggregator(kept),
            max_passes,
        )
    assigned_to = fit.assigned_to.coordinates
    means = fit.centres.coordinates

    @F.arrow_udf(ASSIGNMENT_SCHEMA)
    def place(lists: pa.Array) -> pa.Array:
        vectors = to_matrix(lists)
        clusters = _nearest_centroids(vectors, assigned_to)
        return to_assignment_array(
            clusters, np.square(vectors - means[clusters]).sum(axis=1)
        )

    return kept.select(key, place("vector").alias("place")).select(key, "place.*")


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A matrix product settles most vectors. It may treat equal rows unequally, so it settles no close call."""
    lengths = np.square(centres).sum(axis=1)
    scores = lengths - 2 * (vectors @ centres.T)
    doubt = NEAR_TIE_TOLERANCE * (np.square(vectors).sum(axis=1) + lengths.max())
    close = (scores <= (scores.min(axis=1) + doubt)[:, None]).sum(axis=1) > 1
    scores[close] = np.column_stack(
        [np.square(vectors[close] - centre).sum(axis=1) for centre in centres]
    )
    return scores.argmin(axis=1)


@dataclass(frozen=True)
class _ClusterTotals(Means):
    """Floating-point sums vary with the order of addition, so these totals count the points that ``moved``."""

    moved: int

    def repeats(self, earlier: Means) -> bool:
        return self.moved == 0


@dataclass
class _ClusterAggregator:
    """Makes one pass per call. The ``earlier`` centres tell each point's earlier cluster, so none is stored."""

    points: DataFrame
    earlier: np.ndarray | None = None

    def __call__(self, centres: Means) -> _ClusterTotals:
        now, earlier = centres.coordinates, self.earlier
        self.earlier = now

        def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
            vectors = to_matrix(batch["vector"])
            clusters = _nearest_centroids(vectors, now)
            moved = clusters != (
                -1 if earlier is None else _nearest_centroids(vectors, earlier)
            )
            belongs = (clusters == np.arange(len(now))[:, None]).astype(float)
            total += np.column_stack(
                [belongs @ vectors, belongs.sum(axis=1), belongs @ moved]
            )

        total = sum_over_batches(
            self.points, add, (len(now), now.shape[1] + 2), np.float64
        )
        return _ClusterTotals(
            total[:, :-2], total[:, -2].astype(np.int64), int(total[:, -1].sum())
        )
