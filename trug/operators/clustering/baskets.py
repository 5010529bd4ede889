"""Cluster large numbers of baskets as binary vectors over a small item vocabulary.

Identical baskets are deduplicated once into weighted vectors. Each pass then sends the centroids to the executors
and collects per-cluster totals, so baskets are not shuffled again and no assignments are stored between passes.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.arrays import (
    find_vocabulary_indices,
    to_matrix,
    unpack_bits,
    num_words_for_bits,
)
from trug.functions.baskets import distinct_items
from trug.functions.bits import items_to_bitset
from trug.operators.clustering.lloyd import (
    ASSIGNMENT_SCHEMA,
    Means,
    Iteration,
    run_lloyd,
    to_assignment_array,
)
from trug.operators.clustering.seeding import sample_rows
from trug.operators.clustering.spreading import weighted_sample, init_parallel_centroids
from trug.operators.summaries import (
    cached,
    collect_bounded,
    create_local_df,
    sum_over_batches,
)
from trug.workspace import checkpointed

MAX_PASSES = 20
# Distances to centroids whose coordinates are multiples of 1 / QUANTIZATION_SCALE are exact even in floating point.
QUANTIZATION_SCALE = 1 << 16

# Maps each row of a binary matrix to a cluster index.
AssignFn = Callable[[np.ndarray], np.ndarray]


def multi_hot_encode(item_lists: pa.Array, vocabulary: Sequence) -> np.ndarray:
    """Encode item lists as rows of a binary matrix with one column per ``vocabulary`` item."""
    vectors = np.zeros((len(item_lists), len(vocabulary)))
    vectors[find_vocabulary_indices(item_lists, pa.array(vocabulary))] = 1
    return vectors


def centroids_from_items(item_lists: Sequence[Sequence], vocabulary: Sequence) -> Means:
    """Create one centroid from the multi-hot vector of each item list."""
    rows = [
        [item in item_set for item in vocabulary] for item_set in map(set, item_lists)
    ]
    return Means.at(np.array(rows, np.int64).reshape(len(item_lists), len(vocabulary)))


def make_nearest_assigner(centroids: Means) -> AssignFn:
    """Return a function that assigns each vector to its nearest centroid."""
    calculator = centroids.ruler
    sums = centroids.sums.T.astype(float)
    return lambda vectors: calculator.nearest(vectors @ sums)


def group_totals(
    vectors: np.ndarray, weights: np.ndarray, membership: np.ndarray
) -> Means:
    """Compute weighted sums and counts per group. ``membership`` has one row per vector and one column per group."""
    group_weights = membership * weights[:, None].astype(float)
    return Means(
        (group_weights.T @ vectors).astype(np.int64),
        group_weights.sum(axis=0).astype(np.int64),
    )


@dataclass(frozen=True)
class WeightedVectors:
    """Binary vectors of length ``width``, stored in ``rows`` as a bitset (``bits``) and basket count (``weight``)."""

    rows: DataFrame
    width: int

    @classmethod
    def of(cls, baskets_df: DataFrame, vocabulary: Sequence) -> "WeightedVectors":
        """Encode one row per basket without deduplicating, which is suitable for a single pass."""
        encoded_df = baskets_df.select(
            items_to_bitset("items", vocabulary).alias("bits"), F.lit(1).alias("weight")
        )
        return cls(encoded_df, len(vocabulary))

    def merged(self) -> "WeightedVectors":
        """Deduplicate the vectors, summing their weights."""
        return WeightedVectors(
            self.rows.groupBy("bits").agg(F.sum("weight").alias("weight")), self.width
        )

    @contextmanager
    def kept(self) -> Iterator["WeightedVectors"]:
        """Yield the deduplicated vectors, checkpointed and cached for reuse across passes."""
        with cached(checkpointed(self.merged().rows)) as cached_df:
            yield WeightedVectors(cached_df, self.width)

    def totals(
        self, membership_fn: Callable[[np.ndarray], np.ndarray], num_groups: int
    ) -> Means:
        """Compute group totals in one pass. ``membership_fn`` returns a membership matrix; groups may overlap."""
        width = self.width

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            vectors = unpack_bits(to_matrix(batch["bits"]), width).astype(float)
            batch_totals = group_totals(
                vectors, batch["weight"].to_numpy(), membership_fn(vectors)
            )
            acc += np.column_stack([batch_totals.sums, batch_totals.counts])

        total = sum_over_batches(self.rows, accumulate, (num_groups, width + 1))
        return Means(total[:, :width], total[:, width])

    def tally(self, assign_fn: AssignFn, num_clusters: int) -> Means:
        """Assign vectors with ``assign_fn`` and compute per-cluster totals in one pass."""
        return self.totals(
            lambda vectors: assign_fn(vectors)[:, None] == np.arange(num_clusters),
            num_clusters,
        )

    def around(self, centroids: Means) -> Means:
        """Assign vectors to their nearest centroid and compute per-cluster totals in one pass."""
        return (
            self.tally(make_nearest_assigner(centroids), len(centroids.counts))
            if len(centroids.counts)
            else centroids
        )

    def draw(self, centroids: Means | None, num_samples: int, seed: int) -> Means:
        """Return ``centroids`` plus up to ``num_samples`` vectors sampled in one pass.

        The sampling weight is the vector's weight times its squared distance to the nearest existing centroid, if any.
        """
        width = self.width
        sampling_weight = F.col("weight")
        if centroids is not None:
            calculator = centroids.ruler
            sums = centroids.sums.T.astype(float)

            @F.arrow_udf("double")
            def min_squared_distance(bits: pa.Array) -> pa.Array:
                vectors = unpack_bits(to_matrix(bits), width).astype(float)
                dot_products = vectors @ sums
                return pa.array(
                    calculator.distances(
                        vectors.sum(axis=1),
                        dot_products,
                        calculator.nearest(dot_products),
                    )
                )

            sampling_weight *= min_squared_distance("bits")
        samples = weighted_sample(self.rows, "bits", sampling_weight, num_samples, seed)
        points = unpack_bits(
            np.array(samples, np.int64).reshape(
                len(samples), num_words_for_bits(width)
            ),
            width,
        ).astype(np.int64)
        return Means.at(
            points if centroids is None else np.vstack([centroids.sums, points])
        )

    def products(self, means: Means) -> np.ndarray:
        """Return the pairwise dot products (Gram matrix) of the cluster sums."""
        return means.sums.astype(float) @ means.sums.T

    def united(self, means: Means, groups: list[list[int]]) -> Means:
        """Merge each group of clusters and return the combined means."""
        return Means(
            *(
                np.array([values[group].sum(axis=0) for group in groups])
                for values in (means.sums, means.counts)
            )
        )


def quantize_centroids(coordinates: np.ndarray) -> Means:
    """Create centroids by rounding coordinates to the nearest multiple of ``1 / QUANTIZATION_SCALE``."""
    return Means(
        np.rint(coordinates * QUANTIZATION_SCALE).astype(np.int64),
        np.full(len(coordinates), QUANTIZATION_SCALE),
    )


def fit_initial_centroids(vectors: WeightedVectors, k: int, seed: int) -> Means:
    """Compute ``k`` initial centroids in a few passes, capped at the number of distinct vectors."""
    centroids = init_parallel_centroids(vectors, k, seed)
    return quantize_centroids(
        centroids.coordinates if centroids else np.empty((0, vectors.width))
    )


def sample_centroids(
    baskets_df: DataFrame, key_col: str, vocabulary: Sequence, k: int, seed: int
) -> Means:
    """Sample ``k`` baskets as centroids from the table ordered by ``key_col``."""
    sample_df = sample_rows(baskets_df, key_col, k, seed).select(
        "cluster", distinct_items("items").alias("items")
    )
    return centroids_from_items(
        collect_bounded(sample_df, k, "drawn rows")
        .sort_by("cluster")["items"]
        .to_pylist(),
        vocabulary,
    )


def item_group_means(
    baskets_df: DataFrame, vocabulary: Sequence, groups: Sequence[Sequence]
) -> Means:
    """For each item group, compute the mean vector of the baskets that contain any of its items.

    Groups may include out-of-vocabulary items.
    """
    extra_items = sorted({item for group in groups for item in group} - set(vocabulary))
    extended_vocabulary = [*vocabulary, *extra_items]
    group_indicators = centroids_from_items(groups, extended_vocabulary).sums.T.astype(
        float
    )
    totals = WeightedVectors.of(baskets_df, extended_vocabulary).totals(
        lambda vectors: vectors @ group_indicators > 0, len(groups)
    )
    return Means(totals.sums[:, : len(vocabulary)], totals.counts)


def kmeans(
    baskets_df: DataFrame,
    vocabulary: Sequence,
    initial_centroids: Means,
    max_passes: int = MAX_PASSES,
) -> Iteration[Means]:
    """Run k-means from ``initial_centroids`` until assignments stop changing or ``max_passes`` is reached."""
    with WeightedVectors.of(baskets_df, vocabulary).kept() as vectors:
        return run_lloyd(initial_centroids, vectors.around, max_passes)


def summarize_clusters(
    spark: SparkSession, centroids: Means, member_totals: Means
) -> DataFrame:
    """Return each ``cluster`` with its ``centre``, count of ``members`` and ``cost`` relative to that centroid."""
    rows = zip(
        count(),
        centroids.coordinates.tolist(),
        member_totals.counts.tolist(),
        member_totals.costs(centroids),
    )
    return create_local_df(
        spark, rows, "cluster int, centre array<double>, members bigint, cost double"
    )


def assign_clusters(
    baskets_df: DataFrame,
    vocabulary: Sequence,
    centroids: Means,
    assign_fn: AssignFn | None = None,
) -> DataFrame:
    """Replace ``items`` with the assigned ``cluster`` and the squared distance ``dist2`` to its centroid.

    Assigns to the nearest centroid by default. Requires no shuffle and supports streaming DataFrames.
    """
    assign_fn = assign_fn or make_nearest_assigner(centroids)
    calculator = centroids.ruler
    sums = centroids.sums.T.astype(float)

    @F.arrow_udf(ASSIGNMENT_SCHEMA)
    def assign_batch(item_lists: pa.Array) -> pa.Array:
        vectors = multi_hot_encode(item_lists, vocabulary)
        clusters = assign_fn(vectors)
        return to_assignment_array(
            clusters,
            calculator.distances(vectors.sum(axis=1), vectors @ sums, clusters),
        )

    return baskets_df.withColumn("place", assign_batch("items")).select(
        *baskets_df.drop("items").columns, "place.*"
    )
