"""Exact k-means for large, high-dimensional sparse datasets, using the same execution plan at every scale.

Dimensions fall into three groups. The most frequent few cover most cells, and only their centroid rows are sent
to the tasks. Dimensions unique to one point are equivalent and collapse into one weighted dimension for that point.
The rest are joined to the centroid table, with their cells cached and pre-partitioned on the executors.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import list_sizes, to_matrix
from trug.operators.clustering.lloyd import (
    ASSIGNMENT_SCHEMA,
    DistanceCalculator,
    passes,
    to_assignment_array,
)
from trug.operators.clustering.seeding import sample_rows
from trug.operators.clustering.sparse import (
    CellJoin,
    SparseMeans,
    SparseVectors,
    cluster_sizes,
    per_cluster_array,
)
from trug.operators.clustering.spreading import weighted_sample, init_parallel_centroids
from trug.operators.summaries import (
    cached,
    nested_literal,
    create_local_df,
    sum_over_batches,
)
from trug.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    checkpointed,
    release,
    session_settings,
    get_shuffle_partitions,
)

MAX_PASSES = 20
# Frequent dimensions have indices below this value. The value itself is a zero-weight sentinel dimension added to
# every point to compute cluster sizes.
COMMON = 1024
# Table partitioning already determines each iteration's query plan, so further optimization only adds latency.
ITERATION_SPARK_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    "spark.sql.ui.explainMode": "simple",
}
# With AQE disabled, Spark does not coalesce small partitions, so cap the partition count using this minimum size.
MIN_PARTITION_CELLS = 100_000
# Every task reports to the driver on every iteration, so add another partition per core only for this many cells.
TARGET_CELLS_PER_PARTITION = 1_000_000


def _partition_count(num_cells: int, num_cores: int, max_partitions: int) -> int:
    """Choose enough partitions to use the available cores, adding more only to limit partition size."""
    partitions_per_core = num_cells // (num_cores * TARGET_CELLS_PER_PARTITION) + 1
    return min(
        num_cells // MIN_PARTITION_CELLS + 1,
        num_cores * partitions_per_core,
        max_partitions,
    )


@dataclass(frozen=True)
class ClusteringResult:
    """The ``assignment`` (``id``, ``cluster``, ``dist2`` to the final centroid) and convergence details of a run."""

    assignment: DataFrame
    passes: int
    converged: bool


@dataclass(frozen=True)
class _Centres:
    """Centroids as a ``table`` of each dimension (``item``), its ``weight`` and per-cluster counts (``holders``).

    ``common`` is a local copy of the frequent dimensions' counts; ``norms`` holds the sum vectors' squared norms.
    """

    table: DataFrame
    common: np.ndarray
    counts: list[int]
    norms: list[int]

    @classmethod
    def of(cls, totals_df: DataFrame, num_clusters: int) -> "_Centres":
        """Checkpoint ``totals_df`` and collect the norms and frequent dimensions as a single row of bounded size.

        Observing the write would save a job, but every task would send back a copy of the whole aggregation.
        """
        norm_template = "coalesce(sum(cast(holders[{0}] * weight AS decimal(18,0)) * holders[{0}]), 0)"
        norms = per_cluster_array(norm_template, num_clusters, "decimal(38,0)").alias(
            "norms"
        )
        common = F.expr(
            f"collect_list(if(item BETWEEN 0 AND {COMMON}, struct(item, holders), NULL))"
        ).alias("common")
        totals_df = checkpointed(totals_df)
        [(summary_json,)] = totals_df.agg(
            F.to_json(F.struct(norms, common)).alias("json")
        ).collect()
        summary = json.loads(summary_json)
        item_counts = np.zeros((COMMON + 1, num_clusters), np.int64)
        for row in summary["common"]:
            item_counts[row["item"]] = row["holders"]
        return cls(
            totals_df,
            item_counts[:COMMON],
            item_counts[COMMON].tolist(),
            summary["norms"],
        )

    def plus(self, other_df: DataFrame, num_clusters: int) -> "_Centres":
        """Return the sum of these totals and ``other_df``, whose ``holders`` arrays may be longer."""
        summed_counts = per_cluster_array(
            "sum(coalesce(get(holders, {0}), 0))", num_clusters
        ).alias("holders")
        grouped = self.table.union(other_df).groupBy("item")
        return _Centres.of(
            grouped.agg(F.max("weight").alias("weight"), summed_counts), num_clusters
        )

    def or_else(self, fallback: "_Centres") -> "_Centres":
        """Return these centroids, using ``fallback`` for empty clusters."""
        if all(self.counts):
            return self
        empty_mask = F.lit([int(count == 0) for count in self.counts])
        fallback_df = fallback.table.withColumn(
            "holders", F.zip_with("holders", empty_mask, lambda x, mask: x * mask)
        )
        return self.plus(fallback_df, len(self.counts))

    def repeats(self, previous: "_Centres") -> bool:
        """Return whether the totals, and therefore all assignments, are unchanged from the previous iteration."""
        stats_match = (self.counts, self.norms) == (previous.counts, previous.norms)
        return (
            stats_match
            and self.table.join(
                previous.table, ["item", "holders"], "left_anti"
            ).isEmpty()
        )


@dataclass(frozen=True)
class _Layout:
    """Sparse points prepared for k-means iterations; see :class:`trug.operators.clustering.spreading.Points`.

    ``points`` has ``id``, the non-zero count (``ones``) and the frequent dimensions (``common``). ``cells`` (``id``,
    ``item``, ``weight``) is partitioned by point, and its ``rare`` subset is also partitioned by dimension.
    """

    points: DataFrame
    cells: CellJoin
    rare: CellJoin

    @classmethod
    @contextmanager
    def of(cls, vectors: SparseVectors) -> Iterator["_Layout"]:
        """Index the dimensions, collapse those unique to a point, and cache the three tables within the context."""
        ids = vectors.points.select("id")
        dimensions = checkpointed(
            vectors.cells.groupBy("item")
            .count()
            .withColumn("number", F.monotonically_increasing_id() + COMMON + 1)
        )
        top_dims = (
            dimensions.filter(F.col("count") > 1)
            .orderBy(F.desc("count"), "item")
            .select("number")
            .take(COMMON)
        )
        ranks = create_local_df(
            ids.sparkSession,
            enumerate(row[0] for row in top_dims),
            "place bigint, number bigint",
        )
        dimensions = dimensions.join(F.broadcast(ranks), "number", "left").select(
            "item",
            F.coalesce("place", "number").alias("number"),
            (F.col("count") > 1).alias("shared"),
        )
        collapsed = (
            vectors.cells_with_items(dimensions)
            .groupBy("id", F.when(F.col("shared"), F.col("number")))
            .agg(F.min("number").alias("item"), F.count("*").alias("weight"))
        )
        cells = checkpointed(
            collapsed.select("id", "item", "weight").union(
                ids.select("id", F.lit(COMMON), F.lit(0))
            )
        )
        item = F.col("item")
        points = cells.groupBy("id").agg(
            F.sum("weight").alias("ones"),
            F.collect_list(F.when(item < COMMON, item.cast("short"))).alias("common"),
            F.bool_or(item == COMMON).alias("registered"),
        )
        by_point = CellJoin(cells, "id")
        by_item = CellJoin(cells.filter(item > COMMON).drop("weight"), "item")
        num_cores = ids.sparkSession.sparkContext.defaultParallelism
        num_partitions = _partition_count(
            cells.count(), num_cores, get_shuffle_partitions(cells)
        )
        with (
            session_settings(
                ids.sparkSession,
                ITERATION_SPARK_CONF | {SHUFFLE_PARTITIONS_KEY: num_partitions},
            ),
            cached(
                points.filter("registered")
                .drop("registered")
                .sortWithinPartitions("id")
            ) as points,
            by_point.kept() as by_point,
            by_item.kept() as by_item,
        ):
            yield cls(points, by_point, by_item)
        release(cells)

    def totals(self, labels: DataFrame, num_clusters: int) -> DataFrame:
        """Build the centroid table for the assignments in ``labels`` (``id``, ``cluster``)."""
        counts = per_cluster_array("count_if(cluster = {0})", num_clusters).alias(
            "holders"
        )
        return (
            self.cells(labels.select("id", "cluster"))
            .groupBy("item")
            .agg(F.max("weight").alias("weight"), counts)
        )

    def placed(self, centroids: _Centres, labels: DataFrame | None = None) -> DataFrame:
        """Return each point's ``id``, ``cluster`` and ``dist2``, using ``labels`` if given or the nearest centroid."""
        common = centroids.common
        calculator = DistanceCalculator(centroids.counts, centroids.norms)

        @F.arrow_udf(ASSIGNMENT_SCHEMA)
        def assign(
            nonzero_counts: pa.Array,
            common_dims: pa.Array,
            rare_dots: pa.Array,
            assigned: pa.Array,
        ) -> pa.Array:
            dots = np.zeros((len(nonzero_counts), common.shape[1]), np.int64)
            sizes = list_sizes(common_dims)
            dots[list_sizes(rare_dots) > 0] = (
                rare_dots.flatten().to_numpy().reshape(-1, common.shape[1])
            )
            offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
            dots[sizes > 0] += np.add.reduceat(
                common[common_dims.flatten().to_numpy()], offsets
            )
            cluster_ids = (
                calculator.nearest(dots) if assigned.null_count else assigned.to_numpy()
            )
            return to_assignment_array(
                cluster_ids,
                calculator.distances(nonzero_counts.to_numpy(), dots, cluster_ids),
            )

        dots = per_cluster_array(
            "sum(weight * holders[{0}])", len(centroids.counts)
        ).alias("dots")
        points = self.points.join(
            self.rare(centroids.table).groupBy("id").agg(dots), "id", "left"
        )
        points = (
            points.join(labels, "id")
            if labels
            else points.withColumn("cluster", F.lit(None).cast("int"))
        )
        return points.select(
            "id", assign("ones", "common", "dots", "cluster").alias("place")
        ).select("id", "place.*")

    def around(self, centroids: _Centres) -> _Centres:
        """Run one iteration: assign points to their nearest centroid and return the per-cluster totals."""
        num_clusters = len(centroids.counts)
        return _Centres.of(
            self.totals(self.placed(centroids), num_clusters), num_clusters
        )

    def draw(self, centroids: _Centres | None, count: int, seed: int) -> _Centres:
        """Extend ``centroids`` with up to ``count`` points, sampled by squared distance to the nearest centroid."""
        df = (
            self.placed(centroids)
            if centroids
            else self.points.withColumn("dist2", F.lit(1))
        )
        ids = weighted_sample(df, "id", F.col("dist2"), count, seed)
        offset = len(centroids.counts) if centroids else 0
        position = F.array_position(F.lit(ids), F.col("id"))
        labels = self.points.filter(position > 0).withColumn(
            "cluster", position + offset - 1
        )
        return (centroids.plus if centroids else _Centres.of)(
            self.totals(labels, offset + len(ids)), offset + len(ids)
        )

    def products(self, centroids: _Centres) -> np.ndarray:
        """Return the Gram matrix (pairwise dot products) of the cluster sum vectors."""

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            item_counts = to_matrix(batch["holders"]).astype(float)
            acc += (item_counts.T * batch["weight"].to_numpy()) @ item_counts

        return sum_over_batches(
            centroids.table, accumulate, (len(centroids.counts),) * 2, np.float64
        )

    def united(self, centroids: _Centres, groups: list[list[int]]) -> _Centres:
        """Merge each group of clusters and return the resulting centroids."""
        merged_counts = F.array(
            *[sum(F.col("holders")[cluster] for cluster in group) for group in groups]
        )
        return _Centres.of(
            centroids.table.withColumn("holders", merged_counts), len(groups)
        )


def kmeans_from_seeds(
    vectors: SparseVectors, seeds: DataFrame, k: int, max_passes: int = MAX_PASSES
) -> ClusteringResult:
    """Run k-means from the ``k`` points in ``seeds`` (``id``, ``cluster``) until convergence or ``max_passes``."""
    with _Layout.of(vectors) as layout:
        checkpoints = []
        for state in passes(
            _Centres.of(layout.totals(seeds, k), k), layout.around, max_passes
        ):
            release(
                *[
                    table
                    for table in checkpoints
                    if table is not state.assigned_to.table
                ]
            )
            checkpoints = [state.assigned_to.table, state.members.table]
        assignment = checkpointed(
            layout.placed(state.centres, layout.placed(state.assigned_to).drop("dist2"))
        )
        release(*checkpoints, state.centres.table)
    return ClusteringResult(assignment, state.number, state.converged)


def kmeans(
    vectors: SparseVectors, k: int, seed: int, max_passes: int = MAX_PASSES
) -> ClusteringResult:
    """Run k-means with ``k`` initial centroids sampled from the points ordered by ``id``."""
    return kmeans_from_seeds(
        vectors, sample_rows(vectors.points.select("id"), "id", k, seed), k, max_passes
    )


def fit_centroids(vectors: SparseVectors, k: int, seed: int) -> SparseMeans:
    """Fit centroids for at most ``k`` non-empty clusters over all dimensions, using k-means|| initialization."""
    with _Layout.of(vectors) as layout:
        centroids = init_parallel_centroids(layout, k, seed)
        labels = checkpointed(
            layout.placed(centroids)
            if centroids
            else layout.points.withColumn("cluster", F.lit(0))
        )
    sizes = cluster_sizes(labels, k)
    reindexed_id = F.get(
        nested_literal((np.cumsum(np.sign(sizes)) - 1).tolist(), "array<int>"),
        "cluster",
    )
    return vectors.means(
        labels.withColumn("cluster", reindexed_id), [size for size in sizes if size]
    )
