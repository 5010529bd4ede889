"""Jobs that cluster items by basket membership.

See :func:`trug.jobs.vectors.open_vectors` for the ``path`` and ``points`` parameters.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.arguments import check_at_least, check_cluster_count
from trug.jobs.vectors import open_vectors
from trug.operators.clustering import listed, sparse_kmeans
from trug.operators.clustering.lloyd import Means, Iteration
from trug.operators.clustering.seeding import sample_positions, sample_rows
from trug.operators.clustering.sparse import SparseVectors
from trug.operators.clustering.sparse_kmeans import ClusteringResult
from trug.operators.overlaps import Overlaps
from trug.operators.summaries import create_local_df
from trug.operators.vectors import MAX_DENSE_POINTS, ItemVectors, collect_points
from trug.sources.basket_files import write_lines
from trug.sources.store import (
    VersionedTable,
    check_path_absent,
    ensure_json,
    ensure_table,
    ensure_settings,
    write_table,
)

# The centres and members columns hold, for each cluster, indices into the point list.
ITERATION_SCHEMA = "pass_no int, moved bigint, cost double, centres array<array<int>>, members array<array<int>>"


def get_initial_centroids(points: Sequence[str], k: int, seed: int) -> list[str]:
    """Sample ``k`` initial centroids from ``points``, in cluster order."""
    return [points[position] for position in sample_positions(len(points), k, seed)]


def _run_kmeans(
    vectors: ItemVectors | SparseVectors, k: int, seed: int, max_passes: int
) -> tuple[list[str], ClusteringResult]:
    """Return the initial centroids and a k-means result whose assignment has ``point``, ``cluster`` and ``dist2``."""
    if isinstance(vectors, ItemVectors) and len(vectors.points) <= MAX_DENSE_POINTS:
        centroids = get_initial_centroids(vectors.points, k, seed)
        state = listed.kmeans(vectors.overlaps(), k, seed, max_passes)
        rows = zip(vectors.points, state.labels.tolist(), state.distances().tolist())
        assignments_df = create_local_df(
            vectors.columns.sparkSession,
            rows,
            "point string, cluster int, dist2 double",
        )
        return centroids, ClusteringResult(
            assignments_df, state.last.number, state.last.converged
        )
    sparse_vectors = vectors.sparse() if isinstance(vectors, ItemVectors) else vectors
    seeds_df = sample_rows(sparse_vectors.points, "id", k, seed)
    result = sparse_kmeans.kmeans_from_seeds(sparse_vectors, seeds_df, k, max_passes)
    assignments_df = result.assignment.join(sparse_vectors.points, "id").select(
        "point", "cluster", "dist2"
    )
    return collect_points(seeds_df, "point", "cluster"), replace(
        result, assignment=assignments_df
    )


def first_classes(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    k: int,
    seed: int,
    encoding: str = "utf-8",
) -> DataFrame:
    """Return each non-empty ``cluster``, its initial ``centre`` and its sorted ``members`` after one iteration."""
    centroids, result = _run_kmeans(
        open_vectors(spark, path, points, encoding), k, seed, max_passes=1
    )
    members_df = listed.cluster_members(result.assignment)
    return members_df.select(
        "cluster", F.get(F.lit(centroids), "cluster").alias("centre"), "members"
    )


def kmeans_points(
    spark: SparkSession,
    path: str,
    k: int,
    seed: int,
    points: Sequence[str] | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Run k-means to convergence on any number of points.

    Returns ``point``, ``cluster``, ``dist2`` (squared distance to the centroid) and ``passes``.
    """
    _, result = _run_kmeans(
        open_vectors(spark, path, points, encoding), k, seed, listed.MAX_PASSES
    )
    return result.assignment.withColumn("passes", F.lit(result.passes))


def kmeans_classes(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    k: int,
    seed: int,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Run k-means to convergence and return one row per non-empty cluster.

    The columns are ``cluster``, its sorted ``members``, ``passes`` and ``converged``.
    If ``output`` is given, also writes a report with two lines per cluster: ``* Class i``, then the members.
    """
    check_path_absent(spark, output)
    _, result = _run_kmeans(
        open_vectors(spark, path, points, encoding), k, seed, listed.MAX_PASSES
    )
    members_df = listed.cluster_members(result.assignment)
    if output is not None:
        entry = F.format_string(
            "* Class %d\n%s", "cluster", F.array_join("members", " ")
        )
        write_lines(
            members_df.coalesce(1).sortWithinPartitions("cluster").select(entry), output
        )
    return members_df.withColumns(
        {"passes": F.lit(result.passes), "converged": F.lit(result.converged)}
    )


def grid_search_kmeans(
    vectors: ItemVectors, k_values: Sequence[int], seeds: Sequence[int], output: str
) -> DataFrame:
    """Run k-means for every combination of ``k`` and ``seed``.

    Returns each run's ``passes``, final ``cost`` and whether it is the ``best`` for its ``k``.
    The cluster assignments of the best runs are written to ``output`` (``k``, ``seed``, ``point``, ``cluster``).
    """
    for k in k_values:
        check_cluster_count(k, len(vectors.points))
    spark = vectors.columns.sparkSession
    check_path_absent(spark, output)
    overlaps = vectors.overlaps()
    summary_rows, assignment_rows = [], []
    for k in k_values:
        runs = {seed: listed.kmeans(overlaps, k, seed) for seed in seeds}
        best_seed = listed.select_best_seed(runs)
        summary_rows += [
            (k, seed, run.last.number, run.cost(), seed == best_seed)
            for seed, run in runs.items()
        ]
        assignment_rows += [
            (k, best_seed, *entry)
            for entry in zip(vectors.points, runs[best_seed].labels.tolist())
        ]
    write_table(
        create_local_df(
            spark, assignment_rows, "k int, seed int, point string, cluster int"
        ).coalesce(1),
        output,
    )
    return create_local_df(
        spark, summary_rows, "k int, seed int, passes int, cost double, best boolean"
    )


def resumable_kmeans(
    vectors: ItemVectors,
    k: int,
    seed: int,
    output: str,
    stop_after: int = listed.MAX_PASSES,
) -> DataFrame:
    """Run k-means, checkpointing each iteration to ``output`` and resuming from the latest checkpoint, if any.

    Returns the iteration history: ``pass_no``, the number of points ``moved``, and the ``cost`` before the
    centroid update. ``stop_after`` limits the iterations in this call. A finished run writes ``output/assignments``.
    """
    check_cluster_count(k, len(vectors.points))
    check_at_least("stop_after", stop_after, 1)
    spark = vectors.columns.sparkSession
    ensure_settings(spark, output, k=k, seed=seed, points=list(vectors.points))
    overlaps_json = ensure_json(
        spark,
        f"{output}/overlaps.json",
        lambda: {"shared": vectors.overlaps().shared.tolist()},
    )
    overlaps = Overlaps(vectors.points, np.array(overlaps_json["shared"], np.int64))
    iteration_table = VersionedTable(spark, f"{output}/passes")

    latest_state = _load_latest_iteration(iteration_table, overlaps)
    start = (
        latest_state.last
        if latest_state
        else listed.sample_centroids(overlaps, k, seed)
    )
    for state in islice(listed.iterate_kmeans(overlaps, start), stop_after):
        _save_iteration(iteration_table, state, latest_state)
        latest_state = state
    if latest_state.last.converged or latest_state.last.number == listed.MAX_PASSES:
        ensure_table(
            spark,
            f"{output}/assignments",
            lambda: latest_state.assignment(spark).coalesce(1),
        )
    return iteration_table.read().select("pass_no", "moved", "cost")


def _save_iteration(
    table: VersionedTable,
    state: listed.ClusterState,
    prev_state: listed.ClusterState | None,
) -> None:
    def to_indices(means: Means) -> list[list[int]]:
        return [np.flatnonzero(mask).tolist() for mask in means.sums]

    iteration = state.last
    num_moved = (
        np.count_nonzero(state.labels != prev_state.labels)
        if prev_state
        else len(state.labels)
    )
    row = (
        iteration.number,
        num_moved,
        state.cost(iteration.assigned_to),
        to_indices(iteration.centres),
        to_indices(iteration.members),
    )
    table.commit(create_local_df(table.spark, [row], ITERATION_SCHEMA))


def _load_latest_iteration(
    table: VersionedTable, overlaps: Overlaps
) -> listed.ClusterState | None:
    if not table.has(0):
        return None
    row = table.latest().first()
    centroids, members = (
        listed.compute_centroids(groups, len(overlaps.points))
        for groups in (row.centres, row.members)
    )
    return listed.ClusterState(
        overlaps, Iteration(row.pass_no, centroids, members, converged=row.moved == 0)
    )
