"""Test that iterative jobs return the same result when executor data is lost between iterations."""

import random

from tests import brute_force
from tests.helpers import assert_same_rows, simulate_executor_loss
from trug.operators.clustering import sparse_kmeans
from trug.operators.clustering.sparse import SparseVectors
from trug.operators.summaries import create_local_df
from trug.workspace import release


def test_sparse_kmeans_recovers_from_executor_loss_after_each_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_kmeans, "COMMON", 3)
    monkeypatch.setattr(
        sparse_kmeans,
        "release",
        lambda *dfs: release(*dfs) or simulate_executor_loss(spark),
    )
    rng = random.Random(0)
    items = list("abcdefghijkl")
    baskets = [rng.sample(items, 4) for _ in range(30)]
    cells_df = create_local_df(
        spark,
        [(key, item) for key, basket in enumerate(baskets) for item in basket],
        "id bigint, item string",
    )
    fit = sparse_kmeans.kmeans(
        SparseVectors.from_cells(spark.range(30), cells_df), 3, 1, 3
    )
    points = brute_force.to_binary_matrix(baskets, items)
    labels = brute_force.kmeans(points, 3, 1, 3).labels
    assert_same_rows(
        fit.assignment,
        zip(
            range(30),
            labels,
            brute_force.squared_distances_to_centroids(points, labels),
        ),
    )
