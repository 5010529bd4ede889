"""Test the k-means variants on small datasets, distance ties and degenerate inputs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    result_sizes,
    task_metrics,
    tuples,
)
from trug.jobs.models import apply_cluster_model, fit_cluster_model
from trug.operators import skew
from trug.operators.clustering import (
    baskets,
    dense,
    groups,
    listed,
    sparse,
    sparse_kmeans,
)
from trug.operators.clustering.bisecting import bisecting_kmeans
from trug.operators.clustering.lloyd import Means, DistanceCalculator
from trug.operators.clustering.online import Cluster, update_centroids
from trug.operators.clustering.seeding import sample_positions, sample_rows
from trug.operators.overlaps import Overlaps
from trug.operators.summaries import create_local_df
from trug.workspace import session_settings

SAMPLE_POINTS = brute_force.to_binary_matrix(
    [[*items] for items in ["ab", "bac", "abc", "cb", "cde", "de", "edz", ""]], "abcde"
).T


def build_overlaps(points: np.ndarray) -> Overlaps:
    return Overlaps([str(i) for i in range(len(points))], points @ points.T)


def create_sparse_vectors(
    spark, item_sets: list, labels: list | None = None
) -> sparse.SparseVectors:
    points_df = create_local_df(
        spark, enumerate(labels or [None] * len(item_sets)), "id bigint, kind string"
    )
    records_df = create_baskets_df(spark, [*item_sets, ["unregistered"]]).select(
        "id", F.explode("items").alias("item")
    )
    return sparse.SparseVectors.from_records(points_df, records_df)


def test_sample_positions_match_python_random_sample():
    assert sample_positions(68, 3, 124) == [35, 0, 22]
    assert sample_positions(68, 10, 123) == [6, 34, 11, 52, 66, 67, 53, 57, 55, 2]


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("bigint", random.Random(0).sample(range(-(2**50), 2**50), 500)),
        ("bigint", [-(2**63), 2**63 - 1, *range(-10_000, 10_000)]),
        ("int", list(range(12, 0, -1))),
        ("string", [str(i) for i in range(300)]),
    ],
)
def test_sampled_rows_are_independent_of_partitioning(spark, partitions, kind, keys):
    sampled_rows = sample_rows(
        create_local_df(spark, zip(keys), f"key {kind}").repartition(partitions),
        "key",
        12,
        9,
    )
    assert_same_rows(sampled_rows, enumerate(random.Random(9).sample(sorted(keys), 12)))


@pytest.mark.parametrize("k", [0, 6])
def test_rejects_out_of_range_k(spark, k):
    with pytest.raises(
        ValueError, match="k must lie between 1 and the number of points"
    ):
        sample_rows(spark.range(5), "id", k, 1)
    with pytest.raises(
        ValueError, match="k must lie between 1 and the number of points"
    ):
        listed.kmeans(build_overlaps(SAMPLE_POINTS), k, 1)


def test_seed_point_can_be_reassigned_to_another_cluster():
    iterations = listed.iterate_kmeans(
        build_overlaps(SAMPLE_POINTS), listed.compute_centroids([[0], [1]], 5)
    )
    assert [iteration.labels.tolist() for iteration in iterations] == [
        [0, 1, 1, 0, 0],
        [1, 1, 1, 0, 0],
        [1, 1, 1, 0, 0],
    ]


def test_ties_go_to_lowest_cluster_id_and_empty_cluster_keeps_centroid():
    iterations = list(
        listed.iterate_kmeans(
            build_overlaps(SAMPLE_POINTS), listed.compute_centroids([[3], [4]], 5)
        )
    )
    assert [iteration.labels.tolist() for iteration in iterations] == [
        [0, 0, 0, 0, 0],
        [0, 0, 0, 1, 1],
        [0, 0, 0, 1, 1],
    ]
    assert iterations[-1].last.converged and iterations[-1].cost() == pytest.approx(
        2 / 3 + 1 / 3 + 1
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=5, max_size=5), min_size=4, max_size=14
    ),
    st.integers(0, 99),
)
def test_kmeans_on_overlap_matrix_matches_reference_iterations(rows, seed):
    points, k = np.array(rows), 1 + seed % 4
    expected = brute_force.kmeans(points, k, seed, 100)
    overlaps = build_overlaps(points)
    iterations = list(
        listed.iterate_kmeans(overlaps, listed.sample_centroids(overlaps, k, seed))
    )
    costs = [iteration.cost(iteration.last.assigned_to) for iteration in iterations]
    assert iterations[-1].labels.tolist() == expected.labels
    assert costs == pytest.approx([cost for _, cost in expected.log])
    assert all(
        current <= previous + 1e-9 for previous, current in zip(costs, costs[1:])
    )


def test_distance_comparison_is_exact_beyond_double_precision():
    n = 10**10
    assert DistanceCalculator([n, n], [n * n + 1, n * n]).nearest(
        np.array([[7, 7]])
    ).tolist() == [1]
    assert DistanceCalculator([3 * n, n], [9 * n * n, n * n]).nearest(
        np.array([[21, 7]])
    ).tolist() == [0]
    assert Means(np.array([[n, n]]), np.array([n])).ruler.norms == [2 * n * n]


@pytest.mark.parametrize(
    ("common", "max_passes"), [(1024, 20), (3, 20), (3, 2), (0, 20)]
)
def test_broadcast_and_joined_dimensions_produce_same_clusters(
    spark, monkeypatch, common, max_passes
):
    monkeypatch.setattr(sparse_kmeans, "COMMON", common)
    monkeypatch.setattr(sparse_kmeans, "MIN_PARTITION_CELLS", 100)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    rng = random.Random(2)
    items = [str(i) for i in range(40)]
    item_sets = [
        rng.choices(items[: rng.choice([4, 40])], k=rng.randrange(7)) for _ in range(30)
    ]
    item_sets += [items, *[["0", "1"]] * 30]
    points = brute_force.to_binary_matrix(item_sets, items)
    expected = brute_force.kmeans(points, 5, 1, max_passes)
    assert (
        len(set(brute_force.kmeans(points, 5, 1, 1).labels)) < 5
    ), "a cluster starts out empty"
    result = sparse_kmeans.kmeans(
        create_sparse_vectors(spark, item_sets), 5, 1, max_passes
    )
    assert (result.passes, result.converged) == (len(expected.log), expected.converged)
    assert_same_rows(
        result.assignment,
        zip(
            range(61),
            expected.labels,
            brute_force.squared_distances_to_centroids(points, expected.labels),
        ),
    )


def test_sparse_kmeans_task_results_stay_small(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sparse_kmeans, "MIN_PARTITION_CELLS", 10)
    rng = random.Random(4)
    items = [str(i) for i in range(30)]
    item_sets = [rng.sample(items, 5) for _ in range(60)]
    vectors = create_sparse_vectors(spark, item_sets)
    points = brute_force.to_binary_matrix(item_sets, items)
    with result_sizes(spark, tmp_path) as sizes:
        result = sparse_kmeans.kmeans(vectors, 10, 1, 2)
    assert max(sizes) < 30_000
    labels = brute_force.kmeans(points, 10, 1, 2).labels
    assert_same_rows(
        result.assignment,
        zip(
            range(60),
            labels,
            brute_force.squared_distances_to_centroids(points, labels),
        ),
    )


def test_sparse_kmeans_fills_partitions_before_adding_more():
    cell_counts = [0, 250_000, 2_000_000, 20_000_000, 10**10]
    assert [
        sparse_kmeans._partition_count(num_cells, 12, 500) for num_cells in cell_counts
    ] == [1, 3, 12, 24, 500]


def test_zero_vectors_can_be_clustered(spark, tmp_path):
    vectors = create_sparse_vectors(spark, [[], [None]])
    expected = [(0, 0, 0.0), (1, 0, 0.0)]
    assert_same_rows(sparse_kmeans.kmeans(vectors, 2, 1).assignment, expected)
    fit_cluster_model(vectors, 3, str(tmp_path / "model"))
    assert_same_rows(apply_cluster_model(vectors, str(tmp_path / "model")), expected)


def test_saved_model_assigns_clusters_to_new_points(spark, tmp_path):
    fit_cluster_model(
        create_sparse_vectors(spark, [[*"ab"], [*"xy"]] * 5), 2, str(tmp_path / "model")
    )
    new_vectors = create_sparse_vectors(spark, [["a"], ["x"], ["b", "new"]])
    (_, a_label, a_dist2), (_, x_label, x_dist2), (_, b_label, b_dist2) = sorted(
        tuples(apply_cluster_model(new_vectors, f"{tmp_path}/model"))
    )
    assert a_label == b_label != x_label and (a_dist2, x_dist2, b_dist2) == (
        0.75,
        0.0,
        0.75,
    )


@pytest.mark.parametrize("block", [64, 1])
def test_silhouette_handles_single_cluster_and_singletons(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "GROUPS_PER_BLOCK", block)
    item_sets = [["a"], ["a"], ["b"]]
    one_cluster_df = groups.silhouette(
        create_sparse_vectors(spark, item_sets, ["x", "x", None]), "kind"
    )
    assert_same_rows(one_cluster_df, [(0, "x", None), (1, "x", None)])
    two_clusters_df = groups.silhouette(
        create_sparse_vectors(spark, item_sets, ["x", "y", "y"]), "kind"
    )
    assert_same_rows(two_clusters_df, [(0, "x", 0.0), (1, "y", -1.0), (2, "y", 0.0)])


@pytest.mark.parametrize("kinds", [0, 70])
def test_group_distances_handle_zero_groups_and_multiple_blocks(
    spark, monkeypatch, kinds
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    rng, items = random.Random(3), [*"abcdefghij"]
    item_sets = [rng.sample(items, rng.randrange(4)) for _ in range(150)]
    labels = [
        str(point_id % kinds) if point_id < 2 * kinds else None
        for point_id in range(len(item_sets))
    ]
    points = brute_force.to_binary_matrix(item_sets, items).astype(float)
    members_by_group = {
        group: points[np.array(labels) == group] for group in filter(None, labels)
    }
    expected = [
        (
            point_id,
            label,
            group,
            np.sum((point - members.mean(axis=0)) ** 2),
            np.sum((point - members) ** 2),
            len(members),
        )
        for point_id, (point, label) in enumerate(zip(points, labels))
        for group, members in members_by_group.items()
    ]
    assert_same_rows(
        groups.distances_to_groups(
            create_sparse_vectors(spark, item_sets, labels), "kind"
        ),
        expected,
    )


@pytest.mark.parametrize(("block", "hot_rows"), [(64, 20_000), (1, 0)])
def test_group_metrics_handle_duplicate_null_and_unknown_points(
    spark, monkeypatch, block, hot_rows
):
    monkeypatch.setattr(groups, "GROUPS_PER_BLOCK", block)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", hot_rows)
    items_by_id = {
        0: {"a", ""},
        1: {"a", "b"},
        2: {"c"},
        3: {"a", "its own"},
        4: set(),
        9: {"a", "z"},
        None: set(),
    }
    points = [
        (0, "x"),
        (0, "x"),
        (1, "x"),
        (1, ""),
        (2, ""),
        (3, None),
        (4, ""),
        (4, None),
        (None, "x"),
    ]
    records = [
        (point_id, item) for point_id, items in items_by_id.items() for item in items
    ] * 2 + [(None, "a"), (2, None)]
    vectors = sparse.SparseVectors.from_records(
        create_local_df(spark, points, "id bigint, kind string"),
        create_local_df(spark, records, "id bigint, item string"),
    )
    members_by_group = {"x": [0, 0, 1], "": [1, 2, 4]}
    expected_distance_sums = [
        (
            point_id,
            label,
            group,
            sum(
                len(items_by_id[point_id] ^ items_by_id[member_id])
                for member_id in member_ids
            ),
            3,
        )
        for point_id, label in points
        for group, member_ids in members_by_group.items()
    ]
    expected_scores = [
        (0, "x", 4 / 7),
        (1, "x", -1 / 6),
        (1, "", -7 / 15),
        (2, "", 1 / 3),
        (4, "", 1 / 4),
        (None, "x", -2 / 3),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            groups.distances_to_groups(vectors, "kind").drop("dist2"),
            expected_distance_sums,
        )
        assert_same_rows(groups.silhouette(vectors, "kind"), expected_scores)


@pytest.mark.parametrize("hot_rows", [20_000, 0])
def test_silhouette_shuffles_cells_twice_without_shuffling_totals(
    spark, monkeypatch, tmp_path, hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", hot_rows)
    monkeypatch.setattr(skew, "BUCKETS", 256)
    # Each of the 500 points has one item shared by all points and 19 unique items.
    cells_df = spark.range(0, 10_000, 1, 1).selectExpr(
        "id % 500 AS id", "if(id < 500, 0, id) AS item"
    )
    vectors = sparse.SparseVectors.from_cells(
        spark.range(500).withColumn("kind", F.col("id") % 2), cells_df
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), task_metrics(spark, tmp_path) as tasks:
        assert_same_rows(
            groups.silhouette(vectors, "kind"),
            [(point_id, point_id % 2, 0.0) for point_id in range(500)],
        )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 3 * 10_000
    )


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_by_distinct_baskets(spark, distinct):
    baskets_df = create_baskets_df(spark, [None, ["a"], ["b", "a"]][:distinct] * 40)
    with baskets.WeightedVectors.of(baskets_df, ["a", "b"]).kept() as vectors:
        assert len(baskets.fit_initial_centroids(vectors, 10, 0).counts) == distinct
    leaves_df = (
        bisecting_kmeans(baskets_df, ["a", "b"], 10)
        .groupBy("leaf_path")
        .agg(F.count("*"), F.max("dist2"))
    )
    assert [leaf[1:] for leaf in tuples(leaves_df)] == [(40, 0.0)] * distinct


def test_initialization_finds_well_separated_centroids(spark):
    baskets_df = create_baskets_df(spark, [[*"abc"], [*"def"], [*"ghi"]] * 2000)
    with baskets.WeightedVectors.of(baskets_df, [*"abcdefghi"]).kept() as vectors:
        centroids = baskets.fit_initial_centroids(vectors, 3, 0)
        cluster_stats = vectors.around(centroids)
    assert (
        cluster_stats.counts.tolist() == [2000] * 3
        and cluster_stats.costs(centroids) == [0.0] * 3
    )


def test_rare_outlier_baskets_get_their_own_centroid(spark):
    states = [str(i) for i in range(68)]
    baskets_df = spark.range(400_000).select(
        F.when(F.col("id") < 10, F.lit(states)).otherwise(F.lit(["0"])).alias("items")
    )
    with baskets.WeightedVectors.of(baskets_df, states).kept() as vectors:
        centroids = baskets.fit_initial_centroids(vectors, 10, 123)
        cluster_stats = vectors.around(centroids)
    assert sorted(cluster_stats.counts) == [10, 399_990] and cluster_stats.costs(
        centroids
    ) == [0.0, 0.0]


def test_high_frequency_items_do_not_mask_habitat_clusters(spark, tmp_path):
    rng = random.Random(0)
    habitats = [site % 6 for site in range(600)]
    item_sets = [
        [f"weed {i}" for i in range(260) if rng.random() < 0.97]
        + [f"{habitat} {i}" for i in range(30) if rng.random() < 0.9]
        for habitat in habitats
    ]
    vectors = create_sparse_vectors(spark, item_sets)
    points = brute_force.to_binary_matrix(item_sets, list(set().union(*item_sets)))
    fit_cluster_model(vectors, 10, str(tmp_path / "model"), 123)
    cost = sum(
        dist2
        for _, _, dist2 in tuples(apply_cluster_model(vectors, str(tmp_path / "model")))
    )
    assert cost <= 1.05 * sum(
        brute_force.squared_distances_to_centroids(points, habitats)
    )


def test_online_update_combines_decayed_centroids_with_new_baskets(spark):
    model = [
        Cluster(0, [1.0, 0.0], weight=4.0, baskets=4),
        Cluster(1, [0.0, 0.0], weight=2.0, baskets=2),
    ]
    updated_model = update_centroids(
        model,
        create_baskets_df(spark, [["a", "b"]] * 2),
        ["a", "b"],
        k=2,
        fading=0.5,
        seed=0,
    )
    assert updated_model == [
        Cluster(0, [1.0, 0.5], 4.0, 6),
        Cluster(1, [0.0, 0.0], 1.0, 2),
    ]


def test_online_update_reinitializes_cluster_with_negligible_weight(spark):
    model = [
        Cluster(0, [0.0, 0.0], weight=1e-9, baskets=9),
        Cluster(1, [1.0, 0.0], weight=1.0, baskets=1),
    ]
    updated_model = update_centroids(
        model, create_baskets_df(spark, [["b"]]), ["a", "b"], k=2, fading=1.0, seed=0
    )
    assert updated_model == [Cluster(0, [0.0, 1.0], 1.0, 1), model[1]]


def test_most_common_vector_length_tie_resolves_to_shorter(spark):
    rows = enumerate(
        [[1.0], [1.0, 2.0], [float("nan"), 1.0], [None, 1.0], [], [], None]
    )
    assert tuples(
        dense.filter_valid_vectors(
            create_local_df(spark, rows, "id int, vector array<double>")
        )
    ) == [(0, [1.0])]
