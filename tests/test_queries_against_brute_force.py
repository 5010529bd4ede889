"""Test queries with no SQL equivalent: exact ones against brute force, the others against their guarantees."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import as_set, to_binary_matrix
from tests.helpers import assert_same_rows, read, tuples
from trug.plans import baskets, clustering, itemsets, reports, rules, streams, vectors


def listed(folder: str) -> list[str]:
    return [
        code for _, code in sorted(read(folder, "state_list", "list_pos", "state_code"))
    ]


def older(folder: str) -> list[tuple]:
    return [
        (line.split(",")[0], line.split(",")[1:])
        for (line,) in read(folder, "plant_lines", "line_text")
    ]


def newer(folder: str) -> list[tuple]:
    return read(folder, "plant_baskets", "plant", "states")


def load_state_vectors(
    folder: str, edition: list[tuple]
) -> tuple[np.ndarray, list[str]]:
    """Return the binary state vectors and the plant name for each dimension."""
    states_by_plant = defaultdict(set)
    for plant, states in edition:
        if plant is not None:
            states_by_plant[plant] |= as_set(states)
    return to_binary_matrix(list(states_by_plant.values()), listed(folder)).T, list(
        states_by_plant
    )


def load_range_vectors(folder: str) -> tuple[list[int], np.ndarray]:
    ids, ranges = zip(*sorted(read(folder, "plant_baskets", "basket_id", "states")))
    return list(ids), to_binary_matrix(ranges, listed(folder))


def load_plants_by_site(folder: str) -> dict[int, set]:
    plants = {
        site: set() for (site,) in sorted(read(folder, "survey_sites", "site_id"))
    }
    for site, plant in read(folder, "sightings", "site_id", "plant"):
        if site in plants and plant is not None:
            plants[site].add(plant)
    return plants


def load_site_vectors(folder: str) -> tuple[list[int], np.ndarray]:
    plants = load_plants_by_site(folder)
    return list(plants), to_binary_matrix(
        list(plants.values()), list(set().union(*plants.values()))
    )


def members(folder: str, labels: list[int]) -> dict[int, list[str]]:
    labelled = sorted(zip(listed(folder), labels))
    return {
        cluster: [code for code, label in labelled if label == cluster]
        for cluster in set(labels)
    }


def assert_equal_vectors_share_a_label(points: np.ndarray, labels: list) -> None:
    assert len(
        {(point.tobytes(), label) for point, label in zip(points, labels)}
    ) == len(np.unique(points, axis=0))


def test_upload_decode(spark, tables):
    expected = []
    for upload_id, encoding, data in read(tables, "basket_uploads"):
        try:
            text = data.decode(
                {None: "utf-8-sig", "utf-8": "utf-8-sig", "latin-1": "latin-1"}[
                    encoding
                ]
            )
        except (KeyError, UnicodeDecodeError):
            continue
        for line_number, line in enumerate(
            re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", text)
        ):
            plant, *states = line.rstrip("\r\n").split(",")
            expected.append((upload_id, line_number, plant, states))
    assert_same_rows(baskets.upload_decode(spark, tables), expected)


def test_top_k_itemsets(spark, tables):
    result = tuples(itemsets.top_k_itemsets(spark, tables))
    counts = brute_force.frequent_itemsets(
        [states for _, states in newer(tables)], min(freq for _, _, freq in result)
    )
    top_k = sorted(
        (-freq, -len(items), items) for items, freq in counts.items() if len(items) >= 4
    )[:200]
    assert len(result) == 200
    assert_same_rows(
        result, [(rank, items, -freq) for rank, (freq, _, items) in enumerate(top_k, 1)]
    )


def test_init_centroids(spark, tables):
    expected = enumerate(random.Random(124).sample(listed(tables), 3))
    assert_same_rows(clustering.init_centroids(spark, tables), expected)


def test_first_iteration(spark, tables):
    run = brute_force.kmeans(load_state_vectors(tables, older(tables))[0], 3, 123, 1)
    centroids = random.Random(123).sample(listed(tables), 3)
    expected = [
        (cluster, centroids[cluster], codes)
        for cluster, codes in members(tables, run.labels).items()
    ]
    assert_same_rows(reports.first_iteration(spark, tables), expected)


def test_kmeans_states(spark, tables):
    run = brute_force.kmeans(load_state_vectors(tables, older(tables))[0], 10, 123, 100)
    expected = [
        (*entry, len(run.log), run.converged)
        for entry in members(tables, run.labels).items()
    ]
    assert_same_rows(reports.kmeans_states(spark, tables), expected)


def test_kmeans_items(spark, tables):
    states_by_plant = defaultdict(set)
    for plant, states in older(tables):
        states_by_plant[plant].update(states)
    items = sorted(set().union(*states_by_plant.values()))
    points = to_binary_matrix(list(states_by_plant.values()), items).T
    run = brute_force.kmeans(points, 10, 123, 100)
    assignments = zip(
        items,
        run.labels,
        brute_force.squared_distances_to_centroids(points, run.labels),
    )
    assert_same_rows(
        reports.kmeans_items(spark, tables),
        [(*row, len(run.log)) for row in assignments],
    )


def test_stored_vector_analysis(spark, tables):
    points = load_state_vectors(tables, older(tables))[0]
    codes = listed(tables)
    initial_centroids = random.Random(123).sample(codes, 3)
    vector = dict(zip(codes, points))
    centroid = {
        code: initial_centroids[label]
        for code, label in zip(codes, brute_force.kmeans(points, 3, 123, 1).labels)
    }
    cluster = dict(zip(codes, brute_force.kmeans(points, 10, 123, 100).labels))
    expected = []
    for probe_id, a, b in read(tables, "distance_probes"):
        distance = (
            int((vector[a] != vector[b]).sum()) if a in vector and b in vector else None
        )
        expected.append(
            (
                probe_id,
                distance,
                centroid.get(a),
                centroid.get(b),
                cluster.get(a),
                cluster.get(b),
            )
        )
    assert_same_rows(reports.stored_vector_analysis(spark, tables), expected)


def test_kmeans_resume(spark, tables):
    run = brute_force.kmeans(load_state_vectors(tables, newer(tables))[0], 2, 7070, 100)
    assert_same_rows(
        clustering.kmeans_resume(spark, tables),
        [(n, *entry) for n, entry in enumerate(run.log, 1)],
    )


def test_kmeans_model_selection(spark, tables):
    points = load_state_vectors(tables, newer(tables))[0]
    expected = []
    for k in (2, 10, 14):
        runs = {
            seed: brute_force.kmeans(points, k, seed, 100)
            for seed in (123, 7070, 28447)
        }
        costs = {
            seed: sum(brute_force.squared_distances_to_centroids(points, run.labels))
            for seed, run in runs.items()
        }
        best_seed = min(
            seed
            for seed in runs
            if costs[seed] == pytest.approx(min(costs.values()), rel=1e-9)
        )
        expected += [
            (k, seed, len(run.log), costs[seed], seed == best_seed)
            for seed, run in runs.items()
        ]
    assert_same_rows(clustering.kmeans_model_selection(spark, tables), expected)


def test_kmedoids_states(spark, tables):
    points = load_state_vectors(tables, newer(tables))[0]
    codes = listed(tables)
    distances = {
        a: dict(zip(codes, (points != point).sum(axis=1).tolist()))
        for a, point in zip(codes, points)
    }
    medoids, prev_medoids = random.Random(123).sample(codes, 3), None
    while medoids != prev_medoids:
        prev_medoids = medoids
        labels = {
            code: min(
                range(3), key=lambda cluster: distances[code][prev_medoids[cluster]]
            )
            for code in codes
        }
        groups = [
            [code for code in codes if labels[code] == cluster] for cluster in range(3)
        ]
        medoids = [
            min(
                group,
                key=lambda code: sum(distances[code][other] for other in group),
                default=prev_medoid,
            )
            for group, prev_medoid in zip(groups, prev_medoids)
        ]
    expected = [
        (code, cluster, medoids[cluster], distances[code][medoids[cluster]])
        for code, cluster in labels.items()
    ]
    assert_same_rows(clustering.kmedoids_states(spark, tables), expected)


def test_class_centroids(spark, tables):
    points, plants = load_state_vectors(tables, newer(tables))
    run = brute_force.kmeans(points, 10, 123, 100)
    expected = [
        (cluster, plant, size, state_count, state_count / size)
        for cluster, size in Counter(run.labels).items()
        for plant, state_count in zip(plants, run.centres[cluster].sum(axis=0).tolist())
        if state_count
    ]
    assert_same_rows(clustering.class_centroids(spark, tables), expected)


def test_class_indicator_plants(spark, tables):
    points, plants = load_state_vectors(tables, newer(tables))
    labels = np.array(brute_force.kmeans(points, 10, 123, 100).labels)
    expected = []
    for cluster in set(labels.tolist()):
        inside, outside = points[labels == cluster], points[labels != cluster]
        ranked = sorted(
            (
                Fraction(outside_count, len(outside) or 1)
                - Fraction(inside_count, len(inside)),
                plant,
            )
            for plant, inside_count, outside_count in zip(
                plants, inside.sum(axis=0).tolist(), outside.sum(axis=0).tolist()
            )
            if inside_count
        )
        expected += [
            (cluster, rank, plant, float(-neg_score))
            for rank, (neg_score, plant) in enumerate(ranked[:10], 1)
        ]
    assert_same_rows(clustering.class_indicator_plants(spark, tables), expected)


def test_class_drift(spark, tables):
    editions = [
        load_state_vectors(tables, load_edition(tables))[0]
        for load_edition in (older, newer)
    ]
    old_labels, new_labels = (
        brute_force.kmeans(points, 14, 28447, 100).labels for points in editions
    )
    old_members = members(tables, old_labels)
    new_members = members(tables, new_labels)
    expected = [
        (
            code,
            a,
            b,
            len({*old_members[a]} & {*new_members[b]})
            / len({*old_members[a], *new_members[b]}),
        )
        for code, a, b in zip(listed(tables), old_labels, new_labels)
    ]
    assert_same_rows(clustering.class_drift(spark, tables), expected)


def test_class_rules(spark, tables):
    run = brute_force.kmeans(load_state_vectors(tables, newer(tables))[0], 10, 123, 100)
    cluster_by_state = dict(zip(listed(tables), run.labels))
    cluster_baskets = [
        [cluster_by_state.get(state) for state in states or []]
        for _, states in newer(tables)
    ]
    expected = brute_force.rules(
        brute_force.frequent_itemsets(
            cluster_baskets, Fraction(len(cluster_baskets), 10)
        ),
        "0.3",
    )
    assert expected
    assert_same_rows(rules.class_rules(spark, tables), expected)


def test_nearest_centroid(spark, tables):
    ids, points = load_range_vectors(tables)
    distances = np.array(
        [
            (points != centroid).sum(axis=1)
            for centroid in random.Random(123).sample(list(points), 3)
        ]
    )
    expected = zip(
        ids, distances.argmin(axis=0).tolist(), distances.min(axis=0).tolist()
    )
    assert_same_rows(clustering.nearest_centroid(spark, tables), expected)


def test_kmeans_baskets(spark, tables):
    ids, points = load_range_vectors(tables)
    run = brute_force.kmeans(points, 10, 123, 20)
    assignments = zip(
        ids, run.labels, brute_force.squared_distances_to_centroids(points, run.labels)
    )
    assert_same_rows(
        clustering.kmeans_baskets(spark, tables),
        [(*row, len(run.log), run.converged) for row in assignments],
    )


def test_kmeans_given_centres(spark, tables):
    points = load_range_vectors(tables)[1]
    zone_by_state = dict(read(tables, "state_names", "state_code", "zone_name"))
    zones = sorted({*zone_by_state.values()} - {None})
    initial_centroids = to_binary_matrix(
        [
            [code for code in zone_by_state if zone_by_state[code] == zone]
            for zone in zones
        ],
        listed(tables),
    )
    run = brute_force.kmeans_from_centroids(points, initial_centroids, 20)
    costs = np.bincount(
        run.labels,
        brute_force.squared_distances_to_centroids(points, run.labels),
        len(zones),
    )
    expected = [
        (
            zone,
            run.labels.count(cluster),
            run.centres[cluster].mean(axis=0).tolist(),
            costs[cluster],
        )
        for cluster, zone in enumerate(zones)
    ]
    assert_same_rows(clustering.kmeans_given_centres(spark, tables), expected)


def test_kmeans_sites(spark, tables):
    ids, points = load_site_vectors(tables)
    run = brute_force.kmeans(points, 10, 123, 20)
    assignments = zip(
        ids, run.labels, brute_force.squared_distances_to_centroids(points, run.labels)
    )
    assert_same_rows(
        clustering.kmeans_sites(spark, tables),
        [(*row, len(run.log)) for row in assignments],
    )


def test_kmeans_embeddings(spark, tables):
    rows = read(tables, "embeddings", "vec_id", "embedding")
    finite_rows = [
        (key, vector)
        for key, vector in rows
        if vector and np.isfinite(np.array(vector, float)).all()
    ]
    embedding_dim = Counter(len(vector) for _, vector in finite_rows).most_common(1)[0][
        0
    ]
    ids, points = zip(
        *sorted(row for row in finite_rows if len(row[1]) == embedding_dim)
    )
    run = brute_force.kmeans(np.array(points), 10, 123, 20)
    expected = zip(
        ids,
        run.labels,
        brute_force.squared_distances_to_centroids(np.array(points), run.labels),
    )
    assert_same_rows(clustering.kmeans_embeddings(spark, tables), expected)


def reference_kmeans_cost(points: np.ndarray) -> float:
    return sum(
        brute_force.squared_distances_to_centroids(
            points, brute_force.kmeans(points, 10, 123, 20).labels
        )
    )


def test_approx_kmeans_baskets(spark, tables):
    points = load_range_vectors(tables)[1]
    clusters, centroids, sizes, costs = zip(
        *sorted(tuples(clustering.approx_kmeans_baskets(spark, tables)))
    )
    distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in np.array(centroids)]
    )
    assert clusters == tuple(range(10))
    assert 0 <= np.min(centroids) and np.max(centroids) <= 1
    assert list(sizes) == np.bincount(distances.argmin(axis=0), minlength=10).tolist()
    assert costs == pytest.approx(
        np.bincount(distances.argmin(axis=0), distances.min(axis=0), 10)
    )
    assert sum(costs) <= 1.2 * reference_kmeans_cost(points)


def test_bisecting_kmeans_baskets(spark, tables):
    ids, points = load_range_vectors(tables)
    actual_ids, paths, distances = zip(
        *sorted(tuples(clustering.bisecting_kmeans_baskets(spark, tables)))
    )
    leaves = set(paths)
    assert list(actual_ids) == ids and len(leaves) == 10
    assert not any(a != b and a.startswith(b) for a in leaves for b in leaves)
    assert (
        sum(0.5 ** len(path) for path in leaves) == 1
    ), "every split has both children"
    assert_equal_vectors_share_a_label(points, paths)
    assert distances == pytest.approx(
        brute_force.squared_distances_to_centroids(points, paths)
    )
    assert sum(distances) <= 1.5 * reference_kmeans_cost(points)


def test_site_cluster_model(spark, tables):
    ids, points = load_site_vectors(tables)
    actual_ids, labels, distances = zip(
        *sorted(tuples(clustering.site_cluster_model(spark, tables)))
    )
    habitats = [
        habitat
        for _, habitat in sorted(read(tables, "survey_sites", "site_id", "habitat"))
    ]
    assert list(actual_ids) == ids and set(labels) <= set(range(10))
    assert_equal_vectors_share_a_label(points, labels)
    assert distances == pytest.approx(
        brute_force.squared_distances_to_centroids(points, labels)
    )
    assert sum(distances) <= 1.05 * sum(
        brute_force.squared_distances_to_centroids(points, habitats)
    )


@pytest.mark.parametrize("fixture", ["larger_tables", "odd_tables"])
def test_habitat_rule_classifier(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    plants = load_plants_by_site(folder)
    habitat = dict(read(folder, "survey_sites", "site_id", "habitat"))
    train_sites = [site for site in plants if habitat[site] is not None and site % 5]
    holdout_sites = [
        site for site in plants if habitat[site] is not None and site % 5 == 0
    ]
    predictions = {
        site: prediction
        for site, *prediction in tuples(rules.habitat_rule_classifier(spark, folder))
    }
    assert predictions.keys() == plants.keys()
    for site, (predicted, antecedent, confidence) in predictions.items():
        covered_labels = [
            habitat[other]
            for other in train_sites
            if plants[other].issuperset(antecedent)
        ]
        assert antecedent == sorted(plants[site].intersection(antecedent))
        assert 0 < confidence == covered_labels.count(predicted) / len(covered_labels)
    if fixture == "larger_tables":
        majority_class = Counter(habitat[site] for site in train_sites).most_common(1)[
            0
        ][0]
        error_count = sum(
            predictions[site][0] != habitat[site] for site in holdout_sites
        )
        assert 2 * error_count <= sum(
            majority_class != habitat[site] for site in holdout_sites
        )


@pytest.mark.parametrize("error", [0.01, 0.05])
def test_approx_frequent_itemsets(spark, larger_tables, error):
    ranges = [as_set(states) for _, states in newer(larger_tables)]
    estimates = tuples(itemsets.approx_frequent_itemsets(spark, larger_tables, error))
    reported = {tuple(items) for items, _ in estimates}
    assert len(reported) == len(estimates)
    assert (
        reported
        >= brute_force.frequent_itemsets(ranges, (0.1 + error) * len(ranges)).keys()
    )
    for items, estimate in estimates:
        assert estimate >= 0.1
        assert estimate == pytest.approx(
            sum(basket.issuperset(items) for basket in ranges) / len(ranges), abs=error
        )


def test_approx_common_plants(spark, tables):
    counts = Counter(
        plant for (plant,) in read(tables, "sightings", "plant") if plant is not None
    )
    estimates = dict(tuples(itemsets.approx_common_plants(spark, tables)))
    assert estimates.keys() >= {
        plant for plant, count in counts.items() if count >= 0.005 * counts.total()
    }
    for plant, estimate in estimates.items():
        assert counts[plant] >= 0.004 * counts.total()
        assert abs(estimate - counts[plant]) <= 0.001 * counts.total()


def test_approx_state_distances(spark, tables):
    plant_sets = defaultdict(set)
    for state, plant in read(tables, "sightings", "state_code", "plant"):
        plant_sets[state] |= as_set([plant])
    estimates = tuples(vectors.approx_state_distances(spark, tables))
    codes = listed(tables)
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in codes for b in codes if a < b
    )
    for a, b, size_a, size_b, distance in estimates:
        for state, size in ((a, size_a), (b, size_b)):
            assert abs(size - len(plant_sets[state])) <= 0.05 * len(plant_sets[state])
        assert distance >= 0 and abs(
            distance - len(plant_sets[a] ^ plant_sets[b])
        ) <= 0.1 * len(plant_sets[a] | plant_sets[b])


def test_stream_online_kmeans(spark, tables):
    revisions = read(tables, "basket_revisions", "revision_id", "withdrawn", "states")
    states_by_revision = {
        key: states for key, withdrawn, states in revisions if not withdrawn
    }
    points = to_binary_matrix(list(states_by_revision.values()), listed(tables))
    model = streams.stream_online_kmeans(spark, tables).toArrow().to_pydict()
    cost = np.min(
        [
            ((points - centroid) ** 2).sum(axis=1)
            for centroid in np.array(model["centre"])
        ],
        axis=0,
    ).sum()
    assert sum(model["weight"]) < sum(model["baskets"]) == len(points)
    assert cost <= 1.5 * reference_kmeans_cost(points)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (baskets.upload_decode, 0),
        (clustering.approx_kmeans_baskets, 0),
        (clustering.bisecting_kmeans_baskets, 0),
        (clustering.class_drift, 16),
        (clustering.class_indicator_plants, 0),
        (clustering.kmeans_given_centres, 5),
        (clustering.kmeans_resume, 2),
        (clustering.kmedoids_states, 16),
        (clustering.site_cluster_model, 0),
        (itemsets.approx_common_plants, 0),
        (itemsets.approx_frequent_itemsets, 0),
        (itemsets.top_k_itemsets, 0),
        (reports.kmeans_states, 1),
        (rules.class_rules, 0),
        (rules.habitat_rule_classifier, 0),
        (streams.stream_nearest_centroid, 0),
        (streams.stream_online_kmeans, 0),
        (vectors.approx_state_distances, 120),
    ],
)
def test_empty_input_returns_only_rows_derived_from_lookup_tables(
    spark, empty_tables, query, rows
):
    assert len(tuples(query(spark, empty_tables))) == rows


@pytest.mark.parametrize(
    "query",
    [
        clustering.nearest_centroid,
        clustering.kmeans_baskets,
        clustering.kmeans_sites,
        clustering.kmeans_embeddings,
    ],
)
def test_centroid_initialization_raises_on_empty_input(spark, empty_tables, query):
    with pytest.raises(ValueError, match="k must lie between"):
        query(spark, empty_tables)
