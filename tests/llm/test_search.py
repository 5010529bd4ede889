"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read, run_sql, tuples
from tests.llm.corpus import with_conflicting_columns
from trug.llm import queries, queries_sql, search
from trug.operators.summaries import create_local_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def best(
    vectors: dict, query_vectors: dict, k: int, skip_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query_vector in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(
            entry for entry in scores if not (skip_own and entry[1] == query_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def generate_clustered_vectors(scale: int) -> dict[int, list[int]]:
    """Generate tight clusters with varying norms, including a zero vector. A third of the rows are identical."""
    rng = np.random.default_rng(0)
    points = rng.integers(-100, 100, (12, 4))[
        rng.integers(12, size=600)
    ] + rng.integers(-3, 4, (600, 4))
    points[1::3], points[0] = points[1], 0
    return dict(enumerate((points * scale).tolist()))


@pytest.mark.parametrize(
    ("scale", "k", "skip_own"), [(1, 5, True), (3_000_001, 40, False)]
)
def test_search_is_exact_across_rings_and_tiles(spark, monkeypatch, scale, k, skip_own):
    for name, value in {"TILE_VECTORS": 100, "TILE_QUERIES": 20, "ANNULUS": 8}.items():
        monkeypatch.setattr(search, name, value)
    vectors = generate_clustered_vectors(scale)
    vectors_df = create_local_df(spark, vectors.items(), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    result_df = search.PivotIndex.build(vectors_df, vectors_per_pivot=40).search(
        queries_df, k, skip_own
    )
    assert_same_rows(result_df, best(vectors, dict(tuples(queries_df)), k, skip_own))


def test_bounds_prune_most_rings(spark, monkeypatch):
    angles = np.linspace(0, 6.28, 2000)
    probe_counts = []
    cogroup = search.cogroup_in_tiles
    circle = np.rint(1e6 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(
        int
    )
    vectors_df = create_local_df(spark, enumerate(circle.tolist()), VECTORS_SCHEMA)
    monkeypatch.setattr(
        search,
        "cogroup_in_tiles",
        lambda *args: probe_counts.append(args[1].count()) or cogroup(*args),
    )
    index = search.PivotIndex.build(vectors_df, vectors_per_pivot=50)
    assert (
        index.search(vectors_df.withColumnRenamed("vec_id", "query_id"), 3).count()
        == 6000
    )
    assert index.rings.num_rows > 30 and sum(probe_counts) < 2 * 2000


def test_query_probing_all_rings_is_shuffled_once_per_shard(spark, monkeypatch):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-99, 100, (1000, 32)).tolist())
    )
    vectors_df = create_local_df(spark, vectors.items(), VECTORS_SCHEMA)
    probe_counts = []
    cogroup = search.cogroup_in_tiles
    monkeypatch.setattr(
        search,
        "cogroup_in_tiles",
        lambda *args: probe_counts.append(args[1].count()) or cogroup(*args),
    )
    index = search.PivotIndex.build(vectors_df, vectors_per_pivot=20)
    queries_df = vectors_df.filter("vec_id % 50 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert_same_rows(
        index.search(queries_df, 5, skip_own=True),
        best(vectors, dict(tuples(queries_df)), 5),
    )
    assert index.rings.num_rows > 50 and sum(probe_counts) <= 20 * 8


def test_search_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1.0, -0.3],
        2: [1.0, -0.3],
        3: [],
        4: [0.5],
        5: [0.0, 1.0, 9.0],
    }
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    raw_df = create_local_df(
        spark,
        [*valid_vectors.items(), (1, valid_vectors[1]), *invalid_rows],
        "vec_id bigint, raw array<double>",
    )
    edge_case_df = with_conflicting_columns(raw_df).withColumns(
        {"vector": search.quantize("raw", 4), "query_id": F.col("vec_id")}
    )
    vectors = {
        vec_id: [math.floor(4 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    index = search.PivotIndex.build(edge_case_df)
    assert_same_rows(
        index.search(edge_case_df, 5, skip_own=True), best(vectors, vectors, 5)
    )
    assert index.search(edge_case_df.limit(0), 5).isEmpty()
    assert (
        search.PivotIndex.build(edge_case_df.limit(0)).search(edge_case_df, 5).isEmpty()
    )


def test_nearest_embeddings_match_brute_force_and_sql(spark, larger_tables):
    rows = read(larger_tables, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    actual = tuples(queries.nearest_embeddings(spark, larger_tables))
    assert_same_rows(actual, best(vectors, query_vectors, 5))
    assert_same_rows(
        actual, tuples(run_sql(larger_tables, queries_sql.NEAREST_EMBEDDINGS))
    )
