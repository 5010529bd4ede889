"""Tests for connected components, and for item communities and similarity based on co-occurrence."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, tuples
from trug.operators import components, cooccurrence, skew
from trug.operators.components import connected_components
from trug.operators.mining import communities
from trug.operators.mining.companions import top_similar_items
from trug.operators.summaries import create_local_df
from trug.workspace import session_settings

RECORDS_SCHEMA = "id bigint, item string"


def reference_components(edges: list[tuple]) -> dict:
    """Map each node to its connected component, computed by merging sets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("held_edges", [10_000, 40])
def test_connected_components_merges_long_chains_and_hubs_across_partitions(
    spark, monkeypatch, held_edges
):
    monkeypatch.setattr(components, "HELD_EDGES", held_edges)
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": held_edges}
    nodes = random.Random(5).sample(range(-(2**40), 2**40), 900)
    edges = [
        *zip(nodes[:599], nodes[1:600]),
        *[(nodes[600], node) for node in nodes[601:898]],
        tuple(nodes[898:]),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False, **batch_conf}
    ):
        result_df = connected_components(
            create_local_df(spark, sorted(edges * 2), "a bigint, b bigint")
        )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for node, component in reference_components(edges).items()
        ],
    )


def generate_item_baskets(seed: int) -> dict[str, set[int]]:
    """Map each item to basket IDs sampled from its own cluster and from three baskets shared by all clusters."""
    rng, item_baskets = random.Random(seed), {}
    for i in range(240):
        candidate_ids = [0, 1, 2, *range(30 * (i % 40) + 3, 30 * (i % 40) + 27)]
        item_baskets[f"item {i}"] = set(
            rng.choices(
                candidate_ids, [4] * 3 + [1] * 24, k=rng.choice([1, 2, 4, 7, 12, 25])
            )
        )
    return item_baskets | {"twin": item_baskets["item 5"]}


@pytest.fixture
def small_tiles(monkeypatch):
    for name, value in {
        "COMMONEST": 20,
        "CELLS_PER_BLOCK": 300,
        "HELD_PAIRS": 100,
        "ITEMS_PER_TILE": 30,
    }.items():
        monkeypatch.setattr(cooccurrence, name, value)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)


@pytest.mark.parametrize("giant", [2, 9, 1000])
def test_similar_items_are_independent_of_large_basket_threshold(
    spark, monkeypatch, small_tiles, giant
):
    monkeypatch.setattr(cooccurrence, "GIANT", giant)
    item_baskets = generate_item_baskets(giant)
    expected = []
    for a, baskets_a in item_baskets.items():
        candidates = [b for b in item_baskets if a != b and baskets_a & item_baskets[b]]
        ranked = sorted(
            (
                -Fraction(
                    len(baskets_a & item_baskets[b]), len(baskets_a | item_baskets[b])
                ),
                b,
            )
            for b in candidates
        )
        for rank, (neg_score, b) in enumerate(ranked[:3], 1):
            expected.append(
                (
                    a,
                    rank,
                    b,
                    len(baskets_a & item_baskets[b]),
                    len(baskets_a ^ item_baskets[b]),
                    float(-neg_score),
                )
            )
    records = [
        (basket, item) for item, baskets in item_baskets.items() for basket in baskets
    ]
    assert_same_rows(
        top_similar_items(create_local_df(spark, records, RECORDS_SCHEMA), 3), expected
    )


def brute_force_top_matches(item_baskets: dict[str, set[int]], n: int) -> list[tuple]:
    """Return each item's top ``n`` matches by Jaccard similarity, comparing all pairs."""
    matches = []
    for a, baskets_a in item_baskets.items():
        candidates = [
            (b, len(baskets_a & baskets_b), len(baskets_a ^ baskets_b))
            for b, baskets_b in item_baskets.items()
            if a != b and baskets_a & baskets_b
        ]
        ranked = sorted(
            (-Fraction(overlap, overlap + distance), b, overlap, distance)
            for b, overlap, distance in candidates
        )
        matches += [
            (a, rank, *match, float(-neg_score))
            for rank, (neg_score, *match) in enumerate(ranked[:n], 1)
        ]
    return matches


def test_tile_size_stays_bounded_with_frequent_items(spark, monkeypatch, small_tiles):
    rng = random.Random(1)
    tile_sizes = []
    original_apply = GroupedData.applyInArrow
    item_baskets = {f"common {i}": set(rng.sample(range(300), 280)) for i in range(20)}
    item_baskets |= {f"rare {i}": set(rng.sample(range(300), 12)) for i in range(400)}

    def apply_spy(tiles: GroupedData, *args):
        tile_sizes.extend(
            size
            for *_, size in tuples(tiles.agg(F.sum(F.size("left") + F.size("right"))))
        )
        return original_apply(tiles, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_spy)
    records = [
        (basket, item) for item, baskets in item_baskets.items() for basket in baskets
    ]
    assert_same_rows(
        top_similar_items(create_local_df(spark, records, RECORDS_SCHEMA), 3),
        brute_force_top_matches(item_baskets, 3),
    )
    assert max(tile_sizes) <= 2 * cooccurrence.CELLS_PER_BLOCK


def test_pair_counts_are_complete_across_arrow_batches(spark, small_tiles):
    item_baskets = generate_item_baskets(3)
    records_df = create_local_df(
        spark,
        [
            (basket, item)
            for item, baskets in item_baskets.items()
            for basket in baskets
        ],
        RECORDS_SCHEMA,
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result_df = top_similar_items(records_df, len(item_baskets))
    assert_same_rows(
        result_df, brute_force_top_matches(item_baskets, len(item_baskets))
    )


@pytest.fixture
def reduced(monkeypatch) -> list:
    """Return a list that captures the DataFrames returned by ``Cooccurrence.reduce``."""
    captured_dfs = []
    original_reduce = cooccurrence.Cooccurrence.reduce

    def reduce_spy(*args, **kwargs):
        captured_dfs.append(original_reduce(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(cooccurrence.Cooccurrence, "reduce", reduce_spy)
    return captured_dfs


def test_similar_items_avoids_shuffling_low_scoring_pairs_and_stored_baskets(
    spark, small_tiles, reduced, capsys
):
    rng = random.Random(2)
    item_baskets = {
        f"item {i}": set(rng.sample(range(150), rng.randrange(1, 8)))
        for i in range(1000)
    }
    records_df = create_local_df(
        spark,
        [
            (basket, item)
            for item, baskets in item_baskets.items()
            for basket in baskets
        ],
        RECORDS_SCHEMA,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            top_similar_items(records_df, 2), brute_force_top_matches(item_baskets, 2)
        )
        reduced[0].explain()
    pair_count = 2 * sum(bool(a & b) for a, b in combinations(item_baskets.values(), 2))
    assert reduced[0].count() < pair_count / 8
    assert not re.search(r"Exchange hashpartitioning\(id#", capsys.readouterr().out)


@pytest.mark.parametrize("commonest", [1, 128])
def test_similar_items_handles_ties_nulls_duplicates_and_empty_strings(
    spark, monkeypatch, commonest
):
    monkeypatch.setattr(cooccurrence, "COMMONEST", commonest)
    item_baskets = {item: {1} for item in ["", *"abcde"]} | {
        "f": {1, 2},
        "g": {1, 2, 3},
        "h": {3},
        "alone": {4},
    }
    records = [
        (basket, item) for item, baskets in item_baskets.items() for basket in baskets
    ]
    records_df = create_local_df(
        spark,
        [*records, *records[::2], (None, "a"), (None, "z"), (1, None), (None, None)],
        RECORDS_SCHEMA,
    )
    assert_same_rows(
        top_similar_items(records_df, 2), brute_force_top_matches(item_baskets, 2)
    )
    assert_same_rows(top_similar_items(records_df.filter("id IS NULL"), 2), [])


def test_spanning_forest_size_is_linear_in_item_count_for_dense_baskets(spark):
    def count_forest_edges(num_items: int) -> int:
        rng = random.Random(num_items)
        records = [
            (basket, str(item))
            for item in range(num_items)
            for basket in rng.sample(range(40), 8)
        ]
        return communities.build_spanning_forest(
            cooccurrence.Cooccurrence.of(
                create_local_df(spark, records, RECORDS_SCHEMA)
            ),
            0.3,
        ).count()

    # With 4,000 items, the full graph has well over a million edges.
    assert all(
        num_items - 1 <= count_forest_edges(num_items) <= 10 * num_items
        for num_items in (2000, 4000)
    )


@pytest.mark.parametrize(
    ("giant", "confidence"), [(2, "0.3"), (9, "0.5"), (1000, "0.3"), (4, "1")]
)
def test_communities_are_independent_of_large_basket_threshold(
    spark, monkeypatch, small_tiles, giant, confidence
):
    monkeypatch.setattr(cooccurrence, "GIANT", giant)
    item_baskets = generate_item_baskets(giant)
    edges = [
        (a, b)
        for a, b in combinations(item_baskets, 2)
        if len(item_baskets[a] & item_baskets[b])
        >= max(
            2, Fraction(confidence) * max(len(item_baskets[a]), len(item_baskets[b]))
        )
    ]
    records = [
        (basket, item) for item, baskets in item_baskets.items() for basket in baskets
    ]
    records_df = create_local_df(
        spark, [*records, *records[:50], (None, "twin"), (1, None)], RECORDS_SCHEMA
    )
    result_df = communities.find_communities(records_df, float(confidence))
    assert_same_rows(
        result_df,
        [
            (item, min(component), len(component))
            for item, component in reference_components(edges).items()
        ],
    )


def test_communities_avoid_pair_explosion_with_two_large_baskets(spark):
    # The graph has billions of edges, so this only finishes if the join avoids enumerating them.
    basket_id_col = F.explode(F.array(F.lit(-1), F.lit(-2), F.col("id")))
    records_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("item"), basket_id_col.alias("id")
    )
    result_df = (
        communities.find_communities(records_df, 0.3)
        .groupBy("community", "community_size")
        .count()
    )
    assert tuples(result_df) == [("0", 100_000, 100_000)]
