"""Test SimHash fingerprints and vantage-point tree search against brute-force references."""

import random
import string
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_same_rows, read, tuples
from tests.llm.corpus import (
    LONG_DOC_ID,
    create_documents_df,
    edge_case_rows,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from trug.llm import queries, simhash, vantage
from trug.operators.components import connected_components
from trug.operators.summaries import create_local_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_near_pairs(fingerprints: np.ndarray, max_distance: int) -> set[tuple]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance,
                    1,
                )
            ).tolist(),
        )
    )


def reference_component_ids(num_nodes: int, edges: set[tuple]) -> list[int]:
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_skewed_fingerprints() -> np.ndarray:
    """Generate isolated near pairs, a long chain, a dense cluster and many fingerprints sharing a 32-bit half."""
    rng = random.Random(0)

    def flip_random_bits(value: int, num_flips: int, num_bits: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(num_bits), num_flips))

    values = [rng.getrandbits(64) for _ in range(1500)]
    values += [flip_random_bits(value, rng.randrange(1, 7)) for value in values]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], 3))
    values += [
        flip_random_bits(values[0], rng.randrange(5), 14) for _ in range(600)
    ] + [rng.getrandbits(16) for _ in range(600)]
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_vantage_point_trees_find_all_near_pairs(monkeypatch, distance):
    monkeypatch.setattr(vantage, "LEAF_SIZE", 32)
    monkeypatch.setattr(vantage, "COMPARISONS", 500)
    fingerprints = generate_skewed_fingerprints()
    actual_pairs = set()
    forest = vantage.ShardForest.grow(fingerprints[::16], 32, distance)
    rows, shards = map(np.concatenate, zip(*forest.route(fingerprints)))
    for shard in np.unique(shards):
        shard_rows = np.sort(rows[shards == shard])
        for pairs in vantage.iter_near_pairs(
            fingerprints[shard_rows], forest.half[shard], distance
        ):
            actual_pairs.update(zip(*shard_rows[pairs].tolist()))
    assert actual_pairs == brute_force_near_pairs(fingerprints, distance)
    assert np.bincount(shards).max() < len(fingerprints) / 3


def test_link_fingerprints_returns_all_pairs_or_spanning_forest(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIR_BUFFER", 100)
    fingerprints = generate_skewed_fingerprints()
    pairs = brute_force_near_pairs(fingerprints, 3)
    fingerprints_df = create_local_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "node bigint, fingerprint bigint",
    )
    assert_same_rows(
        simhash.link_fingerprints(fingerprints_df, 3, 500).select("parent", "node"),
        pairs,
    )
    component_by_node = dict(
        tuples(
            connected_components(
                simhash.link_fingerprints(fingerprints_df, 3, 500, spanning=True)
            )
        )
    )
    assert [
        component_by_node.get(node, node) for node in range(len(fingerprints))
    ] == reference_component_ids(len(fingerprints), pairs)


def test_deduplication_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (20 + i, text, None, None)
        for i, text in enumerate(["A", "a", "É", "é", "a b", "A\n\tB "])
    ]
    edge_case_df = with_conflicting_columns(table(spark, rows))
    canonical_ids = {2: 1, 4: 3, 5: 3, 21: 20, 25: 24}
    expected = [
        (doc_id, reference_simhash(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in rows
        if doc_id is not None
    ]
    actual = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in tuples(
            simhash.find_near_duplicates(edge_case_df)
        )
    ]
    assert_same_rows(actual, expected)
    deduplicated_df = simhash.drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "node"),
        [(doc_id, "mine") for doc_id in (1, 3, 6, 7, 20, 22, 23, 24, LONG_DOC_ID)],
    )


def test_texts_are_not_shuffled_when_ids_are_unique(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, ["a b c", "A b c", "x y z"])
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (2,)])
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [
        (1, "a b c", "web"),
        (1, "a b c", "books"),
        (2, "x y z", "books"),
        (2, "x y z", "web"),
        (3, "x y z", "a"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_local_df(spark, rows, "doc_id int, text string, row string")
    )
    assert_same_rows(deduplicated_df, [(1, "a b c", "books"), (2, "x y z", "books")])


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference(spark, larger_tables):
    doc_ids, texts = zip(*sorted(read(larger_tables, "documents", "doc_id", "text")))
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_component_ids(
        len(doc_ids), brute_force_near_pairs(np.array(fingerprints, np.uint64), 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[component_id])
        for doc_id, fingerprint, component_id in zip(
            doc_ids, fingerprints, component_ids
        )
    ]
    assert any(a >= b for a, b in pairwise(component_ids))
    assert_same_rows(queries.near_duplicate_groups(spark, larger_tables), expected)
