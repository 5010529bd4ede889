"""Tests for grouping records into baskets and training a classifier on them."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_baskets_df, tuples
from trug.jobs.models import learn_and_classify
from trug.operators import gathering
from trug.operators.summaries import create_local_df

POINTS = "id bigint, kind string"
RECORDS = "id bigint, item string"


@pytest.fixture(params=["few items", "many items"], autouse=True)
def any_number_of_items(request, monkeypatch):
    if request.param == "many items":
        monkeypatch.setattr(gathering, "MAX_CODES", 0)


def collect_sorted_baskets(baskets_df) -> list[tuple]:
    return tuples(baskets_df.select("id", F.sort_array("items")))


def test_prunes_infrequent_items_from_skewed_basket(spark):
    records = [(0, f"rare {i}") for i in range(500)] + [
        (0, "a"),
        (0, "a"),
        (1, "a"),
        (9, "a"),
    ]
    records += [(None, "a"), (2, None)]
    baskets_df = gathering.build_pruned_baskets(
        spark.range(4), create_local_df(spark, records, RECORDS), 0.5
    )
    assert_same_rows(
        collect_sorted_baskets(baskets_df), [(0, ["a"]), (1, ["a"]), (2, []), (3, [])]
    )


def test_keeps_item_frequent_only_in_small_group(spark):
    points_df = create_local_df(
        spark, [(i, "small" if i < 2 else "large") for i in range(40)], POINTS
    )
    baskets_df = gathering.build_pruned_baskets(
        points_df, create_local_df(spark, [(0, "a"), (1, "a")], RECORDS), 0.9, "kind"
    )
    assert_same_rows(
        collect_sorted_baskets(baskets_df), [(i, ["a"] * (i < 2)) for i in range(40)]
    )


def test_record_with_null_item_produces_empty_basket(spark):
    records_df = create_local_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, None)], RECORDS
    )
    assert_same_rows(
        collect_sorted_baskets(gathering.group_records(records_df, records_df, 0.5)),
        [(1, ["a", "b"]), (2, [])],
    )


def test_roll_up_merges_identical_baskets(spark):
    hierarchy_df = create_local_df(
        spark, [("a", 2), ("b", 2), ("c", 1), ("d", None)], "item string, parent int"
    )
    baskets_df = create_baskets_df(
        spark, [["a", "b"], ["b"], ["c", "a", None], ["d", "unknown"], None]
    )
    assert_same_rows(
        gathering.roll_up(baskets_df, hierarchy_df), [([2], 2), ([1, 2], 1), ([], 2)]
    )


def test_classifier_labels_unlabelled_points_with_exact_confidences(spark, tmp_path):
    rng = random.Random(3)
    labels = ["wet", "dry", "dry"] * 30
    points = [
        (point_id, label if point_id < 60 else None)
        for point_id, label in enumerate(labels)
    ] + [(99, None)]
    records = [
        (point_id, item)
        for point_id, label in enumerate(labels)
        for item in (label, str(rng.random()))
    ]
    records.append((1, "wet"))
    predictions_df = learn_and_classify(
        create_local_df(spark, points, POINTS),
        create_local_df(spark, records, RECORDS),
        "kind",
        str(tmp_path / "rules"),
    )
    expected = [
        (point_id, label, [label], 20 / 21 if label == "wet" else 1.0)
        for point_id, label in enumerate(labels)
    ]
    assert_same_rows(predictions_df, [*expected, (99, "dry", [], 2 / 3)])
    assert spark.read.parquet(str(tmp_path / "rules")).count() == 4


def test_classifier_predicts_null_without_training_labels(spark, tmp_path):
    points_df = create_local_df(spark, [(1, None)], POINTS)
    records_df = create_local_df(spark, [(1, "a")], RECORDS)
    assert tuples(
        learn_and_classify(points_df, records_df, "kind", str(tmp_path / "rules"))
    ) == [(1, None, None, None)]
