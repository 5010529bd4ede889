"""Test scalability: join skew, distributed ordering, query plan efficiency and sketch error bounds."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, tuples
from trug.operators.ordering import (
    top_n_rows,
    split_by_arrival,
    with_offset,
    with_sorted_index,
)
from trug.operators.sketches import find_heavy_hitters, estimate_distances
from trug.operators.skew import salted_join
from trug.operators.summaries import collect_bounded, collect_if_small
from trug.plans.catalogue import QUERIES
from trug.workspace import session_settings

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key, how):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.col("id") % 5000
    )
    skewed_df = spark.range(120_000).withColumn("key", join_key)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, LARGE_INPUT_CONF):
        salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
        expected_df = skewed_df.join(lookup_df, "key", how)
        checksums = [
            tuples(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*expected_df.columns))))
            for df in (salted_df, expected_df)
        ]
        partition_sizes = [
            count
            for _, count in tuples(salted_df.groupBy(F.spark_partition_id()).count())
        ]
    assert salted_df.columns == expected_df.columns and checksums[0] == checksums[1]
    assert max(partition_sizes) < 120_000 / 4


def test_indexes_and_offsets_are_contiguous_across_partitions(spark):
    df = spark.range(1000).select(
        (999 - F.col("id")).alias("key"), F.lit(3).alias("size")
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        indexed_df, count = with_sorted_index(df, ["key"], "position")
        assert count == 1000 and indexed_df.rdd.getNumPartitions() == 8
        assert tuples(indexed_df) == [(key, key, 3) for key in range(1000)]
        assert_same_rows(
            with_offset(df, ["key"], "size"), [(key, 3, 3 * key) for key in range(1000)]
        )
        assert tuples(top_n_rows(df, ["key"], 5000)) == [
            (key + 1, key, 3) for key in range(1000)
        ]


@pytest.mark.parametrize("spread", [0, 1])
def test_split_by_arrival_includes_each_row_exactly_once(spark, spread):
    batches = split_by_arrival(
        spark.range(10).withColumn("at", F.col("id") * spread), "at", 3
    )
    assert [key for batch in batches for key, _ in tuples(batch)] == list(range(10))


def test_collect_helpers_enforce_row_limit(spark):
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None
    with pytest.raises(ValueError, match="at most 3 codes"):
        collect_bounded(spark.range(4), 3, "codes")


@pytest.mark.parametrize(
    "name",
    ["baskets_with_state", "nearest_centroid", "kmeans_baskets", "rule_predictions"],
)
def test_baskets_are_labelled_without_a_shuffle(spark, sample_tables, capsys, name):
    assert "Exchange" not in get_query_plan(QUERIES[name](spark, sample_tables), capsys)


@pytest.mark.parametrize(
    "name",
    [
        "centroid_distances",
        "site_silhouette",
        "range_neighbours",
        "approx_state_distances",
        "vector_dimensions",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_tables, capsys, name
):
    with session_settings(spark, LARGE_INPUT_CONF):
        plan = get_query_plan(QUERIES[name](spark, sample_tables), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_indicator_plants_apply_group_limit_before_shuffle(
    spark, sample_tables, capsys
):
    plan = get_query_plan(
        QUERIES["class_indicator_plants"](spark, sample_tables), capsys
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("order", ["id", "value"])
def test_heavy_hitters_meet_error_bounds_at_high_cardinality(spark, order):
    # Each value v in 0..99 accounts for (2v + 1) / 20,000 of the rows. The other half have unique values.
    slot = F.col("id") % 20_000
    value = (
        F.when(slot < 10_000, F.floor(F.sqrt(slot)))
        .otherwise(-F.col("id"))
        .cast("string")
    )
    df = (
        spark.range(0, 600_000, 1, 4)
        .withColumn("value", value)
        .sortWithinPartitions(order)
    )
    estimates = {
        int(value): count
        for value, count in tuples(find_heavy_hitters(df, "value", 0.005, 0.001))
    }
    assert set(range(50, 100)) <= estimates.keys() <= set(range(40, 100))
    assert all(
        abs(count - 30 * (2 * value + 1)) <= 600 for value, count in estimates.items()
    )


def test_estimated_distances_meet_error_bounds_on_large_sets(spark):
    id_ranges = {
        "a": (0, 200_000),
        "b": (150_000, 300_000),
        "c": (0, 200_000),
        "d": (0, 0),
    }
    items = F.array(
        *[
            F.when(F.col("id").between(start, end - 1), key)
            for key, (start, end) in id_ranges.items()
        ]
    )
    df = spark.range(300_000).select(
        F.col("id").cast("string").alias("name"), F.explode(items).alias("item")
    )
    sets = {key: set(range(*bounds)) for key, bounds in id_ranges.items()}
    estimates = tuples(estimate_distances(df, list(id_ranges)))
    assert len(estimates) == 6
    for a, b, size_a, size_b, distance in estimates:
        assert (size_a, size_b) == pytest.approx((len(sets[a]), len(sets[b])), rel=0.03)
        assert abs(distance - len(sets[a] ^ sets[b])) <= 0.05 * len(sets[a] | sets[b])
