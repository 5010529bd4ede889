"""Tests for source mixing against a reference water-filling implementation that uses exact fractions."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read, tuples
from tests.llm.corpus import (
    edge_case_rows,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from trug.llm import queries
from trug.llm.mixing import allocate_targets, compute_document_sizes, plan_mix
from trug.operators.summaries import create_local_df
from trug.workspace import session_settings

WEIGHTS_SCHEMA = "source string, weight double"


def reference_water_filling(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: int
) -> dict:
    clamped = {}
    while True:
        remaining = Fraction(budget_ratio) * sum(sizes.values()) - sum(clamped.values())
        active = [source for source in sizes if source not in clamped]
        targets = {
            source: remaining
            * weights[source]
            / (sum(weights[name] for name in active) or 1)
            for source in active
        }
        over_cap = {
            name: max_epochs * sizes[name]
            for name in active
            if targets[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return {
                source: float(target) for source, target in (targets | clamped).items()
            }
        clamped |= over_cap


def assert_valid_training_mix(actual: list[tuple], input_rows: list[tuple]) -> None:
    """Assert that the mix meets the reference targets. ``input_rows`` are ``(doc_id, text, source)`` tuples."""
    sizes = Counter()
    max_sizes = defaultdict(int)
    totals = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_water_filling(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5, 2
    )
    expected = [
        (doc_id, len(split_on_whitespace(text)), sizes[source], targets[source])
        for doc_id, text, source in input_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for (_, size, _, _, sampled_words, source, _), count in Counter(actual).items():
        assert sampled_words in (0, size, 2 * size)
        totals[source], max_sizes[source] = totals[source] + count * sampled_words, max(
            max_sizes[source], count * size
        )
    assert all(
        abs(totals[source] - targets[source]) <= max_sizes[source] / 2 + 1e-6
        for source in sizes
    )


@pytest.mark.parametrize("share", [0, 0.5, 2.5, 9])
def test_targets_match_reference_water_filling(spark, share):
    rng = random.Random(0)
    sizes, weights = (
        {str(i): rng.choice(options) for i in range(40)}
        for options in ([0, 9, 80, 700], [0, 1, 3, 50])
    )
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    targets_df = allocate_targets(
        create_local_df(
            spark, rows, "source string, source_size bigint, weight double"
        ),
        share,
        4,
    )
    assert_same_rows(
        targets_df.select("source", "target"),
        reference_water_filling(sizes, weights, share, 4).items(),
    )


def test_skewed_source_is_salted_and_plan_is_independent_of_partitioning(spark):
    source = (
        F.when(F.col("id") % 2 == 0, "hot")
        .otherwise((F.col("id") % 6).cast("string"))
        .alias("source")
    )
    sizes_df = spark.range(90_000).select(
        F.col("id").alias("doc_id"), source, (F.col("id") % 50).alias("size")
    )
    weights_df = create_local_df(
        spark, [("hot", 2.0), ("1", 1.0), ("3", None)], WEIGHTS_SCHEMA
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mix, repartitioned_mix = (
            plan_mix(df, weights_df, 0.7, seed=5)
            for df in (sizes_df, sizes_df.repartition(5))
        )
        totals_df = mix.sample(sizes_df).groupBy("source").agg(F.sum("size"))
        assert dict(tuples(totals_df)) == pytest.approx(
            {"hot": 1_029_000, "1": 514_500}, abs=50
        )
    assert mix.spread.parts
    assert_same_rows(mix.sources, tuples(repartitioned_mix.sources))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    df = with_conflicting_columns(table(spark, rows))
    sizes_df = compute_document_sizes(df)
    mix = queries.plan_training_mix(sizes_df)
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies",
        "source",
        "copies",
    )
    plan_rows = tuples(mix.with_copies(sizes_df).selectExpr(*columns))
    assert_valid_training_mix(
        plan_rows, [(doc_id, text, source) for doc_id, text, _, source in rows]
    )
    sampled_df = mix.sample(df)
    assert sampled_df.columns == df.columns
    assert_same_rows(
        sampled_df.select("doc_id", "copies"),
        [(row[0], "mine") for row in plan_rows for _ in range(row[-1])],
    )
    assert_same_rows(mix.epoch(df, 0).union(mix.epoch(df, 1)), tuples(sampled_df))


def test_corpus_mix_meets_source_targets(spark, larger_tables):
    rows = read(larger_tables, "documents", "doc_id", "text", "source")
    assert_valid_training_mix(tuples(queries.source_mix(spark, larger_tables)), rows)
