"""Tests for column expressions: line parsing, report formatting, rule measures and bitsets."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_baskets_df, tuples
from trug.functions import bits, measures
from trug.functions.baskets import item_set, parse_basket_items, parse_basket_name
from trug.functions.rendering import format_report_line
from trug.operators.summaries import create_local_df

COUNTS_SCHEMA = "freq_both bigint, freq_antecedent bigint, freq_consequent bigint"


def test_line_parsing_splits_on_every_comma(spark):
    lines = ["", "name only", "a,", ",", ' a ,"b,c", d,d']
    parsed_df = create_local_df(spark, zip(lines), "line string").select(
        parse_basket_name("line"), parse_basket_items("line")
    )
    assert tuples(parsed_df) == [
        (line.split(",")[0], line.split(",")[1:]) for line in lines
    ]


def test_item_set_drops_nulls_and_duplicates_and_sorts_by_code_point(spark):
    baskets_df = create_baskets_df(
        spark, [None, [None], ["b", None, "\U0001f331", "", "b", "\uff5a", "B"]]
    )
    assert tuples(baskets_df.select(item_set("items"))) == [
        ([],),
        ([],),
        (["", "B", "b", "\uff5a", "\U0001f331"],),
    ]


def test_report_line_fields_match_python_str(spark):
    rows = [
        (7, "some plant", ["a", "b"], [1, 2], True),
        (None, None, None, [], False),
        (-1, "", [None], [None], None),
    ]
    df = create_local_df(
        spark, rows, "a bigint, b string, c array<string>, d array<int>, e boolean"
    )
    assert tuples(df.select(format_report_line(df))) == [
        (",".join(map(str, row)),) for row in rows
    ]


def test_report_line_does_not_escape_special_characters(spark):
    df = create_local_df(
        spark, [('a,"b"', ["it's", "\\"])], "name string, items array<string>"
    )
    assert tuples(df.select(format_report_line(df))) == [("a,\"b\",['it's', '\\']",)]


def test_report_line_doubles_match_python_str(spark):
    rng = random.Random(1)
    ratios = [
        rng.randrange(1, 10 ** rng.randrange(1, 7)) / rng.randrange(1, 10**6)
        for _ in range(2000)
    ]
    values = [
        0.0,
        1.0,
        0.0005,
        -1e-4,
        5e-05,
        1e7,
        1.5e15,
        1e16,
        1e-100,
        float("nan"),
        float("-inf"),
        None,
        *ratios,
    ]
    df = create_local_df(spark, zip(values), "value double")
    assert tuples(df.select(format_report_line(df))) == [
        (str(value),) for value in values
    ]


def test_confidence_and_interest_keep_full_precision(spark):
    scores_df = create_local_df(spark, [(3529, 3579, 5926)], COUNTS_SCHEMA).select(
        measures.confidence(), measures.interest(34781)
    )
    assert tuples(scores_df) == [(3529 / 3579, 3529 / 3579 - 5926 / 34781)]


def test_interest_is_an_absolute_difference(spark):
    assert tuples(
        create_local_df(spark, [(1, 4, 3)], COUNTS_SCHEMA).select(measures.interest(8))
    ) == [(1 / 8,)]


@pytest.mark.parametrize("unit", [1, 10**17])
def test_measures_avoid_overflow_and_division_by_zero(spark, unit):
    rules_df = create_local_df(
        spark,
        [(2 * unit, 4 * unit, 3 * unit), (4 * unit, 4 * unit, 10 * unit)],
        COUNTS_SCHEMA,
    )
    measures_df = rules_df.select(
        *[
            f(10 * unit)
            for f in (measures.lift, measures.conviction, measures.chi_square)
        ]
    )
    assert_same_rows(measures_df, [(20 / 12, 1.4, unit * 640 / 504), (1.0, None, None)])


@pytest.mark.parametrize("width", [1, 64, 65, 200])
def test_bitset_operations_across_word_boundaries(spark, width):
    vocabulary = [str(position) for position in range(width)]
    set_positions = sorted({0, 63 % width, width - 1})
    encoded_df = create_baskets_df(
        spark, [[*map(str, set_positions), "unlisted", None, "0"]]
    ).select(
        bits.items_to_bitset("items", vocabulary).alias("bits"),
        bits.singleton_bitset(F.lit(width - 1), width).alias("last"),
    )
    result_df = encoded_df.withColumn(
        "rest", bits.bitset_difference("bits", "last", width)
    ).select(
        F.filter(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda position: bits.has_bit("bits", position),
        ),
        bits.bitset_cardinality("rest", width),
        bits.bitset_cardinality("bits", width, among=[width - 1]),
    )
    assert tuples(result_df) == [(set_positions, len(set_positions) - 1, 1)]
