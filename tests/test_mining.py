"""Tests comparing itemset and rule mining against brute-force results for every execution strategy."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import as_set
from tests.helpers import assert_same_rows, create_baskets_df, task_metrics, tuples
from trug.operators import skew
from trug.operators.mining import (
    classifier,
    counting,
    itemsets,
    lookup,
    matching,
    rules,
    search,
    top_itemsets,
)
from trug.operators.mining.evaluation import cross_validate
from trug.operators.mining.sequences import frequent_sequences
from trug.operators.mining.strata import Strata, Threshold, min_count, min_count_column
from trug.operators.summaries import create_local_df
from trug.workspace import session_settings

SAMPLE_BASKETS = [
    list(items) for items in ["ab", "bac", "abc", "cb", "cde", "de", "edz", ""]
]


def generate_baskets(count: int, seed: int = 0) -> list:
    """Generate skewed baskets with duplicate items and nulls; a third are copies of one basket."""
    rng = random.Random(seed)
    items = ["", "a", "B", "é", None, *"cdefghij"]
    random_baskets = [
        rng.choices(items, range(13, 0, -1), k=rng.randrange(9))
        for _ in range(2 * count // 3)
    ]
    return [
        None,
        *random_baskets,
        *[["a", "j", "é"]] * (count - len(random_baskets) - 1),
    ]


@pytest.fixture(
    params=["one level a pass", "looking ahead", "too many items", "too many itemsets"]
)
def any_search(request, monkeypatch):
    module, name, value = {
        "one level a pass": (search, "LOOKAHEAD", 0),
        "looking ahead": (counting, "BATCH_ROWS", 7),
        "too many items": (counting, "MAX_ITEMS", 2),
        "too many itemsets": (counting, "MAX_ITEMSETS", 3),
    }[request.param]
    monkeypatch.setattr(module, name, value)
    if name == "MAX_ITEMSETS":
        monkeypatch.setattr(search, "LOOKAHEAD", 0)


@pytest.fixture(params=["sent", "shuffled"])
def any_matcher(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(matching, "MAX_SENT_RULES", 1)
        monkeypatch.setattr(matching, "BASKETS_PER_TILE", 9)
        monkeypatch.setattr(matching, "RULES_PER_TILE", 2)


def test_sample_rules_are_ranked_by_length_then_interest(spark):
    rules_df = rules.mine_rules(create_baskets_df(spark, SAMPLE_BASKETS), 0.25, 0.5)
    ranked_df = rules.top_n_by_length(
        rules_df, ["antecedent", "consequent"], "interest", 20
    )
    result_df = ranked_df.select(
        "rank",
        F.array_join("antecedent", ""),
        F.col("consequent")[0],
        "confidence",
        "interest",
    )
    expected = [
        ("ac", "b", 1.0, 1 / 2),
        ("bc", "a", 2 / 3, 7 / 24),
        ("ab", "c", 2 / 3, 1 / 6),
        ("d", "e", 1.0, 5 / 8),
        ("e", "d", 1.0, 5 / 8),
        ("a", "b", 1.0, 1 / 2),
        ("b", "a", 3 / 4, 3 / 8),
        ("b", "c", 3 / 4, 1 / 4),
        ("c", "b", 3 / 4, 1 / 4),
        ("a", "c", 2 / 3, 1 / 6),
        ("c", "a", 1 / 2, 1 / 8),
    ]
    assert_same_rows(
        result_df, [(rank, *rule) for rank, rule in enumerate(expected, 1)]
    )


def test_all_search_strategies_find_same_itemsets(spark, any_search):
    baskets = generate_baskets(200)
    result = itemsets.frequent_itemsets(create_baskets_df(spark, baskets), 0.02)
    assert result.baskets == 200
    assert_same_rows(result.table, brute_force.frequent_itemsets(baskets, 4).items())


def test_all_search_strategies_compute_weighted_counts_per_stratum(spark, any_search):
    baskets = generate_baskets(90)
    weighted_df = create_baskets_df(spark, baskets).withColumn(
        "copies", F.col("id") % 7 + 1
    )
    strata = Strata.of(weighted_df, F.col("id") % 2, 2, weight="copies")
    result = itemsets.mine_strata(
        strata,
        [Threshold(0, (0,), floor=20), Threshold(0, (0, 1), floor=30)],
        max_size=3,
    )
    even_counts, odd_counts = (
        brute_force.count_all_itemsets(
            [
                items
                for n, items in enumerate(baskets)
                if n % 2 == parity
                for _ in range(n % 7 + 1)
            ]
        )
        for parity in (0, 1)
    )
    frequent = [
        items
        for items in even_counts + odd_counts
        if len(items) <= 3
        and (even_counts[items] >= 20 or (even_counts + odd_counts)[items] >= 30)
    ]
    assert_same_rows(
        result.table,
        [(items, [even_counts[items], odd_counts[items]]) for items in frequent],
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    baskets=st.lists(
        st.none()
        | st.lists(st.sampled_from([None, "", "a", "b", "c", "d"]), max_size=7),
        max_size=12,
    ),
    percent=st.integers(0, 100),
    partitions=st.sampled_from([1, 7]),
)
def test_itemsets_match_brute_force_for_arbitrary_baskets(
    spark, baskets, percent, partitions
):
    result = itemsets.frequent_itemsets(
        create_baskets_df(spark, baskets, partitions), percent / 100
    )
    assert_same_rows(
        result.table,
        brute_force.frequent_itemsets(
            baskets, Fraction(percent * len(baskets), 100)
        ).items(),
    )


def test_rules_match_mllib(spark):
    baskets_df = create_baskets_df(
        spark, [sorted(as_set(items)) for items in generate_baskets(200)]
    )
    mllib_df = (
        FPGrowth(minSupport=0.03125, minConfidence=0.3).fit(baskets_df).associationRules
    )
    result_df = rules.with_measures(rules.mine_rules(baskets_df, 0.03125, 0.3), 200)
    assert_same_rows(
        result_df.select(mllib_df.columns),
        tuples(mllib_df.withColumn("antecedent", F.sort_array("antecedent"))),
    )


def test_support_threshold_is_inclusive(spark, any_search):
    baskets = [["x", "y", "z"]] * 7 + [["w"]] * 6 + [[]] * 87
    assert (
        itemsets.frequent_itemsets(
            create_baskets_df(spark, baskets), 0.07
        ).table.count()
        == 7
    )


@pytest.mark.parametrize(
    ("share", "baskets", "count"),
    [(0.07, 100, 7), (1 / 3, 9, 3), (0.1, 10**17 + 1, 10**16 + 1)],
)
def test_thresholds_are_exact(spark, share, baskets, count):
    assert min_count(share, baskets) == count
    assert tuples(spark.range(1).select(min_count_column(share, F.lit(baskets)))) == [
        (count,)
    ]


@pytest.mark.parametrize(
    ("support", "confidence"), [(-0.1, 0.5), (1.1, 0.5), (0.5, 2), (float("nan"), 0.5)]
)
def test_rejects_out_of_range_support_and_confidence(spark, support, confidence):
    with pytest.raises(ValueError, match="between 0 and 1"):
        rules.mine_rules(create_baskets_df(spark, SAMPLE_BASKETS), support, confidence)


@pytest.mark.parametrize("max_strata", [32, 1])
def test_groups_are_mined_independently(spark, monkeypatch, max_strata):
    monkeypatch.setattr(itemsets, "MAX_STRATA", max_strata)
    groups = {
        "large": generate_baskets(90),
        "small": generate_baskets(12, 1),
        "lone": [[*"abc"]],
        None: SAMPLE_BASKETS,
    }
    rows = [(group, items) for group, baskets in groups.items() for items in baskets]
    result_df = itemsets.frequent_itemsets_by(
        create_local_df(spark, rows, "kind string, items array<string>"), "kind", 0.1, 3
    )
    expected = [
        (group, items, count, len(baskets))
        for group, baskets in groups.items()
        for items, count in brute_force.frequent_itemsets(
            baskets, max(3, Fraction(len(baskets), 10))
        ).items()
        if group
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("cells", "words"), [(10**6, 10**6), (20, 10**6), (100, 9)])
def test_support_lookup_handles_arbitrary_itemsets(spark, monkeypatch, cells, words):
    monkeypatch.setattr(lookup, "CELLS_PER_BLOCK", cells)
    monkeypatch.setattr(lookup, "HELD_WORDS", words)
    baskets = generate_baskets(150)
    query_itemsets = [[], ["unknown", "a"], *generate_baskets(30, 1)]
    result_df = lookup.look_up_support(
        create_baskets_df(spark, baskets), create_baskets_df(spark, query_itemsets)
    )
    counts = [
        sum(as_set(items) <= as_set(basket) for basket in baskets)
        for items in query_itemsets
    ]
    assert_same_rows(
        result_df,
        [(query_id, count, count / 150) for query_id, count in enumerate(counts)],
    )


def test_support_lookup_is_exact_for_over_200_000_distinct_itemsets(spark):
    # Each ID's items are the positions of its set bits. An itemset with k bits, all within
    # the lowest 12, appears in one of every 2 ** k baskets.
    items_col = F.expr("filter(sequence(0, 17), bit -> bit_get(id, bit) = 1)")
    baskets_df, queries_df = (
        spark.range(size).withColumn("items", items_col) for size in (2**12, 210_000)
    )
    result_df = lookup.look_up_support(baskets_df.union(baskets_df), queries_df)
    is_correct = F.col("freq") == F.when(
        F.col("id") < 2**12, F.pow(2, 13 - F.bit_count("id"))
    ).otherwise(0)
    assert tuples(result_df.groupBy(is_correct).count()) == [(True, 210_000)]


@pytest.mark.parametrize("slot", ["id div 210", "id % 1000"])
def test_clearly_frequent_itemsets_have_exact_support_in_any_row_order(spark, slot):
    items_expr = f"array(if({slot} < 110, 'a', null), if({slot} < 89, 'b', null), if({slot} >= 21, 'c', null)) AS items"
    result_df = itemsets.clearly_frequent_itemsets(
        spark.range(210_000).selectExpr(items_expr), 0.1, 0.01
    )
    assert_same_rows(result_df, [(["a"], 0.11), (["c"], 0.979)])


def test_class_rules_are_extended_only_when_an_extra_item_improves_them(spark):
    plants = [f"plant {i}" for i in range(1000)]
    rows = [("rare", plants)] * 2 + [
        ("only x", ["x", *plants[n::20]]) for n in range(20)
    ] * 3
    rows += [("only y", ["y"])] * 60 + [("both", ["x", "y"])] * 30
    rules_df = classifier.learn_class_rules(
        create_local_df(spark, rows, "kind string, items array<string>"), "kind", 0.1
    )
    assert rules_df.filter("consequent[0] = 'rare'").count() == 1001
    assert_same_rows(
        rules_df.filter("size(antecedent) > 1").drop("score"),
        [(["x", "y"], ["both"], 30, 30, 1.0)],
    )


def test_simultaneous_events_do_not_form_a_sequence(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 1),
        (1, "a", 2),
        (1, "a", 2),
        (2, "b", 5),
        (2, "a", 6),
        (2, "a", 7),
        (3, "a", None),
    ]
    result_df = frequent_sequences(
        create_local_df(spark, rows, "id int, item string, time int"), 1.0
    )
    assert_same_rows(
        result_df, [([*pattern], 2, 1.0) for pattern in ("a", "b", "aa", "ba")]
    )


@pytest.mark.parametrize("broadcast_bytes", [10 << 20, -1])
def test_sequence_mining_handles_nulls_duplicates_and_skewed_key(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    rng = random.Random(4)
    rows = []
    counts = Counter()
    for key, length in enumerate([12] + [4] * 19):
        sequence = sorted(
            (rng.randrange(6), rng.choice(["", "a", "a", "B"])) for _ in range(length)
        )
        subsequences = [
            dict(subsequence)
            for size in range(1, length + 1)
            for subsequence in combinations(sequence, size)
        ]
        counts.update({tuple(subsequence.values()) for subsequence in subsequences})
        rows += [(key, item, time) for time, item in sequence]
    rows_with_nulls = [(None, "a", 1), (20, None, 1), (21, "a", None)]
    events_df = create_local_df(
        spark, rows + rows[::3] + rows_with_nulls, "id int, item string, time int"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        result_df = frequent_sequences(events_df, 0.2)
        empty_result_df = frequent_sequences(events_df.filter("id >= 20"), 0.2)
    assert_same_rows(
        result_df,
        [
            ([*pattern], freq, freq / 20)
            for pattern, freq in counts.items()
            if freq >= 4
        ],
    )
    assert_same_rows(empty_result_df, [])


def test_sequence_mining_scans_twice_and_does_not_write_infrequent_matches(
    spark, tmp_path
):
    # Each of the 200 sequences is a random permutation of the same 20 items, so no ordered pair is frequent.
    rng = random.Random(0)
    rows_scanned = spark.sparkContext.accumulator(0)
    rows = [
        (key, item, time)
        for key in range(200)
        for time, item in enumerate(rng.sample(range(20), 20))
    ]

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    events_df = create_local_df(spark, rows, "id int, item int, time int")
    with task_metrics(spark, tmp_path) as tasks:
        result_df = frequent_sequences(
            events_df.mapInArrow(count_scanned_rows, events_df.schema), 0.9
        )
    assert_same_rows(result_df, [([item], 200, 1.0) for item in range(20)])
    assert rows_scanned.value == 2 * len(rows)
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 2 * len(
        rows
    )


def reference_top_itemsets(counts: dict, k: int, min_size: int) -> list[tuple]:
    ranked = sorted(
        (-freq, -len(items), items)
        for items, freq in counts.items()
        if len(items) >= min_size
    )
    return [
        (rank, items, -neg_freq)
        for rank, (neg_freq, _, items) in enumerate(ranked[:k], 1)
    ]


@pytest.mark.parametrize(("k", "min_size"), [(25, 3), (5000, 1)])
def test_top_itemsets_expands_search_until_complete(
    spark, monkeypatch, any_search, k, min_size
):
    monkeypatch.setattr(top_itemsets, "FIRST_ITEMS", 2)
    baskets = generate_baskets(60)
    result_df = top_itemsets.top_itemsets(
        create_baskets_df(spark, baskets), k, min_size
    )
    assert_same_rows(
        result_df,
        reference_top_itemsets(brute_force.count_all_itemsets(baskets), k, min_size),
    )


def test_top_itemsets_handles_exponentially_many_ties(spark):
    large_basket = tuple(f"{i:02}" for i in range(40))
    largest_itemset_counts = {
        items: 2 for size in (40, 39, 38) for items in combinations(large_basket, size)
    }
    result_df = top_itemsets.top_itemsets(
        create_baskets_df(spark, [large_basket, large_basket]), 50, 4
    )
    assert_same_rows(result_df, reference_top_itemsets(largest_itemset_counts, 50, 4))


@pytest.mark.parametrize("long_itemset", [8, 1])
def test_productive_rules_have_higher_confidence_than_all_subrules(
    spark, monkeypatch, long_itemset
):
    monkeypatch.setattr(rules, "LONG_ITEMSET", long_itemset)
    baskets = generate_baskets(200)
    counts = brute_force.frequent_itemsets(baskets, 2)
    expected = []
    for antecedent, consequent, _, confidence in brute_force.rules(counts, "0.4"):
        subsets = [
            subset
            for size in range(len(antecedent))
            for subset in combinations(antecedent, size)
        ]
        max_subrule_confidence = max(
            counts[tuple(sorted({*subset, consequent}))] / counts.get(subset, 200)
            for subset in subsets
        )
        expected += [(antecedent, [consequent], confidence, max_subrule_confidence)] * (
            confidence > max_subrule_confidence
        )
    mined_itemsets = itemsets.frequent_itemsets(create_baskets_df(spark, baskets), 0.01)
    assert_same_rows(rules.productive_rules(mined_itemsets, 0.4), expected)


def test_held_out_fold_does_not_leak_into_training(spark):
    baskets = generate_baskets(100)
    modified_baskets = [
        [*"xyz"] if basket_id % 5 == 0 else items
        for basket_id, items in enumerate(baskets)
    ]
    original_rules_df, modified_rules_df = (
        cross_validate(create_baskets_df(spark, dataset), "id", 5, 0.1, 0.3).filter(
            "fold = 0"
        )
        for dataset in (baskets, modified_baskets)
    )
    assert_same_rows(
        modified_rules_df, [(*rule[:4], 0, None) for rule in tuples(original_rules_df)]
    )


@pytest.mark.parametrize("only_new", [True, False])
def test_predictions_and_recommendations_match_brute_force(
    spark, any_matcher, only_new
):
    rule_rows = [
        (a, [c], score)
        for a, c, _, score in brute_force.rules(
            brute_force.frequent_itemsets(SAMPLE_BASKETS, 1), "0"
        )
    ]
    rule_rows.append(((), ["default"], 0.3))
    rules_df = create_local_df(
        spark,
        rule_rows,
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    matcher = matching.build_rule_matcher(rules_df, only_new=only_new)
    baskets = generate_baskets(100)
    predictions, recommendations = [], []
    for basket_id, items in enumerate(map(as_set, baskets)):
        matched_rules = sorted(
            (-score, c, len(a), a)
            for a, c, score in rule_rows
            if items >= {*a} and not (only_new and c[0] in items)
        )
        best_rules = [
            next(rule for rule in matched_rules if rule[1] == [c])
            for c in Counter(rule[1][0] for rule in matched_rules)
        ]
        predictions.append(
            (basket_id, sorted(c[0] for _, c, _, _ in best_rules), len(matched_rules))
        )
        recommendations += [
            (basket_id, rank, a, c, -neg_score)
            for rank, (neg_score, c, _, a) in enumerate(best_rules[:3], 1)
        ]
    assert_same_rows(
        matcher.predict(create_baskets_df(spark, baskets), count_rules=True).drop(
            "items"
        ),
        predictions,
    )
    assert_same_rows(
        matcher.recommend(create_baskets_df(spark, baskets), 3), recommendations
    )
