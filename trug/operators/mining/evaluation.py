"""Evaluate association rules with threshold sweeps, drift detection, cross-validation and holdout accuracy."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least, check_fraction
from trug.functions.baskets import distinct_items
from trug.operators.mining.itemsets import frequent_itemsets, mine_strata
from trug.operators.mining.matching import build_rule_matcher
from trug.operators.mining.rules import association_rules, rule_counts
from trug.operators.mining.strata import Strata, Threshold, min_count


def threshold_sweep(
    baskets: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Return the ``itemsets`` count, ``largest`` itemset size and ``rules`` count per ``support`` and ``confidence``.

    The baskets are mined once, at the lowest thresholds.
    """
    for support in supports:
        check_fraction("support", support)
    for confidence in confidences:
        check_fraction("confidence", confidence)
    itemsets = frequent_itemsets(baskets, min(supports))
    rules = association_rules(itemsets, min(confidences)).select(
        F.col("freq_both").alias("freq"), "confidence"
    )
    # Union itemsets and rules: itemset rows have a null confidence, and rule rows have a null size.
    combined = itemsets.table.select("freq", F.size("items").alias("size")).unionByName(
        rules, allowMissingColumns=True
    )

    def aggregate_metrics(support: float, confidence: float) -> Column:
        is_frequent = F.col("freq") >= min_count(support, itemsets.baskets)
        return F.struct(
            F.lit(float(support)).alias("support"),
            F.lit(float(confidence)).alias("confidence"),
            F.count(F.when(is_frequent, F.col("size"))).alias("itemsets"),
            F.coalesce(F.max(F.when(is_frequent, F.col("size"))), F.lit(0)).alias(
                "largest"
            ),
            F.count_if(is_frequent & (F.col("confidence") >= confidence)).alias(
                "rules"
            ),
        )

    metrics = F.array(
        *[
            aggregate_metrics(*thresholds)
            for thresholds in product(supports, confidences)
        ]
    )
    return combined.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def _count_in_strata(counts_col: str, strata: Sequence[int]) -> Column:
    return sum(F.col(counts_col)[stratum] for stratum in strata)


def _confidence_in_strata(strata: Sequence[int]) -> Column:
    return F.try_divide(
        _count_in_strata("freq_both", strata),
        _count_in_strata("freq_antecedent", strata),
    )


def _is_rule(
    threshold: Threshold, stratum_sizes: Sequence[int], confidence: float
) -> Column:
    is_frequent = _count_in_strata(
        "freq_both", threshold.strata
    ) >= threshold.min_count(stratum_sizes)
    return is_frequent & (_confidence_in_strata(threshold.strata) >= confidence)


def rule_drift(
    older: DataFrame, newer: DataFrame, support: float, confidence: float
) -> DataFrame:
    """Return the rules mined from either basket table, with ``found_in`` set to ``older``, ``newer`` or ``both``.

    ``older_confidence`` and ``newer_confidence`` are the actual values even where the rule falls below a threshold.
    """
    check_fraction("confidence", confidence)
    thresholds = [Threshold(support, (0,)), Threshold(support, (1,))]
    itemsets = mine_strata(Strata.stack(older, newer), thresholds)
    in_older, in_newer = (
        _is_rule(threshold, itemsets.baskets, confidence) for threshold in thresholds
    )
    comparison = rule_counts(itemsets.table).select(
        "antecedent",
        "consequent",
        _confidence_in_strata([0]).alias("older_confidence"),
        _confidence_in_strata([1]).alias("newer_confidence"),
        F.when(in_older & in_newer, "both")
        .when(in_older, "older")
        .when(in_newer, "newer")
        .alias("found_in"),
    )
    return comparison.filter(F.col("found_in").isNotNull())


def cross_validate(
    baskets: DataFrame, key_col: str, num_folds: int, support: float, confidence: float
) -> DataFrame:
    """For each ``fold``, mine rules from the other folds and evaluate them on the held-out baskets.

    A basket's fold is its integer ``key_col`` modulo ``num_folds``. ``test_baskets`` counts the held-out baskets with
    the antecedent, and ``test_confidence`` is the fraction of those with the consequent. All folds are mined in one run.
    """
    check_at_least("folds", num_folds, 2)
    check_fraction("confidence", confidence)
    train_thresholds = [
        Threshold(support, tuple(i for i in range(num_folds) if i != fold))
        for fold in range(num_folds)
    ]
    itemsets = mine_strata(
        Strata.of(baskets, F.pmod(key_col, F.lit(num_folds)), num_folds),
        train_thresholds,
    )
    fold_counts = rule_counts(itemsets.table).select(
        "antecedent",
        "consequent",
        _count_in_strata("freq_both", range(num_folds)).alias("all_both"),
        _count_in_strata("freq_antecedent", range(num_folds)).alias("all_antecedent"),
        F.posexplode(F.arrays_zip("freq_both", "freq_antecedent")).alias(
            "fold", "test"
        ),
    )
    train_freq_both = F.col("all_both") - F.col("test.freq_both")
    min_freq = F.get(
        F.lit(
            [threshold.min_count(itemsets.baskets) for threshold in train_thresholds]
        ),
        "fold",
    )
    fold_metrics = fold_counts.filter(train_freq_both >= min_freq).select(
        "fold",
        "antecedent",
        "consequent",
        F.try_divide(
            train_freq_both, F.col("all_antecedent") - F.col("test.freq_antecedent")
        ).alias("confidence"),
        F.col("test.freq_antecedent").alias("test_baskets"),
        F.try_divide("test.freq_both", "test.freq_antecedent").alias("test_confidence"),
    )
    return fold_metrics.filter(F.col("confidence") >= confidence)


def prediction_accuracy(
    baskets: DataFrame, rules: DataFrame, items: DataFrame
) -> DataFrame:
    """Return a confusion matrix for each ``item`` in ``items``, comparing rule predictions with basket contents.

    ``hits`` are true positives, ``false_alarms`` false positives, ``misses`` false negatives and ``rejections``
    true negatives. A rule predicts its consequent whether or not the basket already contains it.
    """
    predictions = build_rule_matcher(rules, only_new=False).predict(
        baskets.select("items")
    )
    actual = distinct_items("items")
    item_lists = F.array("predicted", actual, F.array_intersect(actual, "predicted"))
    item_counts = (
        predictions.select(F.posexplode(item_lists).alias("list", "members"))
        .select("list", F.explode("members").alias("item"))
        .groupBy("item")
        .agg(
            *[
                F.count_if(F.col("list") == i).alias(name)
                for i, name in enumerate(["said", "held", "hits"])
            ]
        )
    )
    counts = (
        items.select("item")
        .join(item_counts, "item", "left")
        .fillna(0, ["said", "held", "hits"])
    )
    return counts.select(
        "item",
        "hits",
        (F.col("said") - F.col("hits")).alias("false_alarms"),
        (F.col("held") - F.col("hits")).alias("misses"),
        (baskets.count() - F.col("said") - F.col("held") + F.col("hits")).alias(
            "rejections"
        ),
    )
