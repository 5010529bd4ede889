"""Association rules: baskets that contain the ``antecedent`` itemset tend to also contain the ``consequent`` item.

Both sides are sorted arrays; the consequent has one element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_fraction
from trug.functions import measures
from trug.operators.mining.itemsets import Itemsets, frequent_itemsets, mine_strata
from trug.operators.mining.strata import Strata, Threshold
from trug.operators.ordering import top_n_rows

# Above this itemset size, enumerating all subsets is expensive enough to justify pruning rules first.
LONG_ITEMSET = 8


def rule_counts(itemsets: DataFrame) -> DataFrame:
    """Generate all candidate rules with their ``freq_both``, ``freq_antecedent`` and ``freq_consequent``.

    ``itemsets`` must be downward closed (include all subsets). Its ``freq`` may be a count or one count per stratum.
    """
    candidates = (
        itemsets.filter(F.size("items") > 1)
        .select("items", "freq", F.explode("items").alias("item"))
        .select(
            F.array_remove("items", F.col("item")).alias("antecedent"),
            F.array("item").alias("consequent"),
            F.col("freq").alias("freq_both"),
        )
    )
    singletons = itemsets.filter(F.size("items") == 1)
    return (
        candidates.join(
            itemsets.selectExpr("items AS antecedent", "freq AS freq_antecedent"),
            "antecedent",
        )
        .join(
            singletons.selectExpr("items AS consequent", "freq AS freq_consequent"),
            "consequent",
        )
        .select(
            "antecedent",
            "consequent",
            "freq_both",
            "freq_antecedent",
            "freq_consequent",
        )
    )


def _score_and_filter_rules(
    counts: DataFrame, baskets: int, confidence: float
) -> DataFrame:
    scored = counts.withColumns(
        {"confidence": measures.confidence(), "interest": measures.interest(baskets)}
    )
    return scored.filter(F.col("confidence") >= confidence)


def association_rules(itemsets: Itemsets, confidence: float) -> DataFrame:
    """Return the rules that meet the minimum confidence, with their counts, ``confidence`` and ``interest``."""
    check_fraction("confidence", confidence)
    return _score_and_filter_rules(
        rule_counts(itemsets.table), itemsets.baskets, confidence
    )


def mine_rules(
    baskets: DataFrame, support: float, confidence: float, weight: str | None = None
) -> DataFrame:
    """Mine frequent itemsets from ``baskets`` and return their :func:`association_rules`."""
    check_fraction("confidence", confidence)
    return association_rules(
        frequent_itemsets(baskets, support, weight=weight), confidence
    )


def rules_for_target(
    baskets: DataFrame,
    target,
    support: float,
    confidence: float,
    max_antecedent: int | None = None,
) -> DataFrame:
    """Return the rules whose consequent is ``target``, with the same columns as :func:`association_rules`.

    Only itemsets that are frequent together with the target are searched, so the minimum support can be much
    lower than is practical when mining all itemsets.
    """
    check_fraction("confidence", confidence)
    has_target = F.coalesce(F.array_contains("items", target), F.lit(False))
    labeled = baskets.select(
        F.array_remove("items", target).alias("items"), has_target.alias("has_target")
    )
    target_threshold = Threshold(support, strata=(1,), share_of=(0, 1))
    mined = mine_strata(
        Strata.of(labeled, F.col("has_target"), 2), [target_threshold], max_antecedent
    )
    counts = mined.table.select(
        F.col("items").alias("antecedent"),
        F.array(F.lit(target)).alias("consequent"),
        F.col("freq")[1].alias("freq_both"),
        (F.col("freq")[0] + F.col("freq")[1]).alias("freq_antecedent"),
        F.lit(mined.baskets[1]).cast("bigint").alias("freq_consequent"),
    )
    return _score_and_filter_rules(counts, sum(mined.baskets), confidence)


def with_measures(rules: DataFrame, baskets: int) -> DataFrame:
    """Add ``support``, ``lift``, ``conviction`` and ``chi_square``, given the total number of ``baskets`` mined."""
    return rules.withColumns(
        {
            "support": measures.share("freq_both", baskets),
            "lift": measures.lift(baskets),
            "conviction": measures.conviction(baskets),
            "chi_square": measures.chi_square(baskets),
        }
    )


def productive_rules(itemsets: Itemsets, confidence: float) -> DataFrame:
    """Return the rules whose ``confidence`` is strictly greater than ``best_simpler``.

    ``best_simpler`` is the highest confidence for the same consequent over all proper subsets of the antecedent,
    including the empty set. Confidences are compared as exact fractions.
    """
    baseline_rules = itemsets.table.filter(F.size("items") == 1).select(
        F.slice("items", 1, 0), "items", "freq", F.lit(itemsets.baskets).cast("bigint")
    )
    subrules = (
        rule_counts(itemsets.table)
        .select("antecedent", "consequent", "freq_both", "freq_antecedent")
        .union(baseline_rules)
        .toDF("subset", "consequent", "simpler_both", "simpler_antecedent")
    )
    rules = association_rules(itemsets, confidence)
    if not itemsets.table.filter(F.size("items") > LONG_ITEMSET).isEmpty():
        # Most long rules are pruned by a subrule with one item fewer, so check those before enumerating all subsets.
        immediate_subsets = F.transform(
            "antecedent", lambda item: F.array_remove("antecedent", item)
        )
        rules = _filter_productive(rules, immediate_subsets, subrules).drop(
            "best_simpler"
        )
    proper_subsets = F.transform(
        F.expr("sequence(0, shiftleft(1, size(antecedent)) - 2)"),
        lambda bitmask: F.filter("antecedent", lambda _, i: F.bit_get(bitmask, i) == 1),
    )
    return _filter_productive(rules, proper_subsets, subrules).select(
        "antecedent", "consequent", "confidence", "best_simpler"
    )


def _filter_productive(
    rules: DataFrame, subsets: Column, subrules: DataFrame
) -> DataFrame:
    """Keep the rules with higher confidence than every subrule whose antecedent is in ``subsets``."""
    rule_product = measures.exact_product(
        F.col("freq_both"), F.col("simpler_antecedent")
    )
    subrule_product = measures.exact_product(
        F.col("simpler_both"), F.col("freq_antecedent")
    )
    return (
        rules.withColumn("subset", F.explode(subsets))
        .join(subrules, ["subset", "consequent"])
        .groupBy(*rules.columns)
        .agg(
            F.max(F.col("simpler_both") / F.col("simpler_antecedent")).alias(
                "best_simpler"
            ),
            F.bool_and(rule_product > subrule_product).alias("unbeaten"),
        )
        .filter("unbeaten")
        .drop("unbeaten")
    )


def top_n_by_length(
    df: DataFrame, itemset_cols: list[str], score: str, n: int
) -> DataFrame:
    """Rank the top ``n`` rows by longest ``itemset_cols[0]``, then highest ``score``, then ascending itemsets."""
    return top_n_rows(
        df, [F.size(itemset_cols[0]).desc(), F.desc(score), *itemset_cols], n
    )
