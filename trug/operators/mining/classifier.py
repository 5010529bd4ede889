"""Classification based on association rules (Liu, Hsu and Ma, 1998). Each prediction includes the matching rule."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trug.functions.baskets import distinct_items, subset_join_keys
from trug.functions.measures import confidence
from trug.operators.mining.lookup import SupportIndex
from trug.operators.mining.matching import build_rule_matcher
from trug.operators.mining.strata import min_count_column
from trug.operators.skew import salted_join
from trug.workspace import checkpointed

# An itemset that occurs in only one basket is insufficient evidence, even for a rare label.
MIN_EXAMPLES = 2
# The standard normal quantile for a two-sided 95% interval.
Z_SCORE = 1.96
SIGNIFICANCE_LEVEL = 0.05


def _wilson_lower_bound() -> Column:
    """Return the Wilson score lower bound for rule confidence, which penalizes rules seen in few baskets."""
    successes = F.col("freq_both")
    trials = F.col("freq_antecedent")
    z = Z_SCORE
    margin = z * F.sqrt(successes * (1 - confidence()) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _with_counts(rules: DataFrame, index: SupportIndex) -> DataFrame:
    """Add ``freq_antecedent`` and ``freq_both`` to rules that use the prefixed items and labels of ``index``."""
    rules = checkpointed(
        rules.withColumn("both", F.array_append("antecedent", F.col("label")))
    )
    counts = checkpointed(
        index.count(
            rules.select(
                F.explode(F.array("antecedent", "both")).alias("items")
            ).distinct()
        )
    )
    for itemset_col in ("antecedent", "both"):
        rules = rules.join(counts.toDF(itemset_col, f"freq_{itemset_col}"), itemset_col)
    return rules.drop("both")


def _extend_rules(
    rules: DataFrame, single_item_rules: DataFrame, index: SupportIndex
) -> DataFrame:
    """Extend each rule with the item that maximizes its Wilson lower bound, if confidence improves significantly.

    A rule is skipped if even keeping all true positives and removing all false positives could be due to chance after
    Bonferroni correction for the number of candidate items. Rare labels thus yield no multi-item rules, however
    similar their few baskets are.
    """
    is_improvable = (
        F.pow(confidence(), F.col("freq_both")) * F.col("choices") < SIGNIFICANCE_LEVEL
    )
    parents = rules.filter(is_improvable).select(
        "label", F.col("antecedent").alias("parent"), confidence().alias("before")
    )
    extensions = single_item_rules.filter(is_improvable).select(
        "label", "least", "choices", F.col("antecedent")[0].alias("item")
    )
    candidates = (
        salted_join(parents, extensions, ["label"])
        .filter(~F.array_contains("parent", F.col("item")))
        .withColumn("antecedent", F.sort_array(F.array_append("parent", F.col("item"))))
    )
    score_window = Window.partitionBy("label", "parent").orderBy(
        _wilson_lower_bound().desc(), "antecedent"
    )
    return checkpointed(
        _with_counts(candidates, index)
        .filter(
            (F.col("freq_both") >= F.col("least"))
            & (_wilson_lower_bound() > F.col("before"))
        )
        .withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") == 1)
        .select(single_item_rules.columns)
        .distinct()
    )


def learn_class_rules(
    baskets: DataFrame, label_col: str, support: float, max_antecedent: int = 3
) -> DataFrame:
    """Learn class association rules that predict ``label_col`` from the labeled baskets.

    Every item that meets ``support`` within a label's baskets seeds a rule, so rare labels get rules too. The empty
    antecedent makes the majority label the default. Rules grow greedily, one item at a time, so no level has more rules
    than the previous one. Columns: ``antecedent``, ``consequent`` (the label as a one-element array), ``freq_both``,
    ``freq_antecedent``, ``confidence`` and the ``score`` used to rank rules.
    """
    # Encode items and labels as prefixed strings, so a label can be indexed as an extra item that sorts last.
    items = F.transform(
        distinct_items("items"), lambda item: F.concat(F.lit("i"), item.cast("string"))
    )
    prefixed = baskets.dropna(subset=[label_col]).select(
        items, F.concat(F.lit("l"), F.col(label_col).cast("string"))
    )
    prefixed = checkpointed(prefixed.toDF("items", "label"))
    seed_rules = prefixed.select(
        "label", F.explode(subset_join_keys("items")).alias("antecedent")
    )
    seed_rules = checkpointed(
        seed_rules.groupBy("label", "antecedent")
        .agg(F.count("*").alias("freq_both"))
        .withColumn(
            "freq_antecedent", F.sum("freq_both").over(Window.partitionBy("antecedent"))
        )
    )
    default_rules = seed_rules.filter(F.size("antecedent") == 0)
    min_counts = default_rules.select(
        "label",
        min_count_column(support, F.col("freq_both"), MIN_EXAMPLES).alias("least"),
    )
    single_item_rules = salted_join(
        seed_rules.filter(F.size("antecedent") == 1), min_counts, ["label"]
    ).filter("freq_both >= least")
    levels = [
        checkpointed(
            single_item_rules.withColumn(
                "choices", F.count("*").over(Window.partitionBy("label"))
            )
        )
    ]
    index = SupportIndex.of(
        prefixed.select(F.array_append("items", F.col("label")).alias("items"))
    )
    while len(levels) < max_antecedent and not levels[-1].isEmpty():
        levels.append(_extend_rules(levels[-1], levels[0], index))

    def strip_prefix(text: Column) -> Column:
        return F.substr(text, F.lit(2))

    rules = reduce(
        DataFrame.union,
        [level.select(default_rules.columns) for level in levels],
        default_rules,
    ).select(
        F.sort_array(
            F.transform("antecedent", strip_prefix).cast(
                baskets.schema["items"].dataType.simpleString()
            )
        ),
        F.array(strip_prefix(F.col("label")).cast(baskets.schema[label_col].dataType)),
        "freq_both",
        "freq_antecedent",
        confidence(),
        _wilson_lower_bound(),
    )
    return rules.toDF(
        "antecedent",
        "consequent",
        "freq_both",
        "freq_antecedent",
        "confidence",
        "score",
    )


def classify(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``items`` with the ``predicted`` label, ``antecedent`` and ``confidence`` of the best matching rule.

    If ``rules`` is empty, all three are null.
    """
    passthrough_cols = baskets.drop("items").columns
    if rules.isEmpty():
        matches = baskets.select(
            *passthrough_cols,
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rules.schema],
        )
    else:
        matches = build_rule_matcher(rules, score="score", only_new=False).recommend(
            baskets, 1
        )
    return matches.select(
        *passthrough_cols,
        F.col("consequent")[0].alias("predicted"),
        "antecedent",
        "confidence",
    )
