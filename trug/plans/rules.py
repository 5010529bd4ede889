"""Queries that mine, evaluate and apply association rules for states, zones, state clusters and plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.jobs.models import learn_and_classify
from trug.operators.clustering import listed
from trug.operators.gathering import build_pruned_baskets, roll_up
from trug.operators.mining import evaluation, rules
from trug.operators.mining.communities import find_communities
from trug.operators.mining.companions import top_similar_items
from trug.operators.mining.itemsets import frequent_itemsets
from trug.operators.mining.matching import build_rule_matcher
from trug.operators.overlaps import pair_interest
from trug.plans import flora
from trug.plans.flora import (
    NUM_CLUSTERS,
    CONFIDENCE,
    SEED,
    SUPPORT,
    rename_to_flora_columns,
)
from trug.sources.models import load_rules, save_rules
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path

RULE_COLUMNS = ["antecedent", "consequent"]
SCORE_COLUMNS = ["freq_both", "confidence", "interest"]


def _mine_state_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rules.mine_rules(flora.baskets(spark, sf_dir), SUPPORT, CONFIDENCE)


def association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules that predict a plant's presence in one state from its presence in others."""
    return _mine_state_rules(spark, sf_dir).select(*RULE_COLUMNS, "confidence")


def rule_interest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rule with its consequent's frequency and its interest, ``|confidence - consequent support|``."""
    return _mine_state_rules(spark, sf_dir).selectExpr(
        *RULE_COLUMNS, "confidence", "freq_consequent AS freq", "interest"
    )


def rule_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rule with its support, confidence, lift, conviction and chi-square."""
    itemsets = frequent_itemsets(flora.baskets(spark, sf_dir), SUPPORT)
    scored_rules = rules.with_measures(
        rules.association_rules(itemsets, CONFIDENCE), itemsets.baskets
    )
    return scored_rules.select(
        *RULE_COLUMNS, "support", "confidence", "lift", "conviction", "chi_square"
    )


def productive_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune redundant rules, keeping those with higher confidence than every simpler rule with the same consequent."""
    return rules.productive_rules(
        frequent_itemsets(flora.baskets(spark, sf_dir), SUPPORT), CONFIDENCE
    )


def target_state_rules(
    spark: SparkSession, sf_dir: str, target: str = "hri"
) -> DataFrame:
    """Mine rules that predict a rare ``target`` state, at a support threshold too low for mining all itemsets."""
    target_rules = rules.rules_for_target(
        flora.baskets(spark, sf_dir), target, 0.02, 0.8, max_antecedent=3
    )
    return target_rules.select("antecedent", *SCORE_COLUMNS)


def state_pair_interest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all state pairs, including negatively associated pairs that a support threshold would filter out."""
    scored_pairs = pair_interest(
        flora.baskets(spark, sf_dir), flora.states(spark, sf_dir)
    )
    return rename_to_flora_columns(scored_pairs, item_a="state_a", item_b="state_b")


def zone_rules(spark: SparkSession, sf_dir: str, support: float = 0.05) -> DataFrame:
    """Roll states up to geographic zones, then mine rules between the zones."""
    zones = read_table(spark, sf_dir, "state_names").selectExpr(
        "state_code AS item", "zone_name AS parent"
    )
    baskets = roll_up(flora.baskets(spark, sf_dir), zones)
    return rules.mine_rules(baskets, support, CONFIDENCE, weight="weight").select(
        *RULE_COLUMNS, *SCORE_COLUMNS
    )


def class_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the states, then mine rules between the clusters."""
    assignments = listed.kmeans(
        flora.vectors(spark, sf_dir).overlaps(), NUM_CLUSTERS, SEED
    ).assignment(spark)
    baskets = roll_up(flora.baskets(spark, sf_dir), assignments.toDF("item", "parent"))
    cluster_rules = rules.mine_rules(baskets, SUPPORT, CONFIDENCE, weight="weight")
    return cluster_rules.selectExpr(
        "antecedent", "consequent[0] AS consequent", "freq_both", "confidence"
    )


def site_plant_rules(
    spark: SparkSession, sf_dir: str, support: float = 0.05
) -> DataFrame:
    """Mine rules between plants at the same site directly from the sightings."""
    baskets = build_pruned_baskets(
        flora.read_sites(spark, sf_dir).select("id"),
        flora.read_site_records(spark, sf_dir),
        support,
    )
    return rules.mine_rules(baskets, support, CONFIDENCE).select(
        *RULE_COLUMNS, *SCORE_COLUMNS
    )


def overlooked_plants(
    spark: SparkSession, sf_dir: str, support: float = 0.05, n: int = 3
) -> DataFrame:
    """Return the ``n`` most likely unrecorded plants per site, each with its supporting rule."""
    baskets = build_pruned_baskets(
        flora.read_sites(spark, sf_dir).select("id"),
        flora.read_site_records(spark, sf_dir),
        support,
    )
    recommendations = build_rule_matcher(
        rules.mine_rules(baskets, support, CONFIDENCE)
    ).recommend(baskets, n)
    return recommendations.selectExpr(
        "id AS site_id", "rank", "consequent[0] AS plant", "confidence", "antecedent"
    )


def plant_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group plants, including rare ones, into connected components linked by bidirectional site-level rules."""
    return find_communities(
        flora.read_site_records(spark, sf_dir), CONFIDENCE
    ).withColumnRenamed("item", "plant")


def plant_companions(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` most similar plants by site overlap for each plant, including rare ones."""
    return top_similar_items(
        flora.read_site_records(spark, sf_dir), n
    ).withColumnRenamed("item", "plant")


def rule_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the rules to each basket to predict states where its plant is likely present but not recorded."""
    baskets = flora.baskets(spark, sf_dir).select("basket_id", "items")
    return (
        build_rule_matcher(_mine_state_rules(spark, sf_dir))
        .predict(baskets)
        .select("basket_id", "predicted")
    )


def rule_recommendations(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """Save and reload the rules, then recommend the top ``n`` new states per range probe, with supporting rules."""
    rules_dir = new_scratch_path(spark, "rules")
    save_rules(flora.baskets(spark, sf_dir), rules_dir, SUPPORT, CONFIDENCE)
    recommendations = build_rule_matcher(load_rules(spark, rules_dir)).recommend(
        flora.ranges(spark, sf_dir), n
    )
    return recommendations.selectExpr(
        "probe_id", "rank", "consequent[0] AS state_code", "confidence", "antecedent"
    )


def rule_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rules that were added, removed or changed in confidence between the two editions."""
    older_baskets = flora.read_older_baskets(spark, sf_dir)
    newer_baskets = flora.baskets(spark, sf_dir)
    return evaluation.rule_drift(older_baskets, newer_baskets, SUPPORT, CONFIDENCE)


def rule_cross_validation(
    spark: SparkSession, sf_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate each rule's confidence on held-out baskets."""
    return evaluation.cross_validate(
        flora.baskets(spark, sf_dir), "basket_id", folds, SUPPORT, CONFIDENCE
    )


def rule_prediction_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate, per state, how well rules mined from the older edition predict presence in the newer one."""
    older_rules = rules.mine_rules(
        flora.read_older_baskets(spark, sf_dir), SUPPORT, CONFIDENCE
    )
    states = read_table(spark, sf_dir, "state_list").selectExpr("state_code AS item")
    return rename_to_flora_columns(
        evaluation.prediction_accuracy(
            flora.baskets(spark, sf_dir), older_rules, states
        )
    )


def habitat_rule_classifier(
    spark: SparkSession, sf_dir: str, test_every: int = 5
) -> DataFrame:
    """Predict each site's habitat from its plants and return it with the supporting rule.

    The labels of sites whose id is divisible by ``test_every`` are held out as a test set for measuring accuracy.
    """
    training_label = F.when(F.col("id") % test_every != 0, F.col("habitat"))
    sites = flora.read_sites(spark, sf_dir).withColumn("habitat", training_label)
    records = flora.read_site_records(spark, sf_dir)
    predictions = learn_and_classify(
        sites, records, "habitat", new_scratch_path(spark, "habitat-rules")
    )
    return predictions.withColumnRenamed("id", "site_id")
