"""Frequent itemset queries for states that share plants and plants that co-occur at sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.jobs.revisions import store_itemsets, update_itemsets
from trug.operators.gathering import build_pruned_baskets
from trug.operators.mining import evaluation, itemsets
from trug.operators.mining.lookup import look_up_support
from trug.operators.mining.sequences import frequent_sequences
from trug.operators.mining.top_itemsets import top_itemsets
from trug.operators.sketches import find_heavy_hitters
from trug.plans import flora
from trug.plans.flora import SUPPORT
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path


def frequent_itemsets(
    spark: SparkSession, sf_dir: str, support: float = SUPPORT
) -> DataFrame:
    """Return all state itemsets that meet the minimum ``support`` across the plant baskets."""
    return itemsets.frequent_itemsets(flora.baskets(spark, sf_dir), support).table


def closed_and_maximal_itemsets(
    spark: SparkSession, sf_dir: str, support: float = SUPPORT
) -> DataFrame:
    """Return the closed itemsets, a lossless summary of the frequent itemsets, and flag the maximal ones."""
    return itemsets.closed_itemsets(
        itemsets.frequent_itemsets(flora.baskets(spark, sf_dir), support)
    )


def top_k_itemsets(
    spark: SparkSession, sf_dir: str, k: int = 200, min_size: int = 4
) -> DataFrame:
    """Return the ``k`` most frequent itemsets of at least ``min_size`` states, without a support threshold."""
    return top_itemsets(flora.baskets(spark, sf_dir), k, min_size)


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the itemsets and rules for each combination of support and confidence thresholds."""
    counts = evaluation.threshold_sweep(
        flora.baskets(spark, sf_dir), [0.08, 0.1, 0.12, 0.15], [0.3, 0.6, 0.9]
    )
    percent_cols = [
        F.rint(F.col(name) * 100).cast("int").alias(f"{name}_percent")
        for name in ("support", "confidence")
    ]
    return counts.select(*percent_cols, "itemsets", "largest", "rules")


def itemset_support_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact count and support of each requested state itemset, including infrequent ones."""
    return look_up_support(flora.baskets(spark, sf_dir), flora.ranges(spark, sf_dir))


def habitat_itemsets(
    spark: SparkSession, sf_dir: str, support: float = 0.2, min_sites: int = 5
) -> DataFrame:
    """Mine frequent plant itemsets within each habitat."""
    sites = flora.read_sites(spark, sf_dir).dropna()
    baskets = build_pruned_baskets(
        sites, flora.read_site_records(spark, sf_dir), support, "habitat", min_sites
    )
    return itemsets.frequent_itemsets_by(
        baskets, "habitat", support, min_sites
    ).withColumnRenamed("baskets", "sites")


def site_plant_sequences(
    spark: SparkSession, sf_dir: str, support: float = 0.05
) -> DataFrame:
    """Mine frequent sequential patterns of plant sightings at the same site."""
    events = read_table(spark, sf_dir, "sightings").selectExpr(
        "site_id AS id", "plant AS item", "seen_at AS time"
    )
    return frequent_sequences(events, support)


def itemsets_after_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the frequent itemsets, apply the change feed, and label each itemset as kept, gained or lost."""
    baskets = flora.baskets(spark, sf_dir)
    itemsets_dir = new_scratch_path(spark, "itemsets")
    store_itemsets(baskets, SUPPORT, itemsets_dir)
    return update_itemsets(baskets, flora.revisions(spark, sf_dir), itemsets_dir)


def approx_frequent_itemsets(
    spark: SparkSession, sf_dir: str, error: float = 0.01
) -> DataFrame:
    """Return the frequent state itemsets, omitting those within ``error`` of the support threshold."""
    return itemsets.clearly_frequent_itemsets(
        flora.baskets(spark, sf_dir), SUPPORT, error
    )


def approx_common_plants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find plants with at least 0.5% of all sightings in bounded memory, with counts accurate to 0.1% of the total."""
    return find_heavy_hitters(
        read_table(spark, sf_dir, "sightings"), "plant", share=0.005, error=0.001
    )
