"""Incremental maintenance of stored frequent itemsets, at a cost proportional to the basket revisions.

Counts are stored for both frequent and near-frequent itemsets (Hong, Wang and Tao, 2001). An itemset can be
frequent after the revisions only if it is frequent in the unchanged baskets, in which case it is stored, or in
the inserted ones (Cheung et al., 1996). So only removed and inserted baskets are counted, unless the count of an
unstored itemset has grown enough that its previous count must be looked up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.arguments import check_fraction
from trug.operators.mining.itemsets import frequent_itemsets
from trug.operators.mining.lookup import SupportIndex
from trug.operators.mining.strata import min_count
from trug.operators.revisions import winning_revisions
from trug.sources.store import (
    VersionedTable,
    ensure_table,
    ensure_settings,
    read_settings,
    make_key_filter,
)
from trug.workspace import checkpointed, release

# Store counts down to this fraction of the minimum support, so that a fifth of the baskets can be removed
# before the rest must be mined again.
SUPPORT_BUFFER_FACTOR = 0.8


def open_itemset_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Open the itemset table (``items``, ``freq``) under ``base_path``; its latest version is the current one."""
    return VersionedTable(spark, f"{base_path}/itemsets")


def store_itemsets(baskets_df: DataFrame, support: float, base_path: str) -> None:
    """Mine ``baskets_df`` and commit the itemsets as version 0, unless it already exists under ``base_path``."""
    check_fraction("support", support)
    spark = baskets_df.sparkSession
    total = baskets_df.count()
    ensure_settings(
        spark,
        base_path,
        support=support,
        baskets=total,
        stored_from=min_count(SUPPORT_BUFFER_FACTOR * support, total),
    )
    counts_df = ensure_table(
        spark,
        f"{base_path}/counts",
        lambda: frequent_itemsets(baskets_df, SUPPORT_BUFFER_FACTOR * support).table,
    )
    open_itemset_table(spark, base_path).commit(
        counts_df.filter(F.col("freq") >= min_count(support, total)), 0
    )


def update_itemsets(
    baskets_df: DataFrame, revisions_df: DataFrame, base_path: str, version: int = 1
) -> DataFrame:
    """Incrementally update the frequent itemsets and commit them as ``version``.

    ``baskets_df`` must hold the originally mined baskets, and ``revisions_df`` all revisions so far.

    Returns one row per itemset that was or is frequent: ``items``, the exact ``freq_before`` and ``freq_after``, and
    ``change`` (``kept``, ``gained`` or ``lost``). Idempotent: a repeated call returns the same rows and commits nothing.
    """
    spark = baskets_df.sparkSession
    settings = read_settings(spark, base_path)
    support = settings["support"]
    total = settings["baskets"]
    min_stored_count = settings["stored_from"]
    changes_df = checkpointed(
        winning_revisions(revisions_df).select("basket_id", "withdrawn", "items")
    )
    removed_index = SupportIndex.of(
        make_key_filter(changes_df.select("basket_id"))(baskets_df)
    )
    inserted_index = SupportIndex.of(changes_df.filter(~F.col("withdrawn")))

    candidates_df = frequent_itemsets(
        inserted_index.baskets, support, weight="weight"
    ).table
    if min_count(support, total - removed_index.total) < min_stored_count:
        candidates_df = candidates_df.union(
            frequent_itemsets(
                baskets_df.join(changes_df, "basket_id", "left_anti"), support
            ).table
        )
    stored_df = spark.read.parquet(f"{base_path}/counts").withColumnRenamed(
        "freq", "freq_before"
    )
    itemsets_df = checkpointed(
        stored_df.join(candidates_df.select("items").distinct(), "items", "full")
    )
    deltas_df = inserted_index.count(itemsets_df).union(
        removed_index.count(itemsets_df).withColumn("freq", -F.col("freq"))
    )
    deltas_df = deltas_df.groupBy("items").agg(F.sum("freq").alias("shift"))
    itemsets_df = checkpointed(
        itemsets_df.join(deltas_df, "items", "left").fillna(0, "shift")
    )
    release(changes_df, removed_index.baskets, inserted_index.baskets)

    min_count_after = min_count(
        support, total - removed_index.total + inserted_index.total
    )
    known_df = itemsets_df.filter(F.col("freq_before").isNotNull())
    to_recount_df = itemsets_df.filter(
        F.col("freq_before").isNull()
        & (min_stored_count - 1 + F.col("shift") >= min_count_after)
    )
    if not to_recount_df.isEmpty():
        recounted_df = to_recount_df.join(
            SupportIndex.of(baskets_df).count(to_recount_df), "items", "left"
        )
        known_df = checkpointed(
            known_df.union(recounted_df.select("items", F.zeroifnull("freq"), "shift"))
        )

    counts_df = known_df.select(
        "items",
        "freq_before",
        (F.col("freq_before") + F.col("shift")).alias("freq_after"),
    )
    was_frequent = F.col("freq_before") >= min_count(support, total)
    is_frequent = F.col("freq_after") >= min_count_after
    open_itemset_table(spark, base_path).commit(
        counts_df.filter(is_frequent).selectExpr("items", "freq_after AS freq"), version
    )
    change_type = (
        F.when(~is_frequent, "lost").when(was_frequent, "kept").otherwise("gained")
    )
    return counts_df.filter(was_frequent | is_frequent).withColumn(
        "change", change_type
    )
