"""Build baskets for mining from individual records (basket ``id``, ``item``) or by rolling up existing baskets.

Under skew, one basket may account for a large share of all records. Items are therefore collected into a single
row only once their cardinality is known to be low.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trug.functions.bits import items_to_bitset, has_bit
from trug.operators.mining.strata import min_count, min_count_column
from trug.operators.skew import salted_join
from trug.operators.summaries import collect_if_small
from trug.workspace import checkpointed

# The maximum number of items to broadcast, and therefore the largest basket that is built without pruning.
MAX_CODES = 10_000


def attach_items(baskets: DataFrame, records: DataFrame) -> DataFrame:
    """Add an ``items`` array from ``records`` to ``baskets`` (unique ``id``). Item cardinality must be low."""
    basket_items = records.groupBy("id").agg(F.collect_set("item").alias("items"))
    return checkpointed(
        baskets.join(basket_items, "id", "left").withColumn(
            "items", F.coalesce("items", F.array())
        )
    )


def build_pruned_baskets(
    baskets: DataFrame,
    records: DataFrame,
    support: float,
    group_col: str | None = None,
    floor: int = 1,
    across_groups: bool = False,
) -> DataFrame:
    """Build baskets like :func:`attach_items` at any item cardinality, pruning items that cannot be frequent.

    ``support`` and ``floor`` are the mining thresholds, applied per non-null value of ``group_col`` if it is
    given. With ``across_groups``, an item that may be frequent in any group is kept in all baskets.
    """
    group_cols = [group_col] if group_col else []
    records = records.select("id", "item").dropna()
    basket_groups = baskets.select("id", *group_cols).dropna()
    group_sizes = basket_groups.groupBy(*group_cols).agg(F.count("*").alias("baskets"))
    min_freq = min_count(
        support, group_sizes.agg(F.min("baskets")).first()[0] or 0, floor
    )

    # Raw counts, before deduplication, are usually enough to prune all but a few items.
    candidates = (
        records.groupBy("item")
        .count()
        .filter(F.col("count") >= min_freq)
        .select("item")
    )
    local_candidates = collect_if_small(candidates, MAX_CODES)
    if local_candidates is not None:
        broadcast_candidates = F.broadcast(
            records.sparkSession.createDataFrame(local_candidates)
        )
        return attach_items(
            baskets, records.join(broadcast_candidates, "item", "left_semi")
        )

    cells = checkpointed(salted_join(records, basket_groups, ["id"]).distinct())
    frequent_items = (
        cells.groupBy(*group_cols, "item").count().filter(F.col("count") >= min_freq)
    )
    if group_col:
        meets_support = F.col("count") >= min_count_column(
            support, F.col("baskets"), floor
        )
        frequent_items = salted_join(
            checkpointed(frequent_items), group_sizes, group_cols
        ).filter(meets_support)
    if across_groups:
        return attach_items(
            baskets,
            salted_join(records, frequent_items.select("item"), ["item"], "left_semi"),
        )
    return attach_items(
        baskets, salted_join(cells, frequent_items, [*group_cols, "item"], "left_semi")
    )


def group_records(
    records: DataFrame, vocabulary: DataFrame, support: float
) -> DataFrame:
    """Group ``records`` into one basket (``id``, ``items``) per ``id``, even if its items are all null.

    ``vocabulary`` contains every possible ``item``. If it is small, a single shuffle is enough; otherwise infrequent
    items are pruned as in :func:`build_pruned_baskets`.
    """
    if collect_if_small(vocabulary.select("item").distinct(), MAX_CODES) is not None:
        return checkpointed(
            records.groupBy("id").agg(F.collect_set("item").alias("items"))
        )
    cells = checkpointed(records.select("id", "item").distinct())
    return build_pruned_baskets(
        checkpointed(cells.select("id").distinct()), cells, support
    )


def roll_up(baskets: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Replace each item with its ``parent`` in ``hierarchy`` (unique ``item``), dropping items that have none.

    Baskets that become identical are merged into one row with sorted ``items`` and their count as ``weight``.
    """
    hierarchy = hierarchy.select("item", "parent").dropna()
    local_hierarchy = collect_if_small(hierarchy, MAX_CODES)
    if local_hierarchy is None:
        baskets_with_id = checkpointed(
            baskets.select(F.monotonically_increasing_id().alias("id"), "items")
        )
        cells = baskets_with_id.select("id", F.explode_outer("items").alias("item"))
        rolled_up = (
            salted_join(cells, hierarchy, ["item"], "left")
            .groupBy("id")
            .agg(F.collect_set("parent").alias("set"))
        )
        return checkpointed(
            rolled_up.groupBy(F.sort_array("set").alias("items")).agg(
                F.count("*").alias("weight")
            )
        )

    parents = local_hierarchy["parent"].combine_chunks().dictionary_encode()
    bitset = items_to_bitset(
        "items", local_hierarchy["item"].to_pylist(), parents.indices.to_pylist()
    )
    merged = (
        baskets.select(bitset.alias("bits"))
        .groupBy("bits")
        .agg(F.count("*").alias("weight"))
    )
    parent_values = F.lit(parents.dictionary.to_pylist()).cast(
        ArrayType(hierarchy.schema["parent"].dataType)
    )
    items = F.sort_array(
        F.filter(parent_values, lambda _, position: has_bit("bits", position))
    )
    return checkpointed(merged.select(items.alias("items"), "weight"))
