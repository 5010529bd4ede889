"""Frequent itemset mining: find the itemsets that meet a minimum support across all baskets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least, check_fraction
from trug.functions.measures import share
from trug.operators.mining import counting
from trug.operators.mining.counting import BitmapIndex, ItemCensus
from trug.operators.mining.search import (
    search_by_counting,
    search_by_fp_growth,
    search_by_joins,
)
from trug.operators.mining.strata import (
    FrequencyTest,
    Strata,
    Threshold,
    to_exact_fraction,
    min_count_column,
)
from trug.operators.skew import salted_join
from trug.operators.summaries import collect_if_small

logger = logging.getLogger(__name__)

# Each candidate stores one count per stratum, so fall back to join-based mining above this many groups.
MAX_STRATA = 32


@dataclass(frozen=True)
class Itemsets:
    """Mining result: a ``table`` of sorted ``items`` with their ``freq``, and the total number of ``baskets``."""

    table: DataFrame
    baskets: int


@dataclass(frozen=True)
class StratifiedItemsets:
    """Like :class:`Itemsets`, with one count per stratum in both ``freq`` and ``baskets``."""

    table: DataFrame
    baskets: list[int]


def mine_strata(
    strata: Strata, thresholds: Sequence[Threshold], max_size: int | None = None
) -> StratifiedItemsets:
    """Return the itemsets that meet at least one threshold, with exact counts for every stratum.

    Bitmap counting is tried first because it needs only two scans and never shuffles the baskets. If there
    are too many items or candidates, this falls back to a search that does not broadcast candidates.
    """
    if max_size is not None:
        check_at_least("max_size", max_size, 1)
    item_stats = ItemCensus.of(strata)
    frequency_test = FrequencyTest(thresholds, item_stats.sizes)
    candidate_items = item_stats.mentions.filter(
        frequency_test.on_column(F.col("mentions"))
    ).select("item")
    items = collect_if_small(candidate_items, counting.MAX_ITEMS)
    if items is not None:
        with BitmapIndex.of(strata, items["item"]).kept() as index:
            table = search_by_counting(index, frequency_test, max_size)
        if table is not None:
            return StratifiedItemsets(table, item_stats.sizes)

    logger.warning(
        "too many items or candidates to count in place; a higher support would be much faster"
    )
    if strata.count == 1 and not strata.weighted and max_size is None:
        min_freq = min(
            threshold.min_count(item_stats.sizes) for threshold in thresholds
        )
        table = search_by_fp_growth(strata.rows, min_freq, item_stats.sizes[0])
    else:
        freq = strata.totals(F.col("weight"))
        table = search_by_joins(
            strata.rows, [], freq, frequency_test.on_column(F.col("freq")), max_size
        )
    return StratifiedItemsets(table, item_stats.sizes)


def frequent_itemsets(
    baskets: DataFrame,
    support: float,
    max_size: int | None = None,
    weight: str | None = None,
) -> Itemsets:
    """Return the non-empty itemsets that meet the minimum ``support`` and occur in at least one basket.

    Empty baskets count towards the total. ``weight`` names a column with the number of baskets each row represents.
    ``baskets`` is scanned twice, so checkpoint it if it is expensive to compute.
    """
    mined = mine_strata(
        Strata.of(baskets, weight=weight), [Threshold(support)], max_size
    )
    return Itemsets(
        mined.table.select("items", F.col("freq")[0].alias("freq")), mined.baskets[0]
    )


def frequent_itemsets_by(
    baskets: DataFrame,
    group_col: str,
    support: float,
    floor: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets separately for each non-null value of ``group_col``, in a single run.

    Returns the group column, ``items``, ``freq`` and ``baskets``. An itemset is frequent in a group if it meets
    the minimum ``support`` within that group and occurs in at least ``floor`` of its baskets.
    """
    check_fraction("support", support)
    grouped = baskets.filter(F.col(group_col).isNotNull()).select(group_col, "items")
    group_sizes = grouped.groupBy(group_col).agg(F.count("*").alias("baskets"))
    collected_sizes = collect_if_small(group_sizes, MAX_STRATA)
    if collected_sizes is None or collected_sizes.num_rows == 0:
        is_frequent = F.col("freq") >= min_count_column(
            support, F.col("baskets"), floor
        )
        with_sizes = salted_join(grouped, group_sizes, [group_col])
        itemsets = search_by_joins(
            with_sizes, [group_col, "baskets"], F.count("*"), is_frequent, max_size
        )
        return itemsets.select(group_col, "items", "freq", "baskets")

    group_keys = F.lit(collected_sizes[group_col].to_pylist())
    strata = Strata.of(
        grouped,
        F.array_position(group_keys, F.col(group_col)) - 1,
        collected_sizes.num_rows,
    )
    thresholds = [
        Threshold(support, (stratum,), floor=floor) for stratum in range(strata.count)
    ]
    mined = mine_strata(strata, thresholds, max_size)
    per_group = mined.table.select(
        "items", F.posexplode("freq").alias("stratum", "freq")
    ).select(
        F.get(group_keys, "stratum")
        .cast(grouped.schema[group_col].dataType)
        .alias(group_col),
        "items",
        "freq",
        F.get(F.lit(mined.baskets), "stratum").cast("bigint").alias("baskets"),
    )
    return per_group.filter(
        F.col("freq") >= min_count_column(support, F.col("baskets"), floor)
    )


def clearly_frequent_itemsets(
    baskets: DataFrame, support: float, error: float
) -> DataFrame:
    """Return ``items`` and ``support`` for itemsets whose support is at least ``support + error`` (capped at 1).

    Itemsets near the threshold are the most numerous and the most expensive to evaluate. The error tolerance is used
    to skip them rather than to sample baskets, so the guarantee is deterministic and independent of the input size.
    """
    check_fraction("support", support)
    check_fraction("error", error)
    mined = frequent_itemsets(
        baskets, float(min(to_exact_fraction(support) + to_exact_fraction(error), 1))
    )
    return mined.table.select("items", share("freq", mined.baskets).alias("support"))


def closed_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return itemsets with no superset of equal ``freq``, flagged as ``maximal`` if no superset is frequent.

    Support is anti-monotone, so both checks only need the supersets with one extra item.
    """
    supersets = (
        itemsets.table.select("items", "freq", F.explode("items").alias("extra"))
        .groupBy(F.array_remove("items", F.col("extra")).alias("items"))
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.table.join(supersets, "items", "left")
        .filter(~F.col("superset_freq").eqNullSafe(F.col("freq")))
        .select("items", "freq", F.col("superset_freq").isNull().alias("maximal"))
    )
