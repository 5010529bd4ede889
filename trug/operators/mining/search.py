"""Three exact frequent itemset search algorithms; :mod:`trug.operators.mining.itemsets` selects which to use."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, combinations, compress, groupby, islice

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.functions.baskets import distinct_items, items_after
from trug.operators.mining import counting
from trug.operators.mining.counting import BitmapIndex, Positions
from trug.operators.mining.strata import FrequencyTest
from trug.operators.skew import salted_join
from trug.workspace import checkpointed, release, get_shuffle_partitions

# Speculatively count larger itemsets up to this many candidates per pass, which is cheaper than an extra pass.
LOOKAHEAD = 12_000
# Number of itemsets per basket and prefix to extend in one chunk. Chunking spreads large baskets across tasks.
STRIP = 64


def _generate_candidates(itemsets: Sequence[Positions]) -> Iterator[Positions]:
    """Yield the (k+1)-itemsets whose k-subsets are all in ``itemsets``. Input and output are in ascending order."""
    known = set(itemsets)
    for prefix, group in groupby(itemsets, key=lambda itemset: itemset[:-1]):
        for suffix in combinations([itemset[-1] for itemset in group], 2):
            candidate = prefix + suffix
            if all(
                candidate[:i] + candidate[i + 1 :] in known for i in range(len(prefix))
            ):
                yield candidate


def search_by_counting(
    index: BitmapIndex, frequency_test: FrequencyTest, max_size: int | None
) -> DataFrame | None:
    """Run a level-wise search with count distribution (Agrawal and Shafer, 1996), counting several levels per pass.

    The number of candidates depends on the items and the threshold, not on the number of baskets. Returns
    ``None`` if there are too many candidates to broadcast.
    """

    def generate_next_level(
        itemsets: Sequence[Positions], limit: int
    ) -> list[Positions] | None:
        """Return the next level's candidates, or ``None`` if there are more than ``limit``."""
        if not itemsets or len(itemsets[0]) == max_size:
            return []
        limit = max(limit, 0)
        next_candidates = list(islice(_generate_candidates(itemsets), limit + 1))
        return next_candidates if len(next_candidates) <= limit else None

    frequent: dict[Positions, np.ndarray] = {}
    level = [(position,) for position in range(len(index.vocabulary))]
    while level:
        levels = [level]
        while next_level := generate_next_level(
            levels[-1], LOOKAHEAD - sum(map(len, levels))
        ):
            levels.append(next_level)
        candidates = list(chain.from_iterable(levels))
        counts = index.count(candidates)
        frequent.update(
            compress(zip(candidates, counts), frequency_test.on_rows(counts))
        )
        level = generate_next_level(
            [s for s in levels[-1] if s in frequent],
            counting.MAX_ITEMSETS - len(frequent),
        )
    return (
        None
        if level is None
        else index.as_frame(list(frequent), np.array(list(frequent.values())))
    )


def search_by_fp_growth(
    baskets: DataFrame, min_freq: int, num_baskets: int
) -> DataFrame:
    """Find itemsets in at least ``min_freq`` baskets with MLlib's parallel FP-Growth; best at high item cardinality."""
    # MLlib uses ceil(support * num_baskets), so subtract 0.5 to make it round up to exactly min_freq.
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / num_baskets,
        numPartitions=get_shuffle_partitions(baskets),
    )
    itemsets = fp_growth.fit(
        baskets.select(distinct_items("items").alias("items"))
    ).freqItemsets
    return checkpointed(
        itemsets.select(
            F.sort_array("items").alias("items"), F.array("freq").alias("freq")
        )
    )


def search_by_joins(
    baskets: DataFrame,
    group_cols: Sequence[str],
    freq: Column,
    is_frequent: Column,
    max_size: int | None,
) -> DataFrame:
    """Run a level-wise search using only joins and aggregations, for any number of items and groups.

    ``freq`` aggregates the rows that contain an itemset, and ``is_frequent`` filters on the resulting ``freq`` column.
    Each occurrence of an itemset in a basket is only extended with items that are frequent after the same prefix.
    """
    passthrough_cols = [
        "basket",
        *(name for name in baskets.columns if name != "items"),
    ]
    with_ids = baskets.withColumn("basket", F.monotonically_increasing_id())
    exploded = with_ids.select(
        *passthrough_cols, F.explode(distinct_items("items")).alias("item")
    )
    occurrences = checkpointed(
        exploded.select(*passthrough_cols, F.array("item").alias("items"))
    )
    levels = []
    while True:
        level = checkpointed(
            occurrences.groupBy(*group_cols, "items")
            .agg(freq.alias("freq"))
            .filter(is_frequent)
        )
        levels.append(level)
        if len(levels) == max_size or level.isEmpty():
            release(occurrences)
            return reduce(DataFrame.union, levels)
        extended = checkpointed(
            _extend_itemsets(
                salted_join(occurrences, level, [*group_cols, "items"], "left_semi"),
                len(levels),
            )
        )
        release(occurrences)
        occurrences = extended


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Within each ``basket``, merge all pairs of sorted ``size``-itemsets that differ only in their last item."""
    passthrough_cols = [name for name in occurrences.columns if name != "items"]
    return (
        occurrences.groupBy(
            *passthrough_cols, F.slice("items", 1, size - 1).alias("prefix")
        )
        .agg(F.sort_array(F.collect_list(F.element_at("items", -1))).alias("endings"))
        .filter(F.size("endings") > 1)
        .withColumn(
            "done",
            F.explode(F.sequence(F.lit(-1), F.size("endings") - 3, F.lit(STRIP))),
        )
        .withColumn("endings", items_after("endings", "done"))
        # The next level can be much larger than this one, so set the partition count to prevent AQE coalescing.
        .repartition(get_shuffle_partitions(occurrences), "basket", "prefix", "done")
        .select("*", F.posexplode(F.slice("endings", 1, STRIP)).alias("place", "first"))
        .select(
            *passthrough_cols,
            "prefix",
            "first",
            F.explode(items_after("endings", "place")).alias("second"),
        )
        .select(
            *passthrough_cols,
            F.concat("prefix", F.array("first", "second")).alias("items"),
        )
    )
