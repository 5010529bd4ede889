"""Mine the top-k frequent itemsets of a minimum size without a user-supplied support threshold.

Runs a best-first search over closed itemsets, raising the minimum support as counts come in (based on Han,
Wang, Lu and Tzvetkov, 2002). Expanding closures keeps the search short even when many itemsets have the same
support, such as all subsets of one large basket.
"""

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.operators.mining import counting
from trug.operators.mining.counting import BitmapIndex, ItemCensus, Positions
from trug.operators.mining.itemsets import mine_strata
from trug.operators.mining.strata import Strata, Threshold
from trug.operators.ordering import top_n_rows
from trug.operators.summaries import collect_bounded

# Number of most frequent items included in the initial search.
FIRST_ITEMS = 64
SETS_PER_PASS = 256
# After this many passes, fall back to the level-wise miner with the minimum support found so far.
MAX_PASSES = 40


class _TopKCandidates:
    """Counted itemsets that may still lead to a top-``k`` itemset."""

    def __init__(self, k: int, min_size: int, floor: int):
        self.k, self.min_size = k, min_size
        self.floor = floor
        self.freq: dict[Positions, int] = {}
        self.best: list[Positions] = []

    def learn(self, support_counts: dict[Positions, int]) -> None:
        """Record new counts and raise the minimum support ``floor`` to the count of the k-th best itemset."""
        self.freq.update(
            (itemset, freq)
            for itemset, freq in support_counts.items()
            if freq >= self.floor
        )
        eligible = (itemset for itemset in self.freq if len(itemset) >= self.min_size)
        self.best = heapq.nsmallest(
            self.k, eligible, key=lambda items: (-self.freq[items], -len(items), items)
        )
        if len(self.best) == self.k:
            self.floor = self.freq[self.best[-1]]
            self.freq = {
                itemset: freq
                for itemset, freq in self.freq.items()
                if freq >= self.floor
            }

    def promise(self, itemset: Positions) -> tuple[int, int]:
        """Return the expansion priority: largest first until there are ``k`` results, then most frequent first."""
        return (len(itemset) if len(self.best) < self.k else 0), self.freq[itemset]


def _count(index: BitmapIndex, itemsets: set[Positions]) -> dict[Positions, int]:
    ordered = list(itemsets)
    return dict(zip(ordered, index.count(ordered)[:, 0].tolist()))


def _extensions(itemset: Positions, items: int) -> list[Positions]:
    """Return the itemset extended by each item in turn. An item already present yields the itemset itself."""
    return [tuple(sorted({*itemset, item})) for item in range(items)]


def _find_closed(index: BitmapIndex, candidates: _TopKCandidates) -> bool:
    """Expand all candidates that meet the minimum support, best first. Return False if a search limit is hit."""
    expanded: set[Positions] = set()
    frontier: list[Positions] = [()]
    for _ in range(MAX_PASSES):
        extensions_by_itemset = {
            itemset: _extensions(itemset, len(index.vocabulary)) for itemset in frontier
        }
        support_counts = _count(
            index, set(frontier).union(*extensions_by_itemset.values())
        )
        new_counts = {}
        for itemset, extensions in extensions_by_itemset.items():
            # An itemset and its closure occur in the same baskets, so their extensions have the same support.
            counts = [support_counts[extension] for extension in extensions]
            closure = tuple(
                item
                for item, freq in enumerate(counts)
                if freq == support_counts[itemset]
            )
            new_counts.update(
                zip(
                    (
                        extensions
                        if closure == itemset
                        else _extensions(closure, len(counts))
                    ),
                    counts,
                )
            )
            expanded.update([itemset, closure])
        candidates.learn(new_counts)
        frontier = heapq.nlargest(
            SETS_PER_PASS, candidates.freq.keys() - expanded, key=candidates.promise
        )
        if not frontier or len(candidates.freq) > counting.MAX_ITEMSETS:
            break
    return not frontier


def _add_tied_subsets(index: BitmapIndex, candidates: _TopKCandidates) -> None:
    """Add subsets of the top itemsets, since a non-closed itemset ranks behind a superset with equal support."""
    visited: set[Positions] = set()
    while True:
        shrinkable = [
            itemset for itemset in candidates.best if len(itemset) > candidates.min_size
        ]
        subsets = {
            items[:i] + items[i + 1 :]
            for items in shrinkable
            for i in range(len(items))
        }
        subsets -= visited | candidates.freq.keys()
        if not subsets:
            return
        visited |= subsets
        candidates.learn(_count(index, subsets))


def _find_candidates(strata: Strata, k: int, min_size: int) -> DataFrame:
    """Return a superset of the top ``k`` itemsets, with their support counts.

    The search starts with the most frequent items and adds more only while the remaining items could still meet
    the minimum support. If too many could, it falls back to mining all itemsets that meet that support.
    """
    item_counts_df = ItemCensus.of(strata).mentions.select(
        "item", F.col("mentions")[0].alias("mentions")
    )
    max_rows = counting.MAX_ITEMS + 1
    top_items = collect_bounded(
        item_counts_df.orderBy(F.desc("mentions")).limit(max_rows), max_rows, "items"
    )
    top_items = top_items.sort_by([("mentions", "descending")])
    min_count, num_items = 1, FIRST_ITEMS
    while num_items <= counting.MAX_ITEMS:
        candidates = _TopKCandidates(k, min_size, min_count)
        with BitmapIndex.of(strata, top_items["item"][:num_items]).kept() as index:
            finished = _find_closed(index, candidates)
            min_count = candidates.floor
            if not finished:
                break
            if (
                num_items >= top_items.num_rows
                or top_items["mentions"][num_items].as_py() < min_count
            ):
                _add_tied_subsets(index, candidates)
                return index.as_frame(
                    candidates.best,
                    [candidates.freq[itemset] for itemset in candidates.best],
                )
        num_items *= 4
    return mine_strata(strata, [Threshold(0, floor=min_count)]).table


def top_itemsets(baskets: DataFrame, k: int, min_size: int = 1) -> DataFrame:
    """Return ``rank``, ``items`` and ``freq`` for the ``k`` most frequent itemsets of at least ``min_size`` items.

    Ties are broken by size descending, then by items ascending.
    """
    check_at_least("k", k, 1)
    check_at_least("min_size", min_size, 1)
    candidates_df = _find_candidates(Strata.of(baskets), k, min_size).withColumn(
        "freq", F.col("freq")[0]
    )
    order_by = [F.desc("freq"), F.size("items").desc(), "items"]
    return top_n_rows(candidates_df.filter(F.size("items") >= min_size), order_by, k)
