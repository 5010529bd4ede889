"""Match association rules to baskets. A rule matches a basket that contains its entire antecedent.

Rules are evaluated on item bitmaps, 64 baskets at a time. Small rule sets are broadcast to every task; larger
ones are shuffled and cogrouped with the baskets that contain their first antecedent item.
"""

import logging
from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trug.arguments import check_at_least
from trug.functions.arrays import (
    intersect_bitmaps,
    build_item_bitmaps,
    list_sizes,
    find_vocabulary_indices,
    split_batches,
    to_lists,
    unpack_bits,
)
from trug.functions.baskets import item_set, subset_join_keys
from trug.operators.ordering import with_sorted_index
from trug.operators.skew import cogroup_in_tiles, salted_join
from trug.operators.summaries import collect_if_small
from trug.workspace import checkpointed

logger = logging.getLogger(__name__)

MAX_SENT_RULES = 200_000
BASKETS_PER_TILE = 50_000
RULES_PER_TILE = 50_000
# Maximum number of cells in a task's rule-by-basket or item-by-basket matrix.
MAX_MATRIX_CELLS = 1 << 26


class RuleMatcher(Protocol):
    """A fixed rule set that can be applied to multiple basket DataFrames."""

    def predict(self, baskets: DataFrame, count_rules: bool = False) -> DataFrame:
        """Add ``predicted`` (the sorted, distinct consequents of matching rules) and optionally ``rules_applied``."""

    def recommend(self, baskets: DataFrame, n: int) -> DataFrame:
        """Return up to ``n`` recommendations per basket, replacing ``items`` with ``rank`` and the rule columns.

        Each consequent uses its best matching rule: highest score, with ties broken by antecedent length and then
        antecedent value, both ascending. Consequents are ranked by that score, then by ascending value.
        """


def build_rule_matcher(
    rules: DataFrame, score: str = "confidence", only_new: bool = True
) -> RuleMatcher:
    """Build a matcher for ``rules``. With ``only_new``, skip rules whose consequent is already in the basket."""
    rank_order = [
        F.desc(score),
        F.asc("consequent"),
        F.size("antecedent").asc(),
        F.asc("antecedent"),
    ]
    collected_rules = collect_if_small(rules, MAX_SENT_RULES)
    if collected_rules is None:
        logger.info("over %d rules; shuffling them to their baskets", MAX_SENT_RULES)
        return _ShuffleRuleMatcher(
            with_sorted_index(rules, rank_order, "_rule")[0], only_new
        )
    local = rules.sparkSession.createDataFrame(collected_rules, rules.schema)
    return _BroadcastRuleMatcher(
        local.coalesce(1).sortWithinPartitions(*rank_order).toArrow(),
        rules.schema,
        only_new,
    )


class _RuleBitmaps:
    """Rules grouped by consequent, with items encoded as bitmap indices. Input rules must be sorted best first."""

    def __init__(self, rules: pa.Table, only_new: bool):
        # The sort is stable, so each group still has its best rule first.
        self.places = (
            pc.sort_indices(pc.list_flatten(rules["consequent"]))
            .to_numpy()
            .astype(np.int64)
        )
        antecedents = rules["antecedent"].combine_chunks().take(self.places)
        consequents = rules["consequent"].combine_chunks().take(self.places)

        groups = pc.value_counts(consequents.flatten())
        self.consequents = groups.field("values")
        ends = np.cumsum(groups.field("counts")).tolist()
        self.groups = [slice(start, end) for start, end in zip([0, *ends], ends)]

        item_arrays = (
            [antecedents.flatten(), self.consequents]
            if only_new
            else [antecedents.flatten()]
        )
        self.vocabulary = pc.unique(pa.concat_arrays(item_arrays))
        self.unless = (
            find_vocabulary_indices(consequents, self.vocabulary)[1]
            if only_new
            else None
        )
        # Pad short antecedents with the index of the bitmap that has every basket's bit set.
        sizes = list_sizes(antecedents)
        item_mask = np.arange(sizes.max(initial=1)) < sizes[:, None]
        self.antecedents = np.full(item_mask.shape, len(self.vocabulary), np.int32)
        self.antecedents[item_mask] = find_vocabulary_indices(
            antecedents, self.vocabulary
        )[1]

    def test(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batches of baskets, each with one bitmap per rule marking the baskets it matches."""
        matrix_rows = max(len(self.places), len(self.vocabulary), 1)
        for batch in split_batches(batches, max(64, MAX_MATRIX_CELLS // matrix_rows)):
            bitmaps = build_item_bitmaps(batch["items"], self.vocabulary)
            matches = intersect_bitmaps(bitmaps, self.antecedents)
            yield batch, (
                matches if self.unless is None else matches & ~bitmaps[self.unless]
            )

    def any_rule(self, matches: np.ndarray, baskets: int) -> np.ndarray:
        """Return a basket-by-consequent matrix indicating whether any rule matches."""
        starts = np.array([group.start for group in self.groups], np.int64)
        return unpack_bits(np.bitwise_or.reduceat(matches, starts), baskets).T

    def rule_counts(self, matches: np.ndarray, baskets: int) -> np.ndarray:
        """Return a basket-by-consequent matrix of matching rule counts."""
        counts = np.empty((len(self.groups), baskets), np.int64)
        for i, group in enumerate(self.groups):
            counts[i] = unpack_bits(matches[group], baskets).sum(axis=0, dtype=np.int32)
        return counts.T

    def best_rule(self, matches: np.ndarray, baskets: int) -> np.ndarray:
        """Return the best matching rule's input index per basket and consequent, or the rule count if none match."""
        best = np.empty((len(self.groups), baskets), np.int64)
        for i, group in enumerate(self.groups):
            is_match = unpack_bits(matches[group], baskets).view(bool)
            best[i] = np.where(
                is_match.any(axis=0),
                self.places[group][is_match.argmax(axis=0)],
                len(self.places),
            )
        return best.T


class _BroadcastRuleMatcher:
    """Matcher that broadcasts all rules to every task to avoid a shuffle."""

    def __init__(self, rules: pa.Table, schema: StructType, only_new: bool):
        self.rules = rules
        self.schema = schema
        self.bitmaps = _RuleBitmaps(rules, only_new)

    def predict(self, baskets: DataFrame, count_rules: bool = False) -> DataFrame:
        bitmaps = self.bitmaps

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, matches in bitmaps.test(batches):
                has_match = bitmaps.any_rule(matches, batch.num_rows)
                predicted = to_lists(
                    bitmaps.consequents.take(np.nonzero(has_match)[1]),
                    has_match.sum(axis=1),
                )
                result = batch.append_column("predicted", predicted)
                if count_rules:
                    rules_applied = bitmaps.rule_counts(matches, batch.num_rows).sum(
                        axis=1
                    )
                    result = result.append_column("rules_applied", rules_applied)
                yield result

        schema = StructType(list(baskets.schema)).add(
            "predicted", self.schema["consequent"].dataType
        )
        return baskets.mapInArrow(
            predict_batches,
            schema.add("rules_applied", "long") if count_rules else schema,
        )

    def recommend(self, baskets: DataFrame, n: int) -> DataFrame:
        check_at_least("n", n, 1)
        bitmaps, rules = self.bitmaps, self.rules
        schema = StructType(
            [
                *StructType(list(baskets.drop("items").schema)).add("rank", "integer"),
                *self.schema,
            ]
        )

        def recommend_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, matches in bitmaps.test(batches):
                top_indices = np.sort(
                    bitmaps.best_rule(matches, batch.num_rows), axis=1
                )[:, :n]
                rows, ranks = np.nonzero(top_indices < rules.num_rows)
                basket_rows = batch.drop_columns("items").take(rows)
                top_rules = rules.take(top_indices[rows, ranks])
                columns = [
                    *basket_rows.columns,
                    pa.array(ranks + 1, pa.int32()),
                    *top_rules.columns,
                ]
                yield from pa.table(columns, names=schema.names).to_batches()

        return baskets.mapInArrow(recommend_batches, schema)


class _ShuffleRuleMatcher:
    """Matcher that cogroups each distinct basket with the rules whose first antecedent item it contains.

    The ``_rule`` column is each rule's index in best-first order.
    """

    def __init__(self, rules: DataFrame, only_new: bool):
        self.rules, self.only_new = rules, only_new

    def _matches(self, keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the distinct ``_held`` itemsets, each with a ``_set`` ID, and their rule matches.

        Matches have one row per itemset and consequent, with the best ``_rule`` and the ``rules_applied`` count.
        """
        itemsets = checkpointed(
            keyed.select("_held")
            .distinct()
            .withColumn("_set", F.monotonically_increasing_id())
        )
        exploded = itemsets.withColumnRenamed("_held", "items").withColumn(
            "anchor", F.explode(subset_join_keys("items"))
        )
        keyed_rules = self.rules.select(
            "_rule",
            "antecedent",
            "consequent",
            F.slice("antecedent", 1, 1).alias("anchor"),
        )
        only_new = self.only_new

        def match_tile(baskets: pa.Table, rules: pa.Table) -> pa.Table:
            rules = rules.sort_by("_rule")
            bitmaps = _RuleBitmaps(rules, only_new)
            chunks = [np.empty((3, 0), np.int64)]
            for batch, matches in bitmaps.test(baskets.to_batches()):
                counts = bitmaps.rule_counts(matches, batch.num_rows)
                match_indices = np.nonzero(counts)
                best = bitmaps.best_rule(matches, batch.num_rows)
                chunks.append(
                    [
                        batch["_set"].to_numpy()[match_indices[0]],
                        best[match_indices],
                        counts[match_indices],
                    ]
                )
            set_ids, rule_indices, applied = np.hstack(chunks)
            best_rules = rules.select(["consequent", "_rule"]).take(rule_indices)
            return best_rules.append_column("_set", pa.array(set_ids)).append_column(
                "rules_applied", pa.array(applied)
            )

        schema = StructType(list(self.rules.select("consequent", "_rule").schema))
        tiles = cogroup_in_tiles(
            exploded, keyed_rules, "anchor", BASKETS_PER_TILE, RULES_PER_TILE
        )
        tile_matches = tiles.applyInArrow(
            match_tile, schema.add("_set", "long").add("rules_applied", "long")
        )
        aggregations = [
            F.min("_rule").alias("_rule"),
            F.sum("rules_applied").alias("rules_applied"),
        ]
        return itemsets, tile_matches.groupBy("_set", "consequent").agg(*aggregations)

    def predict(self, baskets: DataFrame, count_rules: bool = False) -> DataFrame:
        keyed = checkpointed(baskets.withColumn("_held", item_set("items")))
        itemsets, matches = self._matches(keyed)
        predictions = matches.groupBy("_set").agg(
            F.collect_list(F.col("consequent")[0]).alias("predicted"),
            F.sum("rules_applied").alias("rules_applied"),
        )
        result = salted_join(
            keyed, predictions.join(itemsets, "_set"), ["_held"], "left"
        ).select(
            *baskets.columns, item_set("predicted").alias("predicted"), "rules_applied"
        )
        return (
            result.fillna(0, "rules_applied")
            if count_rules
            else result.drop("rules_applied")
        )

    def recommend(self, baskets: DataFrame, n: int) -> DataFrame:
        check_at_least("n", n, 1)
        keyed = checkpointed(
            baskets.withColumn("_held", item_set("items")).drop("items")
        )
        itemsets, matches = self._matches(keyed)
        rank = F.row_number().over(Window.partitionBy("_set").orderBy("_rule"))
        top_matches = checkpointed(
            matches.select("_set", "_rule", rank.alias("rank")).filter(
                F.col("rank") <= n
            )
        )
        recommendations = salted_join(top_matches, self.rules, ["_rule"]).join(
            itemsets, "_set"
        )
        return salted_join(keyed, recommendations, ["_held"]).drop(
            "_held", "_set", "_rule"
        )
