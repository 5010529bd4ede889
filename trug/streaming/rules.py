"""Streaming jobs that maintain or apply association rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trug.arguments import check_fraction
from trug.functions.arrays import build_item_bitmaps
from trug.operators.mining.itemsets import Itemsets
from trug.operators.mining.matching import build_rule_matcher
from trug.operators.mining.rules import association_rules
from trug.operators.mining.strata import min_count
from trug.sources.store import VersionedTable
from trug.streaming.job import StreamJob
from trug.workspace import checkpointed


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count item pairs in each Arrow batch, using bitmaps to avoid exploding large baskets into pair rows.

    Null is a sentinel for no item: ``(item, null)`` counts a single item and ``(null, null)`` counts all baskets.
    """
    for batch in batches:
        items = pc.unique(batch["items"].flatten()).drop_null().sort()
        bitmaps = build_item_bitmaps(batch["items"], items)
        pair_counts = [np.array([[len(items)], [len(items)], [batch.num_rows]])]
        for first_index in range(len(items)):
            nonzero_words = np.flatnonzero(bitmaps[first_index])
            counts = np.bitwise_count(
                bitmaps[first_index + 1 :, nonzero_words]
                & bitmaps[first_index, nonzero_words]
            ).sum(1, np.int64)
            offsets = np.flatnonzero(counts)
            pair_counts.append(
                np.array(
                    [
                        np.full(len(offsets), first_index),
                        first_index + 1 + offsets,
                        counts[offsets],
                    ]
                )
            )
        first_indices, second_indices, freq = np.hstack(pair_counts)
        item_lookup = pa.concat_arrays([items, pa.nulls(1, items.type)])
        yield pa.record_batch(
            {
                "first": item_lookup.take(first_indices),
                "second": item_lookup.take(second_indices),
                "freq": freq,
            }
        )


class PairRules(StreamJob):
    """Maintains association rules between single items over a stream of baskets (string ``items``).

    All pairs are counted, so a pair that becomes frequent later still has its full count. State grows with the
    number of co-occurring pairs, not the number of baskets. The result has the schema of ``association_rules``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, support: float, confidence: float
    ):
        check_fraction("support", support)
        check_fraction("confidence", confidence)
        super().__init__(spark, folder)
        self.support = support
        self.confidence = confidence
        self._rules = VersionedTable(spark, f"{folder}/rules")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        partial_counts_df = stream_df.select("items").mapInArrow(
            _count_pairs, "first string, second string, freq bigint"
        )
        counts_df = partial_counts_df.groupBy("first", "second").agg(
            F.sum("freq").alias("freq")
        )
        return counts_df.writeStream.outputMode("complete").foreachBatch(self._refresh)

    def _refresh(self, counts_df: DataFrame, batch_id: int) -> None:
        itemsets_df = checkpointed(
            counts_df.select(
                F.array_compact(F.array("first", "second")).alias("items"), "freq"
            )
        )
        basket_count = itemsets_df.agg(F.max("freq")).first()[0] or 0
        frequent_df = itemsets_df.filter(
            F.col("freq") >= min_count(self.support, basket_count)
        )
        self._rules.commit(
            association_rules(Itemsets(frequent_df, basket_count), self.confidence),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._rules.latest()


class RuleScoring(StreamJob):
    """Applies fixed rules to incoming baskets and appends ``predicted`` and ``rules_applied`` to a table."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame):
        super().__init__(spark, folder)
        self._matcher = build_rule_matcher(rules)
        self._answers = VersionedTable(spark, f"{folder}/answers")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._answer)

    def _answer(self, baskets_df: DataFrame, batch_id: int) -> None:
        self._answers.commit(
            self._matcher.predict(baskets_df, count_rules=True).drop("items"), batch_id
        )

    def result(self) -> DataFrame:
        return self._answers.read()
