"""Streaming jobs that maintain per-item support."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trug.functions.baskets import distinct_items
from trug.functions.measures import share
from trug.sources.models import BasketStore
from trug.sources.store import VersionedTable
from trug.streaming.job import StreamJob, accumulate_item_sets, with_materialized_batch

SECONDS_PER_DAY = 86_400


def _with_basket_sentinel(items: Column) -> Column:
    """Append a null sentinel item, whose stored frequency is the total basket count."""
    return F.concat(items, F.array(F.lit(None)))


class RevisedSupport(StreamJob):
    """Maintains ``freq`` and ``support`` for each ``item`` from a stream of revisions to ``baskets``.

    Each batch subtracts the counts of replaced or withdrawn baskets and adds those of the new versions.
    Unchanged baskets are not reread or recounted. See :mod:`trug.operators.revisions` for the feed format.
    """

    def __init__(self, spark: SparkSession, folder: str, baskets: DataFrame):
        super().__init__(spark, folder)
        self._baskets = BasketStore(
            f"{folder}/baskets", baskets.select("basket_id", "items")
        )
        self._counts = VersionedTable(spark, f"{folder}/counts")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._revise)

    def _revise(self, revisions_df: DataFrame, batch_id: int) -> None:
        def to_count_deltas(baskets_df: DataFrame, sign: int) -> DataFrame:
            items = F.explode(_with_basket_sentinel(distinct_items("items"))).alias(
                "item"
            )
            return baskets_df.select(items, F.lit(sign).cast("bigint").alias("freq"))

        self._baskets.merge(revisions_df, batch_id)
        removed_df, added_df = self._baskets.changes(batch_id)
        previous_df = (
            self._counts.read([batch_id - 1])
            if batch_id > 0
            else to_count_deltas(self._baskets.original, 1)
        )
        contributions_df = previous_df.union(to_count_deltas(removed_df, -1)).union(
            to_count_deltas(added_df, 1)
        )
        self._counts.commit(
            contributions_df.groupBy("item")
            .agg(F.sum("freq").alias("freq"))
            .filter("freq > 0"),
            batch_id,
        )

    def result(self) -> DataFrame:
        counts_df = self._counts.latest()
        basket_count = counts_df.agg(F.max("freq")).first()[0] or 0
        return counts_df.filter(F.col("item").isNotNull()).withColumn(
            "support", share("freq", basket_count)
        )


class MonthlySupport(StreamJob):
    """Maintains item support per UTC month from records (``name``, ``item``, ``seen_at``, ``received_at``).

    Records form one basket per name and month. A record received more than ``max_delay`` after its event time
    is routed to a late-record table. Unlike a watermark, this rule does not depend on batch boundaries.
    The result has ``month``, ``item``, ``freq``, ``baskets`` and ``support``.
    """

    large_state = True

    def __init__(self, spark: SparkSession, folder: str, max_delay: timedelta):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self._figures = VersionedTable(spark, f"{folder}/figures")
        self._late = VersionedTable(spark, f"{folder}/too_late")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records_df = stream_df.dropna(subset=["name", "item", "seen_at"])
        delay_us = F.unix_micros("received_at") - F.unix_micros("seen_at")
        is_late = F.coalesce(
            delay_us > self.max_delay // timedelta(microseconds=1), F.lit(False)
        )
        event_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("seen_at") / SECONDS_PER_DAY).cast("int")
        )
        updates_df = accumulate_item_sets(
            records_df.filter(~is_late).withColumn(
                "month", F.trunc(event_date, "month")
            ),
            ["month", "name"],
        )
        late_df = records_df.filter(is_late).select(F.struct("*").alias("late"))
        combined_df = updates_df.drop("name").unionByName(
            late_df, allowMissingColumns=True
        )
        return combined_df.writeStream.outputMode("update").foreachBatch(
            with_materialized_batch(self._count)
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self._late.commit(
            batch_df.filter(F.col("late").isNotNull()).select("late.*"), batch_id
        )
        self._figures.commit(
            self._updated_figures(batch_df.filter(F.col("late").isNull()), batch_id),
            batch_id,
        )

    def _updated_figures(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        new_items = F.when(
            F.size("gained") == F.size("items"), _with_basket_sentinel(F.col("gained"))
        ).otherwise(F.col("gained"))
        contributions_df = updates_df.select(
            "month", F.explode(new_items).alias("item"), F.lit(1).alias("freq")
        )
        if batch_id > 0:
            contributions_df = contributions_df.union(
                self._figures.read([batch_id - 1]).select("month", "item", "freq")
            )
        counts_df = contributions_df.groupBy("month", "item").agg(
            F.sum("freq").alias("freq")
        )
        with_totals_df = counts_df.withColumn(
            "baskets", F.max("freq").over(Window.partitionBy("month"))
        )
        return with_totals_df.withColumn("support", F.col("freq") / F.col("baskets"))

    def result(self) -> DataFrame:
        return self._figures.latest().filter(F.col("item").isNotNull())

    def too_late(self) -> DataFrame:
        """Return the records excluded for exceeding ``max_delay``."""
        return self._late.read()
