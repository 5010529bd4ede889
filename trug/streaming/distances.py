"""Streaming job that maintains pairwise distances for a fixed list of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trug.functions.bits import items_to_bitset
from trug.operators.overlaps import overlap_table
from trug.sources.store import VersionedTable, ensure_settings
from trug.streaming.job import StreamJob, accumulate_item_sets, with_materialized_batch


class PointDistances(StreamJob):
    """Updates distances between ``points`` from records (``name``, ``item``), which may be late or duplicated.

    Overlaps are sums over vector dimensions, so each batch subtracts the old contribution and adds the new one
    for only the dimensions that changed. The result has ``shared`` and ``dist2`` for each pair with
    ``point_a < point_b``.
    """

    large_state = True

    def __init__(self, spark: SparkSession, folder: str, points: Sequence[str]):
        super().__init__(spark, folder)
        ensure_settings(spark, folder, points=list(points))
        self.points = list(points)
        self._distances = VersionedTable(spark, f"{folder}/distances")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records_df = stream_df.filter(
            F.col("name").isNotNull() & F.col("item").isin(self.points)
        )
        updates_df = accumulate_item_sets(records_df, ["name"])
        return updates_df.writeStream.outputMode("update").foreachBatch(
            with_materialized_batch(self._refresh)
        )

    def _refresh(self, updates_df: DataFrame, batch_id: int) -> None:
        signed_item_sets = F.array(
            F.struct("items", F.lit(1).alias("sign")),
            F.struct(
                F.array_except("items", "gained").alias("items"),
                F.lit(-1).alias("sign"),
            ),
        )
        signed_df = updates_df.select(F.inline(signed_item_sets)).withColumn(
            "bits", items_to_bitset("items", self.points)
        )
        deltas_df = overlap_table(signed_df, self.points, F.col("sign"))
        contributions_df = deltas_df.filter(F.col("point_a") < F.col("point_b")).select(
            "point_a", "point_b", "shared", "dist2"
        )
        if batch_id > 0:
            contributions_df = contributions_df.union(
                self._distances.read([batch_id - 1])
            )
        sum_exprs = [F.sum(name).alias(name) for name in ("shared", "dist2")]
        self._distances.commit(
            contributions_df.groupBy("point_a", "point_b").agg(*sum_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self._distances.latest()
