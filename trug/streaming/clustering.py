"""Streaming jobs that assign baskets to centroids or update centroids incrementally."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trug.arguments import check_at_least
from trug.operators.clustering.baskets import assign_clusters
from trug.operators.clustering.online import Cluster, update_centroids
from trug.operators.summaries import collect_bounded, create_local_df
from trug.sources.models import CentreModel
from trug.sources.store import VersionedTable, ensure_settings
from trug.streaming.job import StreamJob, deduplicate_stream, with_materialized_batch


def _deduplicate_basket_revisions(
    revisions_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Filter out withdrawals and deduplicate the remaining revisions by ``revision_id``."""
    upserts_df = revisions_df.filter(~F.col("withdrawn")).select(
        "revision_id", *extra_columns, "items"
    )
    return deduplicate_stream(upserts_df, "revision_id")


class NearestCentroid(StreamJob):
    """Appends the nearest ``centre`` in a fixed model and its ``dist2`` for each revision, excluding withdrawals.

    Both are null if the model has no centroids. Redelivered revisions are assigned only once.
    """

    large_state = True
    SCHEMA = "revision_id bigint, basket_id bigint, centre string, dist2 double"

    def __init__(self, spark: SparkSession, folder: str, model: CentreModel):
        super().__init__(spark, folder)
        self.model = model

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        baskets_df = _deduplicate_basket_revisions(stream_df, "basket_id")
        if self.model.names:
            assigned_df = assign_clusters(
                baskets_df, self.model.dimensions, self.model.means
            )
            centroid = F.get(F.lit(list(self.model.names)), "cluster")
            distance = F.col("dist2")
        else:
            assigned_df = baskets_df
            centroid = F.lit(None)
            distance = F.lit(None)
        output_df = assigned_df.select(
            "revision_id",
            "basket_id",
            centroid.cast("string").alias("centre"),
            distance.cast("double").alias("dist2"),
        )
        return output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/assignments"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/assignments")


class OnlineKMeans(StreamJob):
    """Incrementally updates ``k`` centroids from a revision stream; see :mod:`trug.operators.clustering.online`.

    A basket's weight decays exponentially from its ``received_at`` with the given ``half_life``. The model is
    saved after every batch, with columns ``cluster``, ``centre`` (a vector over the ``listed`` items),
    ``weight``, ``baskets`` and the ``as_of`` timestamp.
    """

    large_state = True
    SCHEMA = (
        "cluster int, centre array<double>, weight double, baskets bigint, as_of bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed: Sequence,
        k: int,
        half_life: timedelta,
    ):
        check_at_least("k", k, 1)
        check_at_least("half_life in seconds", half_life.total_seconds(), 1)
        super().__init__(spark, folder)
        ensure_settings(spark, folder, listed=list(listed), k=k)
        self.listed = listed
        self.k = k
        self.half_life = half_life
        self._models = VersionedTable(spark, f"{folder}/model")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return _deduplicate_basket_revisions(
            stream_df, "received_at"
        ).writeStream.foreachBatch(with_materialized_batch(self._learn))

    def _learn(self, baskets_df: DataFrame, batch_id: int) -> None:
        previous_rows = (
            collect_bounded(
                self._models.read([batch_id - 1]), self.k, "clusters"
            ).to_pylist()
            if batch_id > 0
            else []
        )
        previous_times_us = [row.pop("as_of") for row in previous_rows]
        received_us = F.unix_micros("received_at")
        half_life_us = self.half_life / timedelta(microseconds=1)
        max_received_us = baskets_df.agg(F.max(received_us)).first()[0]
        as_of_us = max(
            (
                previous_times_us
                if max_received_us is None
                else [max_received_us, *previous_times_us]
            ),
            default=0,
        )
        decay_factor = 0.5 ** (
            (as_of_us - min(previous_times_us, default=as_of_us)) / half_life_us
        )
        weight = F.pow(0.5, F.zeroifnull(as_of_us - received_us) / half_life_us)
        model = update_centroids(
            [Cluster(**row) for row in previous_rows],
            baskets_df,
            self.listed,
            self.k,
            decay_factor,
            batch_id,
            weight,
        )
        rows = [(*astuple(cluster), as_of_us) for cluster in model]
        self._models.commit(
            create_local_df(self.spark, rows, self.SCHEMA).coalesce(1), batch_id
        )

    def result(self) -> DataFrame:
        return self._models.latest().withColumn("as_of", F.timestamp_micros("as_of"))
