"""Persistence for models and operator state: rules, centroids, item vectors and revised baskets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.bits import bitset_cardinality, bitset_difference, bitset_union_agg
from trug.operators.clustering.lloyd import Means
from trug.operators.clustering.sparse import SparseMeans
from trug.operators.mining.rules import mine_rules
from trug.operators.revisions import apply_revisions, winning_revisions
from trug.operators.vectors import ItemVectors
from trug.sources.store import (
    MergeOnReadTable,
    ensure_table,
    cluster_by_key,
    ensure_settings,
    read_json,
    read_settings,
    make_key_filter,
    write_json,
    write_table,
)


def save_rules(
    baskets: DataFrame, folder: str, support: float, confidence: float
) -> None:
    """Mine rules and save them with their settings, unless they already exist in ``folder``."""
    spark = baskets.sparkSession
    ensure_settings(spark, folder, support=support, confidence=confidence)
    ensure_table(
        spark, f"{folder}/rules", lambda: mine_rules(baskets, support, confidence)
    )


def load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rules written by :func:`save_rules`."""
    return spark.read.parquet(f"{folder}/rules")


@dataclass(frozen=True)
class CentreModel:
    """Named centroids over ``dimensions``, stored as integers so a reloaded model makes identical assignments."""

    names: Sequence
    dimensions: Sequence
    means: Means

    def without_empty(self) -> "CentreModel":
        """Return a copy of the model without the centroids of empty clusters."""
        nonempty = np.flatnonzero(self.means.counts)
        return CentreModel(
            [self.names[i] for i in nonempty],
            self.dimensions,
            self.means.take(nonempty),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the model to a JSON file."""
        stats = {"sums": self.means.sums.tolist(), "counts": self.means.counts.tolist()}
        write_json(
            spark,
            path,
            {"names": list(self.names), "dimensions": list(self.dimensions), **stats},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentreModel":
        """Load a model written by :meth:`save`."""
        stored = read_json(spark, path)
        sums = np.array(stored["sums"], np.int64).reshape(
            len(stored["names"]), len(stored["dimensions"])
        )
        return cls(
            stored["names"],
            stored["dimensions"],
            Means(sums, np.array(stored["counts"], np.int64)),
        )


def save_sparse_means(means: SparseMeans, folder: str) -> None:
    """Save centroids of any dimensionality as a table with one row per dimension, plus per-cluster totals."""
    write_table(means.table, f"{folder}/centres")
    totals = {"counts": means.counts, "norms": means.norms}
    write_json(means.table.sparkSession, f"{folder}/totals.json", totals)


def load_sparse_means(spark: SparkSession, folder: str) -> SparseMeans:
    """Load the centroids written by :func:`save_sparse_means`."""
    totals = read_json(spark, f"{folder}/totals.json")
    return SparseMeans(
        spark.read.parquet(f"{folder}/centres"), totals["counts"], totals["norms"]
    )


class VectorStore:
    """An append-only store of binary item vectors. The point list is saved too, to preserve all-zero points.

    Bits are never cleared. Each version holds only the newly set coordinates, so each is stored once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, points: Sequence[str] | None = None
    ):
        """Open the store in ``folder``. ``points`` is required when creating a new store."""
        if points is not None:
            ensure_settings(spark, folder, points=list(points))
        self.points: list[str] = read_settings(spark, folder)["points"]
        self._columns = MergeOnReadTable(spark, f"{folder}/columns", self._fold)

    def _fold(self, df: DataFrame) -> DataFrame:
        bits = bitset_union_agg("bits", len(self.points))
        return df.groupBy("name").agg(
            bits.alias("bits"), F.max("version").alias("version")
        )

    def read(self) -> ItemVectors:
        """Return the stored vectors."""
        return ItemVectors(self.points, self._columns.read())

    def add(self, vectors: ItemVectors) -> None:
        """Set the coordinates that are 1 in ``vectors``. Unknown names become new dimensions."""
        if list(vectors.points) != self.points:
            raise ValueError("the vectors are over other points than the store")
        updates = vectors.columns
        num_bits = len(self.points)
        if self._columns.log.next_version() > 0:
            joined = updates.join(
                self._columns.read().withColumnRenamed("bits", "stored"), "name", "left"
            )
            deltas = joined.withColumn(
                "bits", bitset_difference("bits", "stored", num_bits)
            )
            updates = deltas.filter(
                F.col("stored").isNull() | (bitset_cardinality("bits", num_bits) > 0)
            ).drop("stored")
        self._columns.merge(updates)


class BasketStore:
    """A basket table maintained from a change feed; see :mod:`trug.operators.revisions`.

    The original baskets are written once. A merge appends only the batch's latest revision per basket. Deletes are
    kept as tombstones so that a late-arriving older revision cannot undo them. Baskets and revisions are both
    clustered by id, so looking up a few baskets avoids a full scan.
    """

    def __init__(self, folder: str, baskets: DataFrame):
        """Open the store in ``folder``, initializing it from ``baskets`` if it is new."""
        spark = baskets.sparkSession
        self.original = ensure_table(
            spark, f"{folder}/original", lambda: cluster_by_key(baskets, "basket_id")
        )
        self._winners = MergeOnReadTable(
            spark, f"{folder}/revisions", winning_revisions, sorted_by="basket_id"
        )

    def merge(self, revisions: DataFrame, version: int | None = None) -> None:
        """Atomically merge a batch of revisions, as ``version`` if given. Readers never see a partial batch."""
        columns = [*self.original.columns, "revision_id", "revised_at", "withdrawn"]
        self._winners.merge(winning_revisions(revisions.select(*columns)), version)

    def read(self) -> DataFrame:
        """Return the current baskets, each with the ``revision_id`` that produced it."""
        return self._as_of(self._winners.log.next_version() - 1, lambda df: df)

    def changes(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the baskets that ``version`` may have changed."""
        key_filter = make_key_filter(self._winners.changes(version).select("basket_id"))
        return self._as_of(version - 1, key_filter), self._winners.read(
            version, key_filter
        ).filter(~F.col("withdrawn"))

    def _as_of(
        self, version: int, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if version < 0:
            return key_filter(self.original).withColumn(
                "revision_id", F.lit(None).cast("bigint")
            )
        return apply_revisions(
            key_filter(self.original), self._winners.read(version, key_filter)
        )
