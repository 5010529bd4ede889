"""Skew-resistant joins and cogroups that distribute hot keys across tasks."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from trug.workspace import (
    checkpointed_by,
    is_broadcastable,
    get_shuffle_partitions,
    materialize_as_parquet,
)

BUCKETS = 4096
# Hot buckets are split into parts sized at 1 / PARTS_PER_TASK of the average rows per task.
# A bucket is hot if it is larger than HOT_KEY_MIN_PARTS parts.
PARTS_PER_TASK = 16
HOT_KEY_MIN_PARTS = 4
# Buckets below this row count are too small to slow down a task, regardless of their share of the data.
MIN_HOT_ROWS = 20_000
# The random suffix avoids collisions with input column names.
SALT_COLUMN = f"_salt_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Spread:
    """Salting plan for a join: the number of parts to split each hot hash bucket of ``keys`` into.

    Counting buckets instead of keys takes one scan and at most ``BUCKETS`` rows per task. No part is smaller
    than the average bucket, so replicating the lookup side for every part at most doubles its keys.
    """

    keys: tuple[str, ...]
    parts: dict[int, int]
    salt_by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], salt_by: Sequence[str] = ()
    ) -> "Spread":
        """Build a plan from the key skew in ``df``, which should be cheap to scan (stored or checkpointed).

        Rows of a hot key are salted by hashing the ``salt_by`` columns, or all columns by default.
        """
        bucket_sizes = dict(df.groupBy(_hash_bucket(keys)).count().collect())
        part_size = sum(bucket_sizes.values()) / min(
            PARTS_PER_TASK * get_shuffle_partitions(df), BUCKETS
        )
        hot_buckets = {
            bucket: size
            for bucket, size in bucket_sizes.items()
            if size > max(HOT_KEY_MIN_PARTS * part_size, MIN_HOT_ROWS)
        }
        return cls(
            tuple(keys),
            {
                bucket: math.ceil(size / part_size)
                for bucket, size in hot_buckets.items()
            },
            tuple(salt_by),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``. Supports inner and left (outer, semi, anti) joins."""
        return (
            self._salted(df)
            .join(self._copied(lookup_df), self._join_keys(), how)
            .drop(SALT_COLUMN)
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Salt, partition and sort ``df`` for :meth:`join`. Once cached, it needs no further shuffle or sort."""
        join_keys = self._join_keys()
        return (
            self._salted(df)
            .repartition(get_shuffle_partitions(df), *join_keys)
            .sortWithinPartitions(*join_keys)
        )

    def stored(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` with the same partitioning and sort order as :meth:`arranged`."""
        return checkpointed_by(self._salted(df), *self._join_keys())

    def totals(
        self, df: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate :meth:`stored` rows by key and ``group_cols`` into a lookup for a shuffle-free :meth:`join`.

        Only the aggregates of hot keys are shuffled. They are replicated for each salt value; see :meth:`once`.
        """
        if not self.parts:
            return self.stored(df.groupBy(*self.keys, *group_cols).agg(*aggregates))
        is_hot = self._part_count() > 1
        cold_totals_df = (
            df.where(~is_hot).groupBy(*self._join_keys(), *group_cols).agg(*aggregates)
        )
        hot_totals_df = (
            df.where(is_hot).groupBy(*self.keys, *group_cols).agg(*aggregates)
        )
        return self.stored(
            cold_totals_df.unionByName(self.arranged(self._copied(hot_totals_df)))
        )

    def once(self, totals_df: DataFrame) -> DataFrame:
        """Deduplicate the output of :meth:`totals` by dropping the per-salt replicas."""
        return (
            totals_df.where(F.col(SALT_COLUMN) == 0).drop(SALT_COLUMN)
            if self.parts
            else totals_df
        )

    def _join_keys(self) -> list[str]:
        return [*self.keys, SALT_COLUMN] if self.parts else list(self.keys)

    def _part_count(self) -> Column:
        parts_by_bucket = F.create_map(
            *[F.lit(value) for entry in self.parts.items() for value in entry]
        )
        return F.coalesce(
            F.try_element_at(parts_by_bucket, _hash_bucket(self.keys)), F.lit(1)
        )

    def _copied(self, lookup_df: DataFrame) -> DataFrame:
        if not self.parts or SALT_COLUMN in lookup_df.columns:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._part_count() - 1))
        )

    def _salted(self, df: DataFrame) -> DataFrame:
        if not self.parts or SALT_COLUMN in df.columns:
            return df
        row_hash = F.hash(F.spark_partition_id(), *(self.salt_by or df.columns))
        return df.withColumn(SALT_COLUMN, F.pmod(row_hash, self._part_count()))


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    known_size: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to distribute them across tasks. Join key types must match.

    Set ``known_size`` when ``lookup_df`` is a stored table. If Spark will broadcast it, the hot key scan is skipped.
    """
    if known_size and is_broadcastable(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    return Spread.of(df, join_keys).join(df, lookup_df, how)


def cogroup_in_tiles(
    left: DataFrame, right: DataFrame, key: str, left_rows: int, right_rows: int
) -> PandasCogroupedOps:
    """Cogroup two tables of distinct rows by ``key``, with about ``left_rows`` and ``right_rows`` rows per group.

    A key that exceeds the target on one side is split into blocks on that side, and each left block is paired with
    each right block. Every pair of left and right rows with the same key therefore appears in exactly one group.
    """

    def count_blocks(df: DataFrame, rows_per_block: int, block_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_block).alias(block_col)
        )

    block_counts_df = materialize_as_parquet(
        count_blocks(left, left_rows, "_left").join(
            count_blocks(right, right_rows, "_right"), key
        )
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            salted_join(df, block_counts_df, [key])
            .withColumn(block_col, F.pmod(F.xxhash64(*df.columns), block_col))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)),
            )
            .groupBy(key, "_left", "_right")
        )

    return group_by_tile(left, "_left", "_right").cogroup(
        group_by_tile(right, "_right", "_left")
    )
