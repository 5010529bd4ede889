"""Global row indexes, running totals and top-N rows without shuffling a whole table into one partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trug.arguments import check_at_least
from trug.operators.summaries import nested_literal, collect_bounded
from trug.workspace import checkpointed, get_shuffle_partitions

# Output file names have a five-digit partition number, so they sort in partition order up to this limit.
MAX_PARTITIONS = 100_000
# Number of integer key bits resolved per radix select scan.
RADIX_BITS = 13


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with a leading 1-based ``rank``. Each task emits at most ``n`` rows."""
    check_at_least("n", n, 0)
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("rank"), *df.columns
    )


def with_row_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based index in the current partition order, and return the result and its row count."""
    offsets_df, row_count = _with_partition_offsets(df, F.lit(1))
    return (
        offsets_df.select(
            (F.col("_before") + F.col("_step")).alias(index_col), *df.columns
        ),
        row_count,
    )


def with_sorted_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Sort by a unique key and apply :func:`with_row_index`. Files written from the result preserve the order."""
    return with_row_index(_range_sort(df, order_by), index_col)


def with_offset(df: DataFrame, order_by: Sequence[str], weight_col: str) -> DataFrame:
    """Add ``offset``: the sum of ``weight_col`` over all preceding rows, ordered by the unique key ``order_by``."""
    offsets_df, _ = _with_partition_offsets(
        _range_sort(df, order_by), F.col(weight_col)
    )
    running_total = F.sum(weight_col).over(
        Window.partitionBy("_partition").orderBy("_step")
    )
    return offsets_df.select(
        *df.columns,
        (F.col("_before") + running_total - F.col(weight_col)).alias("offset"),
    )


def keys_at_positions(
    df: DataFrame, key: str, get_positions: Callable[[int], list[int]]
) -> list:
    """Return the values of a unique ``key`` at the few sorted positions given by ``get_positions(row_count)``."""
    if isinstance(df.schema[key].dataType, IntegralType):
        return _radix_select(
            df.select(F.col(key).cast("bigint").alias("key")), get_positions
        )
    indexed_df, row_count = with_sorted_index(
        df.select(F.col(key).alias("key")), ["key"], "position"
    )
    positions = get_positions(row_count)
    matches = collect_bounded(
        indexed_df.filter(F.col("position").isin(positions)), len(positions), "keys"
    ).to_pydict()
    return [
        matches["key"][matches["position"].index(position)] for position in positions
    ]


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into consecutive batches over equal-width ranges of a numeric or timestamp column."""
    check_at_least("batches", num_batches, 1)
    arrival_time = F.col(arrival_col).cast("double")
    start, end = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    bucket = F.width_bucket(
        arrival_time,
        F.lit(start).cast("double"),
        F.lit(end).cast("double"),
        F.lit(num_batches),
    )
    # Rows with the maximum arrival time or a null bucket go in the last batch.
    return [
        df.filter(F.least(bucket, F.lit(num_batches)) == batch_id)
        for batch_id in range(1, num_batches + 1)
    ]


def _radix_select(
    keys_df: DataFrame, get_positions: Callable[[int], list[int]]
) -> list[int]:
    """Select keys by position without sorting: count by leading bits, then filter to the matching prefixes."""
    row_count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min("key"), F.max("key")
    ).first()
    positions = np.array(get_positions(row_count))
    remaining_bits = (max_key - min_key).bit_length()
    while True:
        remaining_bits = max(remaining_bits - RADIX_BITS, 0)
        prefix = F.shiftright("key", remaining_bits)
        counts_df = keys_df.groupBy(prefix.alias("prefix")).count()
        histogram = collect_bounded(
            counts_df, (len(positions) << RADIX_BITS) + 1, "prefixes"
        ).sort_by("prefix")
        prefixes = histogram["prefix"].to_numpy()
        counts = histogram["count"].to_numpy()
        selected_bins = np.searchsorted(np.cumsum(counts), positions, side="right")
        if remaining_bits == 0:
            return prefixes[selected_bins].tolist()
        keys_df = keys_df.filter(prefix.isin(prefixes[selected_bins].tolist()))
        dropped_counts = np.where(np.isin(prefixes, prefixes[selected_bins]), 0, counts)
        positions = positions - np.cumsum(dropped_counts)[selected_bins]


def _range_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _with_partition_offsets(df: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Return the DataFrame with partition offset columns, and the total weight.

    Adds ``_partition``, ``_step`` (row index within the partition) and ``_before`` (weight of preceding partitions).
    """
    if get_shuffle_partitions(df) > MAX_PARTITIONS:
        df = df.coalesce(MAX_PARTITIONS)
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_step": F.monotonically_increasing_id(),
    }
    indexed_df = checkpointed(df.withColumns(position_cols))
    stats_df = indexed_df.groupBy("_partition").agg(
        F.min("_step").alias("first"), F.sum(weight).alias("weight")
    )
    stats = {
        partition: (min_id, total) for partition, min_id, total in stats_df.collect()
    }
    first_ids, weights = zip(
        *[
            stats.get(partition, (0, 0))
            for partition in range(max(stats, default=0) + 1)
        ]
    )
    offsets = [0, *accumulate(weights)]
    first_id, offset = (
        F.get(nested_literal(values, "array<bigint>"), "_partition")
        for values in (first_ids, offsets)
    )
    return (
        indexed_df.withColumns({"_before": offset, "_step": F.col("_step") - first_id}),
        offsets[-1],
    )
