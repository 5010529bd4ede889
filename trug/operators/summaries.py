"""Transfer small summaries, such as centroids or candidate counts, between the executors and the driver.

Rows are only collected under an explicit limit, so growing data cannot exhaust driver memory.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of partial sums to collect directly; above this they are aggregated in Spark first.
MAX_UNREDUCED_VALUES = 4_000_000


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return ``None`` if it has more than ``max_rows`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(frame: DataFrame, max_rows: int, label: str) -> pa.Table:
    """Collect a table that should be small, such as a code list. Raise ``ValueError`` if it exceeds ``max_rows``."""
    table = collect_if_small(frame, max_rows)
    if table is None:
        raise ValueError(f"at most {max_rows} {label} are supported")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nested_literal(value: list | tuple | dict, schema: str) -> Column:
    """Convert a nested Python value to a single literal. Unlike ``lit``, this avoids a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def sum_over_batches(
    frame: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Sum per-task arrays in one distributed pass. ``add_batch(total, batch)`` updates a task's array in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                add_batch(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    size = int(np.prod(shape))
    value_type = "bigint" if np.issubdtype(dtype, np.integer) else "double"
    sums_df = frame.mapInArrow(sum_partition, f"slot bigint, value {value_type}")
    if (
        not frame.is_cached
        or frame.rdd.getNumPartitions() * size > MAX_UNREDUCED_VALUES
    ):
        sums_df = sums_df.groupBy("slot").agg(F.sum("value").alias("value"))
    table = sums_df.toArrow()
    total = np.zeros(size, dtype)
    np.add.at(total, table["slot"].to_numpy(), table["value"].to_numpy())
    return total.reshape(shape)
