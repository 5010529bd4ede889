"""Approximate profiling of raw records in bounded memory, using one scan and shuffling only small sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_fraction
from trug.operators.vectors import point_table
from trug.workspace import checkpointed

# HyperLogLog with 2^14 registers has a relative standard error of 0.8%.
REGISTER_BITS = 14
# Per-task frequent-item sketches are merged in parallel into at most this many sketches.
NUM_SKETCHES = 64


def estimate_distances(records: DataFrame, points: Sequence[str]) -> DataFrame:
    """Estimate squared distances between the listed items' vectors over names, from ``records`` (``name``, ``item``).

    Returns one row per pair with ``point_a`` < ``point_b``: nonzero counts ``ones_a`` and ``ones_b``, and ``dist2``.
    The distance error is about 2% of the cardinality of the two vectors' union.
    """
    points_df = point_table(records.sparkSession, sorted(points))
    valid_df = records.filter(
        F.col("name").isNotNull() & F.col("item").isin(list(points))
    )
    # Hash first so that empty names are counted; the sketch skips empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("name"), REGISTER_BITS)
    sketches_df = points_df.join(
        valid_df.groupBy(F.col("item").alias("point")).agg(sketch.alias("sketch")),
        "point",
        "left",
    )
    sizes_df = sketches_df.select(
        "position",
        "point",
        "sketch",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)),
    )
    left_df = sizes_df.toDF("position", "point_a", "sketch_a", "ones_a")
    right_df = sizes_df.toDF("later", "point_b", "sketch_b", "ones_b")
    right_position = F.explode(F.sequence(F.col("position") + 1, F.lit(len(points))))
    pairs_df = left_df.withColumn("later", right_position).join(right_df, "later")

    size_sum = F.col("ones_a") + F.col("ones_b")
    union_estimate = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    clamped_union = F.greatest(F.least(union_estimate, size_sum), "ones_a", "ones_b")
    return pairs_df.select(
        "point_a",
        "point_b",
        "ones_a",
        "ones_b",
        (2 * clamped_union - size_sum).alias("dist2"),
    )


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return values that occur in at least ``share`` of the non-null ``column`` rows, with an estimated ``row_count``.

    Regardless of row order, estimates are off by at most the fraction ``error`` of those rows, and no value with
    a frequency below ``share - error`` is returned (Misra and Gries, 1982).
    """
    check_fraction("share", share)
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and the share, got {error}")
    # A sketch under- or overcounts by less than 6 / max_tracked of its rows, which is half the allowed error.
    max_tracked = F.lit(math.ceil(12 / error))
    sketches_df = checkpointed(
        df.filter(F.col(column).isNotNull())
        .select(
            F.col(column).alias("value"),
            (F.spark_partition_id() % NUM_SKETCHES).alias("sketch"),
        )
        .groupBy("sketch")
        .agg(
            F.call_function("approx_top_k", "value", max_tracked, max_tracked).alias(
                "top"
            ),
            F.count("*").alias("rows"),
        )
    )
    total_rows = sketches_df.agg(F.sum("rows")).first()[0] or 0
    counts_df = (
        sketches_df.select(F.inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("row_count"))
    )
    return counts_df.filter(
        F.col("row_count") >= (share - error / 2) * total_rows
    ).withColumnRenamed("item", column)
