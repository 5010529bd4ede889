"""Deterministic centroid initialization: a seed samples the same rows regardless of storage or partitioning."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_cluster_count
from trug.operators.ordering import keys_at_positions


def sample_positions(num_points: int, k: int, seed: int) -> list[int]:
    """Sample ``k`` indices below ``num_points`` with Python's ``random.sample``, in selection order."""
    check_cluster_count(k, num_points)
    return random.Random(seed).sample(range(num_points), k)


def sample_rows(df: DataFrame, key_col: str, k: int, seed: int) -> DataFrame:
    """Sample ``k`` rows from ``df`` ordered by the unique ``key_col``, adding the selection index as ``cluster``."""
    sampled_keys = keys_at_positions(
        df, key_col, lambda num_rows: sample_positions(num_rows, k, seed)
    )
    cluster_id = F.array_position(F.lit(sampled_keys), F.col(key_col)) - 1
    return df.filter(F.col(key_col).isin(sampled_keys)).select(
        cluster_id.cast("int").alias("cluster"), "*"
    )
