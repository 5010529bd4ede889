"""Size-limited, deterministic sampling of labelled rows for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.llm.columns import temp_column_name, sanitized_text
from trug.workspace import release, materialize_as_parquet

SAMPLING_HASH_BITS = 24


def draw(seed: int) -> Column:
    """Return a deterministic hash of the seed and ``doc_id`` in the range ``[0, 2 ** SAMPLING_HASH_BITS)``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 64 - SAMPLING_HASH_BITS
    )


def sample_rows_approx(df: DataFrame, expected_rows: int, seed: int) -> DataFrame:
    """Sample about ``expected_rows`` rows by ``doc_id`` hash. Inputs of that size or smaller are returned in full."""
    fraction = expected_rows / max(df.count(), 1)
    return df.filter(draw(seed) < fraction * 2**SAMPLING_HASH_BITS)


def sample_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample like :func:`sample_rows_approx`, with a hard limit of ``max_rows``.

    The sample ends up in a single partition, so it should not include text columns.
    """
    return (
        sample_rows_approx(df, max_rows, seed)
        .orderBy(draw(seed), "doc_id")
        .limit(max_rows)
    )


def fetch_texts(
    sample_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.RecordBatch:
    """Collect distinct, untruncated rows in a seeded order, up to ``max_rows`` rows and ``max_bytes`` of text.

    The cutoff is computed from text sizes alone, so texts beyond the budget are never collected. Texts larger than
    a quarter of ``max_bytes`` are skipped so that they do not dominate the sample.
    """
    sort_col = temp_column_name()
    text_size = F.zeroifnull(F.octet_length("text"))
    eligible_df = sample_df.filter(text_size <= max_bytes // 4).withColumn(
        "text", sanitized_text()
    )
    sort_key = F.shiftleft(draw(seed + 1), 32) + F.pmod(
        F.xxhash64(*sample_df.columns), F.lit(2**32)
    )
    materialized_df = materialize_as_parquet(
        eligible_df.withColumn(sort_col, sort_key).dropDuplicates([sort_col])
    )
    sort_keys, sizes = (
        column.to_numpy()
        for column in materialized_df.select(sort_col, text_size)
        .orderBy(sort_col)
        .limit(max_rows)
        .toArrow()
    )
    cutoff = int(sort_keys[np.cumsum(sizes) <= max_bytes].max(initial=-1))
    table = (
        materialized_df.filter(F.col(sort_col) <= cutoff)
        .toArrow()
        .sort_by(sort_col)
        .drop_columns(sort_col)
    )
    release(materialized_df)
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
