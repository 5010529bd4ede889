"""Helpers for adding per-text analysis results to a DataFrame without a shuffle."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text that a task analyses at once. Intermediate arrays use about twenty times as much memory.
SLICE_BYTES = 2 << 20
# Bytes of text per Arrow batch. The executor and the Python worker each hold off-heap copies of the batch.
BATCH_BYTES = 8_000_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit. Texts are never split.

    The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts, each at most ``slice_bytes`` plus the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def with_text_analysis(
    documents: DataFrame,
    analyse: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``analyse``, which maps a slice of texts to a dict of columns by name.

    Existing columns with the same names are replaced. All other columns and all rows are preserved.
    """
    limit_arrow_batch_size(documents.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in text_slices(texts, slice_bytes):
                results = analyse(texts[text_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(results[f.name], f.type) for f in fields], fields=fields
                )
            pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in a downstream filter on its results.
    temp_name = temp_column_name()
    udf_call = analyse_texts.asNondeterministic()(sanitized_text())
    return (
        documents.withColumn(temp_name, udf_call)
        .withColumns({f: F.col(temp_name)[f] for f in result_schema.names})
        .drop(temp_name)
    )


def build_span_lists(
    text_ids: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group ``fields`` into one list of structs for each of ``count`` texts. Inputs must be sorted by ``text_ids``."""
    offsets = np.searchsorted(text_ids, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
