"""Base class and shared helpers for streaming jobs.

Spark retries a batch if the query stopped before committing it. To make retries idempotent, jobs version
their output by batch ID and depend only on earlier versions.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trug.workspace import checkpointed, session_settings, temporary_tables

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count for progress metrics would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and results under ``folder``."""

    # Whether the job's streaming state grows with the data and must therefore be kept off-heap.
    large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for ``stream_df``, leaving the checkpoint location and trigger unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        defaults = ROCKSDB_STATE_CONF if self.large_state else {}
        with session_settings(
            self.spark,
            {key: self.spark.conf.get(key, value) for key, value in defaults.items()},
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def with_materialized_batch(
    process_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` callback so that each batch is materialized once and released afterwards.

    Spark updates its state store only when a batch is evaluated, so the batch is materialized even if all of
    its output already exists.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            process_batch(checkpointed(batch_df), batch_id)

    return wrapper


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by an integer ``key``. No watermark is used because duplicates may arrive arbitrarily late.

    Spark shuffles all rows with the same key to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def accumulate_item_sets(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Accumulate the distinct ``item`` values for each group of ``keys``.

    In update mode, each batch emits the groups that changed, with all their ``items`` and the newly added ones
    in ``gained``. The sets are keyed Spark state, so a batch reads and writes only the keys that it contains.
    Each item is tagged with the timestamp of the batch it first appeared in, which Spark preserves on retry.
    """
    columns = [*keys, "item"]
    batch_timestamp = F.current_timestamp()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(columns, use_threads=False).aggregate(
                []
            ).to_batches()

    locally_deduped_df = stream_df.select(columns).mapInArrow(
        deduplicate_batches, stream_df.select(columns).schema
    )
    first_seen_df = locally_deduped_df.withColumn(
        "since", batch_timestamp
    ).dropDuplicates(columns)
    item_sets_df = first_seen_df.groupBy(*keys).agg(
        F.collect_list(F.struct("item", "since")).alias("cells")
    )
    new_items = F.filter("cells", lambda entry: entry["since"] == batch_timestamp)[
        "item"
    ]
    return item_sets_df.select(
        *keys, F.col("cells.item").alias("items"), new_items.alias("gained")
    )
