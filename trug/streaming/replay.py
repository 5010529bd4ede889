"""Replay a static table through a streaming job, for example to run a backfill."""

from pyspark.sql import DataFrame

from trug.operators.ordering import split_by_arrival
from trug.streaming.job import StreamJob
from trug.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    new_scratch_path,
    session_settings,
    get_shuffle_partitions,
)

NUM_DELIVERIES = 2
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 30_000


def replay(
    df: DataFrame, arrival_column: str, job: StreamJob, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay ``df`` through ``job`` in ``arrival_column`` order and return the job's result.

    The input is split into ``deliveries`` chunks. Each is appended to a staging directory that the job reads
    as a stream with the schema of ``df``. The job stops after each chunk and resumes from its checkpoint.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "inbox")
    # Spark never coalesces state store partitions, so use fewer than the session setting for small tables.
    num_partitions = min(
        get_shuffle_partitions(df),
        max(MIN_PARTITIONS, df.count() // ROWS_PER_PARTITION),
    )
    for chunk_df in split_by_arrival(df, arrival_column, deliveries):
        chunk_df.write.mode("append").parquet(staging_path)
        with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: num_partitions}):
            query = job.start(
                spark.readStream.schema(df.schema).parquet(staging_path),
                availableNow=True,
            )
        query.awaitTermination()
    return job.result()
