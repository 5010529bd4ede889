"""Spark session helpers for checkpoints, shared scratch storage and configuration."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Directories this process created for intermediate tables. Only these are ever deleted.
_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames materialized so far in this thread's innermost :func:`temporary_tables` block.
_temporary_dfs: ContextVar[list[DataFrame]] = ContextVar("temporary")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint root directory, setting it on the Spark context if needed.

    It may be left unconfigured only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="trug-")
    root = root.rstrip("/")
    if current_dir is None or urlparse(root).path not in current_dir:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root, without creating it."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _register_scratch(df: DataFrame, path: str) -> DataFrame:
    _scratch_dirs[df] = path
    _temporary_dfs.get([]).append(df)
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    return _register_scratch(
        checkpointed_df,
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def checkpointed_by(
    df: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by ``keys``, so that joining or grouping on them needs no shuffle."""
    partitioned_df = df.repartition(
        partitions or get_shuffle_partitions(df), *keys
    ).sortWithinPartitions(*keys)
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return checkpointed(partitioned_df)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpointed`, but as Parquet, so that Spark plans joins using its actual size."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return _register_scratch(df.sparkSession.read.schema(df.schema).parquet(path), path)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`checkpointed` or :func:`materialize_as_parquet`.

    Released DataFrames must not be read again. Any other DataFrame is ignored.
    """
    for df in dfs:
        if path := _scratch_dirs.pop(df, None):
            fs, hadoop_path = get_fs_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release all intermediate tables created in the block on exit. Results must be saved elsewhere."""
    token = _temporary_dfs.set(created_dfs := [])
    try:
        yield
    finally:
        _temporary_dfs.reset(token)
        release(*created_dfs)


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df`` without materializing it, so every scan gives each task the same file splits."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def session_settings(
    spark: SparkSession, changed: dict[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query started in the block retains the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
