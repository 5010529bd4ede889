"""Test helpers for reading tables without Spark and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trug.operators.summaries import create_local_df


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows of an Arrow table or a DataFrame as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the rows of a Parquet input table as tuples."""
    return tuples(
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns) or None)
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def create_baskets_df(
    spark: SparkSession, baskets: list, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``id`` and ``items`` columns from item lists."""
    return create_local_df(
        spark, enumerate(baskets), "id bigint, items array<string>"
    ).coalesce(num_partitions)


def read_text_files(folder: Path) -> str:
    """Concatenate the text part files under ``folder`` in path order."""
    return b"".join(
        path.read_bytes() for path in sorted(folder.rglob("part-*"))
    ).decode()


def get_scratch_size_bytes(spark: SparkSession) -> int:
    """Return the total size of the part files in the session's scratch directory."""
    return sum(
        path.stat().st_size
        for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks from a local session to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the block's task metrics, using an event log in ``folder``."""
    sc, jvm, metrics = spark._jsc.sc(), spark._jvm, []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


@contextmanager
def result_sizes(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the result size in bytes of each task run in the block."""
    sizes = []
    with task_metrics(spark, folder) as tasks:
        yield sizes
    sizes.extend(task["Result Size"] for task in tasks)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(element) for element in value]
    return value is not None, (
        float(f"{value:.7g}") if isinstance(value, float) else value
    )


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(
        actual if isinstance(actual, list) else tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
