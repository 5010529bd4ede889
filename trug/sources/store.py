"""Atomic, idempotent storage for results.

Output is written to a hidden staging path and renamed into place, so an interrupted job exposes no partial output
and a rerun creates no duplicates. Nothing is ever overwritten or deleted. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames and a single writer per table.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trug.workspace import get_fs_and_path

logger = logging.getLogger(__name__)

SETTINGS_FILE = "_settings.json"
SNAPSHOT_EVERY = 16
KEY_RANGES = 64


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def check_path_absent(spark: SparkSession, path: str | None) -> None:
    """Raise ``FileExistsError`` if the output path exists. Jobs call this up front to fail fast."""
    if path is not None and exists(spark, path):
        raise FileExistsError(f"{path} exists already and is not overwritten")


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a hidden staging path, then rename that to ``path``, which must not exist."""
    check_path_absent(spark, path)
    fs, target = get_fs_and_path(spark, path)
    staging_path = f"{target.getParent().toString() or '.'}/_pending-{uuid.uuid4().hex}"
    write(staging_path)
    if not fs.rename(get_fs_and_path(spark, staging_path)[1], target):
        raise OSError(f"could not move {staging_path} to {path}")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Atomically write ``frame`` as a new Parquet table and return the stored rows."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    write_atomically(frame.sparkSession, path, writer.parquet)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ensure_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, calling ``build`` to create it unless an earlier run committed it.

    Raises ``FileExistsError`` if the path holds anything else, such as another writer's partial output.
    """
    if exists(spark, f"{path}/_SUCCESS"):
        logger.info("keeping the finished table %s", path)
        return spark.read.parquet(path)
    check_path_absent(spark, path)
    return write_table(build(), path)


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write ``record`` to a small JSON file."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()

    write_atomically(spark, path, write)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def ensure_json(spark: SparkSession, path: str, build: Callable[[], dict]) -> dict:
    """Return the JSON record at ``path``, calling ``build`` to create it if it does not exist."""
    if not exists(spark, path):
        write_json(spark, path, build())
    return read_json(spark, path)


def read_settings(spark: SparkSession, folder: str) -> dict:
    """Return the settings used to produce the contents of ``folder``."""
    return read_json(spark, f"{folder}/{SETTINGS_FILE}")


def ensure_settings(spark: SparkSession, folder: str, **settings) -> None:
    """Save a job's settings in ``folder``, or raise ``ValueError`` if they differ from those already stored."""
    stored = ensure_json(spark, f"{folder}/{SETTINGS_FILE}", lambda: settings)
    mismatched_keys = sorted(
        name for name in stored | settings if stored.get(name) != settings.get(name)
    )
    if mismatched_keys:
        raise ValueError(
            f"{folder} holds work that was made with other settings: {', '.join(mismatched_keys)}"
        )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort ``df`` so each Parquet file, row group and page covers a narrow range of ``key``."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter matching ``keys`` (one integer column), for tables written with :func:`cluster_by_key`.

    Up to ``KEY_RANGES`` range predicates covering the keys are pushed down to the scan, which skips all other pages.
    """
    (key,) = keys.columns
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    bucket_shift = (
        ((max_key or 0) - (min_key or 0)).bit_length() - KEY_RANGES.bit_length() + 2
    )
    ranges = (
        keys.groupBy(F.shiftright(key, max(bucket_shift, 0)))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    predicate = (
        " OR ".join(
            f"(`{key}` >= {lower} AND `{key}` <= {upper})" for _, lower, upper in ranges
        )
        or "false"
    )
    return lambda df: df.filter(predicate).join(keys, key, "left_semi")


class VersionedTable:
    """A table stored as Parquet directories numbered from 0, each holding a snapshot or an appended batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none. Earlier versions may have expired."""
        fs, pattern = get_fs_and_path(self.spark, f"{self.path}/v[0-9]*")
        statuses = fs.globStatus(pattern)  # Hadoop returns matches sorted by name.
        return (
            int(statuses[len(statuses) - 1].getPath().getName()[1:]) + 1
            if statuses
            else 0
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return exists(self.spark, self._folder(version))

    def commit(self, frame: DataFrame, version: int | None = None) -> None:
        """Write ``frame`` as ``version`` (default: the next one). No-op if that version is already committed."""
        version = self.next_version() if version is None else version
        if version > 0 and not self.has(version - 1):
            raise FileNotFoundError(f"{self.path} lacks the version before {version}")
        if not self.has(version):
            self._schema = write_table(frame, self._folder(version)).schema

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Return the union of the given versions (default: all)."""
        folders = [
            self._folder(version) for version in versions or range(self.next_version())
        ]
        if not folders:
            raise FileNotFoundError(f"{self.path} has no finished version")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*folders)
        self._schema = df.schema
        return df

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(range(self.next_version())[-1:])

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"


class MergeOnReadTable:
    """A keyed table backed by an append-only ``log``, so merge cost scales with the size of the changes.

    ``fold`` reduces log rows to one row per key and preserves the schema, including the ``version`` that wrote
    the row. Every ``SNAPSHOT_EVERY``-th version is a full compacted snapshot that readers start from.
    If ``sorted_by`` is set, each version is clustered by that column; see :func:`make_key_filter`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame],
        sorted_by: str | None = None,
    ):
        self.log = VersionedTable(spark, path)
        self._fold = fold
        self._sorted_by = sorted_by

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Append ``changes``, one row per key, as ``version`` (default: the next one). No-op if already committed."""
        version = self.log.next_version() if version is None else version
        df = changes.withColumn("version", F.lit(version).cast("bigint"))
        if version > 0 and version % SNAPSHOT_EVERY == 0:
            df = self._fold(
                self.log.read(range(version - SNAPSHOT_EVERY, version)).unionByName(df)
            )
        self.log.commit(
            cluster_by_key(df, self._sorted_by) if self._sorted_by else df, version
        )

    def read(
        self,
        version: int | None = None,
        among: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: the latest). ``among`` filters keys before log rows are merged."""
        version = self.log.next_version() - 1 if version is None else version
        versions = range(max(version - version % SNAPSHOT_EVERY, 0), version + 1)
        df = self.log.read(versions)
        if among is not None:
            df = among(df)
        return (self._fold(df) if len(versions) > 1 else df).drop("version")

    def changes(self, version: int) -> DataFrame:
        """Return the changes introduced by ``version``."""
        return (
            self.log.read([version]).filter(F.col("version") == version).drop("version")
        )


def upsert_table(spark: SparkSession, path: str, *keys: str) -> MergeOnReadTable:
    """Return a merge-on-read table that keeps the latest row for each key."""

    def get_latest_per_key(df: DataFrame) -> DataFrame:
        payload = F.struct(*[name for name in df.columns if name not in keys])
        return (
            df.groupBy(*keys)
            .agg(F.max_by(payload, "version").alias("row"))
            .select(*keys, "row.*")
        )

    return MergeOnReadTable(spark, path, get_latest_per_key)
