"""Test basket file I/O, table storage and the shared checkpoint directory."""

import gzip
import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    get_scratch_size_bytes,
    read_text_files,
    tuples,
)
from trug import workspace
from trug.operators.summaries import create_local_df
from trug.sources import basket_files, store
from trug.sources.basket_files import (
    read_baskets,
    read_first_baskets,
    read_numbered_baskets,
    restore_files,
)
from trug.workspace import session_settings

ARCHIVE_SCHEMA = "file_name string, byte_offset bigint, line_text string"


def parse_numbered_lines(lines: list[str]) -> list[tuple]:
    return [
        (line_number, line.split(",")[0], line.split(",")[1:])
        for line_number, line in enumerate(lines)
    ]


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_splits"), [(97, 1000), (97, 1), (1 << 27, 1000)]
)
def test_lines_are_numbered_across_splits_and_files(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_splits
):
    monkeypatch.setattr(basket_files, "MAX_BROADCAST_SPLITS", broadcast_splits)
    lines = []
    for name in ["a", "a b", "a!", "a+", "list-10", "list-9"]:
        file_lines = [
            f"{name} {line_number},x,y" if line_number % 7 else ""
            for line_number in range(60)
        ]
        (tmp_path / name).write_text("\n".join(file_lines))
        lines += file_lines
    (tmp_path / "empty").touch()
    (tmp_path / "z.gz").write_bytes(gzip.compress(b"packed,x\r\n"))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(spark, split_conf):
        assert_same_rows(
            read_numbered_baskets(spark, str(tmp_path)),
            parse_numbered_lines([*lines, "packed,x"]),
        )
        assert_same_rows(
            read_first_baskets(spark, str(tmp_path), 200),
            parse_numbered_lines(lines[:200]),
        )


def test_latin_1_files_are_decoded(spark, tmp_path):
    (tmp_path / "list").write_bytes("×érica,qc\n".encode("latin-1"))
    assert tuples(read_baskets(spark, str(tmp_path), "iso-8859-1")) == [
        ("×érica", ["qc"])
    ]


def test_restore_files_writes_one_file_per_name(spark, tmp_path):
    rows = [("b", 4, "two"), ("a", 0, ""), ("b", 0, "one")]
    restore_files(create_local_df(spark, rows, ARCHIVE_SCHEMA), str(tmp_path / "files"))
    assert [path.read_text() for path in sorted(tmp_path.rglob("part-*"))] == [
        "\n",
        "one\ntwo\n",
    ]


def test_restore_files_handles_multi_segment_files_and_long_names(spark, tmp_path):
    names = ["n" * 100, "n" * 200, "n" * 199 + "é", "o"]
    lines = [f"\ufeffname {line_number},x" for line_number in range(1200)]
    rows = [
        (names[line_number // 300], 20 * (line_number % 300), line)
        for line_number, line in enumerate(lines)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        restore_files(
            create_local_df(spark, rows[::-1], ARCHIVE_SCHEMA),
            str(tmp_path / "my files"),
            segment_bytes=100,
        )
    assert len(list(tmp_path.rglob("part-*"))) == 4
    assert_same_rows(
        read_numbered_baskets(spark, str(tmp_path / "my files")),
        parse_numbered_lines(lines),
    )


def test_10_mb_file_is_restored_unsplit_and_numbered_without_copying(spark, tmp_path):
    line = F.rpad(F.concat(F.col("id").cast("string"), F.lit(",")), 99, "x")
    archive_df = spark.range(100_000).select(F.lit("big"), 100 * F.col("id"), line)
    restore_files(
        archive_df.toDF("file_name", "byte_offset", "line_text"),
        str(tmp_path / "files"),
    )
    assert [path.stat().st_size for path in tmp_path.rglob("part-*")] == [10_000_000]
    bytes_before = get_scratch_size_bytes(spark)
    assert (
        read_numbered_baskets(spark, str(tmp_path / "files"))
        .filter("name = string(id)")
        .count()
        == 100_000
    )
    assert get_scratch_size_bytes(spark) - bytes_before < 50_000


def test_release_deletes_only_workspace_intermediate_tables(spark, tmp_path):
    bytes_before = get_scratch_size_bytes(spark)
    stored_df = store.write_table(spark.range(3), str(tmp_path / "table"))
    workspace.release(
        workspace.checkpointed(stored_df),
        workspace.materialize_as_parquet(stored_df),
        stored_df,
    )
    with workspace.temporary_tables():
        stored_df = store.write_table(
            workspace.materialize_as_parquet(workspace.checkpointed(stored_df)),
            str(tmp_path / "result"),
        )
    assert get_scratch_size_bytes(spark) == bytes_before and stored_df.count() == 3


def test_key_filter_prunes_scan_of_clustered_table(spark, tmp_path):
    df = spark.range(1_000_000).selectExpr(
        "id * 7919 % 1000000 - 500000 AS key", "id AS value"
    )
    stored_df = store.write_table(
        store.cluster_by_key(df, "key"), str(tmp_path / "table")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        filtered_df = store.make_key_filter(
            create_local_df(spark, [(-499_000,), (7,), (480_000,)], "key bigint")
        )(stored_df)
        assert len(filtered_df.collect()) == 3
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_failed_write_is_not_committed(spark, tmp_path):
    path = str(tmp_path / "table")
    failing_df = spark.range(0, 4, 1, 4).select(
        F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        store.write_table(failing_df.toDF("id"), path)
    assert not store.exists(spark, path)
    assert store.ensure_table(spark, path, lambda: spark.range(2)).count() == 2
    assert store.ensure_table(spark, path, lambda: spark.range(5)).count() == 2


def test_unrelated_files_are_not_overwritten_or_read_as_a_table(spark, tmp_path):
    (tmp_path / "part-0").write_text("precious")
    with pytest.raises(FileExistsError):
        store.write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        store.ensure_table(spark, str(tmp_path), lambda: spark.range(1))
    assert read_text_files(tmp_path) == "precious"


def test_ensure_settings_rejects_changed_settings(spark, tmp_path):
    store.ensure_settings(spark, str(tmp_path), k=2, points=["é"])
    store.ensure_settings(spark, str(tmp_path), points=["é"], k=2)
    with pytest.raises(ValueError, match="other settings: k$"):
        store.ensure_settings(spark, str(tmp_path), k=3, points=["é"])


def test_versions_are_immutable_and_contiguous(spark, tmp_path):
    table = store.VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.latest()
    table.commit(spark.range(1))
    table.commit(spark.range(5, 6))
    table.commit(spark.range(9), version=1)
    with pytest.raises(FileNotFoundError):
        table.commit(spark.range(1), version=3)
    assert tuples(table.latest()) == [(5,)]
    assert_same_rows(table.read(), [(0,), (5,)])


def test_upserts_survive_snapshots_and_version_expiry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "SNAPSHOT_EVERY", 2)
    table = store.upsert_table(spark, str(tmp_path), "key")
    expected = {}
    for version in range(4):
        changes = [("shared", version), (f"own {version}", version)]
        table.merge(create_local_df(spark, changes, "key string, value int"))
        expected.update(changes)
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.changes(version), changes)
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2

    for expired_dir in sorted(tmp_path.glob("v*"))[:2]:
        shutil.rmtree(expired_dir)
    table.merge(create_local_df(spark, [("shared", 9)], "key string, value int"))
    assert_same_rows(table.read(), (expected | {"shared": 9}).items())


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
