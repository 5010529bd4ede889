"""Tests for the batch jobs and CLI: outputs, argument validation and restart behaviour."""

import random
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    read,
    run_sql,
    read_text_files,
    tuples,
)
from trug import cli
from trug.jobs import analysis, classes, ingest, reports, revisions, vectors
from trug.operators import overlaps
from trug.operators.mining.itemsets import frequent_itemsets
from trug.operators.revisions import apply_revisions, winning_revisions
from trug.operators.summaries import create_local_df
from trug.operators.vectors import ItemVectors
from trug.plans import baskets_sql, flora
from trug.sources.basket_files import read_numbered_baskets
from trug.sources.models import BasketStore, VectorStore, load_rules, save_rules
from trug.sources.store import read_settings
from trug.sources.tables import read_table
from trug.workspace import session_settings

BASKET_LINES = "p0,a,b\np1,b,a,c\np2,a,b,c\np3,c,b\np4,c,d,e\np5,d,e\np6,e,d,z\np7\n"
POINTS = [*"abcde"]


@pytest.fixture
def path(tmp_path) -> str:
    (tmp_path / "baskets.data").write_text(BASKET_LINES)
    return str(tmp_path / "baskets.data")


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.mark.parametrize(
    ("job", "thresholds", "text"),
    [
        (reports.first_baskets, (), "0,p0,['a', 'b']\n1,p1,['b', 'a', 'c']\n"),
        (reports.top_itemsets, (0.25, 0.5), "['a', 'b', 'c'],2\n['a', 'b'],3\n"),
        (
            reports.top_rules,
            (0.25, 0.5),
            "['a', 'c'],['b'],1.0\n['a', 'b'],['c'],0.6666666666666666\n",
        ),
        (
            reports.top_interests,
            (0.3, 1),
            "['d'],['e'],1.0,['e'],3,0.625\n['e'],['d'],1.0,['d'],3,0.625\n",
        ),
    ],
)
def test_reports_write_ordered_text(spark, path, out, job, thresholds, text):
    job(spark, path, 2, *thresholds, output=str(out / "two"))
    job(spark, path, 0, *thresholds, output=str(out / "none"))
    assert read_text_files(out / "two") == text
    assert (out / "none").exists() and read_text_files(out / "none") == ""
    with pytest.raises(FileExistsError):
        job(spark, path, 2, *thresholds, output=str(out / "two"))


def test_kmeans_writes_cluster_report(spark, path, out):
    result_df = classes.kmeans_classes(spark, path, POINTS, 2, 14, str(out))
    assert read_text_files(out) == "* Class 0\nd e\n* Class 1\na b c\n"
    assert_same_rows(result_df, [(0, [*"de"], 3, True), (1, [*"abc"], 3, True)])


@pytest.mark.parametrize(
    "arguments", [(1.5, 0.5, 2), (0.5, -1, 2), (0.5, 0.5, 0), (0.5, 0.5, 6)]
)
def test_analysis_validates_arguments_before_writing(spark, path, out, arguments):
    with pytest.raises(ValueError):
        analysis.run_analysis(spark, path, POINTS, str(out), *arguments, seed=14)
    assert not out.exists()


def test_resumed_analysis_builds_only_missing_tables(spark, path, out, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis, "association_rules", interrupt)
        analysis.run_analysis(spark, path, POINTS, str(out), 0.25, 0.5, 2, 14)
    assert sorted(table_dir.name for table_dir in out.glob("[a-z]*")) == [
        "baskets",
        "itemsets",
    ]

    monkeypatch.setattr(analysis, "read_numbered_baskets", interrupt)
    monkeypatch.setattr(analysis, "frequent_itemsets", interrupt)
    for _ in range(2):
        counts_df = analysis.run_analysis(
            spark, path, POINTS, str(out), 0.25, 0.5, 2, 14
        )
        assert dict(tuples(counts_df)) == {
            "baskets": 8,
            "itemsets": 10,
            "rules": 11,
            "vectors": 17,
            "classes": 5,
        }
    assert_same_rows(
        spark.read.parquet(str(out / "classes")), zip(POINTS, [1, 1, 1, 0, 0])
    )
    with pytest.raises(ValueError, match="support"):
        analysis.run_analysis(spark, path, POINTS, str(out), 0.5, 0.5, 2, 14)


def test_kmeans_resumes_without_input_data_or_repeated_iterations(spark, path, out):
    item_vectors = vectors.read_item_vectors(spark, path, POINTS)
    full_run_rows = tuples(
        classes.resumable_kmeans(item_vectors, 2, 14, str(out / "whole"))
    )
    assert (
        classes.resumable_kmeans(
            item_vectors, 2, 14, str(out / "parts"), stop_after=1
        ).count()
        == 1
    )
    assert not (out / "parts" / "assignments").exists()
    first_iteration_files = set(out.glob("parts/passes/*/part-*"))

    empty_vectors = ItemVectors(POINTS, item_vectors.columns.limit(0))
    for _ in range(2):
        assert_same_rows(
            classes.resumable_kmeans(empty_vectors, 2, 14, str(out / "parts")),
            full_run_rows,
        )
    assert first_iteration_files < set(out.glob("parts/passes/*/part-*"))
    assert_same_rows(
        spark.read.parquet(str(out / "parts" / "assignments")),
        zip(POINTS, [1, 1, 1, 0, 0]),
    )
    for k, seed in [(3, 14), (2, 15)]:
        with pytest.raises(ValueError, match="other settings"):
            classes.resumable_kmeans(item_vectors, k, seed, str(out / "parts"))


def test_grid_search_stores_assignments_of_best_seed_per_k(spark, path, out):
    runs_df = classes.grid_search_kmeans(
        vectors.read_item_vectors(spark, path, POINTS), [1, 2], [14, 3], str(out)
    )
    stored_counts_df = spark.read.parquet(str(out)).groupBy("k", "seed").count()
    assert_same_rows(
        stored_counts_df,
        [(k, seed, 5) for k, seed, _, _, is_best in tuples(runs_df) if is_best],
    )


def test_vector_store_preserves_zero_vectors(spark, path, out):
    vectors.prepare_vectors(spark, path, ["a", "nowhere", "c"], str(out))
    assert VectorStore(spark, str(out)).read().overlaps().distances.tolist() == [
        [0, 3, 3],
        [3, 0, 4],
        [3, 4, 0],
    ]


def test_stored_vectors_and_source_files_give_same_results(spark, path, out):
    def run_jobs(source: str, points: list | None) -> list:
        pairs_df = create_local_df(
            spark,
            [("b", "d"), ("z", "a"), ("a", "unknown")],
            "point_a string, point_b string",
        )
        cluster_dfs = [
            job(spark, source, points, 2, 14)
            for job in (classes.first_classes, classes.kmeans_classes)
        ]
        return [
            sorted(tuples(df))
            for df in [
                *cluster_dfs,
                vectors.pair_distances(spark, source, points, pairs_df),
            ]
        ]

    expected = run_jobs(path, [*"abcdez"])
    assert run_jobs(path, None) == expected
    vectors.prepare_vectors(spark, path, None, str(out))
    Path(path).unlink()
    assert run_jobs(str(out), None) == expected


@pytest.mark.parametrize("with_list", [True, False])
def test_kmeans_and_pair_distances_match_brute_force_for_2000_points(
    spark, tmp_path, with_list
):
    rng = random.Random(3)
    items = [f"{i:04}" for i in range(2000)]
    baskets = [
        [
            item
            for item in items
            if rng.random() < (0.9 if int(item) % 3 == n % 3 else 0.02)
        ]
        for n in range(30)
    ]
    (tmp_path / "wide").write_text(
        "".join(f"line {n},{','.join(basket)}\n" for n, basket in enumerate(baskets))
    )
    path = str(tmp_path / "wide")
    points = brute_force.to_binary_matrix(baskets, items).T
    point_names = items if with_list else None

    reference_run = brute_force.kmeans(points, 3, 1, 100)
    assignments = zip(
        items,
        reference_run.labels,
        brute_force.squared_distances_to_centroids(points, reference_run.labels),
    )
    assert_same_rows(
        classes.kmeans_points(spark, path, 3, 1, point_names),
        [(*row, len(reference_run.log)) for row in assignments],
    )
    expected = [
        (items[a], items[b], int((points[a] != points[b]).sum()))
        for a, b in [(0, 1999), (7, 7), (1500, 3)]
    ]
    expected += [("0001", "unknown", None), (None, "0001", None), expected[0]]
    pairs_df = create_local_df(
        spark, [row[:2] for row in expected], "point_a string, point_b string"
    )
    assert_same_rows(
        vectors.pair_distances(spark, path, point_names, pairs_df), expected
    )


def test_overlaps_are_unchanged_when_computed_in_blocks(spark, path, monkeypatch):
    expected = tuples(vectors.read_item_vectors(spark, path, POINTS).overlap_table())
    monkeypatch.setattr(overlaps, "STRIP_POINTS", 2)
    assert_same_rows(
        vectors.read_item_vectors(spark, path, POINTS).overlap_table(), expected
    )


def test_refresh_vectors_is_idempotent(spark, odd_tables, out):
    store = VectorStore(spark, str(out), flora.states(spark, odd_tables))
    store.add(flora.vectors(spark, odd_tables))
    first_refresh_rows = tuples(
        vectors.refresh_vectors(store, flora.sightings(spark, odd_tables))
    )
    second_refresh_df = vectors.refresh_vectors(
        store, flora.sightings(spark, odd_tables)
    )
    assert_same_rows(
        second_refresh_df,
        [
            (point, count_after, 0, count_after)
            for point, _, _, count_after in first_refresh_rows
        ],
    )
    assert spark.read.parquet(str(max((out / "columns").glob("v*")))).isEmpty()


def test_validation_does_not_drop_or_duplicate_lines(spark, odd_tables, out):
    for _ in range(2):
        result = ingest.load_validated(
            read_table(spark, odd_tables, "plant_lines"),
            ["hri", "ysk", "nul"],
            str(out),
        )
    accepted_rows = tuples(
        result.accepted.select(
            "file_name", "byte_offset", F.concat_ws(",", "name", "items")
        )
    )
    assert accepted_rows
    assert_same_rows(
        accepted_rows + tuples(result.quarantine.drop("verdict")),
        read(odd_tables, "plant_lines"),
    )


def test_undecodable_uploads_are_quarantined_with_raw_bytes(spark, odd_tables, out):
    result = ingest.load_uploads(
        read_table(spark, odd_tables, "basket_uploads"), str(out)
    )
    reasons = ["invalid_bytes"] * 3 + ["unknown_encoding"]
    invalid_uploads = sorted(read(odd_tables, "basket_uploads"))[-4:]
    assert_same_rows(
        result.quarantine,
        [(*upload, reason) for upload, reason in zip(invalid_uploads, reasons)],
    )


def test_basket_files_round_trip_with_same_ids(spark, odd_tables, out):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = ingest.write_basket_files(
            flora.sightings(spark, odd_tables), "name", "item", str(out)
        )
    reloaded_df = read_numbered_baskets(spark, str(out / "files")).select(
        "id", "name", F.concat_ws(",", "name", "items")
    )
    pairs = read(odd_tables, "sightings", "plant", "state_code")
    assert len(list(out.glob("files/part-*"))) > 1
    assert_same_rows(reloaded_df, tuples(result.accepted))
    assert result.quarantine.count() == sum(
        any(not text or {*text} & {*",\n"} for text in pair) for pair in pairs
    )


def test_export_writes_every_line(spark, odd_tables, out):
    exported_df = ingest.export_lines(flora.baskets(spark, odd_tables), str(out))
    assert sorted(read_text_files(out).splitlines(True)) == sorted(
        row[-1] + "\n" for row in tuples(exported_df)
    )


@pytest.mark.parametrize(
    "order", random.Random(0).sample(list(permutations([0, 1, 2, 0])), 2)
)
def test_revision_merge_is_order_independent_and_idempotent(
    spark, odd_tables, out, order
):
    store = BasketStore(str(out), flora.baskets(spark, odd_tables))
    revisions_df = flora.revisions(spark, odd_tables)
    for batch in order:
        store.merge(revisions_df.filter(F.pmod("revision_id", F.lit(3)) == batch))
    assert_same_rows(
        store.read(), tuples(run_sql(odd_tables, baskets_sql.BASKET_REVISIONS_MERGE))
    )


def test_failed_merge_leaves_previous_version_readable(spark, odd_tables, out):
    store = BasketStore(str(out), flora.baskets(spark, odd_tables))
    revisions_df = flora.revisions(spark, odd_tables)
    store.merge(revisions_df.filter("withdrawn"))
    rows_before = tuples(store.read())
    with pytest.raises(PySparkException):
        store.merge(
            revisions_df.withColumn("name", F.raise_error("stopped").cast("string"))
        )
    assert_same_rows(
        BasketStore(str(out), flora.baskets(spark, odd_tables)).read(), rows_before
    )


def test_incremental_itemset_update_matches_full_recompute(spark, odd_tables, out):
    baskets_df = flora.baskets(spark, odd_tables)
    revisions_df = flora.revisions(spark, odd_tables)
    revisions.store_itemsets(baskets_df, 0.1, str(out))
    changes_df = revisions.update_itemsets(baskets_df, revisions_df, str(out))
    recomputed_df = frequent_itemsets(
        apply_revisions(baskets_df, winning_revisions(revisions_df)), 0.1
    ).table
    assert {change for *_, change in tuples(changes_df)} == {"kept", "gained", "lost"}
    assert_same_rows(
        revisions.open_itemset_table(spark, str(out)).latest(), tuples(recomputed_df)
    )
    assert_same_rows(
        revisions.update_itemsets(baskets_df, revisions_df, str(out)),
        tuples(changes_df),
    )
    assert revisions.open_itemset_table(spark, str(out)).next_version() == 2


@pytest.mark.parametrize(
    ("withdrawn", "added", "expected"),
    [
        (1, 1, [(["a"], 50, 49, "lost"), (["b"], 49, 50, "gained")]),
        (99, 0, [(["a"], 50, 0, "lost"), (["c"], 1, 1, "gained")]),
    ],
)
def test_itemset_update_scans_unchanged_baskets_only_when_needed(
    spark, out, withdrawn, added, expected
):
    baskets_df = create_baskets_df(
        spark, [["a"]] * 50 + [["b"]] * 49 + [["c"]]
    ).withColumnRenamed("id", "basket_id")
    revisions.store_itemsets(baskets_df, 0.5, str(out))
    revisions_df = spark.range(-added, withdrawn).selectExpr(
        "id AS basket_id",
        "id AS revision_id",
        "timestamp_seconds(0) AS revised_at",
        "id >= 0 AS withdrawn",
        "array('b') AS items",
    )
    available_baskets_df = (
        baskets_df.filter("basket_id < 1") if withdrawn == 1 else baskets_df
    )
    assert_same_rows(
        revisions.update_itemsets(available_baskets_df, revisions_df, str(out)),
        expected,
    )


def test_save_rules_stores_settings_and_mines_only_once(spark, odd_tables, out):
    baskets_df = flora.baskets(spark, odd_tables)
    save_rules(baskets_df, str(out), 0.1, 0.3)
    save_rules(baskets_df.limit(0), str(out), 0.1, 0.3)
    assert read_settings(spark, str(out)) == {"support": 0.1, "confidence": 0.3}
    assert not load_rules(spark, str(out)).isEmpty()


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("first-baskets {path} -n 1", "0,p0,['a', 'b']"),
        ("itemsets {path} -n 1 --support 0.25", "['a', 'b', 'c'],2"),
        ("rules {path} -n 1 --support 0.25", "['a', 'c'],['b'],1.0"),
        ("interests {path} -n 1 --support 0.25", "['a', 'c'],['b'],1.0,['b'],4,0.5"),
        ("contains {path} p3 c --points {points}", "True"),
        ("contains {path} p6 z --points {points}", "False"),
        ("distance {path} b d --points {points}", "7"),
        ("centres -k 3 --seed 124", "oh ab mi"),
        (
            "first-classes {path} -k 2 --seed 14 --points {points}",
            "a,['a', 'd', 'e']\nb,['b', 'c']",
        ),
        (
            "kmeans {path} -k 2 --seed 14 --points {points}",
            "0,['d', 'e']\n1,['a', 'b', 'c']",
        ),
        ("distance {path} d z", "2"),
        (
            "analyse {path} {out} --support 0.25 -k 2",
            "baskets,8\nclasses,6\nitemsets,10\nrules,11\nvectors,18",
        ),
        (
            "analyse {path} {out} --support 0.25 --points north-america",
            "baskets,8\nclasses,68\nitemsets,10\nrules,11\nvectors,0",
        ),
    ],
)
def test_cli_commands_print_results(
    spark, tmp_path, path, out, capsys, command, printed
):
    (tmp_path / "points").write_text("\n".join(POINTS))
    cli.main(command.format(path=path, out=out, points=tmp_path / "points").split())
    assert capsys.readouterr().out == printed + "\n"


def test_cli_runs_query(spark, odd_tables, out):
    cli.main(["run", "basket_count", odd_tables, "--output", str(out)])
    assert spark.read.parquet(str(out)).first()["baskets"] == 120


def test_cli_prints_error_for_invalid_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["centres", "-k", "69"])
    assert (
        "k must lie between 1 and the number of points (68)" in capsys.readouterr().err
    )
