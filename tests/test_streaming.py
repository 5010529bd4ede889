"""Test that streaming jobs return the same result regardless of micro-batch boundaries and restarts."""

from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, read, get_scratch_size_bytes, tuples
from tests.odd_flora import LISTED_STATES, REGIONS
from trug.operators.clustering.baskets import centroids_from_items
from trug.operators.mining.rules import mine_rules
from trug.operators.ordering import split_by_arrival
from trug.plans import flora, streams
from trug.sources import store
from trug.sources.models import CentreModel
from trug.sources.tables import read_table
from trug.streaming.baskets import BasketAssembly, BasketIngest
from trug.streaming.clustering import NearestCentroid, OnlineKMeans
from trug.streaming.distances import PointDistances
from trug.streaming.job import ROCKSDB_STATE_CONF, StreamJob
from trug.streaming.replay import replay
from trug.streaming.rules import PairRules, RuleScoring
from trug.streaming.support import MonthlySupport, RevisedSupport
from trug.workspace import SHUFFLE_PARTITIONS_KEY, session_settings

MODEL = CentreModel(
    ["x", "y", "z"], LISTED_STATES, centroids_from_items(REGIONS, LISTED_STATES)
)
MONTH = timedelta(days=30)

# Maps each job to its input loader and a factory for the constructor arguments after the session and folder.
JOBS = {
    BasketIngest: (
        lambda spark, tables: read_table(spark, tables, "plant_lines"),
        lambda baskets: (),
    ),
    BasketAssembly: (flora.sightings, lambda baskets: ()),
    PairRules: (flora.baskets, lambda baskets: (0.1, 0.3)),
    RuleScoring: (flora.ranges, lambda baskets: (mine_rules(baskets, 0.1, 0.3),)),
    RevisedSupport: (flora.revisions, lambda baskets: (baskets,)),
    MonthlySupport: (flora.sightings, lambda baskets: (MONTH,)),
    PointDistances: (flora.sightings, lambda baskets: (LISTED_STATES,)),
    NearestCentroid: (flora.revisions, lambda baskets: (MODEL,)),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: 3}):
        yield


def append_to_stream(df: DataFrame, input_dir: Path) -> DataFrame:
    """Append rows to the input directory and return a streaming DataFrame that reads from it."""
    df.write.mode("append").parquet(str(input_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))


def run_with_simulated_crash(
    create_job: Callable[[], StreamJob], batches: list[DataFrame], input_dir: Path
) -> DataFrame:
    """Restart the job for each batch, simulating a crash after the second batch writes but before it commits."""
    for batch_id, batch_df in enumerate(batches):
        job = create_job()
        job.catch_up(append_to_stream(batch_df, input_dir))
        if batch_id == 1:
            for name in ("1", ".1.crc"):
                Path(job.folder, "checkpoint", "commits", name).unlink()
    return create_job().result()


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_retries(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(store, "SNAPSHOT_EVERY", 2)
    load_input, job_args = JOBS[job]
    input_df, job_args = load_input(spark, odd_tables), job_args(
        flora.baskets(spark, odd_tables)
    )
    single_batch_job = job(spark, str(tmp_path / "at-once"), *job_args)
    single_batch_job.catch_up(append_to_stream(input_df, tmp_path / "all"))

    # Split rows round-robin so duplicates land in different batches and records arrive out of order.
    bucketed_df = input_df.withColumn("hand", F.monotonically_increasing_id() % 3)
    batches = [
        bucketed_df.filter(F.col("hand") == bucket).drop("hand")
        for bucket in (2, 0, 1, None)
    ]
    result = run_with_simulated_crash(
        lambda: job(spark, str(tmp_path / "in-parts"), *job_args),
        batches,
        tmp_path / "inbox",
    )
    assert not single_batch_job.result().isEmpty()
    assert_same_rows(result, tuples(single_batch_job.result()))
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (RevisedSupport, "counts"),
        (MonthlySupport, "figures"),
        (PointDistances, "distances"),
    ],
)
def test_recovers_from_failure_between_table_writes(
    spark, odd_tables, tmp_path, monkeypatch, job, last_table
):
    load_input, job_args = JOBS[job]
    input_df = load_input(spark, odd_tables)
    job_args = job_args(flora.baskets(spark, odd_tables))
    expected = tuples(
        replay(
            input_df,
            "received_at",
            job(spark, str(tmp_path / "at-once"), *job_args),
            deliveries=1,
        )
    )
    interrupted_job = job(spark, str(tmp_path / "stopped"), *job_args)
    write_table = store.write_table

    def fail_on_last_table(df: DataFrame, path: str) -> DataFrame:
        if Path(path).parent.name == last_table:
            raise InterruptedError
        return write_table(df, path)

    first_batch_df, second_batch_df = split_by_arrival(input_df, "received_at", 2)
    interrupted_job.catch_up(append_to_stream(first_batch_df, tmp_path / "inbox"))
    stream_df = append_to_stream(second_batch_df, tmp_path / "inbox")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "write_table", fail_on_last_table)
        interrupted_job.catch_up(stream_df)
    interrupted_job.catch_up(stream_df)
    assert_same_rows(interrupted_job.result(), expected)


def test_online_kmeans_centroids_survive_restarts(spark, odd_tables, tmp_path):
    def create_job(name: str) -> OnlineKMeans:
        return OnlineKMeans(spark, str(tmp_path / name), LISTED_STATES, 3, MONTH)

    revisions_df = flora.revisions(spark, odd_tables)
    expected = tuples(replay(revisions_df, "received_at", create_job("calm")))
    redelivered = [*split_by_arrival(revisions_df, "received_at", 2), revisions_df]
    assert len(expected) == 3
    assert_same_rows(
        run_with_simulated_crash(
            lambda: create_job("crashing"), redelivered, tmp_path / "inbox"
        ),
        expected,
    )


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_basket_weight_decays_from_its_arrival_time(
    spark, odd_tables, tmp_path, batches
):
    job = OnlineKMeans(spark, str(tmp_path), LISTED_STATES, 3, MONTH)
    model_df = replay(flora.revisions(spark, odd_tables), "received_at", job, batches)
    revisions = read(
        odd_tables, "basket_revisions", "revision_id", "withdrawn", "received_at"
    )
    arrival_times = {
        key: received_at for key, withdrawn, received_at in revisions if not withdrawn
    }.values()
    expected = sum(
        0.5 ** ((max(arrival_times) - received_at) / MONTH)
        for received_at in arrival_times
    )
    assert (
        model_df.agg(F.sum("weight")).first()[0]
        == pytest.approx(expected, rel=1e-5)
        != len(arrival_times)
    )


@pytest.mark.parametrize("job", [MonthlySupport, PointDistances, RevisedSupport])
def test_small_batch_updates_few_state_rows_and_leaves_no_scratch_data(
    spark, sample_tables, tmp_path, job
):
    load_input, job_args = JOBS[job]
    input_df = load_input(spark, sample_tables)
    job_args = job_args(flora.baskets(spark, sample_tables))
    job_args = (
        [flora.states(spark, sample_tables)] if job is PointDistances else job_args
    )
    stream_job = job(spark, str(tmp_path / "job"), *job_args)
    bytes_before = get_scratch_size_bytes(spark)
    stream_job.catch_up(append_to_stream(input_df, tmp_path / "inbox"))
    small_batch_df = input_df.limit(3).withColumn("name", F.lit("new plant"))
    query = stream_job.start(
        append_to_stream(small_batch_df, tmp_path / "inbox"), availableNow=True
    )
    query.awaitTermination()
    assert all(
        0 < state.numRowsUpdated <= 3 for state in query.lastProgress.stateOperators
    )
    assert get_scratch_size_bytes(spark) == bytes_before


def test_late_records_are_routed_to_side_table(spark, odd_tables, tmp_path):
    job = MonthlySupport(spark, str(tmp_path), MONTH)
    replay(flora.sightings(spark, odd_tables), "received_at", job)
    late_rows = [
        row
        for row in read(odd_tables, "sightings")
        if None not in (*row[:3], row[4]) and row[5] - row[4] > MONTH
    ]
    assert late_rows
    assert_same_rows(job.too_late(), late_rows)


def test_assignments_are_null_when_model_has_no_centroids(spark, odd_tables, tmp_path):
    job = NearestCentroid(
        spark,
        str(tmp_path),
        CentreModel([], LISTED_STATES, centroids_from_items([], LISTED_STATES)),
    )
    assignments_df = replay(flora.revisions(spark, odd_tables), "received_at", job)
    assert tuples(assignments_df.select("centre", "dist2").distinct()) == [(None, None)]


def test_incoming_baskets_are_assigned_to_nearest_zone_centroid(spark, tables):
    state_codes = flora.states(spark, tables)
    zone_by_state = dict(read(tables, "state_names", "state_code", "zone_name"))
    revisions = read(
        tables, "basket_revisions", "revision_id", "basket_id", "withdrawn", "states"
    )
    states_by_revision = {
        (revision, basket): states
        for revision, basket, withdrawn, states in revisions
        if not withdrawn
    }
    stored_baskets = read(tables, "plant_baskets", "states")
    points = brute_force.to_binary_matrix(
        list(states_by_revision.values()), state_codes
    )
    distances_by_zone = {}
    for zone in sorted({*zone_by_state.values()} - {None}):
        zone_baskets = [
            states
            for (states,) in stored_baskets
            if zone in map(zone_by_state.get, states or [])
        ]
        if zone_baskets:
            distances_by_zone[zone] = brute_force.distances(
                points, brute_force.to_binary_matrix(zone_baskets, state_codes)
            )
    nearest = [
        min(zip(row, distances_by_zone))
        for row in np.array(list(distances_by_zone.values())).T
    ]
    expected = [
        (*key, zone, float(distance))
        for key, (distance, zone) in zip(states_by_revision, nearest)
    ]
    assert_same_rows(streams.stream_nearest_centroid(spark, tables), expected)
