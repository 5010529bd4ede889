"""Streaming queries. Each replays a full table in micro-batches, with a restart in between."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.operators.clustering.baskets import item_group_means
from trug.plans import flora
from trug.plans.flora import NUM_CLUSTERS, CONFIDENCE, SUPPORT, rename_to_flora_columns
from trug.sources.models import CentreModel, load_rules, save_rules
from trug.sources.tables import read_table
from trug.streaming.baskets import BasketAssembly, BasketIngest
from trug.streaming.clustering import NearestCentroid, OnlineKMeans
from trug.streaming.distances import PointDistances
from trug.streaming.replay import replay
from trug.streaming.rules import PairRules, RuleScoring
from trug.streaming.support import MonthlySupport, RevisedSupport
from trug.workspace import new_scratch_path


def stream_basket_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse basket lines as they arrive and append each exactly once to a basket table."""
    job = BasketIngest(spark, new_scratch_path(spark, "basket-ingest"))
    return rename_to_flora_columns(
        replay(read_table(spark, sf_dir, "plant_lines"), "byte_offset", job)
    )


def stream_pair_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update state-to-state association rules and their interest as baskets arrive."""
    job = PairRules(spark, new_scratch_path(spark, "pair-rules"), SUPPORT, CONFIDENCE)
    rules = replay(
        flora.baskets(spark, sf_dir).select("basket_id", "items"), "basket_id", job
    )
    side_cols = [F.col(side)[0].alias(side) for side in ("antecedent", "consequent")]
    return rules.select(*side_cols, "freq_both", "confidence", "interest")


def stream_plant_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sightings into one basket per plant, handling late and duplicate events."""
    job = BasketAssembly(spark, new_scratch_path(spark, "plant-ranges"))
    ranges = replay(flora.sightings(spark, sf_dir).drop("site_id"), "received_at", job)
    return rename_to_flora_columns(ranges, records="sighting_count")


def stream_revised_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each state's support from a change feed of basket inserts, updates and deletes."""
    job = RevisedSupport(
        spark, new_scratch_path(spark, "revised-support"), flora.baskets(spark, sf_dir)
    )
    return rename_to_flora_columns(
        replay(flora.revisions(spark, sf_dir).drop("name"), "received_at", job)
    )


def stream_state_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the pairwise distances between state vectors as sightings arrive."""
    job = PointDistances(
        spark, new_scratch_path(spark, "state-distances"), flora.states(spark, sf_dir)
    )
    sightings = flora.sightings(spark, sf_dir).select("name", "item", "received_at")
    return rename_to_flora_columns(replay(sightings, "received_at", job))


def stream_monthly_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each state's monthly support, excluding sightings that arrive more than 30 days late."""
    job = MonthlySupport(
        spark, new_scratch_path(spark, "monthly-support"), max_delay=timedelta(days=30)
    )
    support = replay(flora.sightings(spark, sf_dir), "received_at", job)
    return rename_to_flora_columns(
        support.withColumn("month", F.date_format("month", "yyyy-MM")),
        month="seen_month",
    )


def stream_rule_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine and save the rules once, then score incoming plant ranges against them."""
    rules_path = new_scratch_path(spark, "rules")
    save_rules(flora.baskets(spark, sf_dir), rules_path, SUPPORT, CONFIDENCE)
    job = RuleScoring(
        spark, new_scratch_path(spark, "rule-scoring"), load_rules(spark, rules_path)
    )
    return replay(flora.ranges(spark, sf_dir), "probe_id", job)


def stream_nearest_centroid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each zone's mean plant range as a centroid, then assign incoming baskets to the nearest one."""
    states = flora.states(spark, sf_dir)
    zones = flora.get_states_by_zone(spark, sf_dir)
    means = item_group_means(flora.baskets(spark, sf_dir), states, list(zones.values()))
    folder = new_scratch_path(spark, "nearest-zone")
    CentreModel(list(zones), states, means).without_empty().save(
        spark, f"{folder}/centres.json"
    )
    job = NearestCentroid(
        spark, folder, CentreModel.load(spark, f"{folder}/centres.json")
    )
    assignments = replay(
        flora.revisions(spark, sf_dir).drop("name"), "received_at", job
    )
    return assignments.withColumnRenamed("centre", "zone_name")


def stream_online_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster revised baskets into range types with online k-means, decaying weights with a 182-day half-life."""
    folder = new_scratch_path(spark, "online-kmeans")
    states = flora.states(spark, sf_dir)
    job = OnlineKMeans(
        spark, folder, states, NUM_CLUSTERS, half_life=timedelta(days=182)
    )
    return replay(flora.revisions(spark, sf_dir).drop("name"), "received_at", job)
