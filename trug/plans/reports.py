"""End-to-end jobs on the older edition's basket files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.rendering import format_report_line
from trug.jobs import analysis, classes, reports, vectors
from trug.plans import flora
from trug.plans.flora import (
    NUM_CLUSTERS,
    CONFIDENCE,
    REPORT_ROWS,
    SEED,
    SUPPORT,
    rename_to_flora_columns,
)
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path


def first_baskets_report(spark: SparkSession, sf_dir: str, n: int = 11) -> DataFrame:
    """Report the first ``n`` baskets with their line numbers, to check that the files are parsed correctly."""
    df = reports.first_baskets(
        spark,
        flora.restore_basket_files(spark, sf_dir),
        n,
        new_scratch_path(spark, "report"),
    )
    return rename_to_flora_columns(df.withColumn("report_line", format_report_line(df)))


def top_itemsets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top frequent state itemsets, ranked by size and then frequency."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    output_path = new_scratch_path(spark, "report")
    return reports.top_itemsets(
        spark, input_dir, REPORT_ROWS, SUPPORT, CONFIDENCE, output_path
    )


def top_rules_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top association rules between states, ranked by antecedent length and then confidence."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    output_path = new_scratch_path(spark, "report")
    return reports.top_rules(
        spark, input_dir, REPORT_ROWS, SUPPORT, CONFIDENCE, output_path
    )


def top_interests_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top association rules between states, ranked by antecedent length and then interest."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    output_path = new_scratch_path(spark, "report")
    return reports.top_interests(
        spark, input_dir, REPORT_ROWS, SUPPORT, CONFIDENCE, output_path
    )


def prepare_vectors_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the state vectors and use them to look up whether each probe's plant grows in its state."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    states = flora.states(spark, sf_dir)
    probes = read_table(spark, sf_dir, "membership_probes").toDF(
        "probe_id", "name", "point"
    )
    return rename_to_flora_columns(
        vectors.lookup_membership(
            spark, input_dir, states, probes, new_scratch_path(spark, "vectors")
        )
    )


def state_pair_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the plants that grow in exactly one state of each requested pair (the Hamming distance)."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    states = flora.states(spark, sf_dir)
    pairs = read_table(spark, sf_dir, "distance_probes").toDF(
        "probe_id", "point_a", "point_b"
    )
    return rename_to_flora_columns(
        vectors.pair_distances(spark, input_dir, states, pairs)
    )


def first_iteration(
    spark: SparkSession, sf_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Group the states by their nearest initial centroid."""
    return classes.first_classes(
        spark,
        flora.restore_basket_files(spark, sf_dir),
        flora.states(spark, sf_dir),
        k,
        seed,
    )


def kmeans_states(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Report the k-means clusters of states with similar plants."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    states = flora.states(spark, sf_dir)
    return classes.kmeans_classes(
        spark, input_dir, states, k, seed, new_scratch_path(spark, "report")
    )


def kmeans_items(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster all items found in the basket files, without a predefined item list."""
    return classes.kmeans_points(
        spark, flora.restore_basket_files(spark, sf_dir), k, seed
    ).withColumnRenamed("point", "item")


def stored_vector_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the state vectors once, then compute each requested pair's distance and clusters from them alone."""
    vectors_path = new_scratch_path(spark, "vectors")
    vectors.prepare_vectors(
        spark,
        flora.restore_basket_files(spark, sf_dir),
        flora.states(spark, sf_dir),
        vectors_path,
    )
    point = F.explode("members").alias("point")
    initial_assignments = classes.first_classes(
        spark, vectors_path, None, 3, SEED
    ).select(point, "centre")
    # Small enough to broadcast: one row per state in state_list.
    assignments = F.broadcast(
        classes.kmeans_points(spark, vectors_path, NUM_CLUSTERS, SEED).join(
            initial_assignments, "point"
        )
    )
    pairs = read_table(spark, sf_dir, "distance_probes").toDF(
        "probe_id", "point_a", "point_b"
    )
    result = vectors.pair_distances(spark, vectors_path, None, pairs)
    for side in "ab":
        suffixed = assignments.select(
            *[
                F.col(name).alias(f"{name}_{side}")
                for name in ("point", "centre", "cluster")
            ]
        )
        result = result.join(suffixed, f"point_{side}", "left")
    return result.select(
        "probe_id", "dist2", "centre_a", "centre_b", "cluster_a", "cluster_b"
    )


def full_analysis_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write baskets, itemsets, scored rules, state vectors and clusters, and return the row count of each."""
    input_dir = flora.restore_basket_files(spark, sf_dir)
    states = flora.states(spark, sf_dir)
    output_path = new_scratch_path(spark, "analysis")
    return analysis.run_analysis(
        spark, input_dir, states, output_path, SUPPORT, CONFIDENCE, NUM_CLUSTERS, SEED
    )
