"""Clustering queries for states, plant ranges, survey sites and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.jobs import classes, models
from trug.operators.clustering import baskets, dense, groups, listed, sparse_kmeans
from trug.operators.clustering.bisecting import bisecting_kmeans
from trug.operators.clustering.seeding import sample_rows
from trug.operators.vectors import ItemVectors
from trug.plans import flora
from trug.plans.flora import NUM_CLUSTERS, SEED, rename_to_flora_columns
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path


def init_centroids(
    spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 124
) -> DataFrame:
    """Sample distinct states as initial centroids, deterministically for a given seed."""
    return sample_rows(
        read_table(spark, sf_dir, "state_list"), "list_pos", k, seed
    ).select("cluster", "state_code")


def kmeans_resume(
    spark: SparkSession, sf_dir: str, k: int = 2, seed: int = 7070
) -> DataFrame:
    """Stop k-means on the states after two iterations, resume it, and return the convergence log."""
    vectors = flora.vectors(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "kmeans")
    classes.resumable_kmeans(vectors, k, seed, checkpoint_dir, stop_after=2)
    return classes.resumable_kmeans(vectors, k, seed, checkpoint_dir)


def kmeans_model_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search k and seed for k-means on the states, saving the best clustering for each k."""
    k_values, seeds = [2, 10, 14], [123, 7070, 28447]
    return classes.grid_search_kmeans(
        flora.vectors(spark, sf_dir),
        k_values,
        seeds,
        new_scratch_path(spark, "classes"),
    )


def kmedoids_states(
    spark: SparkSession, sf_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster the states with k-medoids, so that each cluster centre is an actual state."""
    return rename_to_flora_columns(
        listed.kmedoids(spark, flora.vectors(spark, sf_dir).overlaps(), k, seed)
    )


def class_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each state cluster's centroid: the fraction of its states in which each plant grows."""
    vectors = flora.vectors(spark, sf_dir).checkpointed()
    labels = listed.kmeans(vectors.overlaps(), NUM_CLUSTERS, SEED).labels
    return rename_to_flora_columns(
        listed.cluster_means(vectors, labels).drop("other_holders")
    )


def class_indicator_plants(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` plants that best distinguish each state cluster from the other states."""
    vectors = flora.vectors(spark, sf_dir).checkpointed()
    labels = listed.kmeans(vectors.overlaps(), NUM_CLUSTERS, SEED).labels
    return rename_to_flora_columns(
        listed.top_distinctive_dimensions(vectors, labels, n)
    )


def class_drift(
    spark: SparkSession, sf_dir: str, k: int = 14, seed: int = 28447
) -> DataFrame:
    """Measure the stability of each state's cluster between the two editions."""
    states = flora.states(spark, sf_dir)
    older_assignments, newer_assignments = (
        listed.kmeans(
            ItemVectors.from_baskets(edition, states).overlaps(), k, seed
        ).assignment(spark)
        for edition in (
            flora.read_older_baskets(spark, sf_dir),
            flora.baskets(spark, sf_dir),
        )
    )
    return rename_to_flora_columns(
        listed.cluster_stability(older_assignments, newer_assignments)
    )


def _load_baskets_and_states(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, list[str]]:
    """Load the baskets to cluster and the state codes that serve as their dimensions."""
    return flora.baskets(spark, sf_dir).select("basket_id", "items"), flora.states(
        spark, sf_dir
    )


def nearest_centroid(
    spark: SparkSession, sf_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Sample ``k`` plant ranges as initial centroids and assign each range to the nearest one."""
    ranges, states = _load_baskets_and_states(spark, sf_dir)
    labelled = baskets.assign_clusters(
        ranges, states, baskets.sample_centroids(ranges, "basket_id", states, k, seed)
    )
    return labelled.withColumn("dist2", F.col("dist2").cast("bigint"))


def kmeans_baskets(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster the plants by their ranges with k-means."""
    ranges, states = _load_baskets_and_states(spark, sf_dir)
    result = baskets.kmeans(
        ranges, states, baskets.sample_centroids(ranges, "basket_id", states, k, seed)
    )
    labelled = baskets.assign_clusters(
        ranges,
        states,
        result.centres,
        baskets.make_nearest_assigner(result.assigned_to),
    )
    return labelled.withColumns(
        {"passes": F.lit(result.number), "converged": F.lit(result.converged)}
    )


def kmeans_given_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means on plant ranges with the geographic zones as initial centroids, and summarize the clusters."""
    (ranges, states), zones = _load_baskets_and_states(
        spark, sf_dir
    ), flora.get_states_by_zone(spark, sf_dir)
    result = baskets.kmeans(
        ranges, states, baskets.centroids_from_items(list(zones.values()), states)
    )
    summary = baskets.summarize_clusters(spark, result.centres, result.members)
    zone = F.get(F.lit(list(zones)).cast("array<string>"), "cluster")
    return summary.select(zone.alias("zone_name"), "members", "centre", "cost")


def approx_kmeans_baskets(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Approximate centroids in a few passes over all plant ranges, with exact cluster sizes and costs."""
    with baskets.WeightedVectors.of(
        *_load_baskets_and_states(spark, sf_dir)
    ).kept() as vectors:
        centroids = baskets.fit_initial_centroids(vectors, k, SEED)
        return baskets.summarize_clusters(spark, centroids, vectors.around(centroids))


def bisecting_kmeans_baskets(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster plant ranges with bisecting k-means and return each plant's position in the hierarchy."""
    return bisecting_kmeans(*_load_baskets_and_states(spark, sf_dir), k)


def centroid_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each habitat's centroid: the fraction of its sites that have each plant."""
    return groups.group_means(
        flora.build_site_vectors(spark, sf_dir), "habitat"
    ).withColumnRenamed("item", "plant")


def centroid_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the squared distance from each site to each habitat centroid."""
    distances = groups.distances_to_groups(
        flora.build_site_vectors(spark, sf_dir), "habitat"
    )
    return distances.selectExpr("id AS site_id", "centre", "dist2")


def site_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each site's silhouette score, using habitats as cluster labels."""
    return groups.silhouette(
        flora.build_site_vectors(spark, sf_dir), "habitat"
    ).withColumnRenamed("id", "site_id")


def kmeans_sites(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster the sites with k-means, using one dimension per plant, including rare plants."""
    result = sparse_kmeans.kmeans(flora.build_site_vectors(spark, sf_dir), k, seed)
    return result.assignment.withColumn(
        "passes", F.lit(result.passes)
    ).withColumnRenamed("id", "site_id")


def site_cluster_model(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit and save a site clustering model, then label all sites with the saved model."""
    sites = flora.build_site_vectors(spark, sf_dir)
    model_path = new_scratch_path(spark, "site-model")
    models.fit_cluster_model(sites, k, model_path, SEED)
    return models.apply_cluster_model(sites, model_path).withColumnRenamed(
        "id", "site_id"
    )


def kmeans_embeddings(
    spark: SparkSession, sf_dir: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster dense, real-valued embeddings with seeded k-means."""
    vectors = dense.filter_valid_vectors(
        read_table(spark, sf_dir, "embeddings").toDF("vec_id", "vector")
    )
    return dense.kmeans(vectors, "vec_id", k, seed)
