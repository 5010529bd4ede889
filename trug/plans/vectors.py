"""Vector and distance queries, with states as vectors over plants and plants as vectors over states."""

from pyspark.sql import DataFrame, SparkSession

from trug.jobs.vectors import refresh_vectors
from trug.operators.baskets import index_names
from trug.operators.neighbours import count_neighbours
from trug.operators.overlaps import rank_neighbours
from trug.operators.sketches import estimate_distances
from trug.plans import flora
from trug.plans.flora import rename_to_flora_columns
from trug.sources.models import VectorStore
from trug.workspace import new_scratch_path


def vector_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plant's dimension index in the state vectors, assigned in basket file order."""
    indexed = index_names(
        flora.read_older_baskets(spark, sf_dir), ["file_name", "byte_offset"]
    )
    return rename_to_flora_columns(indexed, position="dimension", baskets="line_count")


def state_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nonzero entries of each listed state's vector, with their count in ``ones``.

    A state with an all-zero vector gets a single row with a null plant.
    """
    return rename_to_flora_columns(flora.vectors(spark, sf_dir).listing())


def state_vector_lookup(
    spark: SparkSession, sf_dir: str, state: str = "gav"
) -> DataFrame:
    """Return the dense vector for one state, including zeros."""
    return rename_to_flora_columns(flora.vectors(spark, sf_dir).vector(state))


def state_vectors_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the state vectors, merge in new sightings, and count the entries added per state."""
    vectors = flora.vectors(spark, sf_dir)
    store = VectorStore(spark, new_scratch_path(spark, "vectors"), vectors.points)
    store.add(vectors)
    return rename_to_flora_columns(
        refresh_vectors(store, flora.sightings(spark, sf_dir))
    )


def state_distance_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise distances between all listed states and rank each state's neighbours."""
    neighbours = rank_neighbours(flora.vectors(spark, sf_dir).overlap_table())
    return rename_to_flora_columns(
        neighbours.select("point_a", "point_b", "shared", "dist2", "rank")
    )


def approx_state_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use sketches to estimate the distinct plants sighted per state and the distances between states."""
    estimates = estimate_distances(
        flora.sightings(spark, sf_dir), flora.states(spark, sf_dir)
    )
    return rename_to_flora_columns(estimates, ones_a="plants_a", ones_b="plants_b")


def range_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each plant, count the others with an identical or near-identical range. Low counts indicate outliers."""
    baskets = flora.baskets(spark, sf_dir).select("basket_id", "items")
    return count_neighbours(baskets, flora.states(spark, sf_dir))
