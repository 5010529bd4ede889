"""Jobs that train, save and apply models on points whose features are long-format records."""

from pyspark.sql import DataFrame

from trug.operators.clustering.sparse import (
    SparseVectors,
    distances_to_own_mean,
    assign_nearest_centroids,
)
from trug.operators.clustering.sparse_kmeans import fit_centroids
from trug.operators.gathering import build_pruned_baskets
from trug.operators.mining.classifier import MIN_EXAMPLES, classify, learn_class_rules
from trug.sources.models import load_sparse_means, save_sparse_means
from trug.sources.store import check_path_absent, write_table
from trug.workspace import temporary_tables

CLASS_SUPPORT = 0.05


def fit_cluster_model(
    vectors: SparseVectors, k: int, output: str, seed: int = 0
) -> None:
    """Fit at most ``k`` centroids on all points and dimensions, and save them to the new directory ``output``."""
    check_path_absent(vectors.points.sparkSession, output)
    with temporary_tables():
        save_sparse_means(fit_centroids(vectors, k, seed), output)


def apply_cluster_model(vectors: SparseVectors, path: str) -> DataFrame:
    """Assign each point to the nearest centroid of a saved model.

    Returns ``id``, ``cluster`` and ``dist2``, the squared distance to the mean of the input points in that cluster.
    """
    centroids = load_sparse_means(vectors.points.sparkSession, path)
    return distances_to_own_mean(
        vectors, assign_nearest_centroids(vectors, centroids), len(centroids.counts)
    )


def learn_and_classify(
    points_df: DataFrame, records_df: DataFrame, label_col: str, output: str
) -> DataFrame:
    """Learn classification rules from the labelled rows of ``points_df`` (unique ``id``), then classify all rows.

    A point's items come from ``records_df`` (``id``, ``item``). The rules are written to ``output``. Returns
    ``id``, the ``predicted`` label, and the ``antecedent`` and ``confidence`` of the rule that was applied.
    """
    baskets_df = build_pruned_baskets(
        points_df,
        records_df,
        CLASS_SUPPORT,
        label_col,
        MIN_EXAMPLES,
        across_groups=True,
    )
    with temporary_tables():
        rules_df = write_table(
            learn_class_rules(baskets_df, label_col, CLASS_SUPPORT), output
        )
    return classify(baskets_df.select("id", "items"), rules_df)
