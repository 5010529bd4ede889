"""Centroids, distances and silhouette scores for sparse points that are already grouped, for example by label."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trug.operators.clustering.sparse import CellJoin, SparseVectors, per_cluster_array
from trug.operators.ordering import with_row_index
from trug.operators.skew import Spread, salted_join
from trug.workspace import materialize_as_parquet

# Groups are processed in blocks. Each point or dimension has one row per block, with one value per group.
GROUPS_PER_BLOCK = 64


def group_means(vectors: SparseVectors, group_col: str) -> DataFrame:
    """Return the non-zero entries of the mean vector for each non-null group.

    Columns: ``group_col``, ``item``, ``members`` (group size), ``holders`` (members with the item) and ``coordinate``.
    """
    labels_df = vectors.points.select("id", group_col).dropna()
    item_counts_df = (
        vectors.cells_with_points(labels_df)
        .groupBy(group_col, "item")
        .agg(F.count("*").alias("holders"))
    )
    group_sizes_df = materialize_as_parquet(
        labels_df.groupBy(group_col).agg(F.count("*").alias("members"))
    )
    joined_df = Spread.of(labels_df, [group_col]).join(item_counts_df, group_sizes_df)
    return joined_df.select(
        group_col,
        "item",
        "members",
        "holders",
        (F.col("holders") / F.col("members")).alias("coordinate"),
    )


def distances_to_groups(vectors: SparseVectors, group_col: str) -> DataFrame:
    """Return one row for each pair of a point (``id``, ``group_col``) and a non-null group (``centre``).

    ``dist2`` is the point's squared distance to the group's centroid, and ``summed`` is the sum of its squared
    distances to all the group's ``members``. Both are derived from group totals, avoiding pairwise point comparisons.
    The groups stay in a DataFrame, and the cells are joined twice regardless of the number of groups.
    """
    points_df = vectors.points.select("id", group_col)
    labels_df = points_df.dropna().withColumnRenamed(group_col, "centre")
    centroids_df, num_groups = with_row_index(
        labels_df.groupBy("centre").agg(F.count("*").alias("members")), "number"
    )
    block_size = min(max(num_groups, 1), GROUPS_PER_BLOCK)
    group_index = F.col("number")
    centroids_df = materialize_as_parquet(
        centroids_df.withColumns(
            {
                "block": F.floor(group_index / block_size),
                "cluster": (group_index % block_size).cast("int"),
            }
        )
    )

    # Shuffle the cells by item once, and reuse that partitioning to aggregate the totals and join them back.
    item_partitioning = vectors.cells_with_items.spread
    labelled_df = item_partitioning.stored(
        vectors.cells_with_points(
            _centroid_locations(points_df.toDF("id", "centre"), centroids_df)
        )
    )
    totals_df = item_partitioning.totals(
        labelled_df,
        ["block"],
        per_cluster_array("count_if(cluster = {0})", block_size).alias("holders"),
    )
    cells_with_items = CellJoin(
        labelled_df.filter("measured").drop("block"), "item", item_partitioning
    )
    dot_products = per_cluster_array("sum(holders[{0}])", block_size).alias("dots")
    sums_df = (
        cells_with_items(totals_df)
        .groupBy("id", "block")
        .agg(F.count("*").alias("ones"), dot_products)
    )
    point_blocks_df = points_df.withColumn(
        "block",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit((num_groups - 1) // block_size))
        ),
    )
    point_stats_df = point_blocks_df.join(sums_df, ["id", "block"], "left")
    if num_groups > block_size:
        # Only the block containing a point's own group is guaranteed to have totals for all of its items.
        point_stats_df = point_stats_df.withColumn(
            "ones", F.max("ones").over(Window.partitionBy("id"))
        )
    pairs_df = Spread.of(point_blocks_df, ["block"], salt_by=["id"]).join(
        point_stats_df,
        _block_summaries(centroids_df, item_partitioning.once(totals_df)),
    )

    group_size = F.col("members").cast("double")
    num_nonzero = F.zeroifnull("ones")
    dot_product = F.zeroifnull(F.get("dots", "cluster"))
    scaled_dist2 = (
        group_size * group_size * num_nonzero
        - 2 * group_size * dot_product
        + F.zeroifnull("norm")
    )
    return pairs_df.select("*", F.inline("centres")).select(
        "id",
        group_col,
        "centre",
        F.greatest(scaled_dist2 / (group_size * group_size), F.lit(0.0)).alias("dist2"),
        (group_size * num_nonzero - 2 * dot_product + F.zeroifnull("cells")).alias(
            "summed"
        ),
        "members",
    )


def _centroid_locations(labels_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Look up the ``block`` and ``cluster`` of each point's ``centre``, defaulting to block 0 and a null cluster.

    Every row of a duplicate ``id`` counts as a member, but only one is flagged ``measured`` for computing distances.
    """
    is_first_row = F.row_number().over(Window.partitionBy("id").orderBy("number")) == 1
    joined_df = salted_join(
        labels_df, centroids_df, ["centre"], "left", known_size=True
    )
    return joined_df.select(
        "id",
        F.zeroifnull("block").alias("block"),
        "cluster",
        is_first_row.alias("measured"),
    )


def _block_summaries(centroids_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Aggregate group statistics into one ``centres`` array per ``block``.

    ``cells`` counts the non-zero entries across a group's members, and ``norm`` is the squared norm of their sum.
    """
    item_count = F.col("held")
    sums_df = (
        totals_df.select("block", F.posexplode("holders").alias("cluster", "held"))
        .groupBy("block", "cluster")
        .agg(
            F.sum(item_count).alias("cells"),
            F.sum(item_count.cast("decimal(18,0)") * item_count)
            .cast("double")
            .alias("norm"),
        )
    )
    summaries = F.collect_list(
        F.struct("cluster", "centre", "members", "cells", "norm")
    ).alias("centres")
    return materialize_as_parquet(
        centroids_df.join(sums_df, ["block", "cluster"], "left")
        .groupBy("block")
        .agg(summaries)
    )


def silhouette(vectors: SparseVectors, group_col: str) -> DataFrame:
    """Return ``id``, ``group_col`` and the squared-distance ``silhouette`` score for points with a non-null group.

    The score is null if there is only one group. Otherwise, points in singleton groups score 0.
    """
    is_own_group = F.col("centre") == F.col(group_col)
    mean_distances_df = (
        distances_to_groups(
            replace(vectors, points=vectors.points.dropna(subset=[group_col])),
            group_col,
        )
        .groupBy("id", group_col)
        .agg(
            F.min(
                F.when(is_own_group, F.try_divide("summed", F.col("members") - 1))
            ).alias("within"),
            F.min(F.when(~is_own_group, F.col("summed") / F.col("members"))).alias(
                "nearest"
            ),
        )
    )
    score = F.coalesce(
        F.try_divide(
            F.col("nearest") - F.col("within"), F.greatest("nearest", "within")
        ),
        F.lit(0.0),
    )
    return mean_distances_df.select(
        "id", group_col, F.when(F.col("nearest").isNotNull(), score).alias("silhouette")
    )
