"""Jobs that build item vectors from basket files and query them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.operators.clustering.sparse import SparseVectors
from trug.operators.summaries import create_local_df
from trug.operators.vectors import ItemVectors, collect_points, vectorize_all_items
from trug.sources.basket_files import read_baskets
from trug.sources.models import VectorStore
from trug.sources.store import SETTINGS_FILE, check_path_absent, exists


def read_distinct_items(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> list[str]:
    """Return the distinct items in the basket files, in code point order."""
    items_df = (
        read_baskets(spark, path, encoding)
        .select(F.explode("items").alias("point"))
        .distinct()
    )
    return collect_points(
        items_df.withColumn("order", F.col("point")), "point", "order"
    )


def read_item_vectors(
    spark: SparkSession, path: str, points: Sequence[str], encoding: str = "utf-8"
) -> ItemVectors:
    """Read basket files and encode each item in ``points`` as a binary vector over the basket names."""
    return ItemVectors.from_baskets(read_baskets(spark, path, encoding), points)


def open_vectors(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    encoding: str = "utf-8",
) -> ItemVectors | SparseVectors:
    """Load vectors from ``path``, which holds either a store written by :func:`prepare_vectors` or basket files.

    If ``points`` is None, uses the store's point list, or all items in the basket files in code point order.
    """
    if exists(spark, f"{path}/{SETTINGS_FILE}"):
        return VectorStore(spark, path, points).read()
    if points is None:
        return vectorize_all_items(read_baskets(spark, path, encoding))
    return read_item_vectors(spark, path, points, encoding)


def prepare_vectors(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    output: str,
    encoding: str = "utf-8",
) -> ItemVectors:
    """Store the vectors of ``points``, or of all items, so that later jobs do not have to reread the files."""
    check_path_absent(spark, output)
    store = VectorStore(
        spark,
        output,
        read_distinct_items(spark, path, encoding) if points is None else points,
    )
    store.add(read_item_vectors(spark, path, store.points, encoding))
    return store.read()


def lookup_membership(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    probes: DataFrame,
    output: str,
    encoding: str = "utf-8",
) -> DataFrame:
    """Store the vectors and flag each probe (``name``, ``point``) as ``present`` if the basket contains the item."""
    return prepare_vectors(spark, path, points, output, encoding).contains(probes)


def pair_distances(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    pairs: DataFrame,
    encoding: str = "utf-8",
) -> DataFrame:
    """Add the squared distance ``dist2`` to each pair (``point_a``, ``point_b``); null for unknown points.

    See :func:`open_vectors` for ``path`` and ``points``.
    """
    return open_vectors(spark, path, points, encoding).with_distance(pairs)


def refresh_vectors(store: VectorStore, records_df: DataFrame) -> DataFrame:
    """Merge ``records_df`` (``name``, ``item``) into the stored vectors without rereading the baskets.

    Returns each ``point`` with ``ones_before``, ``added`` and ``ones_after``, as counted in the store.
    """
    ones_before = store.read().ones()
    store.add(ItemVectors.from_records(records_df, store.points))
    ones_after = store.read().ones()
    rows = [
        (point, old, new - old, new)
        for point, old, new in zip(store.points, ones_before, ones_after)
    ]
    return create_local_df(
        records_df.sparkSession,
        rows,
        "point string, ones_before bigint, added bigint, ones_after bigint",
    )
