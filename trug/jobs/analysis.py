"""End-to-end analysis pipeline, run as a single resumable job."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.arguments import check_cluster_count, check_fraction
from trug.jobs.vectors import read_distinct_items
from trug.operators.clustering import listed
from trug.operators.mining.itemsets import Itemsets, frequent_itemsets
from trug.operators.mining.rules import association_rules
from trug.operators.vectors import ItemVectors
from trug.sources.basket_files import read_baskets, read_numbered_baskets
from trug.sources.store import ensure_table, ensure_settings


def run_analysis(
    spark: SparkSession,
    path: str,
    points: Sequence[str] | None,
    output: str,
    support: float,
    confidence: float,
    k: int,
    seed: int,
    encoding: str = "utf-8",
) -> DataFrame:
    """Build the ``baskets``, ``itemsets``, ``rules``, ``vectors`` and ``classes`` tables from basket files.

    A table appears in ``output`` only when it is complete. Rerunning with the same arguments builds
    only the missing tables. If ``points`` is None, all items are clustered.

    Returns each table's ``output_name`` and ``row_count``.
    """
    check_fraction("support", support)
    check_fraction("confidence", confidence)
    points = read_distinct_items(spark, path, encoding) if points is None else points
    check_cluster_count(k, len(points))
    num_files = len(read_baskets(spark, path, encoding).inputFiles())
    settings = {
        "support": support,
        "confidence": confidence,
        "k": k,
        "seed": seed,
        "encoding": encoding,
    }
    ensure_settings(
        spark, output, path=path, files=num_files, points=list(points), **settings
    )
    tables: dict[str, DataFrame] = {}

    @cache
    def get_vectors() -> ItemVectors:
        return ItemVectors.from_baskets(tables["baskets"], points).checkpointed()

    builders = {
        "baskets": lambda: read_numbered_baskets(spark, path, encoding),
        "itemsets": lambda: frequent_itemsets(tables["baskets"], support).table,
        "rules": lambda: association_rules(
            Itemsets(tables["itemsets"], tables["baskets"].count()), confidence
        ),
        "vectors": lambda: get_vectors().cells(),
        "classes": lambda: listed.kmeans(get_vectors().overlaps(), k, seed)
        .assignment(spark)
        .coalesce(1),
    }
    for name, build in builders.items():
        tables[name] = ensure_table(spark, f"{output}/{name}", build)
    row_counts = [
        table.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, row_counts)
