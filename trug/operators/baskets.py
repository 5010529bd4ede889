"""Profile, validate and build basket tables, whose rows have a ``name`` and an ``items`` array."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.baskets import (
    format_basket_line,
    distinct_items,
    is_valid_basket_field,
    parse_basket_items,
    parse_basket_name,
)
from trug.operators.ordering import with_sorted_index


def profile_baskets(baskets_df: DataFrame) -> DataFrame:
    """Return a single row of summary statistics.

    The row counts ``baskets``, ``empty_baskets``, and distinct ``names`` and ``items``. ``cells`` and ``largest``
    are the sum and maximum of the distinct item count per basket.
    """
    exploded_df = baskets_df.select(
        F.posexplode_outer(distinct_items("items")).alias("at", "item")
    )
    item_stats_df = exploded_df.groupBy("item").agg(
        F.count_if(F.col("at").isNull()).alias("empty"),
        F.count("at").alias("cells"),
        (F.max("at") + 1).alias("largest"),
    )
    name_counts_df = baskets_df.groupBy("name").agg(F.count("*").alias("baskets"))
    totals_df = item_stats_df.unionByName(name_counts_df, allowMissingColumns=True).agg(
        F.sum("baskets").alias("baskets"),
        F.sum("empty").alias("empty_baskets"),
        F.count("name").alias("names"),
        F.count("item").alias("items"),
        F.sum("cells").alias("cells"),
        F.max("largest").cast("bigint").alias("largest"),
    )
    return totals_df.fillna(0)


def filter_by_item(baskets_df: DataFrame, item) -> DataFrame:
    """Return the baskets that contain ``item``."""
    return baskets_df.filter(F.array_contains("items", item))


def index_names(baskets_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return each ``name`` with its zero-based ``position`` by first appearance and its count of ``baskets``."""
    names_df = baskets_df.groupBy("name").agg(
        F.min(F.struct(*order_cols)).alias("first"), F.count("*").alias("baskets")
    )
    indexed_df, _ = with_sorted_index(
        names_df.select("name", "baskets", "first.*"), order_cols, "position"
    )
    return indexed_df.select("name", "position", "baskets")


def validate_lines(
    lines_df: DataFrame,
    line_col: str,
    known_items: Sequence[str],
    field_labels: tuple[str, str] = ("name", "item"),
) -> DataFrame:
    """Parse each line into ``name`` and ``items``, and set ``verdict`` to its first validation error or ``ok``.

    The errors, in order of precedence, are ``blank``, ``no_name``, ``no_items``, ``unknown_item`` and
    ``repeated_item``. ``field_labels`` replaces "name" and "item" in these codes with domain-specific terms.
    """
    name_label, item_label = field_labels
    status = (
        F.when(F.col(line_col) == "", "blank")
        .when(F.trim("name") == "", f"no_{name_label}")
        .when(F.col("name") == F.col(line_col), f"no_{item_label}s")
        .when(
            F.exists("items", lambda field: ~field.isin(list(known_items))),
            f"unknown_{item_label}",
        )
        .when(
            F.size(F.array_distinct("items")) < F.size("items"),
            f"repeated_{item_label}",
        )
        .otherwise("ok")
    )
    parsed_df = lines_df.withColumns(
        {"name": parse_basket_name(line_col), "items": parse_basket_items(line_col)}
    )
    return parsed_df.withColumn("verdict", status)


def build_basket_lines(
    records_df: DataFrame, name_col: str, item_col: str
) -> tuple[DataFrame, DataFrame]:
    """Aggregate name-item records into basket lines, and return the lines and the invalid records.

    The lines (``id``, ``name``, ``line``) are sorted and indexed by name, and list distinct items in ascending order.
    """
    is_valid = is_valid_basket_field(name_col) & is_valid_basket_field(item_col)
    baskets_df = (
        records_df.filter(is_valid)
        .groupBy(F.col(name_col).alias("name"))
        .agg(F.collect_set(item_col).alias("items"))
    )
    lines_df = baskets_df.select(
        "name", format_basket_line("name", F.sort_array("items")).alias("line")
    )
    return with_sorted_index(lines_df, ["name"], "id")[0], records_df.filter(~is_valid)
