"""Apply a change feed to a basket table.

A revision upserts or deletes one whole basket. It has the basket table's columns, including ``basket_id``,
plus ``revision_id``, ``revised_at`` and ``withdrawn``. The latest revision per basket is applied, with ties
broken by the highest id, so out-of-order or duplicate delivery does not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each basket. Uses an aggregate so that hot keys are reduced map-side."""
    payload = F.struct(*[name for name in revisions.columns if name != "basket_id"])
    latest = F.max_by(payload, F.struct("revised_at", "revision_id"))
    return (
        revisions.groupBy("basket_id")
        .agg(latest.alias("winner"))
        .select("basket_id", "winner.*")
    )


def apply_revisions(baskets: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Apply the latest revisions to the baskets and add ``revision_id``, which is null for unrevised baskets."""
    unchanged_df = baskets.join(latest_revisions, "basket_id", "left_anti")
    upserts_df = latest_revisions.filter(~F.col("withdrawn")).select(
        *baskets.columns, "revision_id"
    )
    return upserts_df.unionByName(unchanged_df, allowMissingColumns=True)
