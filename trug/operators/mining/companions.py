"""Top-N item-to-item similarity based on basket co-occurrence, with no minimum support."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.operators.cooccurrence import (
    FREQ,
    NODE,
    Cooccurrence,
    PairBatch,
    reduce_large_basket_pairs,
)
from trug.operators.skew import salted_join
from trug.workspace import checkpointed, checkpointed_by

CANDIDATE_SCHEMA = "node bigint, other bigint, shared bigint, either bigint"


def _top_n_mask(
    nodes: np.ndarray, neighbors: np.ndarray, similarity: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of the top ``n`` pairs per node. Selecting the maximum ``n`` times is faster than sorting."""
    group_ids = pa.array(nodes).dictionary_encode().indices.to_numpy().astype(np.int64)
    num_groups = group_ids.max(initial=0) + 1
    scores = similarity.copy()
    for _ in range(n):
        max_score = np.zeros(num_groups)
        min_neighbor = np.full(num_groups, np.iinfo(np.int64).max)
        np.maximum.at(max_score, group_ids, scores)
        tied_idx = np.flatnonzero(scores == max_score[group_ids])
        np.minimum.at(min_neighbor, group_ids[tied_idx], neighbors[tied_idx])
        scores[tied_idx[neighbors[tied_idx] == min_neighbor[group_ids[tied_idx]]]] = -1
    return scores < 0


def top_similar_items(records: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most similar co-occurring items for each item in ``records`` (basket ``id``, ``item``).

    Columns: ``item``, ``rank``, ``companion``, the number of baskets containing both (``shared``) or exactly one
    (``dist2``), and their Jaccard ``similarity``. Ties are broken by ascending ``companion``.
    """
    check_at_least("n", n, 1)

    def select_top_n(pair_batches: Iterator[PairBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, shared in pair_batches:
            node = left[NODE]
            neighbor = right[NODE]
            union_size = left[FREQ] + right[FREQ] - shared
            mask = _top_n_mask(node, neighbor, shared / union_size, n)
            yield pa.record_batch(
                {
                    "node": node,
                    "other": neighbor,
                    "shared": shared,
                    "either": union_size,
                }
            ).filter(mask)

    similarity = F.col("shared") / F.col("either")
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(similarity.desc(), "other")
    )
    cooccurrence = Cooccurrence.of(records)
    candidates = cooccurrence.reduce(
        select_top_n, CANDIDATE_SCHEMA, both_ways=True, closest=n
    )
    if cooccurrence.has_giants:
        # For pairs that co-occur only in large baskets, the rarest items of each bitmask have the highest similarity.
        freq_rank = F.row_number().over(
            Window.partitionBy("giants").orderBy("freq", "node")
        )
        rarest = (
            cooccurrence.items.filter(F.col("giants") != 0)
            .withColumn("place", freq_rank)
            .filter(f"place <= {n + 1}")
        )
        combined = candidates.union(
            reduce_large_basket_pairs(
                cooccurrence.items, rarest, select_top_n, CANDIDATE_SCHEMA
            )
        )
        # A pair appears at most twice, so 2n rows contain the top n, and deduplication and ranking share one shuffle.
        combined = combined.withColumn("rank", rank).filter(F.col("rank") <= 2 * n)
        candidates = combined.groupBy("node", "other").agg(
            F.max("shared").alias("shared"), F.min("either").alias("either")
        )

    item_lookup = checkpointed_by(cooccurrence.items.select("node", "item"), "node")
    ranked = checkpointed(
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= n)
        .join(item_lookup, "node")
    )
    return salted_join(
        ranked, item_lookup.toDF("other", "companion"), ["other"]
    ).select(
        "item",
        "rank",
        "companion",
        "shared",
        (F.col("either") - F.col("shared")).alias("dist2"),
        similarity.alias("similarity"),
    )
