"""Find communities of mutually predictive items. No support threshold is applied, so rare items are included.

Two items share an edge if they co-occur in at least two baskets and each implies the other with a given confidence.
Only connectivity matters, so each batch of pairs is reduced to a spanning forest in the task that counts it.
"""

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.functions.arrays import group_batches_by_bytes
from trug.operators.components import EDGE_SCHEMA, connected_components, stars
from trug.operators.cooccurrence import (
    FREQ,
    NODE,
    Cooccurrence,
    PairBatch,
    reduce_large_basket_pairs,
)
from trug.operators.mining.strata import to_exact_fraction, min_count_column
from trug.operators.skew import salted_join
from trug.workspace import checkpointed

MIN_SHARED = 2
# The number of bytes of partial forests that a task buffers before merging them.
MAX_BUFFER_BYTES = 2 << 20


def build_spanning_forest(cooccurrence: Cooccurrence, confidence: float) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as the full item graph."""
    numerator, denominator = to_exact_fraction(confidence).as_integer_ratio()
    exact_dtype = np.int64 if denominator < 2**20 else object

    def build_batch_forest(
        left: np.ndarray, right: np.ndarray, shared: np.ndarray
    ) -> pa.RecordBatch:
        max_freq = np.maximum(left[FREQ], right[FREQ]).astype(exact_dtype)
        is_edge = (shared >= MIN_SHARED) & (
            shared.astype(exact_dtype) * denominator >= max_freq * numerator
        )
        return stars(
            pa.record_batch(
                {"node": left[NODE, is_edge], "parent": right[NODE, is_edge]}
            )
        )

    def reduce_to_forests(
        pair_batches: Iterator[PairBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forests in group_batches_by_bytes(
            starmap(build_batch_forest, pair_batches), MAX_BUFFER_BYTES
        ):
            yield stars(pa.Table.from_batches(forests))

    edges = cooccurrence.reduce(reduce_to_forests, EDGE_SCHEMA)
    if not cooccurrence.has_giants:
        return edges
    # These items can meet the thresholds through large baskets alone. Items with the same bitmask are all connected,
    # and the rarest can represent the group because it has every large-basket-only edge that the others have.
    eligible = cooccurrence.items.filter(
        F.bit_count("giants") >= min_count_column(confidence, F.col("freq"), MIN_SHARED)
    )
    rarest = (
        eligible.groupBy("giants")
        .agg(F.min(F.struct("freq", "node")).alias("rarest"))
        .select("giants", "rarest.*")
    )
    group_edges = salted_join(
        eligible, rarest.selectExpr("giants", "node AS parent"), ["giants"]
    ).select("node", "parent")
    return edges.union(group_edges).union(
        reduce_large_basket_pairs(rarest, rarest, reduce_to_forests, EDGE_SCHEMA)
    )


def find_communities(records: DataFrame, confidence: float) -> DataFrame:
    """Return the ``community`` and ``community_size`` of each connected item in ``records`` (basket ``id``, ``item``).

    A community is a connected component of the item graph, identified by its smallest item.
    """
    if not 0 < confidence <= 1:
        raise ValueError(
            f"confidence must lie above 0 and at most at 1, got {confidence}"
        )
    cooccurrence = Cooccurrence.of(records, MIN_SHARED)
    components = connected_components(build_spanning_forest(cooccurrence, confidence))
    members = checkpointed(
        components.join(cooccurrence.items, "node").select("item", "component")
    )
    communities = members.groupBy("component").agg(
        F.min("item").alias("community"), F.count("*").alias("community_size")
    )
    return salted_join(members, communities, ["component"]).drop("component")
