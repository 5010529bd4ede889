"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Each iteration contracts every partition's edges into stars, then links each node to its parent's minimum
neighbour. These are the star operations of Kiveris et al. (2014), made partition-aware following Park et al. (2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.operators.skew import salted_join
from trug.workspace import checkpointed, release

EDGE_SCHEMA = "node bigint, parent bigint"
# Number of edges a task buffers in memory before contracting them.
HELD_EDGES = 2_000_000


def stars(edges: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Contract edges into stars, linking each node directly to the minimum node ID in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _contract_sorted_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by ``node`` into stars, in chunks of about ``HELD_EDGES``.

    The last node's edge is carried into the next chunk so that all edges of a node are still merged.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= HELD_EDGES:
            forest = stars(pa.Table.from_batches(buffer))
            is_last_node = forest["node"].to_numpy() == batch["node"][-1].as_py()
            yield forest.filter(~is_last_node)
            buffer = [forest.filter(is_last_node).cast(batch.schema)]
    if buffer:
        yield stars(pa.Table.from_batches(buffer))


def connected_components(edges: DataFrame) -> DataFrame:
    """Given two integer ID columns, label each ``node`` linked to another with its ``component`` (minimum node ID)."""
    edges = edges.select(*[F.col(name).cast("bigint") for name in edges.columns]).toDF(
        "node", "parent"
    )
    checkpoints = []
    while True:
        # Contract each batch before the shuffle so a high-degree node has only one edge per batch.
        contracted = edges.mapInArrow(lambda batches: map(stars, batches), EDGE_SCHEMA)
        by_node = contracted.repartition("node").sortWithinPartitions("node")
        forest = checkpointed(by_node.mapInArrow(_contract_sorted_edges, EDGE_SCHEMA))
        labels = checkpointed(
            forest.select(F.explode(F.array("node", "parent")).alias("node"), "parent")
            .groupBy("node")
            .agg(F.min("parent").alias("component"), F.max("parent").alias("highest"))
        )
        release(*checkpoints)
        checkpoints = [forest, labels]
        if labels.filter(F.col("component") != F.col("highest")).isEmpty():
            release(forest)
            return labels.select("node", "component")
        labelled_edges = salted_join(
            forest,
            labels.select(F.col("node").alias("parent"), "component"),
            ["parent"],
        )
        edges = labelled_edges.select("node", F.col("component").alias("parent"))
