"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.llm.columns import with_text_analysis
from trug.llm.vantage import ShardForest, iter_near_pairs
from trug.llm.words import Words, group_indices
from trug.operators.components import EDGE_SCHEMA, connected_components, stars
from trug.operators.skew import Spread, salted_join
from trug.workspace import release, get_shuffle_partitions, materialize_as_parquet

HASH_SEED = 42
# Fingerprints sampled per shard to build the upper tree levels, and the minimum target shard size.
SAMPLES_PER_SHARD = 32
MIN_SHARD_SIZE = 512
# Cap on the sample size. Beyond roughly a hundred billion distinct fingerprints, the shards grow instead.
MAX_SAMPLE_SIZE = 4_000_000
# Number of pairs a shard buffers before reducing them to a spanning forest.
PAIR_BUFFER = 1 << 20


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    counts = words.counts
    ends = np.cumsum(words.counts)
    shingle_counts = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    text_idx = group_indices(shingle_counts)
    starts = (
        np.arange(len(text_idx))
        + (ends - counts - np.cumsum(shingle_counts) + shingle_counts)[text_idx]
    )

    # A text with too few words yields one short shingle: the missing words are null and skipped when concatenating.
    vocabulary = words.vocabulary.cast(pa.large_binary())
    positions = [starts + offset for offset in range(shingle_words)]
    tokens = [
        vocabulary.take(
            pa.array(words.codes.take(pos, mode="clip"), mask=pos >= ends[text_idx])
        )
        for pos in positions
    ]
    shingles = pc.binary_join_element_wise(
        *tokens, pa.scalar(b" ", pa.large_binary()), null_handling="skip"
    )
    digests = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8)
    )

    # Count set bits one byte at a time by multiplying a histogram of byte values by each value's bits.
    value_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histograms = (
        np.bincount(text_idx * 256 + values, minlength=len(texts) * 256)
        for values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ value_bits for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def with_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``: the bits set in over half of the XXH64 hashes of a text's word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words get fingerprint zero.
    """
    check_at_least("shingle_words", shingle_words, 1)
    return with_text_analysis(
        documents,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        "fingerprint bigint",
    )


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_shard_forest(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> ShardForest:
    """Build a forest with at most about ``shard_size`` fingerprints per shard and enough shards to use all tasks."""
    count = fingerprints.count()
    target_size = max(
        min(shard_size, count // get_shuffle_partitions(fingerprints)), MIN_SHARD_SIZE
    )
    sample_interval = max(
        target_size // SAMPLES_PER_SHARD, count // MAX_SAMPLE_SIZE + 1
    )
    sample = fingerprints.select("fingerprint").filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_interval)) == 0
    )
    return ShardForest.grow(
        np.sort(_fingerprints_as_uint64(sample.limit(MAX_SAMPLE_SIZE).toArrow())),
        SAMPLES_PER_SHARD,
        max_distance,
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int, spanning: bool = False
) -> DataFrame:
    """Return edges between ``node`` ids whose distinct ``fingerprint`` values differ in at most ``max_distance`` bits.

    Each edge is a row of ``node`` and ``parent``, the lower id. With ``spanning``, only enough edges to preserve
    connectivity are returned, so a dense cluster produces one row per member instead of one per pair.
    """
    check_at_least("max_distance", max_distance, 0)
    forest = _build_shard_forest(fingerprints, max_distance, shard_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shards in forest.route(_fingerprints_as_uint64(batch)):
                yield batch.take(rows).append_column("shard", pa.array(shards))

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        half = forest.half[shard["shard"][0].as_py()]
        edge_batches, num_buffered = [], 0
        for lower, higher in iter_near_pairs(
            _fingerprints_as_uint64(shard), half, max_distance
        ):
            edge_batches.append(
                pa.record_batch({"node": nodes[higher], "parent": nodes[lower]})
            )
            num_buffered += len(lower)
            if spanning and num_buffered > PAIR_BUFFER:
                edge_batches = [stars(pa.Table.from_batches(edge_batches))]
                num_buffered = 0
        return pa.Table.from_batches(
            [stars(pa.Table.from_batches(edge_batches))] if spanning else edge_batches
        )

    routed = fingerprints.select("node", "fingerprint").mapInArrow(
        route_to_shards, "node bigint, fingerprint bigint, shard bigint"
    )
    edges = routed.groupBy("shard").applyInArrow(search_shard, EDGE_SCHEMA)
    return edges if spanning else edges.distinct()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Texts are fingerprinted without truncation, and tied bits are set to 0. Fingerprints are linked if their Hamming
    distance is at most ``max_distance``. The search is exact and runs on deduplicated fingerprints.

    Null texts and texts without words share fingerprint zero. Rows with a null id are dropped, and duplicate rows are
    preserved. Empty input returns no rows, and other columns are ignored.
    """
    valid_docs = documents.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    fingerprints = materialize_as_parquet(
        with_fingerprint(valid_docs, shingle_words).drop("text")
    )
    nodes = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    # Materialize the edges: a task running both the search and connected components would need two Python workers.
    edges = materialize_as_parquet(
        link_fingerprints(nodes, max_distance, shard_size, spanning=True)
    )
    components = connected_components(edges)
    release(edges)
    component_lookup = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return salted_join(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row with the lowest ``doc_id`` from each component found by :func:`find_near_duplicates`.

    Documents are joined only to the materialized ids that are dropped or duplicated. If Spark broadcasts these, texts
    with a unique id are not shuffled. If several rows share a retained id, the one whose JSON sorts first is kept.
    """
    doc_id = F.col("doc_id")
    is_canonical = F.col("leads")
    id_stats = (
        find_near_duplicates(documents, shingle_words, max_distance)
        .groupBy(doc_id.cast(documents.schema["doc_id"].dataType).alias("doc_id"))
        .agg(
            F.bool_or(doc_id == F.col("component_id")).alias("leads"),
            F.count("*").alias("rows"),
        )
    )
    duplicate_ids = materialize_as_parquet(
        id_stats.filter(~is_canonical | (F.col("rows") > 1)).select(
            doc_id, is_canonical
        )
    )
    valid_docs = documents.filter(doc_id.isNotNull())
    salting = Spread.of(valid_docs, ["doc_id"], salt_by=["doc_id"])
    unique_docs = salting.join(valid_docs, duplicate_ids, "left_anti").select(
        *documents.columns
    )
    if duplicate_ids.filter(is_canonical).isEmpty():
        return unique_docs
    duplicate_docs = salting.join(
        valid_docs, duplicate_ids.filter(is_canonical), "left_semi"
    )
    row = F.struct(*documents.columns)
    return unique_docs.union(
        duplicate_docs.groupBy(doc_id)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
        .select("row.*")
    )
