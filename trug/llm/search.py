"""Exact top-k search by inner product over integer vectors, with a pivot-distance index.

An extra dimension maps all vectors onto a unit sphere, reducing maximum inner product search to nearest-neighbour
search. Each vector is keyed by its nearest pivot and its distance to that pivot. The difference between the pivot
distances of a vector and a query is a lower bound on their distance, so the search expands from the query's pivot
distance and prunes ranges that cannot improve on its k-th result (Jagadish et al., "iDistance", 2005).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trug.arguments import check_at_least
from trug.functions.arrays import list_sizes, split_batches
from trug.operators.skew import cogroup_in_tiles
from trug.operators.summaries import nested_literal, collect_bounded
from trug.workspace import release, get_shuffle_partitions, materialize_as_parquet

MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 32
# Distances to a pivot (at most 2) are bucketed into this many rings. Rings are the unit of pruning.
NUM_RINGS = 8
# Per-tile limits on the number of vectors, total vector components and queries.
TILE_VECTORS = 65_536
TILE_COMPONENTS = 1 << 22
TILE_QUERIES = 4096
# Number of vectors scored per block, and maximum number of query-to-pivot distances held in memory.
ANNULUS = 256
MAX_BUFFERED_DISTANCES = 1 << 16
# Slack for the pruning bounds, larger than any rounding error on the unit sphere.
BOUND_TOLERANCE = 1e-6

HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
NO_SCORE_THRESHOLD = np.iinfo(np.int64).min


def quantize(embedding: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or not finite."""
    components = F.col(embedding).cast("array<double>")
    all_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(components, lambda x: F.floor(scale * x)))


def _prepare_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    df = df.select(F.col(key).cast("bigint"), F.col("vector").cast("array<bigint>"))
    valid_df = df.filter(
        F.col(key).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize_as_parquet(
        valid_df.groupBy(key).agg(F.min("vector").alias("vector"))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with ``width`` columns, truncating or zero-padding each row."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(vectors), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.sum(scaled**2, axis=1), 0))]
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.sum(points**2, axis=1)[:, None]
        - 2 * points @ pivots.T
        + np.sum(pivots**2, axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class Sphere:
    """Index geometry: the maximum vector norm (``reach``) and the ``pivots`` in the lifted space."""

    reach: float
    pivots: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, count: int, max_norm: float, num_iterations: int = 5
    ) -> "Sphere":
        """Fit ``count`` pivots to the sample with k-means. Pivot quality affects only speed, not results."""
        points = _lift_to_unit_sphere(
            sample if len(sample) else np.zeros((1, sample.shape[1])), max_norm
        )
        pivots = points[:count].copy()
        for _ in range(num_iterations):
            assignments = _distances(points, pivots).argmin(axis=1)
            for pivot in np.unique(assignments):
                pivots[pivot] = points[assignments == pivot].mean(axis=0)
        return cls(max_norm, pivots)

    @property
    def width(self) -> int:
        """The maximum dimension of the indexed vectors."""
        return self.pivots.shape[1] - 1

    def keyed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's index key: the ``distance`` to its nearest pivot and the ``ring`` it falls in."""
        for batch in split_batches(batches, TILE_QUERIES):
            distances = _distances(
                _lift_to_unit_sphere(
                    _to_padded_matrix(batch["vector"], self.width), self.reach
                ),
                self.pivots,
            )
            distance = distances.min(axis=1)
            ring = distances.argmin(axis=1) * NUM_RINGS + np.minimum(
                distance * NUM_RINGS // 2, NUM_RINGS - 1
            ).astype(np.int64)
            yield batch.append_column("distance", pa.array(distance)).append_column(
                "ring", pa.array(ring)
            )

    def aim(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries projected onto the unit sphere, and their maximum possible scores (at distance zero)."""
        norms = np.linalg.norm(queries.astype(float), axis=1)
        if norms.max(initial=0) * self.reach >= 2**63:
            raise ValueError(
                "the vectors are too long for their inner products to fit in 64 bits"
            )
        return (
            np.pad(queries / np.maximum(norms, 1)[:, None], [(0, 0), (0, 1)]),
            norms * self.reach,
        )

    def search_tile(
        self, entries: pa.Table, queries: pa.Table, k: int, skip_own: bool
    ) -> pa.Table:
        """Return each query's top ``k`` hits in a tile, excluding scores below its ``floor`` threshold.

        Each query first searches the ring it was routed to, which raises its threshold and helps prune the others.
        """
        query_vectors = _to_padded_matrix(queries["vector"], self.width)
        routed_rings = queries["ring"].to_numpy()
        thresholds = queries["floor"].fill_null(NO_SCORE_THRESHOLD).to_numpy().copy()
        directions, max_scores = self.aim(query_vectors)
        # Doubles multiply much faster, and are exact while every partial sum stays below 2 ** 53.
        query_vectors = query_vectors.astype(
            float if max_scores.max(initial=0) < 2**52 else np.int64
        )
        search = _TileSearch(
            queries["query_id"].to_numpy(),
            query_vectors,
            max_scores,
            thresholds,
            k,
            skip_own,
        )

        entries = entries.sort_by([("ring", "ascending"), ("distance", "ascending")])
        rings = list(
            zip(
                *np.unique(
                    entries["ring"].to_numpy(), return_index=True, return_counts=True
                )
            )
        )
        for is_first_pass in (True, False):
            for ring, start, size in rings:
                if len(
                    query_rows := np.flatnonzero(
                        (routed_rings == ring) == is_first_pass
                    )
                ):
                    distances = _distances(
                        directions[query_rows], self.pivots[[ring // NUM_RINGS]]
                    )[:, 0]
                    search.widen(query_rows, distances, entries.slice(start, size))
        return search.hits()


@dataclass
class _TileSearch:
    """Per-tile search state: query ``ids``, ``vectors``, maximum scores (``peaks``) and thresholds (``floors``).

    ``best`` holds the current top-k hits, one (query index, vector id, score) column per hit.
    """

    ids: np.ndarray
    vectors: np.ndarray
    peaks: np.ndarray
    floors: np.ndarray
    k: int
    skip_own: bool
    best: np.ndarray = field(default_factory=lambda: np.empty((3, 0), np.int64))

    def widen(
        self, query_rows: np.ndarray, distances: np.ndarray, ring: pa.Table
    ) -> None:
        """Scan a sorted ring for the given queries, first outwards from their pivot ``distances``, then inwards."""
        ids = ring["vec_id"].to_numpy()
        keys = ring["distance"].to_numpy()
        candidates = _to_padded_matrix(ring["vector"], self.vectors.shape[1]).astype(
            self.vectors.dtype
        )
        starts = range(0, len(ids), ANNULUS)
        origins = (
            np.minimum(np.searchsorted(keys, distances), len(ids) - 1)
            // ANNULUS
            * ANNULUS
        )
        scan_order = [(start, origins <= start) for start in starts] + [
            (start, origins > start) for start in starts[::-1]
        ]
        for start, is_active in scan_order:
            block = slice(start, start + ANNULUS)
            upper_bounds = _score_upper_bounds(
                distances, self.peaks[query_rows], keys[block][0], keys[block][-1]
            )
            self._score(
                query_rows[is_active & (upper_bounds >= self.floors[query_rows])],
                ids[block],
                candidates[block],
            )

    def hits(self) -> pa.Table:
        """Return the current hits as a table matching ``HITS_SCHEMA``."""
        return pa.table(
            {
                "query_id": self.ids[self.best[0]],
                "vec_id": self.best[1],
                "score": self.best[2],
            }
        )

    def _score(
        self, query_rows: np.ndarray, ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        scores = self.vectors[query_rows] @ candidates.T
        has_hits = scores.max(axis=1) >= self.floors[query_rows]
        if not has_hits.any():
            return
        query_rows = query_rows[has_hits]
        scores = scores[has_hits].astype(np.int64)
        is_hit = scores >= self.floors[query_rows, None]
        if len(ids) > self.k + 1:
            is_hit &= (
                scores
                >= np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1, None]
            )
        if self.skip_own:
            is_hit &= self.ids[query_rows, None] != ids
        query_idx, vector_idx = np.nonzero(is_hit)
        self.best = _keep_top_k(
            np.hstack(
                [self.best, [query_rows[query_idx], ids[vector_idx], scores[is_hit]]]
            ),
            self.floors,
            self.k,
        )


def _score_upper_bounds(
    distances: np.ndarray, max_scores: np.ndarray, inner: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    """Return triangle-inequality score bounds for vectors between the ``inner`` and ``outer`` radii of a pivot."""
    min_distances = np.maximum(
        np.maximum(inner - distances, distances - outer) - BOUND_TOLERANCE, 0
    )
    return max_scores * (1 - min_distances**2 / 2 + BOUND_TOLERANCE)


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` (query, id, score) columns per query, and write each k-th score to ``thresholds`` in place."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    thresholds[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
    return hits[:, ranks < k]


def _vectors_per_tile(width: int) -> int:
    return min(TILE_VECTORS, TILE_COMPONENTS // max(width, 1) + 1)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of materialized, keyed vectors (``entries``) and the ``inner`` and ``outer`` radii of their ``rings``.

    Small rings are packed into one ``shard``, so a query that probes several of them is shuffled only once.
    """

    sphere: Sphere
    entries: DataFrame
    rings: pa.Table

    @classmethod
    def build(cls, vectors: DataFrame, vectors_per_pivot: int = 2048) -> "PivotIndex":
        """Build an index from rows of ``vec_id`` and integer ``vector``.

        Fits at most ``MAX_PIVOTS`` pivots, sampling ``SAMPLES_PER_PIVOT`` vectors for each. Rows with a null id,
        vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically smallest vector.
        Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.
        """
        vectors = _prepare_valid_vectors(vectors, "vec_id")
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, width, max_squared_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        num_pivots = min(count // vectors_per_pivot + 1, MAX_PIVOTS)
        sample_df = vectors.filter(
            F.pmod(
                F.xxhash64("vec_id"),
                F.lit(count // (num_pivots * SAMPLES_PER_PIVOT) + 1),
            )
            == 0
        )
        sample = (
            sample_df.orderBy(F.xxhash64("vec_id"))
            .limit(num_pivots * SAMPLES_PER_PIVOT)
            .toArrow()
        )
        sphere = Sphere.fit(
            _to_padded_matrix(sample["vector"], width or 0),
            num_pivots,
            math.sqrt(max_squared_norm or 1),
        )

        schema = "vec_id bigint, vector array<bigint>, distance double, ring bigint"
        entries = materialize_as_parquet(vectors.mapInArrow(sphere.keyed, schema))
        release(vectors)
        ring_aggs = (
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.count("*").alias("size"),
        )
        rings = collect_bounded(
            entries.groupBy("ring").agg(*ring_aggs), MAX_PIVOTS * NUM_RINGS, "rings"
        ).sort_by("ring")
        sizes = rings["size"].to_numpy()
        # A shard's last ring can overflow the target size, so keep it below a tile and small enough to use all tasks.
        shard_size = (
            min(
                _vectors_per_tile(sphere.width) * 3 // 4,
                count // get_shuffle_partitions(entries),
            )
            + 1
        )
        return cls(
            sphere,
            entries,
            rings.append_column(
                "shard", pa.array((np.cumsum(sizes) - sizes) // shard_size)
            ),
        )

    def search(self, queries: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
        """Return the top ``k`` inner products (``rank``, ``vec_id``, ``score``) per ``query_id`` and its ``vector``.

        Each query first searches the shard of its nearest ring. It is then routed only to other shards with a ring
        whose triangle-inequality bound reaches its k-th score. Neither queries nor vectors are collected to the driver.

        Ties are broken by lowest id, and a query gets fewer rows if there are fewer candidates. ``skip_own`` excludes
        the vector with the query's id. Queries are filtered, deduplicated and padded as in :meth:`build`. The result
        is empty if the index or ``queries`` is empty.
        """
        check_at_least("k", k, 1)
        queries = _prepare_valid_vectors(queries, "query_id")
        initial_queries = queries.withColumn("floor", F.lit(None).cast("bigint"))
        initial_hits = materialize_as_parquet(
            _rank_top_k(self._visit(initial_queries, k, skip_own, home=True), k)
        )
        thresholds = initial_hits.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        remaining_hits = self._visit(
            queries.join(thresholds, "query_id", "left"), k, skip_own, home=False
        )
        return _rank_top_k(initial_hits.drop("rank").unionByName(remaining_hits), k)

    def _visit(
        self, queries: DataFrame, k: int, skip_own: bool, home: bool
    ) -> DataFrame:
        """Probe each query's nearest shard if ``home`` is set, else all other shards that could meet its ``floor``."""
        sphere = self.sphere
        rings, inner, outer, shards = (
            self.rings[name].to_numpy() for name in ("ring", "inner", "outer", "shard")
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                split_batches(batches, MAX_BUFFERED_DISTANCES // len(rings))
                if len(rings)
                else ()
            ):
                directions, max_scores = sphere.aim(
                    _to_padded_matrix(batch["vector"], sphere.width)
                )
                distances = _distances(directions, sphere.pivots)[:, rings // NUM_RINGS]
                ring_costs = distances + np.maximum(
                    np.maximum(inner - distances, distances - outer), 0
                )
                probe_mask = shards == shards[ring_costs.argmin(axis=1), None]
                if not home:
                    thresholds = batch["floor"].fill_null(NO_SCORE_THRESHOLD).to_numpy()
                    probe_mask = ~probe_mask & (
                        _score_upper_bounds(
                            distances, max_scores[:, None], inner, outer
                        )
                        >= thresholds[:, None]
                    )
                rows, columns = np.array(np.nonzero(probe_mask))[
                    :, np.argsort(ring_costs[probe_mask], kind="stable")
                ]
                _, nearest = np.unique(
                    rows * (shards[-1] + 1) + shards[columns], return_index=True
                )
                routed_batch = batch.take(rows[nearest]).append_column(
                    "ring", pa.array(rings[columns[nearest]])
                )
                yield routed_batch.append_column(
                    "shard", pa.array(shards[columns[nearest]])
                )

        schema = "query_id bigint, vector array<bigint>, floor bigint, ring bigint, shard bigint"
        routed_queries = materialize_as_parquet(
            queries.mapInArrow(route_queries, schema)
        )
        ring_to_shard = np.zeros(len(sphere.pivots) * NUM_RINGS, np.int64)
        ring_to_shard[rings] = shards
        entries = self.entries.withColumn(
            "shard",
            F.get(nested_literal(ring_to_shard.tolist(), "array<bigint>"), "ring"),
        )
        tiles = cogroup_in_tiles(
            entries,
            routed_queries,
            "shard",
            _vectors_per_tile(sphere.width),
            TILE_QUERIES,
        )
        return tiles.applyInArrow(
            lambda tile_entries, tile_queries: sphere.search_tile(
                tile_entries, tile_queries, k, skip_own
            ),
            HITS_SCHEMA,
        )
