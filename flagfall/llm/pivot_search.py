"""Exact top-k inner product search over integer vectors using pivot-based pruning.

Based on Micó, Oncina and Vidal's LAESA (1994). The index stores every vector's distances to many
pivots. By the triangle inequality, the largest difference from a query's distances to the same
pivots is a lower bound on the query-vector distance. Since ``2 q.x = |q|² + |x|² - |q - x|²``, this
gives an upper bound on the score. Candidates are scored in descending order of their bounds, until
the next bound falls below the k-th best score.

Vectors are partitioned into blocks, each with its own pivots. A task processes a *tile*: a group of
blocks (a *strip*) paired with a bucket of queries (a *lane*). Each query keeps a running top-k
across blocks, which raises the pruning threshold for later blocks. Pruning depends on the data: it
removes nearly all candidates for clustered vectors, but few for random ones.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.batches import to_list_array
from flagfall.llm.corpus import deduplicate_by_id
from flagfall.workspace import materialize, choose_num_partitions

_INDEX_SCHEMA = (
    "block long, vec_id long, vector array<long>, pivot int, distances array<float>"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_INITIAL_CANDIDATES = 64
_BLOCK_PAIRS_PER_TASK = 8
_VALUES_PER_STRIP = 6 << 20
# Relative tolerance added to the bounds, well above the rounding error of float32 distances.
_ROUNDING_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` as a ``vector`` of ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of vectors, each with its distances to the pivots of its block.

    ``longest_strip`` is the maximum number of ``blocks`` that fit in a task's memory.
    """

    table: DataFrame
    blocks: int
    longest_strip: int

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, block_rows: int = 8192
    ) -> "PivotIndex":
        """Build an index from the ``vec_id`` and ``vector`` columns returned by :func:`quantize`.

        Rows are deduplicated by id, null ids are dropped, and other columns are ignored.
        """
        vectors = deduplicate_by_id(vectors.select("vec_id", "vector"), "vec_id")
        num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_blocks = math.ceil(num_rows / block_rows) or 1
        max_strip_blocks = (
            _VALUES_PER_STRIP // (block_rows * ((dim or 0) + pivots)) or 1
        )
        table = (
            vectors.withColumn("block", _hash_bucket("vec_id", num_blocks))
            .groupBy("block")
            .applyInArrow(lambda block: _with_pivots(block, pivots), _INDEX_SCHEMA)
        )
        return cls(materialize(table), num_blocks, max_strip_blocks)

    def vectors(self) -> DataFrame:
        """Return the indexed ``vec_id`` and ``vector`` columns."""
        return self.table.select("vec_id", "vector")

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = True,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` follows the same schema and id handling as the indexed rows. Ties are broken by
        the smaller id. A query returns fewer rows if there are fewer than ``k`` candidates. Shorter
        vectors are zero-padded, and scores are clamped to the int64 range.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        spark = queries.sparkSession
        queries = deduplicate_by_id(queries.select("vec_id", "vector"), "vec_id")
        num_query_blocks = math.ceil(queries.count() / block_rows) or 1

        # Doubling a tile's sides halves the replication of vectors, queries and hits, so use the
        # largest tiles that fit in memory while leaving at least one per shuffle partition.
        num_pairs = self.blocks * num_query_blocks
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tile_side = min(
            math.isqrt(num_pairs // num_partitions) or 1, self.longest_strip
        )
        num_strips = math.ceil(self.blocks / tile_side)
        num_lanes = math.ceil(num_query_blocks / tile_side)
        num_tasks = choose_num_partitions(
            spark, num_pairs, max(tile_side * tile_side, _BLOCK_PAIRS_PER_TASK)
        )

        tiled_index = self.table.withColumns(
            {"strip": F.col("block") % num_strips, "lane": _explode_buckets(num_lanes)}
        )
        tiled_queries = queries.select(
            _explode_buckets(num_strips).alias("strip"),
            _hash_bucket("vec_id", num_lanes).alias("lane"),
            F.col("vec_id").alias("query_id"),
            F.col("vector").alias("query"),
        )
        left, right = (
            df.repartition(num_tasks, "strip", "lane").groupBy("strip", "lane")
            for df in (tiled_index, tiled_queries)
        )
        hits = left.cogroup(right).applyInArrow(
            lambda strip, lane: _search_tile(strip, lane, k, skip_own_id), _HITS_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _max_dimension(*columns: pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)


def _with_pivots(block: pa.Table, pivots: int) -> pa.Table:
    """Add ``pivot`` and ``distances`` columns, selecting pivots by farthest-first traversal."""
    block = block.sort_by("vec_id")
    points = _to_matrix(block["vector"], _max_dimension(block["vector"])).astype(
        np.float64
    )
    distances = np.empty((len(points), min(pivots, len(points))), np.float32)
    pivot_ids = np.full(len(points), -1, np.int32)
    min_distances = np.full(len(points), np.inf)
    for pivot_id in range(distances.shape[1]):
        pivot_row = np.argmax(min_distances)
        distances[:, pivot_id] = np.linalg.norm(points - points[pivot_row], axis=1)
        min_distances = np.minimum(min_distances, distances[:, pivot_id])
        pivot_ids[pivot_row], min_distances[pivot_row] = pivot_id, -1
    distance_lists = to_list_array(
        distances.ravel(), np.arange(len(points) + 1) * distances.shape[1]
    )
    return block.append_column("pivot", pa.array(pivot_ids)).append_column(
        "distances", distance_lists
    )


class Hits(NamedTuple):
    """A query's running top-k results, sorted by descending score."""

    ids: np.ndarray
    scores: np.ndarray


NO_HITS = Hits(np.empty(0, np.int64), np.empty(0, np.int64))


class PivotBlock:
    """An in-memory block of the index. ``scored`` counts the inner products computed."""

    def __init__(self, rows: pa.Table, queries: np.ndarray) -> None:
        vectors = _to_matrix(rows["vector"], queries.shape[1])
        points = vectors.astype(np.float64)
        pivot_ids = rows["pivot"].to_numpy()
        self.scored = 0
        self._ids = rows["vec_id"].to_numpy()
        self._squares = (points * points).sum(axis=1)
        self._distances = np.ascontiguousarray(
            _to_matrix(rows["distances"], pivot_ids.max() + 1).T
        )
        self._pivots = points[np.argsort(pivot_ids)[-len(self._distances) :]]
        self._farthest = float(self._distances.max())

        # Use the narrowest dtype in which every partial sum of an inner product is exact.
        max_query_norm = np.linalg.norm(queries.astype(np.float64), axis=1).max()
        max_score = math.sqrt(self._squares.max()) * max_query_norm
        dtype = (
            np.float32
            if max_score < 2**23
            else np.float64 if max_score < 2**52 else object
        )
        self._vectors = vectors.astype(dtype)

    def best(
        self, query: np.ndarray, k: int, skip_id: int | None, prev_hits: Hits = NO_HITS
    ) -> Hits:
        """Merge this block's vectors, except ``skip_id``, with ``prev_hits`` into a top ``k``."""
        ids, scores = prev_hits
        batch_size = max(k, _INITIAL_CANDIDATES)
        threshold = scores[-1] if len(scores) == k else _LONG.min
        bounds = self._score_bounds(query.astype(np.float64))
        candidates = np.flatnonzero(bounds >= threshold)
        if skip_id is not None:
            candidates = candidates[self._ids[candidates] != skip_id]
        candidates = candidates[np.argsort(-bounds[candidates])]
        while len(candidates) and bounds[candidates[0]] >= threshold:
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_scores = self._scores(rows, query)
            ids = np.concatenate([ids, self._ids[rows[batch_scores >= threshold]]])
            scores = np.concatenate([scores, batch_scores[batch_scores >= threshold]])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            batch_size, threshold = 2 * batch_size, scores[-1]
        return Hits(ids, scores)

    def _score_bounds(self, query: np.ndarray) -> np.ndarray:
        pivot_dists = np.linalg.norm(self._pivots - query, axis=1).astype(np.float32)
        differences = self._distances - pivot_dists[:, None]
        min_dists = np.abs(differences, out=differences).max(axis=0).astype(np.float64)
        min_dists = np.maximum(
            min_dists
            - _ROUNDING_TOLERANCE * (self._farthest + float(pivot_dists.max())),
            0,
        )
        squared_norm_sums = (self._squares + query @ query) * (1 + _ROUNDING_TOLERANCE)
        return np.maximum((squared_norm_sums - min_dists * min_dists) / 2, _LONG.min)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.scored += len(rows)
        scores = self._vectors.take(rows, axis=0) @ query.astype(self._vectors.dtype)
        if scores.dtype == object:
            scores = scores.clip(_LONG.min, _LONG.max)
        return scores.astype(np.int64)


def _search_tile(
    strip: pa.Table, asked: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = dict.fromkeys(asked["query_id"].to_pylist(), NO_HITS)
    if len(strip) and len(asked):
        queries = _to_matrix(
            asked["query"], _max_dimension(strip["vector"], asked["query"])
        )
        for block_id in strip["block"].unique():
            block = PivotBlock(
                strip.filter(pc.equal(strip["block"], block_id)), queries
            )
            for query_id, query in zip(hits, queries):
                hits[query_id] = block.best(
                    query, k, query_id if skip_own_id else None, hits[query_id]
                )
    rows = (
        np.stack([np.full_like(top_k.ids, query_id), *top_k])
        for query_id, top_k in hits.items()
    )
    columns = np.hstack([np.empty((3, 0), np.int64), *rows])
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])
