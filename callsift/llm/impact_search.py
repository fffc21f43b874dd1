"""Exact top-k inner product search using an impact-ordered index and score-at-a-time evaluation.

Candidates are hash-partitioned into index shards of a few thousand rows, and each shard is searched by blocks of
queries. Within a shard, a segment lists the rows that share a dimension and a quantised value. A query processes
segments in descending impact order until the score bounds leave only a few possible top-k rows, which are then
rescored exactly (based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", 2006).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.values import is_finite
from callsift.llm.arrays import concat_ranges
from callsift.session import get_shuffle_partitions
from callsift.sources.scratch import materialize

_IMPACT_LEVELS = 63
# Maximum pruning passes per query, and the shortlist size (as a multiple of k) at which pruning stops early.
_PROOF_ATTEMPTS = 8
_RESCORE_FACTOR = 16
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, clamped to int64. Null and non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"), lambda x: F.when(is_finite(x), F.floor(x * scale))
    )


class ImpactIndex:
    """The posting segments of one shard. ``ids`` must be sorted ascending, as ties are broken by row position."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.peak = np.abs(vectors, dtype=float).max(initial=0)
        step = max(np.ceil(self.peak / _IMPACT_LEVELS), 1.0)
        levels = np.rint(vectors / step).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        segment_keys = dimensions * (2 * _IMPACT_LEVELS + 1) + levels[rows, dimensions]
        order = np.argsort(segment_keys, kind="stable")
        self.postings = rows[order]
        _, self.starts, self.sizes = np.unique(
            segment_keys[order], return_index=True, return_counts=True
        )
        self.dimensions = dimensions[order[self.starts]]
        self.values = levels[self.postings[self.starts], self.dimensions] * step
        self.posted = np.count_nonzero(levels, axis=1)
        # Per-row quantisation error, plus a margin for floating-point summation error.
        self.loss = np.linalg.norm(
            vectors - levels * step, axis=1
        ) + 1e-9 * np.linalg.norm(vectors, axis=1)

    def exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.peak * np.abs(query, dtype=float).sum() < _HIGHEST / 2:
            return self.vectors[rows] @ query
        return (
            (self.vectors[rows].astype(object) @ query.astype(object))
            .clip(_LOWEST, _HIGHEST)
            .astype(np.int64)
        )

    def possible_members(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Prune ``candidates`` that cannot reach the top k. Return the rest and the number of postings processed."""
        if len(candidates) <= k:
            return candidates, 0
        impacts = query[self.dimensions] * self.values
        impact_order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        scores = np.zeros(len(self.ids))
        remaining_postings = self.posted.copy()
        error_bounds = np.linalg.norm(query) * self.loss
        num_processed = 0
        for segments in filter(len, np.array_split(impact_order, _PROOF_ATTEMPTS)):
            sizes = self.sizes[segments]
            rows = self.postings.take(concat_ranges(self.starts[segments], sizes))
            scores += np.bincount(rows, impacts[segments].repeat(sizes), len(scores))
            remaining_postings -= np.bincount(rows, minlength=len(scores))
            num_processed += len(rows)

            # The last impact bounds all remaining ones, and the minimum of any k exact scores is a safe threshold.
            upper_bounds = np.maximum(
                scores + remaining_postings * abs(impacts[segments[-1]]) + error_bounds,
                _LOWEST,
            )
            top_rows = candidates[np.argpartition(scores[candidates], -k)[-k:]]
            candidates = candidates[
                upper_bounds[candidates] >= self.exact_scores(top_rows, query).min()
            ]
            if len(candidates) <= _RESCORE_FACTOR * k:
                break
        return candidates, num_processed

    def search(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return the shard's top k hits as rows of (query id, candidate id, exact score)."""
        shortlist, _ = self.possible_members(
            query, np.flatnonzero(self.ids != query_id), k
        )
        scores = self.exact_scores(shortlist, query)
        top_k = np.lexsort((-shortlist, scores))[::-1][:k]
        return np.column_stack(
            [np.full(len(top_k), query_id), self.ids[shortlist[top_k]], scores[top_k]]
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    candidates = candidates.sort_by("vec_id")
    index = ImpactIndex(
        candidates["vec_id"].to_numpy(), _to_matrix(candidates["vector"], width)
    )
    query_rows = zip(queries["vec_id"].to_numpy(), _to_matrix(queries["vector"], width))
    hits = np.concatenate(
        [index.search(query_id, query, k) for query_id, query in query_rows]
    )
    return pa.table(list(hits.T), schema=_HITS_SCHEMA)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 4096,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and integer ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; see ``quantize_vector``. A query never matches its own id.
    Ties are broken by the smaller id, and if there are fewer than ``k`` candidates, all are returned. Each task holds
    about ``shard_rows`` candidates and ``block_rows`` queries.

    Rows with a null id, vector or component are dropped. Scores are clamped to the int64 range, and shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the smallest vector. If either input is empty, the result
    is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = max(math.ceil(candidates.count() / shard_rows), 1)
    # Each (block, shard) group is small but compute-heavy, so Spark must not coalesce these partitions by size.
    num_partitions = min(
        2 * num_blocks * num_shards, 8 * get_shuffle_partitions(queries.sparkSession)
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "block", "shard")

    query_groups = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = bucket_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
