"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into ``m`` slices, each with its own list of partial scores per query.

1. Take the top ``k`` entries of each list. The ``k``-th highest score among them is the cutoff, a
   lower bound on the score of any true result.
2. Send the cutoff to all blocks. A score can only reach it if some slice reaches the uniform
   threshold ``cutoff / m``, so each list returns only those entries.
3. Compute full scores for entries whose upper bound still reaches the cutoff, and rank them.

Queries and candidates are cogrouped into tiles of bounded size. A tile holds all slices of its
vectors, so partial scores are exchanged in memory, and it emits at most ``k`` rows per query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from tickloom.llm.arrays import positions_in_runs
from tickloom.operators.frames import checkpoint_frame

_HIT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
_INT64_INFO = np.iinfo(np.int64)

# Limits the number of partial scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 2**20


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null or not finite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    slices: int = 2,
    block_components: int = 2**21,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A
    query never matches its own id, and ties are broken by the smaller ``vec_id``. Each query or
    candidate block holds about ``block_components`` vector components.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded, and scores saturate at the int64 limits. With
    fewer than ``k`` candidates all are returned, and if either input is empty, so is the result.
    """
    if min(k, slices) < 1:
        raise ValueError("k and slices must be positive")
    query_vecs = checkpoint_frame(_prepare_vectors(queries))
    candidate_vecs = checkpoint_frame(_prepare_vectors(candidates))
    dim = max(
        side.rows.agg(F.max(size("vector"))).first()[0] or 1
        for side in (query_vecs, candidate_vecs)
    )
    block_rows = max(1, block_components // dim)
    query_blocks = math.ceil(query_vecs.count / block_rows) or 1
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        math.ceil(candidate_vecs.count / block_rows), math.ceil(cores / query_blocks)
    )

    def rank_matches(
        query_df: DataFrame, mask_fn: Callable[[_PartialScores], np.ndarray]
    ) -> DataFrame:
        def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            batches = _compute_partial_scores(
                tile_queries, tile_candidates, dim, slices
            )
            return pa.Table.from_batches(
                [batch.resolve(mask_fn(batch), k) for batch in batches], _HIT_SCHEMA
            )

        left = _replicate_to_tiles(
            query_df, ("query_block", query_blocks), ("block", candidate_blocks)
        )
        right = _replicate_to_tiles(
            candidate_vecs.rows,
            ("block", candidate_blocks),
            ("query_block", query_blocks),
        )
        hits = left.cogroup(right).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    kth_hits = rank_matches(query_vecs.rows, lambda scores: scores.heads(k)).filter(
        col("rank") == k
    )
    cutoffs = checkpoint_frame(
        kth_hits.selectExpr("query_id AS vec_id", "score AS cutoff")
    )
    queries_with_cutoff = query_vecs.rows.join(cutoffs.for_join(), "vec_id", "left")
    return rank_matches(queries_with_cutoff, _PartialScores.sufficient).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(col("vector").cast("array<long>")).alias("vector")
    )


def _replicate_to_tiles(
    df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Hash rows into blocks, replicate them for each block of the other side, and group by tile."""
    hashed_df = df.withColumn(hash_axis[0], pmod(F.hash("vec_id"), lit(hash_axis[1])))
    replicated_df = hashed_df.withColumn(
        replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
    )
    return replicated_df.groupBy("query_block", "block")


@dataclass(frozen=True)
class _PartialScores:
    """Partial scores for a batch of queries in one tile, indexed ``[slice, query, candidate]``."""

    queries: pa.Table
    vec_ids: np.ndarray
    partial: np.ndarray

    def heads(self, k: int) -> np.ndarray:
        """Return a mask of each list's top ``k + 1`` entries, since one may be a self-match."""
        mask = np.zeros(self.partial.shape[1:], bool)
        pivot = max(0, len(self.vec_ids) - k - 1)
        for scores in self.partial:
            np.put_along_axis(
                mask, np.argpartition(scores, pivot)[:, pivot:], True, axis=1
            )
        return mask

    def sufficient(self) -> np.ndarray:
        """Return a mask of entries that meet the uniform threshold and may reach the cutoff."""
        cutoff = self._cutoffs()[:, None]
        threshold = -(-cutoff.astype(self.partial.dtype) // len(self.partial))
        meets_threshold = self.partial >= threshold
        upper_bound = np.where(meets_threshold, self.partial, threshold - 1).sum(axis=0)
        return meets_threshold.any(axis=0) & (upper_bound >= cutoff) | (
            cutoff == _INT64_INFO.min
        )

    def resolve(self, mask: np.ndarray, k: int) -> pa.RecordBatch:
        """Sum the partial scores selected by ``mask`` and return each query's top ``k``."""
        query_ids = self.queries["vec_id"].to_numpy()
        rows, columns = np.nonzero(mask)
        totals = self.partial[:, rows, columns].sum(axis=0)
        scores = np.clip(totals, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        ids = self.vec_ids[columns]
        order = np.flatnonzero(
            (scores >= self._cutoffs()[rows]) & (ids != query_ids[rows])
        )
        order = order[np.lexsort((ids[order], ~scores[order], rows[order]))]
        top = order[positions_in_runs(np.bincount(rows[order])) < k]
        return pa.record_batch(
            [query_ids[rows[top]], ids[top], scores[top]], _HIT_SCHEMA
        )

    def _cutoffs(self) -> np.ndarray:
        if "cutoff" not in self.queries.column_names:
            return np.full(len(self.queries), _INT64_INFO.min)
        return self.queries["cutoff"].fill_null(_INT64_INFO.min).to_numpy()


def _compute_partial_scores(
    queries: pa.Table, candidates: pa.Table, dim: int, slices: int
) -> Iterator[_PartialScores]:
    if not len(queries) or not len(candidates):
        return
    query_vecs, candidate_vecs = _to_matrix(queries["vector"], dim), _to_matrix(
        candidates["vector"], dim
    )
    max_product = math.prod(
        max(int(side.max()), -int(side.min())) for side in (query_vecs, candidate_vecs)
    )
    # Integer arithmetic in float64 is exact below 2^53; fall back to Python ints beyond that.
    dtype = np.float64 if max_product * dim < 2**52 else object
    query_vecs, candidate_vecs = (
        np.array_split(side.astype(dtype), slices, 1)
        for side in (query_vecs, candidate_vecs)
    )
    batch_size = max(1, _MAX_SCORES_PER_BATCH // (slices * len(candidates)))
    vec_ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(queries), batch_size):
        partial = [
            q[start : start + batch_size] @ c.T
            for q, c in zip(query_vecs, candidate_vecs, strict=True)
        ]
        yield _PartialScores(
            queries[start : start + batch_size], vec_ids, np.stack(partial)
        )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), dim), np.int64)
    matrix[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten()
    return matrix
