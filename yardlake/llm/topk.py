"""Exact top-k inner product search using three-phase uniform threshold (TPUT; Cao, Wang 2004).

Each vector is split into ``slices`` subvectors, so a score is the sum of one partial score per
slice. Each candidate shard holds one list of partial scores per slice and query.

1. Take the top k entries of each list. Their k-th highest total score across all shards is a safe
   cutoff, since at least k candidates reach it.
2. Send the cutoff to every shard. A candidate can only reach it if one of its partial scores is at
   least cutoff / slices, so entries below that uniform threshold can be pruned.
3. Compute the missing partial scores of the remaining candidates to get their exact totals.

The query set can scale with the table, so it is never collected on one node. Queries are
partitioned into blocks, and each task scores one block against one shard and returns a few rows
per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardlake.llm import ragged, tasks
from yardlake.operators.joins import broadcast_if_small
from yardlake.storage.scratch import stored

_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "id", "score"], pa.int64())
)
_CUTOFF_BYTES = 72
_SCORES_PER_BATCH = 1 << 19


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    slices: int = 2,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``match_id`` and ``score``.

    Vectors are integer arrays, and shorter vectors are zero-padded. Ties are broken by the smaller
    ID, and a query never matches its own ID. Rows with a null ID or vector are dropped, and both
    inputs are deduplicated. The result is empty if there are no candidates. Partial scores are
    clipped so that their sum fits in 64 bits. Each task holds about ``tile_rows`` queries and
    candidates.
    """
    spark = queries.sparkSession

    def prepare_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
        )
        return typed_df.toDF("id", "vector").dropna().distinct()

    query_df = stored(
        prepare_vectors(queries).withColumn("query", F.monotonically_increasing_id())
    )
    # Keep only the first k + 1 identical vectors; the extra one allows for an excluded self-match.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidate_df = stored(
        prepare_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    n_queries = query_df.count()
    n_blocks = max(math.ceil(n_queries / tile_rows), 1)
    n_shards = tasks.choose_partition_count(spark, candidate_df.count(), tile_rows)
    shards = _partition_and_replicate(
        candidate_df, "shard", n_shards, "block", n_blocks
    )
    tasks.prepare_session(spark)

    def rank_candidates(
        df: DataFrame, phase: Callable[[_ScoreLists], tuple]
    ) -> DataFrame:
        tiles = _partition_and_replicate(
            df, "block", n_blocks, "shard", n_shards
        ).cogroup(shards)
        entries = tiles.applyInArrow(
            lambda block, shard: _search_tile(block, shard, slices, phase),
            "query long, query_id long, id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "id")
        )
        return entries.withColumn("rank", rank).filter(F.col("rank") <= k)

    cutoffs = stored(
        rank_candidates(query_df, lambda score_lists: score_lists.heads(k))
        .filter(F.col("rank") == k)
        .selectExpr("query", "score AS cutoff", "id AS cutoff_id")
    )
    queries_with_cutoffs = query_df.join(
        broadcast_if_small(cutoffs, n_queries * _CUTOFF_BYTES), "query", "left"
    )
    top_matches = rank_candidates(
        queries_with_cutoffs, lambda score_lists: score_lists.above_cutoff(k)
    )
    return top_matches.selectExpr("query_id", "rank", "id AS match_id", "score")


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
):
    """Hash-partition rows, replicate them for each partition of the other side, and group by tile."""
    return (
        df.withColumn(
            partition_column, F.pmod(F.hash("id", "vector"), F.lit(n_partitions))
        )
        .withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        .groupBy("block", "shard")
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, slices: int, phase: Callable
) -> pa.Table:
    if not len(block) or not len(shard):
        return _ENTRY_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_slices, candidate_slices = _slice_vectors([block, shard], slices)
    batch_size = max(_SCORES_PER_BATCH // len(shard), 1)
    results = []
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        query_idx, candidate_idx, score = phase(
            _ScoreLists(
                batch,
                query_slices[:, start : start + batch_size],
                ids,
                candidate_slices,
            )
        )
        columns = [
            batch["query"].take(query_idx),
            batch["id"].take(query_idx),
            ids[candidate_idx],
            score,
        ]
        results.append(pa.table(columns, schema=_ENTRY_SCHEMA))
    return pa.concat_tables(results)


def _slice_vectors(tables: list[pa.Table], slices: int) -> list[np.ndarray]:
    """Reshape vectors to (slice, row, component), using the fastest dtype with exact products."""
    vectors = [ragged.to_values(table["vector"].combine_chunks()) for table in tables]
    width = max(
        math.ceil(np.diff(offsets).max(initial=1) / slices) for _, offsets in vectors
    )
    max_product = math.prod(
        np.abs(values.astype(float)).max(initial=1) for values, _ in vectors
    )
    matrices = []
    for values, offsets in vectors:
        matrix = np.zeros((len(offsets) - 1, slices * width), np.int64)
        matrix[np.arange(slices * width) < np.diff(offsets)[:, None]] = values
        sliced = matrix.reshape(-1, slices, width).transpose(1, 0, 2)
        matrices.append(
            sliced.astype(float if max_product * width < 2**52 else object, order="C")
        )
    return matrices


class _ScoreLists:
    """Partial score lists for a batch of queries against one candidate shard.

    Each phase returns arrays of query indices, candidate indices and total scores.
    """

    def __init__(
        self,
        queries: pa.Table,
        query_slices: np.ndarray,
        ids: np.ndarray,
        candidate_slices: np.ndarray,
    ):
        self.queries = queries
        self.asked = query_slices
        self.ids = ids
        self.known = candidate_slices
        self.slices = len(candidate_slices)
        self.limit = np.iinfo(np.int64).max // self.slices - 1
        self.is_own = queries["id"].to_numpy()[:, None] == ids

    def heads(self, k: int) -> tuple[np.ndarray, ...]:
        """Run phase 1: return the top ``k`` entries of each list with their total scores."""
        k = min(k, len(self.ids))

        def is_top_k(scores: np.ndarray) -> np.ndarray:
            top_idx = np.argpartition(
                np.where(self.is_own, self.limit + 1, -scores), k - 1
            )[:, :k]
            mask = np.zeros(scores.shape, bool)
            np.put_along_axis(mask, top_idx, True, axis=1)
            return mask

        return self._resolved(is_top_k)

    def above_cutoff(self, k: int) -> tuple[np.ndarray, ...]:
        """Run phases 2 and 3. A null cutoff means a query has fewer than ``k`` candidates overall."""
        int64_info = np.iinfo(np.int64)
        cutoff = self.queries["cutoff"].fill_null(int64_info.min + 1).to_numpy()
        wins_tie = (
            self.ids
            <= self.queries["cutoff_id"].fill_null(int64_info.max).to_numpy()[:, None]
        )
        threshold = cutoff[:, None] - wins_tie
        query_idx, candidate_idx, score = self._resolved(
            lambda scores: scores * self.slices > threshold
        )
        eligible = np.flatnonzero(score > threshold[query_idx, candidate_idx])
        order = eligible[
            np.lexsort((candidate_idx[eligible], -score[eligible], query_idx[eligible]))
        ]
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_idx[top_idx], candidate_idx[top_idx], score[top_idx]

    def _resolved(
        self, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Select entries matching ``predicate`` in any list and add their missing partial scores."""
        selected = []
        for query_slice, candidate_slice in zip(self.asked, self.known):
            scores = self._integers(query_slice @ candidate_slice.T)
            flat_idx = np.flatnonzero(predicate(scores) & ~self.is_own)
            selected.append((flat_idx, scores.ravel()[flat_idx]))
        pairs = np.unique(np.concatenate([flat_idx for flat_idx, _ in selected]))
        query_idx, candidate_idx = np.divmod(pairs, len(self.ids))
        totals = np.zeros(len(pairs), np.int64)
        for (flat_idx, scores), query_slice, candidate_slice in zip(
            selected, self.asked, self.known
        ):
            present = np.searchsorted(pairs, flat_idx)
            totals[present] += scores
            missing = np.delete(np.arange(len(pairs)), present)
            n_batches = missing.size * candidate_slice.shape[1] // _SCORES_PER_BATCH + 1
            for batch in np.array_split(missing, n_batches):
                totals[batch] += self._integers(
                    (
                        query_slice[query_idx[batch]]
                        * candidate_slice[candidate_idx[batch]]
                    ).sum(axis=1)
                )
        return query_idx, candidate_idx, totals

    def _integers(self, scores: np.ndarray) -> np.ndarray:
        if scores.dtype == object:
            scores = np.clip(scores, -self.limit, self.limit)
        return scores.astype(np.int64)
