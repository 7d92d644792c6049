"""Exact top-k inner product search with block-max pruning.

Follows Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(SIGIR 2024). Each dimension maps to two terms, itself and its negation. Each shard reorders its
vectors so that similar ones are adjacent, and each block, a contiguous range of them, stores
per-term maxima and a forward index. A query computes an upper bound per block from its weights and
those maxima, scores blocks in descending order of that bound, and stops at the first bound below
its k-th score. Pruning is effective for sparse or clustered vectors, regardless of their ids, but
not for dense uncorrelated ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashward.llm.arrays import RaggedArray
from cashward.llm.frames import store
from cashward.llm.tasks import map_groups
from cashward.llm.vectors import (
    QUERIES_PER_BATCH,
    TopKRanking,
    ShardedIndex,
    to_padded_matrix,
    estimate_partition_count,
    filter_valid_vectors,
)

_MAX_SCORE = 2**63 - 1

# Wide enough that any inner product of long vectors stays well within half the range.
_EXACT_SCORE_BYTES = 24
_EXACT_SCORE_LIMIT = 1 << 8 * _EXACT_SCORE_BYTES - 1

# Bounds are sums of doubles; this fraction of the summands' magnitudes covers the rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Number of 2-means iterations used to refine each split of a shard's vectors.
_SPLIT_ITERATIONS = 3

# Minimum fraction of rows on each side of a split, which limits the recursion depth.
_MIN_SPLIT_FRACTION = 1 / 32


def quantize(df: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` over ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components
    outside the range of a long are clamped. Duplicate ids keep the smallest vector. Other columns
    are ignored.
    """
    return filter_valid_vectors(df).selectExpr(
        "vec_id", f"transform(vector, x -> floor({scale} * x)) AS vector"
    )


def build_block_index(
    vectors: DataFrame, block_size: int = 32, shard_size: int = 8192
) -> ShardedIndex:
    """Index ``quantize`` output into blocks of ``ids``, a ``forward`` index and term ``maxima``.

    Short id ranges are hash-partitioned, so large clusters of similar vectors spread across shards.
    """
    vectors = store(vectors)
    num_shards = estimate_partition_count(vectors, shard_size)
    sharded = vectors.selectExpr(
        "*", f"pmod(xxhash64(vec_id DIV {block_size}), {num_shards}) AS shard"
    )
    schema = "shard long, ids array<long>, forward array<long>, maxima array<double>"
    blocks = map_groups(
        sharded, ["shard"], partial(_build_blocks, block_size=block_size), schema
    )
    return ShardedIndex(store(blocks), num_shards)


def top_inner_products(
    index: ShardedIndex,
    queries: DataFrame,
    k: int = 10,
    queries_per_batch: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Find up to ``k`` top-scoring vectors for each ``quantize`` query row, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. A
    score outside the range of a long is ranked by its exact value but clamped in the output.
    Shorter vectors are zero-padded. An empty index or query table returns no rows.
    """
    ranking = TopKRanking(k, {"score": "long", "exact": "binary"}, highest_first=True)
    return index.search(
        queries,
        lambda blocks: partial(BlockShard(blocks).top, k=k),
        ranking,
        queries_per_batch,
    )


class BlockShard:
    """The in-memory blocks of one shard. ``blocks_scored`` counts unpruned (query, block) pairs."""

    def __init__(self, blocks: pa.Table) -> None:
        self._ids = to_padded_matrix(blocks["ids"])
        sizes = RaggedArray.of_lists(blocks["ids"].combine_chunks()).lengths
        self._filled = np.arange(self._ids.shape[1]) < sizes[:, None]
        self._forward = to_padded_matrix(blocks["forward"]).reshape(
            *self._ids.shape, -1
        )
        self._maxima = to_padded_matrix(blocks["maxima"])
        self.blocks_scored = 0

    def top(self, queries: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` in this shard.

        Queries are processed in lockstep, each following its own block order.
        """
        query_ids = queries["vec_id"].to_numpy()
        dim = self._forward.shape[2]
        weights = to_padded_matrix(queries["vector"], dim)[:, :dim]
        terms = _to_signed_terms(weights)
        magnitudes = np.abs(terms) @ np.abs(self._maxima).T
        bounds = (
            np.maximum(terms, 0) @ self._maxima.T + _ROUNDING_TOLERANCE * magnitudes
        )
        may_overflow = magnitudes > 2.0**62
        dtype, sentinel = (
            (object, -_EXACT_SCORE_LIMIT) if may_overflow.any() else (int, -_MAX_SCORE)
        )
        best_scores = np.full((len(query_ids), k), sentinel, dtype)
        best_ids = np.zeros((len(query_ids), k), np.int64)

        active = np.arange(len(query_ids))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            ids = self._ids[blocks]
            scores = _score_blocks(
                self._forward[blocks], weights[active], may_overflow[active, blocks]
            )
            scores = scores.astype(dtype, copy=False)
            scores[~self._filled[blocks] | (ids == query_ids[active, None])] = sentinel

            has_candidate = scores.max(axis=1) >= best_scores[active, -1]
            rows = active[has_candidate]
            scores = np.hstack([best_scores[rows], scores[has_candidate]])
            ids = np.hstack([best_ids[rows], ids[has_candidate]])
            order = np.lexsort((ids, -scores))[:, :k]
            best_scores[rows] = np.take_along_axis(scores, order, axis=1)
            best_ids[rows] = np.take_along_axis(ids, order, axis=1)
        is_valid = best_scores != sentinel
        return _build_result_table(
            query_ids[is_valid.nonzero()[0]], best_ids[is_valid], best_scores[is_valid]
        )


def _build_result_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build the result table. Clamped scores get an order-preserving binary key in ``exact``."""
    exact = np.full(len(scores), None)
    for i in np.flatnonzero(np.abs(scores) >= _MAX_SCORE):
        exact[i] = (scores[i] + _EXACT_SCORE_LIMIT).to_bytes(_EXACT_SCORE_BYTES, "big")
    clamped = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    columns = [query_ids, ids, clamped, pa.array(exact, pa.binary())]
    return pa.table(columns, ["query_id", "vec_id", "score", "exact"])


def _to_signed_terms(vectors: np.ndarray) -> np.ndarray:
    """Append the negation of each dimension, so that queries need no negative weights."""
    return np.hstack([vectors, -vectors.astype(float)])


def _score_blocks(
    blocks: np.ndarray, weights: np.ndarray, may_overflow: np.ndarray
) -> np.ndarray:
    """Score each query against its block, using Python integers where int64 may overflow."""
    scores = np.einsum("qbd,qd->qb", blocks, weights)
    for query in np.flatnonzero(may_overflow):
        scores = scores.astype(object, copy=False)
        scores[query] = blocks[query].astype(object) @ weights[query].astype(object)
    return scores


def _build_blocks(shard: pa.Table, block_size: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors = to_padded_matrix(shard["vector"])
    order = _order_by_cluster(
        vectors.astype(float), np.arange(len(vectors)), block_size
    )
    shard, vectors = shard.take(order), vectors[order]
    starts = np.arange(0, len(vectors), block_size)
    offsets = np.append(starts, len(vectors))
    maxima = np.maximum.reduceat(_to_signed_terms(vectors), starts)
    return pa.table(
        {
            "shard": shard["shard"].take(starts),
            "ids": RaggedArray(shard["vec_id"].to_numpy(), offsets).to_lists(),
            "forward": RaggedArray(
                vectors.ravel(), offsets * vectors.shape[1]
            ).to_lists(),
            "maxima": pa.array(list(maxima)),
        }
    )


def _order_by_cluster(
    points: np.ndarray, indices: np.ndarray, max_size: int
) -> np.ndarray:
    """Order ``indices`` by bisecting k-means, splitting until no cluster exceeds ``max_size``."""
    if len(indices) <= max_size:
        return indices
    centred = points[indices] - points[indices].mean(axis=0)
    margins = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_SPLIT_ITERATIONS):
        if 0 < np.count_nonzero(margins > 0) < len(indices):
            centroid_a = centred[margins > 0].mean(axis=0)
            centroid_b = centred[margins <= 0].mean(axis=0)
            margins = (
                centred @ (centroid_a - centroid_b)
                - (centroid_a @ centroid_a - centroid_b @ centroid_b) / 2
            )
    min_size = max(int(_MIN_SPLIT_FRACTION * len(indices)), (max_size + 1) // 2)
    split_point = np.clip(
        np.count_nonzero(margins <= 0), min_size, len(indices) - min_size
    )
    clusters = np.split(indices[np.argsort(margins, kind="stable")], [split_point])
    return np.concatenate(
        [_order_by_cluster(points, cluster, max_size) for cluster in clusters]
    )
