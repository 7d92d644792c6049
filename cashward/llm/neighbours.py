"""Approximate nearest neighbour search using beam search over one pruned graph per shard."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashward.llm.arrays import RaggedArray
from cashward.llm.frames import store
from cashward.llm.pruned_graph import GraphParams, beam_search, build_graph
from cashward.llm.tasks import map_groups
from cashward.llm.vectors import (
    QUERIES_PER_BATCH,
    TopKRanking,
    ShardedIndex,
    to_padded_matrix,
    estimate_partition_count,
    filter_valid_vectors,
)

_IS_NONZERO_VECTOR = "exists(vector, x -> x != 0)"


def build_graph_index(
    df: DataFrame, shape: GraphParams = GraphParams(), shard_size: int = 4096
) -> ShardedIndex:
    """Build a graph index of ``embedding``, storing ``vector``, ``ids``, ``neighbours`` per node.

    Rows are hash-partitioned by id, so clusters of similar vectors are spread across all shards.
    Identical vectors within a shard share a node. Rows are dropped if the id is null, or the vector
    is null, empty, zero or has a null or non-finite component. For duplicate ids, the smallest
    vector is kept. Shorter vectors are zero-padded, and other columns are ignored.
    """
    vectors_df = store(filter_valid_vectors(df, _IS_NONZERO_VECTOR))
    num_shards = estimate_partition_count(vectors_df, shard_size)
    sharded_df = vectors_df.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    )
    # Shards are small but compute-heavy, so give each a partition that Spark will not coalesce.
    sharded_df = sharded_df.repartitionById(num_shards, "shard")
    schema = "shard long, node long, vector array<double>, ids array<long>, neighbours array<int>"
    nodes_df = map_groups(
        sharded_df, ["shard"], partial(_build_nodes, shape=shape), schema
    )
    return ShardedIndex(store(nodes_df), num_shards)


def nearest_neighbours(
    index: ShardedIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 64,
    queries_per_batch: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, excluding the query's own id.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (Euclidean distance in
    double precision); ties go to the smaller id. Queries are cleaned like the indexed rows, and an
    empty index or query table returns no rows. A wider ``beam`` improves recall at a higher cost.
    """
    return index.search(
        filter_valid_vectors(queries, _IS_NONZERO_VECTOR),
        lambda nodes: partial(_GraphShard(nodes).nearest, k=k, beam=max(beam, k + 1)),
        _distance_ranking(k),
        queries_per_batch,
    )


def measure_recall(
    index: ShardedIndex, queries: DataFrame, k: int = 10, beam: int = 64
) -> float | None:
    """Return recall@k against an exact search, or None if there are no true neighbours.

    The exact search compares every query with every vector, so tune ``beam`` on a small query set.
    """
    exact_df = index.search(
        filter_valid_vectors(queries, _IS_NONZERO_VECTOR),
        lambda nodes: partial(_GraphShard(nodes).truly_nearest, k=k),
        _distance_ranking(k),
    )
    truth_df = exact_df.select("query_id", "vec_id")
    joined_df = truth_df.join(
        nearest_neighbours(index, queries, k, beam), truth_df.columns, "left"
    )
    return joined_df.selectExpr("try_divide(count(rank), count(*))").first()[0]


def _distance_ranking(k: int) -> TopKRanking:
    return TopKRanking(k, {"score": "double"}, highest_first=False)


class _LocalCoordinates:
    """Centre and scale a shard's vectors so float32 preserves their differences at any scale."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._centre = np.median(vectors, axis=0)
        self._unit = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        # Clip so that the squared distances of outliers do not overflow.
        scaled = (vectors[:, : len(self._centre)] - self._centre) / self._unit
        return scaled.clip(-1e15, 1e15).astype(np.float32)


class _GraphShard:
    """In-memory graph for a single shard."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node")
        self._vectors = to_padded_matrix(nodes["vector"])
        self._ids = RaggedArray.of_lists(nodes["ids"].combine_chunks())
        self._graph = to_padded_matrix(nodes["neighbours"])
        self._frame = _LocalCoordinates(self._vectors)
        self._points = self._frame.of(self._vectors)

    def nearest(self, queries: pa.Table, k: int, beam: int) -> pa.Table:
        """Run beam search in single precision, then rerank the candidates by exact distance."""
        query_points = self._frame.of(
            to_padded_matrix(queries["vector"], self._vectors.shape[1])
        )
        beams, _ = beam_search(self._points, self._graph, query_points, beam)
        return self._best_of(queries, (nodes[nodes >= 0] for nodes in beams), k)

    def truly_nearest(self, queries: pa.Table, k: int) -> pa.Table:
        """Return each query's exact top ``k`` by brute-force search over all nodes."""
        return self._best_of(queries, repeat(np.arange(len(self._vectors))), k)

    def _best_of(
        self, queries: pa.Table, candidates: Iterable[np.ndarray], k: int
    ) -> pa.Table:
        dim = self._vectors.shape[1]
        query_vectors = to_padded_matrix(queries["vector"], dim)
        results = []
        for query_id, query, nodes in zip(
            queries["vec_id"].to_numpy(), query_vectors, candidates
        ):
            squared_dists = np.square(self._vectors[nodes] - query[:dim]).sum(axis=1)
            ids = self._ids.take(nodes)
            scores = np.sqrt(squared_dists + np.square(query[dim:]).sum()).repeat(
                ids.lengths
            )
            order = np.lexsort((ids.values, scores))
            top_k = order[ids.values[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), ids.values[top_k], scores[top_k])
            )
        return pa.table(
            [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
        )


def _build_nodes(shard: pa.Table, shape: GraphParams) -> pa.Table:
    vectors, node_idx, counts = np.unique(
        to_padded_matrix(shard["vector"]),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    ids = RaggedArray.of_lengths(
        shard["vec_id"].to_numpy()[np.argsort(node_idx)], counts
    )
    # Permute the sorted vectors with a fixed seed so that a retried task builds the same graph.
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    return pa.table(
        {
            "shard": shard["shard"][: len(order)].cast(pa.int64()),
            "node": np.arange(len(order)),
            "vector": pa.array(list(vectors)),
            "ids": ids.take(order).to_lists(),
            "neighbours": pa.array(
                list(build_graph(_LocalCoordinates(vectors).of(vectors), shape))
            ),
        }
    )
