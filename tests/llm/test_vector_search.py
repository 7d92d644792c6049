"""Block search matches brute force while pruning blocks; approximate graph search has high recall."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cashward.llm.block_search import (
    BlockShard,
    build_block_index,
    quantize,
    top_inner_products,
)
from cashward.llm.neighbours import (
    build_graph_index,
    measure_recall,
    nearest_neighbours,
)
from cashward.llm.pruned_graph import (
    GraphParams,
    beam_search,
    build_graph,
    robust_prune,
)
from cashward.llm.vectors import ShardedIndex
from tests.llm import brute_force
from tests.llm.corpora import frame, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (None, [1, 1]),
    (90, None),
    (91, [1, None]),
    (92, [math.nan, 1]),
    (93, [-math.inf, 1]),
]


def make_vector_df(spark, matrix: np.ndarray):
    return frame(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)


def test_block_search_matches_brute_force_with_many_ties(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (500, 4))
    matrix[::3] = matrix[0]
    vectors = quantize(make_vector_df(spark, matrix), 1)
    index = build_block_index(vectors, block_size=4, shard_size=120)
    result = top_inner_products(
        index, vectors.filter("vec_id % 7 = 0"), 10, queries_per_batch=30
    )
    expected = []
    for query_id in range(0, 500, 7):
        scores = [
            (-int(score), vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:10]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert sorted(map(tuple, result.collect())) == expected


def test_block_search_skips_blocks_from_other_topics(spark):
    topics = np.eye(20).repeat(64, axis=0)
    noise = np.random.default_rng(2).random(topics.shape) / 50
    vectors = quantize(make_vector_df(spark, topics + noise), 1024)
    shard = BlockShard(build_block_index(vectors).rows.toArrow())
    result = shard.top(vectors.filter("vec_id % 100 = 0").toArrow(), 10).to_pylist()
    assert all(row["query_id"] // 64 == row["vec_id"] // 64 for row in result)
    assert (len(result), shard.blocks_scored) == (130, 13 * 2)


def test_block_search_prunes_clusters_with_interleaved_ids(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, 32))
    matrix = np.floor(
        100 * centroids[np.arange(2000) % 20] + 10 * rng.normal(size=(2000, 32))
    )
    vectors = quantize(make_vector_df(spark, matrix), 1)
    blocks = build_block_index(vectors).rows.toArrow()
    shard = BlockShard(blocks)
    result = shard.top(vectors.filter("vec_id < 20").sort("vec_id").toArrow(), 10)
    scores = matrix[:20] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    expected = np.argsort(-scores, kind="stable")[:, :10]
    assert result["vec_id"].to_pylist() == expected.ravel().tolist()
    assert shard.blocks_scored < 20 * len(blocks) / 8


def test_block_search_is_exact_when_every_score_is_negative(spark):
    matrix = np.random.default_rng(6).integers(1, 50, (300, 3))
    index = build_block_index(quantize(make_vector_df(spark, matrix), 1), block_size=4)
    result = top_inner_products(
        index, quantize(frame(spark, [(-1, [-1, -2, -3])], VECTOR_SCHEMA), 1)
    )
    expected = np.argsort(matrix @ [1, 2, 3], kind="stable")[:10]
    assert [row.vec_id for row in result.sort("rank").collect()] == expected.tolist()


def test_block_search_handles_edge_case_rows(spark):
    rows = [
        (1, [-0.001, 1]),
        (1, [-0.001, 1]),
        (2, [1]),
        (2, [5]),
        (3, []),
        (4, [2e6, 0, 7]),
    ]
    df = frame(spark, [*rows, *INVALID_VECTORS], VECTOR_SCHEMA)
    vectors = quantize(with_conflicting_columns(df, "vector", "shard", "score"), 1024)
    result = top_inner_products(
        build_block_index(vectors), vectors.filter("vec_id = 1")
    )
    expected = [(1, 1, 3, 0), (1, 2, 2, -2 * 1024), (1, 3, 4, -2 * 2_048_000_000)]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("shard_size", [1, 100])
def test_overflowing_scores_are_ranked_exactly_and_clamped_in_output(spark, shard_size):
    rows = [
        (0, [2**40, 1]),
        (1, [2**22, 1]),
        (2, [1e30, 0]),
        (3, [-1e30, 0]),
        (4, [0, 5]),
    ]
    rows += [(5, [1e30, 1]), (6, [-1e30, 1])]
    vectors = quantize(frame(spark, rows, VECTOR_SCHEMA), 1)
    index = build_block_index(vectors, block_size=1, shard_size=shard_size)
    result = top_inner_products(index, vectors.filter("vec_id = 0"))
    int64_max = 2**63 - 1
    expected = [
        (5, int64_max),
        (2, int64_max),
        (1, 2**62 + 1),
        (4, 5),
        (6, -int64_max),
        (3, -int64_max),
    ]
    assert result.sort("rank").select("vec_id", "score").collect() == expected


def test_robust_prune_drops_occluded_edge_unless_alpha_is_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, -1]])
    assert robust_prune(points, node, candidates, GraphParams(3, alpha=1)).tolist() == [
        [1, 3, -1]
    ]
    assert robust_prune(
        points, node, candidates, GraphParams(3, alpha=1.2)
    ).tolist() == [[1, 3, 4]]


def test_beam_search_expands_few_nodes():
    points = np.random.default_rng(3).normal(size=(1500, 6)).astype(np.float32)
    graph = build_graph(points, GraphParams(degree=12, build_beam=24))
    beams, expanded = beam_search(points, graph, points[::15], 16)
    assert np.mean(beams[:, 0] == np.arange(0, 1500, 15)) >= 0.95
    assert (expanded >= 0).sum(axis=1).max() < 30


@pytest.mark.parametrize(
    "spread", [1.0, 0.01, 0.0], ids=["no crowd", "near copies", "copies"]
)
def test_graph_search_recall_is_at_least_95_percent(spark, spread, output):
    matrix = np.random.default_rng(4).normal(size=(2400, 48))
    matrix[::3] = matrix[0] + spread * matrix[::3]
    df = make_vector_df(spark, matrix + 1e6)
    build_graph_index(df, shard_size=1200).rows.write.parquet(output)
    index = ShardedIndex.of(spark.read.parquet(output))
    result = nearest_neighbours(
        index, df.filter("vec_id % 100 = 0"), queries_per_batch=15
    )

    vectors = dict(enumerate((matrix + 1e6).tolist()))
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 2400, 100)
        for _, vec_id in brute_force.nearest(vectors, query_id, 10)
    }
    assert index.rows.selectExpr("explode(ids)").distinct().count() == 2400
    assert len(
        ground_truth & set(result.select("query_id", "vec_id").collect())
    ) >= 0.95 * len(ground_truth)


def test_measure_recall_reports_misses_of_low_degree_graph(spark):
    matrix = np.random.default_rng(5).normal(size=(600, 32))
    df = make_vector_df(spark, matrix)
    vectors = dict(enumerate(matrix.tolist()))
    index = build_graph_index(df, GraphParams(degree=3))
    queries = df.filter("vec_id < 10")
    result = (
        nearest_neighbours(index, queries, beam=12)
        .select("query_id", "vec_id")
        .collect()
    )
    ground_truth = {
        (q, vec_id)
        for q in range(10)
        for _, vec_id in brute_force.nearest(vectors, q, 10)
    }
    assert (
        measure_recall(index, queries, beam=12)
        == len(ground_truth & set(result)) / 100
        < 0.9
    )


def test_graph_search_handles_edge_case_rows(spark):
    rows = [
        (1, [3, 0]),
        (1, [3, 0]),
        (5, [3, 4]),
        (4, [3, -4]),
        (2, [3]),
        (3, [3e30, 0, 0]),
    ]
    df = with_conflicting_columns(
        frame(spark, [*rows, *INVALID_VECTORS, (6, [0, 0]), (7, [])], VECTOR_SCHEMA)
    )
    result = nearest_neighbours(
        build_graph_index(df), df.filter("vec_id IN (1, 6, 91)")
    )
    expected = [(1, 1, 2, 0), (1, 2, 4, 4), (1, 3, 5, 4), (1, 4, 3, 3e30)]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_search_returns_no_rows_for_empty_input_or_self_match(spark, indexed, asked):
    vectors, queries = (
        make_vector_df(spark, np.ones((count, 2))) for count in (indexed, asked)
    )
    assert nearest_neighbours(build_graph_index(vectors), queries).collect() == []
    index = build_block_index(quantize(vectors, 1))
    assert top_inner_products(index, quantize(queries, 1)).collect() == []
