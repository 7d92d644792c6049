"""Label propagation reduces the edge cut and keeps shards balanced, even if a group exceeds one shard."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashward.llm import sharding
from cashward.llm.sharding import (
    assign_shards,
    build_group_links,
    compute_move_quotas,
    write_shards,
)
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SIZES = "doc_id long, size long"
LINKS = "one long, other long"


def get_shard_loads(rows) -> list[int]:
    totals = Counter()
    for row in rows:
        totals[row.shard] += max(row.size or 1, 1)
    return list(totals.values())


def has_contiguous_slots(rows) -> bool:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return sorted((row.shard, row.slot) for row in rows) == expected


def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(spark):
    rng = Random(1)
    ids = rng.sample(range(10_000), 400)
    communities = [ids[start::16] for start in range(16)]
    links = [
        tuple(rng.sample(members, 2)) for members in communities for _ in range(120)
    ]
    docs = frame(spark, [(doc_id, 10) for doc_id in ids], SIZES)

    def compute_edge_cut(passes: int) -> int:
        rows = assign_shards(
            docs, frame(spark, links, LINKS), 4, passes, slack=0.05
        ).collect()
        assert max(
            get_shard_loads(rows)
        ) <= 1000 * 1.05 + 4 * 10 and has_contiguous_slots(rows)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in links)

    assert compute_edge_cut(4) < 0.7 * compute_edge_cut(0)


def test_two_cliques_yield_minimum_bisection(spark):
    cliques = [(0, 3, 5, 6, 9), (1, 2, 4, 7, 8)]
    links = [link for clique in cliques for link in combinations(clique, 2)] + [
        (0, 2),
        (0, 4),
    ]
    docs = frame(spark, [(doc_id, 1) for doc_id in range(10)], SIZES)

    def compute_edge_cut(partition) -> int:
        return sum((src in partition) != (dst in partition) for src, dst in links)

    rows = assign_shards(docs, frame(spark, links, LINKS), 2, slack=0.2).collect()
    shard_docs = {row.doc_id for row in rows if row.shard}
    assert (len(shard_docs), compute_edge_cut(shard_docs)) == (
        5,
        min(map(compute_edge_cut, combinations(range(10), 5))),
    )


def test_incremental_vote_update_matches_full_recount(spark, monkeypatch):
    rng = Random(2)
    links = [tuple(rng.sample(range(120), 2)) for _ in range(150)]
    neighbours = {doc_id: set() for doc_id in range(120)}
    for src, dst in links:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    original_revised = sharding._revised
    matches_per_pass = []

    def spy_revised(candidate_moves, labels, *args):
        result = original_revised(candidate_moves, labels, *args)
        shard_by_doc = {row.doc_id: row.shard for row in labels.collect()}
        votes = {
            doc_id: Counter(map(shard_by_doc.get, neighbours[doc_id]))
            for doc_id in shard_by_doc
        }
        gains = {
            doc_id: max(counts.values()) - counts[shard_by_doc[doc_id]]
            for doc_id, counts in votes.items()
        }
        actual = result.selectExpr(
            "doc_id", "greatest(smaller.votes, larger.votes) - at_home"
        )
        matches_per_pass.append(
            sorted(actual.collect())
            == sorted(item for item in gains.items() if item[1])
        )
        return result

    monkeypatch.setattr(sharding, "_revised", spy_revised)
    docs = frame(spark, [(doc_id, 1) for doc_id in neighbours], SIZES)
    assign_shards(docs, frame(spark, links, LINKS), 4, max_passes=3)
    assert matches_per_pass == [True] * 3


def test_tie_keeps_document_in_current_shard(spark):
    docs = frame(spark, [(doc_id, 1) for doc_id in range(8)], SIZES)
    cliques = [*combinations(range(3), 2), *combinations(range(3, 7), 2)]
    links = frame(spark, [*cliques, (7, 0), (7, 3)], LINKS)
    initial_df, final_df = (
        assign_shards(docs, links, 2, passes, slack=1) for passes in (0, 2)
    )
    assert sorted(initial_df.collect()) == sorted(final_df.collect())


def test_skewed_group_is_split_and_small_groups_stay_colocated(spark_at_scale):
    rows = [
        (doc_id, 5, -1 if doc_id % 3 == 0 else doc_id // 3) for doc_id in range(300)
    ]
    rows += [
        (doc_id, 5, -1 if doc_id % 3 == 0 else None) for doc_id in range(300, 1200)
    ]
    docs = frame(spark_at_scale, rows, f"{SIZES}, label long")
    assignments = assign_shards(
        docs, build_group_links(docs, F.col("label")), 8
    ).collect()
    assert max(get_shard_loads(assignments)) - min(get_shard_loads(assignments)) <= 10
    shards_per_label = Counter(
        label for label, _ in {(row.label, row.shard) for row in assignments}
    )
    assert all(shards_per_label[label] == 1 for label in range(100))
    assert (
        max(Counter(row.shard for row in assignments if row.label == -1).values()) > 100
    )


def test_handles_edge_case_rows_and_links(spark, output):
    rows = [
        (1, None),
        (2, -4),
        (3, 10**12),
        (4, 7),
        (4, 7),
        (4, 9),
        (None, 3),
        (None, 3),
        (5, 0),
    ]
    links = [(1, 1), (None, 2), (2, 99), (4, 5), (5, 4), (4, 5)]
    docs = with_conflicting_columns(frame(spark, rows, SIZES), "shard", "SLOT")
    assignments_df = assign_shards(docs, frame(spark, links, LINKS), 3)
    result = assignments_df.collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(rows)
    assert has_contiguous_slots(result) and preserves_conflicting_columns(result)
    assert len({row.shard for row in result if row.doc_id in (4, 5)}) == 1

    write_shards(frame(spark, [(1, "one"), (3, "three")]), assignments_df, output)
    written = spark.read.parquet(output).select("doc_id", "shard").collect()
    assert sorted(written) == sorted(
        (r.doc_id, r.shard) for r in result if r.doc_id in (1, 3)
    )


def test_move_quotas_never_exceed_spare_capacity():
    rng = np.random.default_rng(1)
    for _ in range(50):
        demand = rng.integers(0, 1000, (5, 5)) * (1 - np.eye(5, dtype=int))
        spare_capacity = rng.integers(0, 300, 5)
        quotas = compute_move_quotas(demand, spare_capacity)
        assert (quotas <= demand).all() and (
            quotas >= np.minimum(demand, demand.T)
        ).all()
        assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= spare_capacity).all()


def test_handles_empty_input(spark):
    assert (
        assign_shards(frame(spark, [], SIZES), frame(spark, [], LINKS), 1).collect()
        == []
    )


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(frame(spark, [], SIZES), frame(spark, [], LINKS), 0)
