"""BK-tree radius search is exact, and near-duplicate groups match an all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from cashward.llm import bk_trees
from cashward.llm.bk_trees import BKForest
from cashward.llm.frames import store
from cashward.llm.simhash import (
    partition_into_forests,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    build_shard_masks,
)
from cashward.plans.graph import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def flip_random_bits(value: int, bits: int, rng: Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), bits))


def to_signed_array(values) -> np.ndarray:
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def crowd() -> set[int]:
    """Return a dense fingerprint cluster (about a third of the set), a long chain and random values."""
    rng = Random(5)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 3, 3, 3, 4]), rng))
    cluster = {flip_random_bits(2**64 - 1, rng.randint(0, 4), rng) for _ in range(300)}
    return {*chain, *cluster, *(rng.getrandbits(64) for _ in range(300))}


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_search_returns_exactly_the_same_shard_nodes_within_radius(crowd, radius):
    fingerprints = to_signed_array(crowd)[::3]
    batches = BKForest.grow(fingerprints % 2, fingerprints).search(
        fingerprints % 3, fingerprints, radius
    )
    expected = [
        (probe, node)
        for probe in fingerprints.tolist()
        for node in fingerprints.tolist()
        if probe % 3 == node % 2 and ((probe ^ node) % 2**64).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(expected)


def test_search_prunes_most_of_the_tree(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    forest = BKForest.grow(fingerprints * 0, fingerprints)
    visit_counts = []
    hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees, "hamming", lambda a, b: visit_counts.append(len(a)) or hamming(a, b)
    )
    list(forest.search(fingerprints[:100] * 0, fingerprints[:100], 3))
    assert sum(visit_counts) < 0.3 * 100 * 4000


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_near_duplicate_fingerprints_share_a_shard_at_any_corpus_size(count, tables):
    masks = build_shard_masks(count, 3)
    rng = Random(count)
    differences = [flip_random_bits(0, 3, rng) for _ in range(2000)]
    assert len(masks) == tables
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


def test_splitting_shards_preserves_components_with_few_links(spark_at_scale, crowd):
    fingerprints_df = store(
        frame(
            spark_at_scale,
            list(zip(to_signed_array(crowd).tolist())),
            "fingerprint long",
        )
    )
    links = store(link_fingerprints(fingerprints_df, 3, forest_size=64))
    groups = defaultdict(set)
    for node, component in (
        connected_components(links, []).select("node", "component").collect()
    ):
        groups[component].add(node % 2**64)
    expected = {
        group for group in brute_force.components(crowd, 3).values() if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected
    assert links.count() < 3 * len(crowd)


def test_unrelated_fingerprints_sharing_a_block_avoid_all_pairs_comparison(spark):
    masks = build_shard_masks(4000, 3)
    members = spark.range(4000).selectExpr(
        f"xxhash64(id) | {masks[0]} AS fingerprint", f"{masks[0]} AS mask"
    )
    partitioned = partition_into_forests(
        members, 4000, masks, 3, forest_size=128
    ).collect()
    assert {row.part for row in partitioned} == {0}
    assert max(Counter(row.bucket for row in partitioned).values()) <= 128


@pytest.fixture(scope="module")
def odd_docs() -> list[brute_force.Doc]:
    long_text = generate_text(70_000, "long")
    return [
        (9, None),
        (8, ""),
        (10, " \n"),
        (1, "Two WORDS"),
        (2, "two\twords"),
        (3, "Ünly A to Z is folded"),
        (3, "ünly a to z is folded"),
        (4, "even split of votes"),
        (4, "even split of votes"),
        (6, long_text),
        (5, f"{long_text} and a little more"),
        (None, long_text),
        (None, "nobody names this"),
    ]


def test_groups_edge_case_rows(spark, odd_docs):
    groups = near_duplicate_groups(
        with_conflicting_columns(frame(spark, odd_docs))
    ).collect()
    canonical_ids = [8, 8, 8, 1, 1, 3, 3, 4, 4, 5, 5, 5, None]
    assert Counter(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in groups
    ) == Counter(
        (doc_id, brute_force.simhash(text), canonical_id)
        for (doc_id, text), canonical_id in zip(odd_docs, canonical_ids, strict=True)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(either_plan, odd_docs):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(either_plan, odd_docs))
    ).collect()
    expected = [odd_docs[i] for i in (1, 3, 5, 6, 7, 10, 12)]
    assert Counter(row[:2] for row in deduplicated) == Counter(expected)
    assert preserves_conflicting_columns(deduplicated)


def test_drop_near_duplicates_shuffles_text_column_once(
    spark_at_scale, odd_docs, capsys
):
    drop_near_duplicates(store(frame(spark_at_scale, odd_docs[:9]))).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []
