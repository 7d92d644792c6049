"""Near-duplicate document detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then sharded
by bit blocks so that any two within the Hamming radius share a shard (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", WWW 2007). Each shard's tree is built once and joined
to its probes, using a broadcast join if the stored trees are small enough and a shuffle otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cashward.llm.arrays import RaggedArray, to_single_row_list, to_utf8_bytes
from cashward.llm.bk_trees import BKForest
from cashward.llm.frames import (
    DOCUMENT_KEY_TYPE,
    PassthroughColumns,
    document_key,
    store,
)
from cashward.llm.tasks import map_batches, map_column, map_groups
from cashward.plans.bypass import split_by_keys
from cashward.plans.frames import union_by_name
from cashward.plans.graph import connected_components
from cashward.plans.sizing import fits_broadcast
from cashward.plans.skew import lookup_join

_HASH_SEED = 42

# Shard keys use enough bits that a shard holds at most this many unrelated fingerprints.
_TARGET_TREE_SIZE = 64

# Maximum resharding rounds for oversized shards. Each round replicates their rows once per block.
_MAX_REFINEMENTS = 2

_BIT_MASKS = [*(1 << bit_index for bit_index in range(63)), -(1 << 63)]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace after lowercasing A to Z. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                _majority_bits(text or b"", shingle_words)
                for text in to_utf8_bytes(texts)
            ]
        )
        return pa.array(np.packbits(bits).view("<i8"))

    return map_column(text, compute_simhashes, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    forest_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest id. ``forest_size`` bounds the data held by a task and does not
    affect the result.

    Null and empty texts share fingerprint 0, and long texts are not truncated. Duplicate rows and
    ids each produce an output row. Rows with a null id are linked normally; a component containing
    only such rows has a null id. Other columns are ignored. Empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, forest_size
    )
    return lookup_join(
        fingerprints, representatives, ["fingerprint"], "key"
    ).selectExpr("key.doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    forest_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group in ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    text and then of the other columns. Most retained rows are never shuffled.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    fingerprints = _compute_fingerprints(passthrough.rows, shingle_words)
    duplicate_keys = _find_duplicate_keys(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance, forest_size),
    )
    tiebreak_cols = [
        F.col(name).cast("string")
        for name in passthrough.rows.columns
        if name != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(*tiebreak_cols))
    )
    # Cast to the stored key's nullable type so that the window and the join share one shuffle.
    keyed = passthrough.rows.withColumn("key", document_key().cast(DOCUMENT_KEY_TYPE))
    candidates, unique_rows = split_by_keys(keyed, duplicate_keys, ["key"])
    deduplicated = candidates.withColumn("copy", row_number).filter("copy = 1")
    retained = deduplicated.join(duplicate_keys.filter("NOT leads"), "key", "left_anti")
    return passthrough.restore(union_by_name(retained, unique_rows))


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, forest_size: int
) -> DataFrame:
    """Return edges (``one``, ``other``) with the connectivity of all pairs within ``max_distance``.

    ``distinct_fingerprints`` must be materialized and unique on ``fingerprint``. Each forest is
    probed by its own members and by the members of any later parts of the same bucket.
    """
    num_fingerprints = distinct_fingerprints.count()
    masks = build_shard_masks(num_fingerprints, max_distance)
    members = distinct_fingerprints.select(
        "fingerprint", F.explode(_long_array_literal(masks)).alias("mask")
    )
    partitioned = partition_into_forests(
        members, num_fingerprints * len(masks), masks, max_distance, forest_size
    )
    forest_fields = ", ".join(f"{name} array<long>" for name in BKForest._fields)
    schema = f"bucket long, part long, {forest_fields}"
    forests = store(map_groups(partitioned, ["bucket", "part"], _build_forest, schema))

    probes = forests.selectExpr(
        "bucket",
        "explode(sequence(0L, part)) AS part",
        "shards AS probe_shards",
        "fingerprints AS probes",
    )
    build_side = F.broadcast(forests) if fits_broadcast(forests) else forests
    probe_forest_pairs = probes.join(build_side, ["bucket", "part"])
    search = partial(_find_spanning_links, radius=max_distance)
    return map_batches(probe_forest_pairs, search, "one long, other long").distinct()


def partition_into_forests(
    members: DataFrame,
    row_count: int,
    masks: list[int],
    max_distance: int,
    forest_size: int,
    remaining_refinements: int = _MAX_REFINEMENTS,
) -> DataFrame:
    """Assign a ``shard``, ``bucket`` and ``part`` to each (``fingerprint``, ``mask``) row.

    Small shards share a bucket. Shards in an oversized bucket are resharded on additional bits,
    which handles the skew from pages with the same boilerplate. Buckets that are still oversized
    are split into parts.
    """
    num_buckets = max(1, 2 * row_count // forest_size)
    bucketed = members.selectExpr(
        "*",
        "xxhash64(mask, fingerprint & mask) AS shard",
        f"xxhash64({remaining_refinements}, pmod(shard, {num_buckets})) AS bucket",
    )
    oversized_buckets = store(
        bucketed.groupBy("bucket").count().filter(F.col("count") > forest_size)
    )
    num_parts_sql = f"coalesce(ceil(count / {forest_size}), 1)"
    with_counts = lookup_join(
        bucketed, oversized_buckets, ["bucket"], "fingerprint", "left"
    )
    partitioned = with_counts.selectExpr(
        "*", f"pmod(xxhash64(fingerprint), {num_parts_sql}) AS part"
    )
    num_rows_to_reshard = (
        remaining_refinements and oversized_buckets.agg(F.sum("count")).first()[0]
    )
    if not num_rows_to_reshard:
        return partitioned

    extended_masks = {mask: _extend_mask(mask, max_distance) for mask in masks}
    mask_lookup = F.map_from_arrays(
        _long_array_literal(list(extended_masks)),
        F.array(*map(_long_array_literal, extended_masks.values())),
    )
    resharded = partitioned.filter("count IS NOT NULL").select(
        "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
    )
    refined = partition_into_forests(
        store(resharded),
        num_rows_to_reshard * (max_distance + 1),
        [mask for extensions in extended_masks.values() for mask in extensions],
        max_distance,
        forest_size,
        remaining_refinements - 1,
    )
    return partitioned.filter("count IS NULL").unionByName(refined)


def build_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks (signed longs) such that any two near-duplicates match under at least one.

    The bits are split into blocks, of which up to ``max_distance`` may differ, with one mask per
    combination of matching blocks. Larger inputs use more blocks to keep shards small.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be between 0 and 31 bits.")
    required_bits = math.log2(max(num_fingerprints, 1) / _TARGET_TREE_SIZE)
    num_matching_blocks = next(
        (n for n in (1, 2, 3) if 64 * n / (n + max_distance) >= required_bits), 4
    )
    blocks = _split_mask(-1, num_matching_blocks + max_distance)
    return [
        sum(combination) for combination in combinations(blocks, num_matching_blocks)
    ]


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of ``mask`` such that near-duplicates still match under at least one."""
    return [mask | block for block in _split_mask(~mask, max_distance + 1)]


def _split_mask(mask: int, num_blocks: int) -> list[int]:
    """Distribute the set bits of a signed long round-robin across ``num_blocks`` masks."""
    bits = [bit for bit in _BIT_MASKS if mask & bit]
    return [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return bit_counts > len(hashes) // 2


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(F.col("text"), shingle_words)
    return store(docs.select(document_key().alias("key"), simhash.alias("fingerprint")))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, forest_size: int
) -> DataFrame:
    """Return each ``fingerprint`` with its smallest key (``first``) and its group's (``leader``)."""
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = store(link_fingerprints(distinct_fingerprints, max_distance, forest_size))
    components = connected_components(edges, []).withColumnRenamed(
        "node", "fingerprint"
    )
    with_component = store(distinct_fingerprints.join(components, "fingerprint"))
    representatives = with_component.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    with_representative = lookup_join(
        with_component.drop("first"), representatives, ["component"], "fingerprint"
    )
    return distinct_fingerprints.join(
        with_representative, "fingerprint", "left"
    ).selectExpr("fingerprint", "first", "coalesce(leader, first) AS leader")


def _find_duplicate_keys(
    fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each ``key`` that has rows to drop.

    ``leads`` marks group representatives, which keep one row. Other keys have all rows dropped.
    """
    return store(
        union_by_name(
            fingerprints.selectExpr("key", "1 AS copies", "false AS leads"),
            representatives.filter("first = leader").selectExpr(
                "leader AS key", "true AS leads"
            ),
        )
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"), F.bool_or("leads").alias("leads"))
        .filter("copies > 1 OR NOT leads")
    )


def _build_forest(members: pa.Table) -> pa.Table:
    forest = BKForest.grow(
        members["shard"].to_numpy(), members["fingerprint"].to_numpy()
    )
    forest_columns = {
        name: to_single_row_list(array) for name, array in forest._asdict().items()
    }
    return pa.table(
        {"bucket": members["bucket"][:1], "part": members["part"][:1], **forest_columns}
    )


def _find_spanning_links(
    meetings: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    """Search a batch of forests, linking each fingerprint only to the smallest in its component."""
    forest_columns = [RaggedArray.of_lists(meetings[name]) for name in BKForest._fields]
    shards, probes = (
        RaggedArray.of_lists(meetings[name]) for name in ("probe_shards", "probes")
    )
    nodes = np.union1d(meetings["fingerprints"].flatten(), probes.values)
    roots = np.arange(len(nodes))
    for row in range(len(meetings)):
        forest = BKForest(*(column[row] for column in forest_columns))
        for probe, match in forest.search(shards[row], probes[row], radius):
            _union_sets(
                roots, np.searchsorted(nodes, probe), np.searchsorted(nodes, match)
            )
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"one": nodes[roots[is_non_root]], "other": nodes[is_non_root]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths to the smallest element of each set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
