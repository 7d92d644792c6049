"""Assign documents to evenly sized shards, co-locating linked ones by balanced label propagation.

Follows Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs"
(WSDM 2013). A join counts each document's neighbours per shard. In each pass, documents request a
move to the shard with most of their neighbours, quotas for each shard pair admit the highest-gain
moves, and counts are recomputed for the moved documents and their neighbours. Unlinked documents
do not affect the edge cut, so they are assigned last to balance shard sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashward.functions.expressions import named_columns
from cashward.llm.frames import PassthroughColumns, store, with_offsets
from cashward.plans.scratch import persist_for_reuse
from cashward.plans.skew import lookup_join

# Capped because the shard-by-shard quota matrix is collected to the driver and broadcast.
MAX_SHARDS = 1024


def assign_shards(
    docs_df: DataFrame,
    links_df: DataFrame,
    shards: int,
    max_passes: int = 12,
    slack: float = 0.0,
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, contiguous from 0 per shard in ``doc_id`` order.

    ``docs_df`` needs ``doc_id`` and ``size``. Its other columns pass through several shuffles, so
    drop the text first. ``links_df`` has two id columns, ``one`` and ``other``. Shard capacity is
    an equal share of the total size times ``1 + slack``. It is exceeded by less than one document
    per shard, and linked groups larger than the capacity are split.

    Sizes that are null or below 1 count as 1. Every row gets a slot. Rows with a null id are
    treated as unlinked, and rows with a duplicate id move together if that id has links. Null,
    dangling and duplicate links and self-loops are ignored. On a tie, a document stays in its
    current shard. Existing ``shard`` and ``slot`` columns are replaced, and empty input returns an
    empty result.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}.")
    passthrough = PassthroughColumns(docs_df, "doc_id", "size")
    rows = passthrough.rows.withColumn(
        "weight", F.greatest(F.col("size").cast("long"), F.lit(1))
    )
    total = _total_weight(rows)
    edges = store(
        links_df.filter("one != other")
        .selectExpr("stack(2, one, other, other, one) AS (doc_id, neighbour)")
        .distinct()
    )
    labels = _initialize_labels(rows, edges, shards)
    labels, loads = _propagate_labels(
        labels, edges, shards, total / shards * (1 + slack), max_passes
    )

    labelled_df = store(
        lookup_join(rows, labels.drop("weight"), ["doc_id"], "weight", "left")
    )
    unlinked_df = _assign_by_capacity(
        labelled_df.filter("shard IS NULL"),
        [F.xxhash64("doc_id"), F.col("weight")],
        _compute_balancing_capacity(loads, total),
    )
    assigned_df = labelled_df.filter("shard IS NOT NULL").unionByName(unlinked_df)
    numbered_df = with_offsets(
        assigned_df, F.lit(1), [F.asc_nulls_last("doc_id"), "weight"], ["shard"]
    )
    return passthrough.restore(
        numbered_df.withColumnRenamed("offset", "slot"), "shard", "slot"
    )


def build_group_links(docs_df: DataFrame, group_key: Column) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same non-null ``group_key``."""
    members_df = docs_df.select("doc_id", group_key.alias("label"))
    # Materialize first: joining directly on the aggregation would reuse its partitioning and
    # prevent skewed join partitions from being split.
    representatives_df = store(
        members_df.groupBy("label")
        .agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("last"))
        .filter("one < last")
    )
    linked_df = lookup_join(members_df, representatives_df, ["label"], "doc_id")
    return linked_df.filter("doc_id != one").selectExpr("one", "doc_id AS other")


def write_shards(docs_df: DataFrame, assignments_df: DataFrame, path: str) -> None:
    """Write full documents as Parquet, partitioned by shard and sorted by slot.

    Document ids must be unique, and ``path`` must not already exist.
    """
    (
        docs_df.drop("shard", "slot")
        .join(assignments_df.select("doc_id", "shard", "slot"), "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def compute_move_quotas(demand: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Compute the weight allowed to move from each source shard (row) to each target (column).

    Moves in opposite directions cancel out and need no capacity. A shard's free capacity is split
    proportionally across the remaining inbound demand. For a shard over capacity, inbound swaps
    are reduced by the excess.
    """
    swap_demand = np.minimum(demand, demand.T)
    net_demand = demand - swap_demand
    swap_ratio = np.clip(
        1 + free_capacity / np.maximum(swap_demand.sum(axis=0), 1), 0, 1
    )
    net_ratio = np.clip(free_capacity / np.maximum(net_demand.sum(axis=0), 1), 0, 1)
    return (swap_demand * swap_ratio + net_demand * net_ratio).astype(np.int64)


def _initialize_labels(rows: DataFrame, edges: DataFrame, shards: int) -> DataFrame:
    """Distribute linked documents evenly, grouped by the smallest id in their neighbourhood."""
    anchors_df = edges.groupBy("doc_id").agg(
        F.min(F.least("doc_id", "neighbour")).alias("anchor")
    )
    weights_df = rows.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    linked_df = store(weights_df.join(anchors_df, "doc_id"))
    capacities = np.full(shards, _total_weight(linked_df) / shards)
    return store(
        _assign_by_capacity(
            linked_df, [F.xxhash64("anchor"), F.col("doc_id")], capacities
        ).drop("anchor")
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, shards: int, capacity: float, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the final labels and shard loads.

    Stops after ``max_passes``, or once two consecutive passes (one per direction) make no moves.
    """
    candidates_df = store(_find_candidate_moves(labels, edges))
    loads = _compute_shard_loads(labels, shards)
    idle_passes = 0
    for pass_idx in range(max_passes):
        moves = _select_moves_within_quota(
            _requests(candidates_df, follow_smaller=pass_idx % 2 == 0), capacity - loads
        )
        if moves.isEmpty():
            idle_passes += 1
            if idle_passes == 2:
                break
            continue
        joined_df = labels.join(moves, "doc_id", "left")
        labels = store(
            joined_df.selectExpr("doc_id", "weight", "coalesce(target, shard) AS shard")
        )
        candidates_df = store(_revised(candidates_df, labels, edges, moves))
        loads = _compute_shard_loads(labels, shards)
        idle_passes = 0
    return labels, loads


def _find_candidate_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Find documents with more neighbours in another shard than in their own (``at_home``).

    ``smaller`` and ``larger`` hold the best target among the shards that contain a neighbour with
    a smaller or larger id, respectively.
    """
    targets_df = labels.selectExpr("doc_id AS neighbour", "shard AS target")
    votes_df = (
        lookup_join(edges, targets_df, ["neighbour"], "doc_id")
        .groupBy("doc_id", "target")
        .agg(
            *named_columns(
                votes="count(*)", first="min(neighbour)", last="max(neighbour)"
            )
        )
    )
    return (
        votes_df.join(labels, "doc_id")
        .groupBy("doc_id", "weight", "shard")
        .agg(
            F.expr("max(if(target = shard, votes, 0))").alias("at_home"),
            F.expr("max(struct(votes, target)) FILTER (WHERE first < doc_id)").alias(
                "smaller"
            ),
            F.expr("max(struct(votes, target)) FILTER (WHERE last > doc_id)").alias(
                "larger"
            ),
        )
        .filter("greatest(smaller.votes, larger.votes) > at_home")
    )


def _revised(
    wishes: DataFrame, labels: DataFrame, edges: DataFrame, moves: DataFrame
) -> DataFrame:
    """Update the candidate moves in ``wishes``, recomputing only moved documents and their neighbours."""

    def get_outgoing_edges(docs_df: DataFrame) -> DataFrame:
        return lookup_join(edges, docs_df.select("doc_id"), ["doc_id"], "neighbour")

    endpoints_df = get_outgoing_edges(moves).selectExpr(
        "explode(array(doc_id, neighbour)) AS doc_id"
    )
    affected_df = store(endpoints_df.distinct())
    recomputed_df = _find_candidate_moves(
        labels, persist_for_reuse(get_outgoing_edges(affected_df))
    )
    return wishes.join(affected_df, "doc_id", "left_anti").unionByName(recomputed_df)


def _requests(wishes: DataFrame, follow_smaller: bool) -> DataFrame:
    """Return the move requests for one pass, with the ``target`` shard and ``gain`` in local links.

    In each pass, documents move only towards neighbours with smaller ids or only towards those
    with larger ids, which prevents two neighbours from swapping shards.
    """
    return (
        wishes.withColumn("best", F.col("smaller" if follow_smaller else "larger"))
        .filter("best.votes > at_home")
        .selectExpr(
            "doc_id", "weight", "shard", "best.target", "best.votes - at_home AS gain"
        )
    )


def _select_moves_within_quota(
    requests_df: DataFrame, free_capacity: np.ndarray
) -> DataFrame:
    """Select the move requests that fit their quota, highest gain per unit of weight first."""
    pair_cols = ["shard", "target"]
    demand = np.zeros((len(free_capacity), len(free_capacity)), np.int64)
    for shard, target, weight in (
        requests_df.groupBy(*pair_cols).sum("weight").collect()
    ):
        demand[shard, target] = weight
    quotas = compute_move_quotas(demand, free_capacity)
    if np.array_equal(quotas, demand):
        return requests_df.select("doc_id", "target")

    shard, target = np.nonzero(demand)
    quotas_df = requests_df.sparkSession.createDataFrame(
        pa.table({"shard": shard, "target": target, "quota": quotas[shard, target]})
    )
    priority_order = [F.col("weight") / F.col("gain"), "doc_id"]
    ranked_df = with_offsets(requests_df, F.col("weight"), priority_order, pair_cols)
    accepted_df = ranked_df.join(F.broadcast(quotas_df), pair_cols).filter(
        "offset + weight <= quota"
    )
    return store(accepted_df.select("doc_id", "target"))


def _assign_by_capacity(
    rows: DataFrame, order_by: list[Column], capacities: np.ndarray
) -> DataFrame:
    """Range-partition rows by cumulative weight, assigning each to the shard containing its midpoint."""
    bounds = F.lit(capacities.cumsum()[:-1].tolist()).cast("array<double>")
    midpoint = F.col("offset") + F.col("weight") / 2
    shard = F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    return (
        with_offsets(rows, F.col("weight"), order_by)
        .withColumn("shard", shard)
        .drop("offset")
    )


def _compute_balancing_capacity(loads: np.ndarray, total: int) -> np.ndarray:
    """Compute the weight to add per shard to reach ``total``, water-filling the least loaded first."""
    sorted_loads = np.sort(loads)
    fill_levels = (total - loads.sum() + sorted_loads.cumsum()) / np.arange(
        1, len(loads) + 1
    )
    return np.maximum(fill_levels.min() - loads, 0)


def _compute_shard_loads(labels: DataFrame, shards: int) -> np.ndarray:
    loads = dict(labels.groupBy("shard").sum("weight").collect())
    return np.array([loads.get(shard, 0) for shard in range(shards)])


def _total_weight(rows: DataFrame) -> int:
    return rows.agg(F.sum("weight")).first()[0] or 0
