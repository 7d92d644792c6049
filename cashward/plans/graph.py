"""Connected components by randomized contraction.

Follows "In-database connected component analysis" (Bögeholz, Brand and Todor, ICDE 2020).
Each node picks as its leader the neighbour, itself included, that ranks first in a fresh
pseudo-random order, and nodes with the same leader are merged. Each iteration removes a constant
fraction of the nodes in expectation, so a path of any length needs only a logarithmic number of
iterations, each on a smaller graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.expressions import named_columns
from cashward.plans.scratch import materialize, persist_for_reuse
from cashward.plans.skew import lookup_join


def connected_components(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Label each ``node`` in ``edges`` with a ``component``, the id of one node in its component.

    ``edges`` is a persisted DataFrame with the ``group_keys`` columns and two distinct endpoints,
    ``one`` and ``other``. Each group is a separate graph. Edge direction does not affect the
    components, but the first iteration uses ``one`` as the candidate leader, so stars centred on
    that endpoint are contracted immediately.
    """
    leader_maps = [_select_leaders(edges, group_keys, seed=0)]
    while True:
        edges = materialize(_contract_edges(edges, leader_maps[-1], group_keys))
        if edges.isEmpty():
            break
        leader_maps.append(_select_leaders(edges, group_keys, seed=len(leader_maps)))

    # Propagate labels back from the last, smallest iteration. This joins each mapping once,
    # instead of joining the largest one on every iteration.
    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        final_leaders = labels.selectExpr(
            *group_keys, "node AS leader", "leader AS final_leader"
        )
        labels = lookup_join(
            leader_map, final_leaders, [*group_keys, "leader"], "node", "left"
        ).selectExpr(*group_keys, "node", "coalesce(final_leader, leader) AS leader")
    return labels.withColumnRenamed("leader", "component")


def _select_leaders(edges: DataFrame, group_keys: list[str], seed: int) -> DataFrame:
    """Select each node's leader by aggregation, so high-degree nodes are combined map-side."""
    one_ranks_first = (
        f"xxhash64(one, {seed}) < xxhash64(other, {seed})" if seed else "true"
    )
    candidate = f"if({one_ranks_first}, one, other)"
    return persist_for_reuse(
        edges.selectExpr(
            *group_keys,
            f"{candidate} AS candidate",
            "explode(array(one, other)) AS node",
        )
        .groupBy(*group_keys, "node")
        .agg(*named_columns(leader=f"min_by(candidate, xxhash64(candidate, {seed}))"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Replace both endpoints with their leaders, then drop self-loops and duplicate edges."""
    with_leaders = edges
    for endpoint, opposite_endpoint in (("one", "other"), ("other", "one")):
        endpoint_leaders = leaders.selectExpr(
            *group_keys, f"node AS {endpoint}", f"leader AS {endpoint}_leader"
        )
        with_leaders = lookup_join(
            with_leaders,
            endpoint_leaders,
            [*group_keys, endpoint],
            opposite_endpoint,
            origin=edges,
        )
    return (
        with_leaders.filter("one_leader != other_leader")
        .selectExpr(
            *group_keys,
            "least(one_leader, other_leader) AS one",
            "greatest(one_leader, other_leader) AS other",
        )
        .distinct()
    )
