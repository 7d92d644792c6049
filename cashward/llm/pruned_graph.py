"""A directed proximity graph with robust pruning, built over the vectors of one shard.

Implements the graph from Subramanya et al., "DiskANN" (NeurIPS 2019), built in batches of doubling
size as in Manohar et al., "ParlayANN" (PPoPP 2024). The graph is stored as a matrix with one row of
neighbour ids per node, padded with -1. All functions are vectorized over nodes or queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cashward.llm.arrays import RaggedArray, run_start_mask

# Use several entry points so that searches do not all get stuck in one dense cluster.
_NUM_ENTRY_POINTS = 8

_MAX_BATCH_SIZE = 256

# Limit on pairwise candidate dot products held in memory. A single node may exceed it.
_MAX_PRODUCTS_PER_BATCH = 1 << 22

# During construction, a node may reach this multiple of the target degree before it is pruned.
_SLACK_FACTOR = 1.5

# Each beam slot is packed into one integer so that a plain sort orders the beam. From high to low
# bits: the float32 squared distance, the node id, and a flag that is set until the node is expanded.
_BEAM_SLOT_DTYPE = np.dtype([("node_and_flag", "<i4"), ("distance", "<f4")])
_EMPTY_SLOT = np.array((-1 << 1, np.inf), _BEAM_SLOT_DTYPE).view("<i8")


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters: out-degree, search beam width and pruning relaxation factor.

    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target than its
    source is.
    """

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


def build_graph(points: np.ndarray, shape: GraphParams) -> np.ndarray:
    """Build the graph by inserting points in order. Points should be distinct and shuffled.

    An extra edge links each node to the next in a ring, so the graph is strongly connected.
    """
    graph = np.full((len(points), int(_SLACK_FACTOR * shape.degree)), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + _MAX_BATCH_SIZE, len(points)),
        )
        _, visited = beam_search(
            points[:num_inserted], graph, points[nodes], shape.build_beam
        )
        graph[nodes, : shape.degree] = robust_prune(points, nodes, visited, shape)
        _add_reverse_edges(points, graph, nodes, shape)
        num_inserted += len(nodes)
    for nodes in _split_batches(
        np.flatnonzero((graph[:, shape.degree :] >= 0).any(axis=1))
    ):
        graph[nodes, : shape.degree] = robust_prune(points, nodes, graph[nodes], shape)
    graph = graph[:, : shape.degree]
    successors = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    return np.hstack(
        [graph, np.where((graph == successors).any(axis=1)[:, None], -1, successors)]
    )


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search the graph by repeatedly expanding the nearest unexpanded node in each query's beam.

    Returns the best ``beam_width`` nodes per query, nearest first, and all expanded nodes.
    """
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    # Each query has a leading sentinel entry for node -1, so missing neighbours count as seen.
    query_offsets = np.arange(len(queries)) * (len(points) + 1) + 1
    unseen = np.ones(len(queries) * (len(points) + 1), bool)
    unseen[query_offsets - 1] = False
    expanded = []

    active = np.arange(len(queries))
    frontier = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        flat_idx = (query_offsets[active, None] + frontier).ravel()
        new_idx = np.flatnonzero(unseen.take(flat_idx))
        unseen[flat_idx[new_idx]] = False
        nodes = frontier.take(new_idx)
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(active[new_idx // frontier.shape[1]], axis=0)
        new_slots = np.full(frontier.size, _EMPTY_SLOT)
        new_slots[new_idx] = _pack_slots(nodes, np.einsum("nd,nd->n", diffs, diffs))
        best = np.sort(np.hstack([beams[active], new_slots.reshape(frontier.shape)]))[
            :, :beam_width
        ]
        beams[active] = best

        unexpanded = (best & 1).astype(bool)
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] -= 1
        expanded.append(np.full(len(queries), -1, np.int32))
        expanded[-1][active] = _unpack_nodes(beams[active, nearest])
        frontier = graph[expanded[-1][active]]
    return _unpack_nodes(beams), np.stack(expanded, axis=1)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, shape: GraphParams
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates occluded by a selected one.

    Unoccluded candidates take priority, which leaves room for long-range edges. Remaining slots
    go to candidates that are occluded by less than a factor of ``alpha``.
    """
    if (
        len(nodes) > 1
        and candidates.size * candidates.shape[1] > _MAX_PRODUCTS_PER_BATCH
    ):
        halves = zip(np.array_split(nodes, 2), np.array_split(candidates, 2))
        return np.vstack([robust_prune(points, *half, shape) for half in halves])
    row_idx = np.arange(len(nodes))
    diffs = points.take(candidates, axis=0)
    diffs -= points[nodes, None]
    dot_products = diffs @ diffs.transpose(0, 2, 1)
    sq_dists = dot_products.diagonal(axis1=1, axis2=2).copy()
    eligible = candidates >= 0
    unoccluded = eligible.copy()
    neighbours = np.full((len(nodes), shape.degree), -1, np.int32)
    for slot in range(shape.degree):
        pool = unoccluded | eligible & ~unoccluded.any(axis=1, keepdims=True)
        nearest = np.where(pool, sq_dists, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            pool[row_idx, nearest], candidates[row_idx, nearest], -1
        )
        sq_dists_to_nearest = (
            sq_dists
            + sq_dists[row_idx, nearest, None]
            - 2 * dot_products[row_idx, nearest]
        )
        eligible &= shape.alpha**2 * sq_dists_to_nearest > sq_dists
        eligible[row_idx, nearest] = False
        unoccluded &= eligible & (sq_dists_to_nearest > sq_dists)
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, shape: GraphParams
) -> None:
    """Link neighbours back to each new node. On overflow, prune old and new edges together."""
    sources, slots = np.nonzero(graph[nodes] >= 0)
    targets = graph[nodes[sources], slots]
    order = np.argsort(targets, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(targets[order]))
    reverse_edges = RaggedArray(
        nodes[sources[order]], np.append(group_starts, len(order))
    )
    unique_targets = targets[order[group_starts]]

    degrees = np.count_nonzero(graph[unique_targets] >= 0, axis=1)
    has_capacity = degrees + reverse_edges.lengths <= graph.shape[1]
    append_rows = np.flatnonzero(has_capacity)
    overflow_rows = np.flatnonzero(~has_capacity)
    accepted = reverse_edges.take(append_rows)
    rows = append_rows[accepted.owners()]
    graph[unique_targets[rows], degrees[rows] + accepted.positions()] = accepted.values

    # Batch nodes with similar numbers of new edges, so that a hub does not widen every padded row.
    for rows in _split_batches(
        overflow_rows[np.argsort(reverse_edges.lengths[overflow_rows], kind="stable")]
    ):
        batch_edges = reverse_edges.take(rows)
        padded_edges = np.full((len(rows), batch_edges.lengths.max()), -1, np.int32)
        padded_edges[batch_edges.owners(), batch_edges.positions()] = batch_edges.values
        nodes_to_prune = unique_targets[rows]
        candidates = np.hstack([graph[nodes_to_prune], padded_edges])
        graph[nodes_to_prune, : shape.degree] = robust_prune(
            points, nodes_to_prune, candidates, shape
        )
        graph[nodes_to_prune, shape.degree :] = -1


def _pack_slots(nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    slots = np.empty(len(nodes), _BEAM_SLOT_DTYPE)
    slots["node_and_flag"] = nodes << 1 | 1
    slots["distance"] = np.fmin(distances, np.finfo(np.float32).max)
    return slots.view("<i8")


def _unpack_nodes(slots: np.ndarray) -> np.ndarray:
    return slots.view(_BEAM_SLOT_DTYPE)["node_and_flag"] >> 1


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _MAX_BATCH_SIZE]
        for start in range(0, len(rows), _MAX_BATCH_SIZE)
    ]
