"""Per-shard Vamana graph (Subramanya et al., NeurIPS 2019), built with batched insertion.

A graph is a matrix with one row of out-neighbours per point, padded with -1. Point 0 is the search entry point.
"""

import numpy as np

BATCH_SIZE = 256

_MAX_DISTANCE = np.finfo(np.float64).max


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the points expanded for each query, stopping once its ``beam_width`` nearest candidates are expanded."""
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [0, -1]] = True
    beam = np.zeros((len(queries), beam_width), np.int32)
    distances = np.full((len(queries), beam_width), np.inf)
    distances[:, 0] = np.minimum(squared_norms(queries - points[0]), _MAX_DISTANCE)
    in_frontier, expanded = np.isfinite(distances), []
    while len(active := np.flatnonzero(in_frontier.any(axis=1))):
        nearest = np.where(in_frontier[active], distances[active], np.inf).argmin(
            axis=1
        )
        in_frontier[active, nearest] = False
        expanded.append(np.full(len(queries), -1))
        expanded[-1][active] = beam[active, nearest]

        neighbours = graph[beam[active, nearest]]
        is_new = ~seen[active[:, None], neighbours]
        query_indices = active[np.nonzero(is_new)[0]]
        new_nodes = neighbours[is_new]
        seen[query_indices, new_nodes] = True
        new_distances = np.full(neighbours.shape, np.inf)
        new_distances[is_new] = np.minimum(
            squared_norms(points[new_nodes] - queries[query_indices]), _MAX_DISTANCE
        )
        top_indices = np.argpartition(
            np.hstack([distances[active], new_distances]), beam_width - 1, axis=1
        )[:, :beam_width]
        for current, added in (
            (beam, neighbours),
            (distances, new_distances),
            (in_frontier, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], added]), top_indices, axis=1
            )
    return np.stack(expanded, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, nearest first, skipping occluded ones.

    A candidate is occluded if it is ``alpha`` times closer to a selected neighbour than to the node. Candidates closer
    to the node than to any selected neighbour take priority, which preserves long-range edges between clusters.
    """
    deltas = points[candidates] - points[nodes, None]
    distances = squared_norms(deltas)
    rows = np.arange(len(nodes))
    diverse = candidates >= 0
    unoccluded = candidates >= 0
    neighbours = np.full((len(nodes), degree), -1, np.int32)
    for slot in range(degree):
        eligible = np.where(diverse.any(axis=1, keepdims=True), diverse, unoccluded)
        selected = np.where(
            eligible, np.minimum(distances, _MAX_DISTANCE), np.inf
        ).argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, selected], candidates[rows, selected], -1
        )
        distances_to_selected = (
            distances
            + distances[rows, selected, None]
            - 2 * (deltas @ deltas[rows, selected, :, None])[..., 0]
        )
        unoccluded &= alpha**2 * distances_to_selected > distances
        unoccluded[rows, selected] = False
        diverse &= unoccluded & (distances_to_selected > distances)
    return neighbours


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Insert distinct points in order: find candidate neighbours by greedy search, prune them, and add reverse edges.

    An extra edge from each point to the next guarantees that every point is reachable.
    """
    graph = np.full((len(points), degree + degree // 2), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(1 + num_inserted // 4, BATCH_SIZE), len(points)),
        )
        graph[new_nodes, :degree] = robust_prune(
            points,
            new_nodes,
            beam_search(points, graph, points[new_nodes], beam_width),
            degree,
            alpha,
        )
        _add_reverse_edges(points, graph, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    nodes_to_prune = np.flatnonzero((graph >= 0).sum(axis=1) > degree)
    _replace_edges(points, graph, nodes_to_prune, graph[nodes_to_prune], degree, alpha)
    graph = graph[:, :degree]
    next_nodes = (np.arange(len(points), dtype=np.int32)[:, None] + 1) % len(points)
    return np.hstack(
        [
            graph,
            np.where((graph == next_nodes).any(axis=1, keepdims=True), -1, next_nodes),
        ]
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for the new nodes. Each row has spare slots and is pruned only when they overflow."""
    row, slot = np.nonzero(graph[new_nodes] >= 0)
    edge_targets = graph[new_nodes[row], slot]
    targets, counts = np.unique(edge_targets, return_counts=True)
    out_degrees = (graph[targets] >= 0).sum(axis=1, keepdims=True)
    candidates = np.pad(graph[targets], ((0, 0), (0, counts.max())), constant_values=-1)
    slots = np.arange(candidates.shape[1])
    candidates[(slots >= out_degrees) & (slots < out_degrees + counts[:, None])] = (
        new_nodes[row[np.argsort(edge_targets, kind="stable")]]
    )
    graph[targets] = candidates[:, : graph.shape[1]]
    overflows = candidates[:, graph.shape[1]] >= 0
    _replace_edges(
        points, graph, targets[overflows], candidates[overflows], degree, alpha
    )


def _replace_edges(
    points: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    graph[nodes] = -1
    for start in range(0, len(nodes), BATCH_SIZE):
        batch_slice = slice(start, start + BATCH_SIZE)
        graph[nodes[batch_slice], :degree] = robust_prune(
            points, nodes[batch_slice], candidates[batch_slice], degree, alpha
        )
