"""Optimal binary graph labelling using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximizes total gain minus the weight of the cut edges.

    Positive gains are source capacities and negative gains are sink capacities. Flow is pushed from
    each node along shortest augmenting paths. If a search cannot reach the sink, all visited nodes are
    permanently assigned to the source side and skipped in later searches, keeping long chains cheap.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    source_nodes: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_nodes:
            parents, end = _find_augmenting_path(start, excess, residual, source_nodes)
            if end is None:
                source_nodes.update(parents)
                continue
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_nodes


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_nodes: set[int],
) -> tuple[dict[int, int], int | None]:
    """Run BFS from ``start`` and return the parent map and the first node with residual sink capacity, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in parents
                and neighbour not in source_nodes
            ):
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None
