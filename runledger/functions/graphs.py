"""Traversals of a single manifest's dependency graph, whose size is bounded by the file limit."""

from collections import deque
from collections.abc import Iterable, Mapping
from graphlib import CycleError, TopologicalSorter

Edges = Mapping[str, Iterable[str]]


def shortest_distances(edges: Edges, sources: Iterable[str]) -> dict[str, int]:
    """Return the BFS distance from the nearest source to each reachable node (0 for sources)."""
    distances = dict.fromkeys(sources, 0)
    frontier = deque(distances)
    while frontier:
        node = frontier.popleft()
        for neighbour in edges.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def critical_path_weight(parents: Edges, weights: Mapping[str, float]) -> float | None:
    """Return the maximum total weight of any dependency path, or None if the graph has a cycle."""
    finish_times: dict[str, float] = {}
    try:
        for node in TopologicalSorter(parents).static_order():
            start_time = max(
                (finish_times[parent] for parent in parents.get(node, ())), default=0.0
            )
            finish_times[node] = start_time + weights.get(node, 0.0)
    except CycleError:
        return None
    return max(finish_times.values(), default=0.0)
