"""Brute-force reference implementations of the graph metrics, used to verify the distributed versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Graph = dict[str, set[str]]


def graph_of(edges: Iterable[tuple]) -> Graph:
    """Build adjacency sets from edges, skipping self-loops and edges with a null or empty endpoint."""
    adjacency: Graph = {}
    for src, dst in edges:
        if src and dst and src != dst:
            adjacency.setdefault(src, set()).add(dst)
            adjacency.setdefault(dst, set())
    return adjacency


def shortest_paths(graph: Graph, source: str) -> dict[str, tuple[int, int]]:
    """Map each page reachable from `source` to its distance and number of shortest paths."""
    visited, frontier, distance = {}, Counter({source: 1}), 0
    while frontier:
        visited |= {
            page: (distance, path_count) for page, path_count in frontier.items()
        }
        next_frontier = Counter()
        for page, path_count in frontier.items():
            next_frontier.update(
                {target: path_count for target in graph[page] if target not in visited}
            )
        frontier, distance = next_frontier, distance + 1
    return visited


def betweenness(graph: Graph) -> dict[str, float]:
    paths = {page: shortest_paths(graph, page) for page in graph}
    centrality = dict.fromkeys(graph, 0.0)
    for source, reachable in paths.items():
        for via, (dist_to_via, paths_to_via) in reachable.items():
            for target, (dist_from_via, paths_from_via) in paths[via].items():
                if (
                    source != via != target
                    and dist_to_via + dist_from_via == reachable[target][0]
                ):
                    centrality[via] += (
                        paths_to_via * paths_from_via / reachable[target][1]
                    )
    return centrality


def betweenness_by_accumulation(
    src: np.ndarray, dst: np.ndarray, num_pages: int
) -> np.ndarray:
    """Compute exact betweenness (Brandes) from distinct edges between page indices. Scales to a few thousand pages."""
    centrality = np.zeros(num_pages)
    for source in range(num_pages):
        path_counts = np.zeros(num_pages)
        dependency = np.zeros(num_pages)
        levels = []
        path_counts[source] = 1
        while (
            frontier_edges := np.flatnonzero(
                (path_counts[src] > 0) & (path_counts[dst] == 0)
            )
        ).size:
            path_counts += np.bincount(
                dst[frontier_edges], path_counts[src[frontier_edges]], num_pages
            )
            levels.append((src[frontier_edges], dst[frontier_edges]))
        for pred, succ in reversed(levels[1:]):
            dependency += np.bincount(
                pred,
                path_counts[pred] / path_counts[succ] * (1 + dependency[succ]),
                num_pages,
            )
        centrality += dependency
    return centrality


def inbound_reach(graph: Graph, max_hops: int) -> dict[str, int]:
    reach = defaultdict(int)
    for source in graph:
        reachable = {source}
        for _ in range(max_hops):
            reachable = reachable.union(*(graph[page] for page in reachable))
        for page in reachable - {source}:
            reach[page] += 1
    return {page: reach[page] for page in graph}


def stopping_probabilities(graph: Graph) -> dict[tuple[str, str], float]:
    """Return the nonzero probabilities that a random walk from one page stops at a different page."""
    pages = list(graph)
    index = {page: i for i, page in enumerate(pages)}
    adjacency = [[index[target] for target in graph[page]] for page in pages]
    identity = np.eye(len(pages))
    probs = np.zeros_like(identity)
    for _ in range(60):
        for page, targets in enumerate(adjacency):
            probs[page] = (
                0.15 * identity[page] + 0.85 * probs[targets].mean(axis=0)
                if targets
                else identity[page]
            )
    return {
        (pages[a], pages[b]): float(probs[a, b])
        for a, b in zip(*np.nonzero(probs))
        if a != b
    }
