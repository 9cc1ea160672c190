"""Slow, single-machine reference implementations used to verify the distributed algorithms."""

import random
from collections import defaultdict

import numpy as np


def stationary_distribution(
    trip_counts: np.ndarray, damping: float = 0.85
) -> np.ndarray:
    """Solve for the stationary distribution (PageRank) of a random walk over trip counts."""
    n = len(trip_counts)
    departures = trip_counts.sum(axis=1, keepdims=True)
    transitions = np.where(
        departures > 0, trip_counts / np.maximum(departures, 1), 1 / n
    )
    return np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )


def components(edges) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def modularity(weights: np.ndarray, zones: np.ndarray) -> float:
    """Compute the modularity of a zone assignment over a symmetric weight matrix."""
    return float(_modularity_matrix(weights)[zones[:, None] == zones].sum())


def annealed_modularity(
    weights: np.ndarray, max_zones: int = 16, sweeps: int = 150
) -> float:
    """Return the near-optimal modularity found by simulated annealing."""
    rng = np.random.default_rng(1)
    modularity_matrix = _modularity_matrix(weights)
    np.fill_diagonal(modularity_matrix, 0)
    zones = rng.integers(max_zones, size=len(weights))
    for temperature in np.geomspace(0.5, 0.001, sweeps) / len(weights):
        for node in rng.permutation(len(weights)):
            gains = np.bincount(zones, modularity_matrix[node], max_zones)
            zones[node] = np.argmax(gains / temperature + rng.gumbel(size=max_zones))
    return modularity(weights, zones)


def min_transport_cost(
    supply: np.ndarray, demand: np.ndarray, costs: np.ndarray
) -> float:
    """Return the minimum cost of assigning bikes to free docks, using the Hungarian algorithm."""
    unit_costs = costs.repeat(supply, axis=0).repeat(demand, axis=1)
    n = len(unit_costs)
    bike_potential = np.zeros(n)
    dock_potential = np.zeros(n + 1)
    dock_to_bike = np.full(n + 1, -1)
    for bike in range(n):
        dock, dock_to_bike[n] = n, bike
        slack = np.full(n, np.inf)
        prev_dock = np.full(n, n)
        visited = np.zeros(n + 1, dtype=bool)
        while dock_to_bike[dock] >= 0:
            visited[dock] = True
            reduced_cost = (
                unit_costs[dock_to_bike[dock]]
                - bike_potential[dock_to_bike[dock]]
                - dock_potential[:n]
            )
            improved = ~visited[:n] & (reduced_cost < slack)
            slack[improved], prev_dock[improved] = reduced_cost[improved], dock
            dock = int(np.argmin(np.where(visited[:n], np.inf, slack)))
            delta = slack[dock]
            bike_potential[dock_to_bike[visited]] += delta
            dock_potential[visited] -= delta
            slack -= delta
        while dock != n:
            dock_to_bike[dock], dock = dock_to_bike[prev_dock[dock]], prev_dock[dock]
    return float(unit_costs[dock_to_bike[:n], np.arange(n)].sum())


def min_clustering_cost(
    points: np.ndarray, weights: np.ndarray, k: int, num_restarts: int = 300
) -> float:
    """Return the lowest weighted k-means cost over many random restarts."""
    rng, best_cost = random.Random(1), np.inf
    for _ in range(num_restarts):
        centroids = points[rng.choices(range(len(points)), np.sqrt(weights), k=k)]
        for _ in range(30):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            members = defaultdict(list)
            for index, cluster in enumerate(distances.argmin(axis=1)):
                members[cluster].append(index)
            centroids = np.array(
                [np.average(points[m], 0, weights[m]) for m in members.values()]
            )
        best_cost = min(best_cost, weights @ distances.min(axis=1))
    return float(best_cost)


def _modularity_matrix(weights: np.ndarray) -> np.ndarray:
    normalized = weights / weights.sum()
    return normalized - np.outer(normalized.sum(axis=1), normalized.sum(axis=1))
