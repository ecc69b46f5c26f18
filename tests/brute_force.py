"""Brute-force reference implementations of the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def pagerank(memberships: Iterable[tuple]) -> dict:
    """Return each member's degree and PageRank score by solving the linear system directly."""
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for group_id, member in memberships:
        groups[group_id].add(member)
    for group in groups.values():
        for member in group:
            neighbours[member] |= group - {member}
    node_index = {
        member: index for index, member in enumerate(filter(neighbours.get, neighbours))
    }
    transition_matrix = np.zeros((len(node_index), len(node_index)))
    for member, column in node_index.items():
        transition_matrix[
            [node_index[neighbour] for neighbour in neighbours[member]], column
        ] = 1 / len(neighbours[member])
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix,
        np.full(len(node_index), 0.15),
    )
    return {
        member: (len(neighbours[member]), scores[index])
        for member, index in node_index.items()
    }


def components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def sigma_clip(values: np.ndarray, n_sigma: float) -> list[int | None]:
    """Return the iteration in which each value is clipped, or None if it is retained."""
    clip_iterations = np.zeros(len(values), dtype=int)
    while np.ptp(remaining := values[clip_iterations == 0]) > 0:
        outliers = (clip_iterations == 0) & (
            abs(values - remaining.mean()) > n_sigma * remaining.std()
        )
        if not outliers.any():
            break
        clip_iterations[outliers] = clip_iterations.max() + 1
    return [int(iteration) or None for iteration in clip_iterations]


def distances_km(origin: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    """Return the great-circle distance from a (lat, long) origin to each destination."""
    (lat, long), (lats, longs) = np.radians(origin), np.radians(destinations).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((longs - long) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Run Lloyd's algorithm from random initial centres and return the sum of squared distances at convergence."""
    centres = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    while True:
        labels = nearest_centre(points, centres)
        new_centres = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)]
        )
        if np.array_equal(new_centres, centres):
            return ((points - centres[labels]) ** 2).sum()
        centres = new_centres
