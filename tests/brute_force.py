"""Single-machine reference implementations of the graph and distance operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def to_label_groups(labels: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs by label and return the member sets without their labels."""
    members_by_label = defaultdict(set)
    for member, label in labels:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    neighbors = defaultdict(set)
    for source, target in edges:
        neighbors[source].add(target)
        neighbors[target].add(source)
    components, unvisited = set(), set(neighbors)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - component
        unvisited -= component
        components.add(frozenset(component))
    return components


def page_rank(
    weights: Mapping[tuple[Hashable, Hashable], float],
) -> dict[Hashable, float]:
    """Compute exact PageRank by solving for the stationary distribution of the full transition matrix."""
    nodes = sorted({node for edge in weights for node in edge})
    index = {node: position for position, node in enumerate(nodes)}
    n_nodes = len(nodes)
    adjacency = np.zeros((n_nodes, n_nodes))
    for (source, target), weight in weights.items():
        adjacency[index[source], index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n_nodes) - 0.85 * transition.T, np.full(n_nodes, 0.15 / n_nodes)
            ),
        )
    )


def distance_km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat_a, lon_a), to_unit_vector(lat_b, lon_b))
                / 2,
            )
        )
    )
