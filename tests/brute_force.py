"""Brute-force reference implementations of the distributed algorithms."""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

from tests.rows import haversine_km


def group_by_key(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component.values()))


def find_clusters(locations: dict, radius_km: float) -> set[frozenset]:
    """Group the keys of `locations` into connected components, linking pairs within `radius_km`."""
    edges = [
        (a, b)
        for a, b in itertools.combinations(locations, 2)
        if haversine_km(*locations[a], *locations[b]) <= radius_km
    ]
    return find_components(locations, edges)


def pagerank(edges: list[tuple], iterations: int = 20) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if node not in out_degree) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def shortest_path_costs(edge_costs: dict[tuple, float], origin) -> dict:
    distances = {origin: 0.0}
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for (src, dst), cost in edge_costs.items():
            if src in distances:
                distances[dst] = min(
                    distances.get(dst, math.inf), distances[src] + cost
                )
    return distances


def rejected_positions(track: list[tuple], max_kmh: float = 150) -> list[tuple]:
    """Return one vehicle's (time, lat, lng) positions whose speed from the last accepted position exceeds `max_kmh`."""
    rejected, (last_accepted, *rest) = [], sorted(track)
    for position in rest:
        speed_kmh = (
            3600
            * haversine_km(*last_accepted[1:], *position[1:])
            / (position[0] - last_accepted[0]).total_seconds()
        )
        if speed_kmh <= max_kmh:
            last_accepted = position
        else:
            rejected.append((*position, last_accepted[0], speed_kmh))
    return rejected


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    projection = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - projection * (end - start))


def douglas_peucker_count(points: list[complex], tolerance: float) -> int:
    distances = [distance_to_segment(point, points[0], points[-1]) for point in points]
    if max(distances) <= tolerance:
        return min(len(points), 2)
    split_index = distances.index(max(distances))
    return (
        sum(
            douglas_peucker_count(part, tolerance)
            for part in (points[: split_index + 1], points[split_index:])
        )
        - 1
    )
