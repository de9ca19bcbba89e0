"""Brute-force reference implementations of the library's algorithms, for small inputs."""

import math
from collections.abc import Hashable, Iterable
from os.path import commonprefix


def edit_distance(left: str, right: str) -> int:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def haversine_metres(point_a: tuple[float, float], point_b: tuple[float, float]) -> int:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))))


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> list[tuple]:
    """Return each node with the minimum node and the size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
