"""A vantage-point tree over integer points, searched for many vectors at once.

Every inner node holds one point, its vantage point, and parts the others by
their distance from it into a nearer and a farther half.  A search opens the
nodes of the tree in the order of their least possible distance, each vector in
its own order, and stops when no open node can hold a point at the distance
already found or nearer.  Distances of the points themselves are exact squared
integers, and of equally near points the one with the smallest number wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Points that a leaf holds at most.
LEAF_POINTS = 4
#: Cells (vectors times tree nodes) that one step of a search works on.
STEP_CELLS = 1 << 20
#: Share of a distance that rounding may cost; bounds are loosened by it.
_ROUNDING = 1e-9


@dataclass
class Node:
    """Numbers of the points compared here and, for each child, its place and its distance range from the first of them."""

    points: np.ndarray
    children: list[tuple[int, float, float]]


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def build(points: np.ndarray) -> list[Node]:
    """The tree over the rows of an integer array; the first node is the root."""
    nodes: list[Node] = []
    waiting = [(np.arange(len(points)), None, 0.0, 0.0)]
    while waiting:
        numbers, parent, low, high = waiting.pop()
        if parent is not None:
            nodes[parent].children.append((len(nodes), low, high))
        if len(numbers) <= LEAF_POINTS:
            nodes.append(Node(numbers, []))
            continue
        # The point farthest from the first one lies at the rim, where distances tell most apart.
        vantage = int(np.argmax(squared_distances(points[numbers], points[numbers[0]])))
        others = np.delete(numbers, vantage)
        distance = np.sqrt(squared_distances(points[others], points[numbers[vantage]]).astype(np.float64))
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            waiting.append((others[half], len(nodes), distance[half].min(), distance[half].max()))
        nodes.append(Node(numbers[vantage : vantage + 1], []))
    return nodes


def nearest(nodes: list[Node], points: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest point of every vector, and its exact squared distance."""
    step = max(1, STEP_CELLS // len(nodes))
    found = [_nearest(nodes, points, vectors[i : i + step]) for i in range(0, len(vectors), step)]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _nearest(nodes: list[Node], points: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(points))
    bounds = np.full((len(vectors), len(nodes)), np.inf)  # of open nodes; the others are infinitely far
    bounds[:, 0] = 0
    searching = np.arange(len(vectors))
    while len(searching):
        opened = np.argmin(bounds[searching], axis=1)
        bound = bounds[searching, opened]
        # Inclusive: a point at just the distance found may have a smaller number.
        within = (bound < np.inf) & (bound <= np.sqrt(best[searching].astype(np.float64)))
        searching, opened = searching[within], opened[within]
        for place in np.unique(opened):
            rows = searching[opened == place]
            here = bounds[rows, place]
            bounds[rows, place] = np.inf
            for p in nodes[place].points:
                squared = squared_distances(vectors[rows], points[p])
                nearer = (squared < best[rows]) | ((squared == best[rows]) & (p < number[rows]))
                best[rows[nearer]], number[rows[nearer]] = squared[nearer], p
            distance = np.sqrt(squared.astype(np.float64)) if nodes[place].children else None
            for child, low, high in nodes[place].children:
                slack = (distance + high) * _ROUNDING
                bounds[rows, child] = np.maximum(here, np.maximum(distance - high, low - distance) - slack)
    return number, best
