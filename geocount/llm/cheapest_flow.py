"""Minimum-cost flow from shards that have rows to shards that need them."""

from __future__ import annotations

import numpy as np


def cheapest_transfers(sizes: list[int], capacities: list[int], costs: np.ndarray | None = None) -> np.ndarray:
    """How much goes from each old shard (row) to each new one (column) so that all sizes fit the capacities at least cost.

    Sizes and capacities have the same sum.  ``costs`` is the price of one unit for
    each pair; without it, staying in the shard of the same number is free and
    every move costs the same, so the fewest units move.

    Successive shortest paths: each step finds the cheapest way from any shard with
    something left to any with room, over free edges and back over used ones, and
    sends as much as fits.
    """
    left, room = np.array(sizes, dtype=np.int64), np.array(capacities, dtype=np.int64)
    if left.sum() != room.sum():
        raise ValueError(f"shards of {left.sum()} units in all can't fill capacities of {room.sum()}")
    if costs is None:
        costs = 1 - np.eye(len(left), len(room), dtype=np.int64)
    flow = np.zeros((len(left), len(room)), dtype=np.int64)
    while left.any():
        to_old, to_new = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        by_old, by_new = np.full(len(room), -1), np.full(len(left), -1)  # where each shortest way comes from
        while True:
            ways = to_old[:, None] + costs
            better = ways.min(axis=0) < to_new
            by_old[better], to_new[better] = ways.argmin(axis=0)[better], ways.min(axis=0)[better]
            back = np.where(flow > 0, to_new - costs, np.inf)
            shorter = back.min(axis=1) < to_old
            if not shorter.any():
                break
            by_new[shorter], to_old[shorter] = back.argmin(axis=1)[shorter], back.min(axis=1)[shorter]
        new = end = int(np.argmin(np.where(room > 0, to_new, np.inf)))
        path, old = [], int(by_old[new])
        while by_new[old] >= 0:
            path.append((old, new, int(by_new[old])))
            new = int(by_new[old])
            old = int(by_old[new])
        amount = min(left[old], room[end], *(flow[o, back] for o, _, back in path))
        for o, forward, back in path:
            flow[o, forward] += amount
            flow[o, back] -= amount
        flow[old, new] += amount
        left[old] -= amount
        room[end] -= amount
    return flow
