"""Balanced tiles: exact splits against a plain re-computation, and the tile catalogue."""

from __future__ import annotations

import random

from geocount.operators import tiling
from geocount.schema import CHECKIN_SCHEMA


def _reference_tiles(points, depth):
    """Tiles by repeated upper-median splits, computed directly on a list."""
    tiles = {i: 0 for i in range(len(points))}
    for r in range(depth):
        axis = 0 if r % 2 == 0 else 1
        groups = {}
        for i, t in tiles.items():
            groups.setdefault(t, []).append(points[i][axis])
        pivots = {t: sorted(v)[len(v) // 2] for t, v in groups.items()}
        tiles = {i: 2 * t + (1 if points[i][axis] >= pivots[t] else 0) for i, t in tiles.items()}
    return tiles


def test_tiles_match_direct_computation(spark):
    rng = random.Random(7)
    # Clustered points with repeats and ties, made up for the test.
    pts = [(round(rng.gauss(10, 3), 2), round(rng.gauss(-40, 5), 1)) for _ in range(600)]
    pts += pts[:50] + [(0.0, 0.0)] * 20
    import datetime as dt

    rows = [(i, dt.datetime(2022, 1, 1), lat, lon, i) for i, (lat, lon) in enumerate(pts)]
    df = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    got = {r.user_id: r.tile for r in tiling.balanced_tiles(df, depth=4).collect()}
    assert got == _reference_tiles(pts, 4)
    summary = {r.tile: r for r in tiling.tile_summary(tiling.balanced_tiles(df, depth=4)).collect()}
    assert sum(r.n_rows for r in summary.values()) == len(pts)


def test_approx_tiles_cover_every_valid_row(spark):
    import datetime as dt

    rows = [(i, dt.datetime(2022, 1, 1), float(i % 37), float(i % 11), i) for i in range(1000)]
    df = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    got = tiling.approx_balanced_tiles(df, depth=3).collect()
    assert len(got) == 1000 and {r.tile for r in got} <= set(range(8))
