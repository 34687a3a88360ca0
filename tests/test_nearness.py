"""Nearest users and settlements against brute force, with poles, the 180 degree meridian and crowds, on made-up places."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from geocount.operators import nearest, settlements
from geocount.schema import CHECKIN_SCHEMA

NOW = dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc)


def km(a, b) -> float:
    f1, f2, dl = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    h = math.sin((f2 - f1) / 2) ** 2 + math.cos(f1) * math.cos(f2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def _places(rng: random.Random) -> list[tuple]:
    near = lambda lat, lon, spread, n: [(lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)) for _ in range(n)]
    crowd = [(10.0, 10.0)] * 20  # more users on one point than are asked for
    poles = [(90.0, 12.0), (89.999, -170.0), (-90.0, 0.0), (89.99, 40.0)]
    meridian = [(1.0, 179.999), (1.0, -179.999), (1.0, 180.0), (1.0, -180.0), (1.002, -179.99)]
    return [*near(48.0, 2.0, 0.05, 120), *crowd, *poles, *meridian, *near(0.0, 0.0, 60.0, 15), (0.0, -0.0), (-0.0, 0.0)]


@pytest.mark.parametrize("tile,broadcast", [(64, 4096), (4, 4096), (3, 1)])
def test_nearest_users_match_brute_force(spark, monkeypatch, tile, broadcast):
    monkeypatch.setattr(nearest, "TILE", tile)
    monkeypatch.setattr(nearest, "BROADCAST_BOXES", broadcast)
    places = _places(random.Random(tile))
    users = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "user_id long, lat double, lon double")
    found: dict = {i: [] for i in range(len(places))}
    for r in nearest.nearest_users(users, 5).orderBy("user_id", "rank").collect():
        assert r.rank == len(found[r.user_id]) + 1
        assert r.distance_km == pytest.approx(km(places[r.user_id], places[r.other_user_id]), abs=1e-6)
        found[r.user_id].append(r.other_user_id)
    for i, p in enumerate(places):
        expected = sorted((km(p, q), j) for j, q in enumerate(places) if j != i)[:5]
        assert len(set(found[i]) - {i}) == 5
        assert [km(p, places[j]) for j in found[i]] == pytest.approx([d for d, _ in expected], abs=1e-6)
    assert found[120] == [121, 122, 123, 124, 125] and found[125][:2] == [120, 121]  # in the crowd, by id


def test_few_users_are_all_listed(spark):
    users = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0)], "user_id long, lat double, lon double")
    assert sorted(tuple(r)[:3] for r in nearest.nearest_users(users, 5).collect()) == [(1, 1, 2), (2, 1, 1)]
    assert nearest.nearest_users(users.limit(1), 5).count() == nearest.nearest_users(users.limit(0), 5).count() == 0


def test_settlements_match_brute_force(spark):
    rng = random.Random(3)
    chain = [(20.0 + i * 0.0089, 30.0) for i in range(30)]  # steps of 0.99 km
    apart = [(25.0 + i * 0.0091, 30.0) for i in range(3)]  # steps of 1.01 km
    town = [(48 + rng.gauss(0, 0.01), 2 + rng.gauss(0, 0.01)) for _ in range(400)]
    places = [*_places(rng), *chain, *apart, *town]
    rows = [(i % 50, NOW, *p, None) for i, p in enumerate(places)] + [(7, NOW, *places[0], 1), (8, None, 1.0, 1.0, 1), (9, NOW, 95.0, 1.0, 1)]
    points = sorted({(a + 0.0, b + 0.0) for a, b in places})
    group = {p: p for p in points}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, p in enumerate(points):
        for q in points[i + 1 :]:
            if abs(q[0] - p[0]) < 0.01 and km(p, q) <= 1:
                a, b = sorted((root(p), root(q)))
                group[b] = a
    expected: dict = {root(p): [0, 0, set()] for p in points}
    for p in points:
        expected[root(p)][0] += 1
    for user, ts, lat, lon, _ in rows:
        if ts and lat <= 90:
            expected[root((lat + 0.0, lon + 0.0))][1] += 1
            expected[root((lat + 0.0, lon + 0.0))][2].add(user)
    found = settlements.location_clusters(spark.createDataFrame(rows, CHECKIN_SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == sorted((*p, n, c, len(u)) for p, (n, c, u) in expected.items())
