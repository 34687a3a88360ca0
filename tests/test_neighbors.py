"""Neighbour counts on a small hand-made snapshot, against worked-out answers."""

from __future__ import annotations

import datetime as dt

import pytest

from geocount.operators import neighbors
from geocount.schema import CHECKIN_SCHEMA


def T(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# user, ts, lat, lon, loc_id; cutoff 2010-01-02 00:00:00, 5 km.
ROWS = [
    (1, T("2010-01-01 08:00:00"), 10.0, 10.0, 9),      # superseded by the next row
    (1, T("2010-01-01 09:00:00"), 0.0, 0.0, 1),        # co-located with user 2
    (2, T("2010-01-01 10:00:00"), 0.0, 0.0, 1),
    (3, T("2010-01-02 00:00:00"), 0.01, 0.01, 2),      # exactly at the cutoff
    (4, T("2010-01-01 11:00:00"), 0.0, 0.04, 3),       # within the radius, outside the box
    (5, T("2010-01-02 00:00:01"), 0.0, 0.01, 4),       # one second late
    (6, T("2010-01-01 12:00:00"), 0.0, 179.99, 5),     # across the 180 degree meridian
    (7, T("2010-01-01 12:00:00"), 0.0, -179.99, 6),
    (8, T("2010-01-01 13:00:00"), -0.5, -0.5, 7),      # loses the tie on loc_id
    (8, T("2010-01-01 13:00:00"), 0.5, 0.5, 8),
    (9, T("2010-01-01 13:00:00"), float("nan"), 1.0, 9),   # not a valid position
    (10, None, 0.0, 0.0, 10),                          # no instant
]
# user: (box coordinates, box users, radius users, wrapped box coordinates)
EXPECTED = {
    1: (1, 2, 3, 1), 2: (1, 2, 3, 1), 3: (1, 2, 3, 1), 4: (0, 0, 3, 0),
    6: (0, 0, 1, 1), 7: (0, 0, 1, 1), 8: (0, 0, 0, 0),
}
CUTOFF = "20100102"


@pytest.fixture(scope="module")
def checkins(spark):
    return spark.createDataFrame(ROWS, CHECKIN_SCHEMA)


def _as_dict(df, col):
    return {r.user_id: r[col] for r in df.collect()}


def test_neighbor_counts(checkins):
    got = _as_dict(neighbors.neighbor_counts(checkins, CUTOFF, 5.0), "n_neighbors")
    assert got == {u: e[0] for u, e in EXPECTED.items()}


def test_neighbor_user_counts(checkins):
    got = _as_dict(neighbors.neighbor_user_counts(checkins, CUTOFF, 5.0), "n_users")
    assert got == {u: e[1] for u, e in EXPECTED.items()}


def test_radius_user_counts(checkins):
    got = _as_dict(neighbors.radius_user_counts(checkins, CUTOFF, 5.0), "n_users")
    assert got == {u: e[2] for u, e in EXPECTED.items()}


def test_wrapped_counts(checkins):
    got = _as_dict(neighbors.neighbor_counts(checkins, CUTOFF, 5.0, wrap=True), "n_neighbors")
    assert got == {u: e[3] for u, e in EXPECTED.items()}


def test_radius_join_pairs_are_symmetric(checkins):
    pairs = {(r.user_id, r.other_user_id): r.distance_km for r in neighbors.radius_join(checkins, CUTOFF, 5.0).collect()}
    assert all((b, a) in pairs for a, b in pairs)
    assert pairs[(1, 2)] == 0.0
    assert (6, 7) in pairs and pairs[(6, 7)] == pytest.approx(2.2239, abs=1e-3)


def test_box_join_rows(checkins):
    rows = neighbors.box_join(checkins, CUTOFF, 5.0).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert sorted(by_user) == sorted(EXPECTED)
    assert [list(r.nb_user_ids) for r in by_user[1]] == [[3]]
    assert [list(r.nb_user_ids) for r in by_user[3]] == [[1, 2]]
    assert len(by_user[4]) == 1 and by_user[4][0].nb_lat is None


def test_users_by_location(checkins):
    snap = neighbors.position_snapshot(checkins, CUTOFF)
    groups = {(r.lat, r.lon): list(r.user_ids) for r in neighbors.users_by_location(snap).collect()}
    assert groups[(0.0, 0.0)] == [1, 2]
    assert groups[(0.5, 0.5)] == [8]


def test_series_matches_single_cutoffs(checkins):
    cutoffs = ["20100101", "20100101120000", "20100102", "20100103"]
    series = {r.cutoff: r for r in neighbors.neighbor_count_series(checkins, cutoffs, 5.0).collect()}
    for c in cutoffs:
        single = neighbors.neighbor_counts(checkins, c, 5.0).collect()
        from geocount.functions.timefmt import parse_cutoff

        row = series[parse_cutoff(c).replace(tzinfo=None)]
        assert row.n_users == len(single)
        assert row.sum_neighbors == sum(r.n_neighbors for r in single)
        assert row.n_zero == sum(1 for r in single if r.n_neighbors == 0)
    assert series[dt.datetime(2010, 1, 1)].n_users == 0 and series[dt.datetime(2010, 1, 1)].max_neighbors is None


def test_rejects_bad_sizes(checkins):
    for km in (0.0, -1.0, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            neighbors.neighbor_counts(checkins, CUTOFF, km)


def test_counts_do_not_depend_on_partitioning(spark, checkins):
    many = checkins.repartition(7)
    a = _as_dict(neighbors.neighbor_counts(checkins, CUTOFF, 5.0), "n_neighbors")
    b = _as_dict(neighbors.neighbor_counts(many, CUTOFF, 5.0), "n_neighbors")
    assert a == b
