"""Visits, travel, journeys, meetings and local hours, worked out by hand on made-up check-ins."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from geocount import config
from geocount.operators import local_time, meetings, succession
from geocount.operators.recommendations import venue_recommendations
from geocount.schema import CHECKIN_SCHEMA, ZONE_SCHEMA


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


@pytest.fixture()
def many_parts(spark):
    """Small inputs stay in several partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_visits_are_numbered_across_partitions(spark, many_parts):
    rng = random.Random(1)
    rows = [(7, at(60 * i), float(rng.choice([1, 1, 1, 2])), 5.0, rng.choice([None, 3])) for i in range(2000)]  # one busy user
    rows += [(u, at(60 * i), float(i // 3), 5.0, 1) for u in (1, 9) for i in range(7)]
    rows += [(8, at(i), 0.0 if i % 2 else -0.0, 5.0, 1) for i in range(4)] + [(8, None, 3.0, 3.0, 1), (8, at(1), None, 3.0, 1)]
    expected = []
    for user in (1, 7, 8, 9):
        visits = []
        for _, ts, lat, _, _ in sorted((r for r in rows if r[0] == user and r[1] and r[2] is not None), key=lambda r: r[1]):
            if visits and visits[-1][0] == lat:
                visits[-1] = (lat, visits[-1][1], ts, visits[-1][3] + 1)
            else:
                visits.append((lat, ts, ts, 1))
        expected += [(user, i, *v) for i, v in enumerate(visits, 1)]
    found = succession.dwell_sessions(spark.createDataFrame(rows, CHECKIN_SCHEMA))
    found = found.select("user_id", "visit_no", F.col("lat") + 0.0, F.unix_seconds("first_ts"), F.unix_seconds("last_ts"), "n_checkins")
    assert sorted(tuple(r) for r in found.collect()) == [(u, i, a, int(b.timestamp()), int(c.timestamp()), n) for u, i, a, b, c, n in expected]


def test_one_users_stay_over_many_small_parts(spark, monkeypatch):
    monkeypatch.setattr(config, "PART_ROWS", 50)
    rows = [(7, at(i), 2.0 if 100 <= i < 900 else float(i % 2), 5.0, 1) for i in range(1000)]
    checkins = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    parts = succession.with_previous(checkins).groupBy("part").count().collect()
    assert len(parts) > 10 and max(r["count"] for r in parts) < 150  # however few partitions a shuffle has
    found = succession.dwell_sessions(checkins).orderBy("visit_no").collect()
    assert [r.visit_no for r in found] == list(range(1, 202))
    assert {r.visit_no: r.n_checkins for r in found if r.n_checkins > 1} == {101: 800}
    assert (found[100].last_ts - found[100].first_ts).total_seconds() == 799


def test_moves_and_journeys(spark, many_parts):
    rows = [
        (1, at(0), 0.5, 0.5, 1), (1, at(0), 0.5, 0.5, 1),  # repeated
        (1, at(3600), 0.5, 1.5, 2),  # a degree of longitude, 111 km in an hour
        (1, at(3600), 0.5, 9.5, 3),  # no time at all
        (1, at(3601), 0.51, 9.5, 3),  # 1 km in a second, but short
        (2, at(0), -0.5, 0.9, None),
        (2, at(9), 0.5, -0.9, None),  # the same cell (0, 0), but 233 km
    ]
    checkins = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    found = {r.user_id: r for r in succession.travel_profile(checkins).collect()}
    assert (found[1].n_moves, found[1].n_impossible, found[2].n_moves, found[2].n_impossible) == (3, 1, 1, 1)
    assert found[1].total_km == pytest.approx(9 * 111.19 + 1.11, abs=0.1)
    assert found[1].max_km == pytest.approx(8 * 111.19, abs=0.1)
    assert sorted(tuple(r) for r in succession.cell_flows(checkins).collect()) == [(0, 0, 0, 1, 1, 1), (0, 1, 0, 9, 1, 1)]


def test_meetings_of_a_crowd_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(meetings, "CROWD", 5)
    rng = random.Random(2)
    rows = [(rng.randrange(40), at(rng.randrange(4 * 3600)), 1.0, float(rng.random() < 0.1), rng.choice([None, 1])) for _ in range(400)]
    rows += [(101, at(0), 2.0, 2.0, 1), (102, at(3600), 2.0, 2.0, 1), (103, at(3600.5), 2.0, 2.0, 1)]  # just within the hour, and just not
    expected: dict = {}
    distinct = sorted({r[:4] for r in rows})
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if a[0] != b[0] and a[2:] == b[2:] and abs((a[1] - b[1]).total_seconds()) <= 3600:
                n, first, last = expected.get((a[0], b[0]), (0, a[1], a[1]))
                expected[a[0], b[0]] = (n + 1, min(first, a[1], b[1]), max(last, a[1], b[1]))
    found = meetings.co_location_pairs(spark.createDataFrame(rows, CHECKIN_SCHEMA))
    found = found.withColumns({c: F.unix_micros(c) for c in ("first_ts", "last_ts")}).collect()
    micros = lambda t: round(t.timestamp() * 1e6)
    assert {tuple(r) for r in found} == {(*k, n, micros(a), micros(b)) for k, (n, a, b) in expected.items()}
    assert (101, 102) in expected and (101, 103) not in expected


def test_lonely_checkins_are_not_compared(spark):
    rows = [(1, 1.0, 5), (2, 1.0, 5), (3, 1.0, 6), (3, 1.0, 8), (4, 2.0, 5), (5, 3.0, 1), (5, 3.0, 2)]
    rows = spark.createDataFrame([(u, lat, 0.0, span) for u, lat, span in rows], "user_id long, lat double, lon double, span long")
    found = meetings.crowded_spans(rows).select("lat", "span", "crowd", "before", "after")
    assert {tuple(r) for r in found.collect()} == {(1.0, 5, 2, 0, 1), (1.0, 6, 1, 2, 0), (3.0, 1, 1, 0, 1), (3.0, 2, 1, 1, 0)}


def test_local_hours_follow_daylight_saving(spark):
    utc = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    rows = [
        (1, utc(2022, 3, 27, 0, 59), None, None, None),  # 1:59 in Berlin, a Sunday
        (1, utc(2022, 3, 27, 1, 0), None, None, None),  # 3:00, as clocks go forward
        (1, utc(2022, 10, 30, 0, 30), None, None, None), (1, utc(2022, 10, 30, 1, 30), None, None, None),  # both 2:30
        (2, utc(2022, 5, 1, 18, 30), None, None, None),  # midnight in Kolkata: Monday
        (3, utc(2022, 5, 1, 18, 30), None, None, None), (4, utc(2022, 5, 1, 18, 30), None, None, None), (4, None, None, None, None),
    ]
    zones = [(1, " Europe/Berlin "), (2, "Asia/Kolkata"), (3, "europe/berlin"), (5, "UTC")]
    found = local_time.local_hour_profile(spark.createDataFrame(rows, CHECKIN_SCHEMA), spark.createDataFrame(zones, ZONE_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {
        ("Europe/Berlin", 7, 1, 1, 1), ("Europe/Berlin", 7, 3, 1, 1), ("Europe/Berlin", 7, 2, 2, 1),
        ("Asia/Kolkata", 1, 0, 1, 1), (None, 7, 18, 2, 2),
    }


def test_local_hours_take_more_partitions_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(config, "PART_ROWS", 10)
    checkins = spark.createDataFrame([(i % 7, at(i), None, None, None) for i in range(1000)], CHECKIN_SCHEMA)
    found = local_time.local_hour_profile(checkins, spark.createDataFrame([(1, "Asia/Kolkata")], ZONE_SCHEMA))
    assert found._jdf.queryExecution().executedPlan().toString().count(", 100), REPARTITION_BY_NUM") >= 2
    assert sum(r.n_checkins for r in found.collect()) == 1000


def test_spark_knows_every_zone_name(spark):
    names = spark.createDataFrame([(n,) for n in local_time.available_timezones()], "name string")
    zones = names.select(local_time.known_zone(F.col("name")).alias("zone")).where("zone is not null")
    assert zones.select(local_time.local_instant(F.timestamp_seconds(F.lit(0)), F.col("zone")).alias("t")).where("t is null").count() == 0


def test_contacts_pass_on_what_reached_them(spark):
    hour = 3600
    rows = [
        (1, at(0), 1.0, 1.0, 1),
        (2, at(hour), 1.0, 1.0, 1),  # just within the hour of user 1
        (3, at(hour + 1), 1.0, 1.0, 1),  # met user 2 only
        (4, at(0), 1.0, 1.0, 1), (4, at(9 * hour), 7.0, 7.0, 1),  # with user 1 at once
        (5, at(8 * hour), 7.0, 7.0, 1),  # before user 4 came
        (6, at(10 * hour), 7.0, 7.0, 1), (6, at(5), 3.0, 3.0, 1),
        (7, at(6), 3.0, 3.0, 1),  # met user 6 before anything had reached them
        (8, at(-1), 1.0, 1.0, 1),
    ]
    since = F.timestamp_seconds(F.lit(int(at(0).timestamp())))
    found = meetings.contact_tracing(spark.createDataFrame(rows, CHECKIN_SCHEMA), 1, since)
    found = {r.user_id: (r.s - int(at(0).timestamp()), r.n_steps) for r in found.withColumn("s", F.unix_seconds("reached_at")).collect()}
    assert found == {1: (0, 0), 2: (hour, 1), 3: (hour + 1, 2), 4: (0, 1), 6: (10 * hour, 2)}


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_contacts_of_a_made_up_crowd(spark, monkeypatch, few):
    monkeypatch.setattr(meetings, "FEW", few)
    rng = random.Random(4)
    rows = [(rng.randrange(60), at(1800 * rng.randrange(48)), float(rng.randrange(4)), 5.0, 1) for _ in range(150)]
    seen = [(u, t.timestamp(), lat) for u, t, lat, *_ in rows]
    reached, changed = {1: at(0).timestamp()}, True
    passes = lambda a, b: a[0] in reached and a[1] >= reached[a[0]] and a[0] != b[0] and a[2] == b[2] and 0 <= b[1] - a[1] <= 3600
    while changed:
        changed = False
        for b in seen:
            if b[1] < reached.get(b[0], 1e12) and any(passes(a, b) for a in seen):
                reached[b[0]], changed = b[1], True
    steps, last = {1: 0}, {1}
    while last:
        last = {b[0] for b in seen if b[0] not in steps and b[1] == reached.get(b[0]) and any(a[0] in last and passes(a, b) for a in seen)}
        steps |= {u: max(steps.values()) + 1 for u in last}
    found = meetings.contact_tracing(spark.createDataFrame(rows, CHECKIN_SCHEMA), 1, F.timestamp_seconds(F.lit(int(at(0).timestamp()))))
    assert {r.user_id: (r.s, r.n_steps) for r in found.withColumn("s", F.unix_seconds("reached_at")).collect()} == {u: (reached[u], n) for u, n in steps.items()}
    assert max(steps.values()) > 2


def test_checkins_stay_where_they_are_when_contacts_are_looked_up(spark):
    rows = spark.range(100).selectExpr("id as user_id", "timestamp_seconds(id) as ts", "id % 5 * 1.0D as lat", "id % 3 * 1.0D as lon", "id % 2 as span")
    plan = meetings._met(rows, rows.where("user_id = 7"), 3600)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan and "SortMergeJoin" not in plan


def test_recommendations_of_busy_users_come_from_several_slices(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(u, at(u), float(v % 4), 10.0, v) for u in range(1, 30) for v in rng.sample(range(60), 50 if u < 3 else 4)]
    checkins = spark.createDataFrame(rows, CHECKIN_SCHEMA)
    whole = sorted(tuple(r) for r in venue_recommendations(checkins).collect())
    monkeypatch.setattr(config, "PART_ROWS", 7)
    found = venue_recommendations(checkins)
    n_parts = -(-len({(r[0], r[4]) for r in rows}) // 7)
    assert f", {n_parts}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()  # more rows, more partitions
    assert sorted(tuple(r) for r in found.collect()) == whole


def test_recommended_venues_are_new_and_near(spark):
    rows = [(u, at(u), 10.0 + (v > 5) * 30, 10.0, v) for u in range(1, 7) for v in range(1, 12) if (u + v) % 3]
    rows += [(9, at(0), 10.0, 10.0, 1), (9, at(1), 10.0, 10.0, None), (10, at(0), None, None, 99)]
    found: dict = {}
    for r in venue_recommendations(spark.createDataFrame(rows, CHECKIN_SCHEMA), k=4).orderBy("user_id", "rank").collect():
        assert r.rank == len(found.setdefault(r.user_id, [])) + 1
        found[r.user_id].append((r.loc_id, r.score))
    visited = {u: {r[4] for r in rows if r[0] == u} for u in found}
    assert set(found) == {*range(1, 7), 9, 10}
    for user, venues in found.items():
        assert len({v for v, _ in venues} - visited[user]) == len(venues) == min(4, 12 - len(visited[user] - {None}))
        assert [s for _, s in venues] == sorted((s for _, s in venues), reverse=True)
    assert {v for v, _ in found[9]} == {2, 3, 4, 5}  # those of the area that user 9 knows
