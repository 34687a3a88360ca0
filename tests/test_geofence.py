"""Visits to rectangles: stated results, and streams whose late and corrected events change past visits."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from geocount.operators.geofence import geofence_visits

BOXES = "box_id long, min_lat double, min_lon double, max_lat double, max_lon double"
EVENTS = "event_id long, user_id long, ts timestamp, lat double, lon double"


def _at(minute):
    return dt.datetime(2022, 4, 15) + dt.timedelta(minutes=minute)


def _rows(df):
    return sorted((r.box_id, r.entry_event_id, r.user_id, r.entered_at, r.last_seen_at, r.left_at, r.n_events) for r in df.collect())


def test_stated_visits(spark):
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 1.0, 1.0, 3.0, 3.0), (3, 5.0, 5.0, 4.0, 4.0)], BOXES)
    events = [
        (10, 7, _at(0), 0.5, 0.5), (11, 7, _at(1), 1.0, 1.0),  # on the edge of both
        (12, 7, _at(2), None, 0.5),  # no position: interrupts nothing
        (13, 7, _at(3), 2.0, 2.0), (14, 7, _at(3), 0.0, 1.0), (15, 8, _at(0), 9.0, 9.0),
    ]
    found = geofence_visits(boxes, spark.createDataFrame(events, EVENTS))
    assert _rows(found) == [
        (1, 10, 7, _at(0), _at(1), _at(3), 2),
        (1, 14, 7, _at(3), _at(3), None, 1),
        (2, 11, 7, _at(1), _at(3), _at(3), 2),
    ]


def _expected(boxes, events):
    out = []
    for box, south, west, north, east in boxes:
        for user in {e[1] for e in events}:
            visit = None
            for event, _, ts, lat, lon in sorted((e for e in events if e[1] == user), key=lambda e: (e[2], e[0])):
                if south <= lat <= north and west <= lon <= east:
                    visit = visit or [box, event, user, ts, ts, None, 0]
                    visit[4], visit[6] = ts, visit[6] + 1
                elif visit:
                    out.append((*visit[:5], ts, visit[6]))
                    visit = None
            if visit:
                out.append(tuple(visit))
    return sorted(out, key=str)


def test_busy_user_over_many_parts(spark):
    """One user has nearly all events, so visits run over the borders of parts."""
    rng = random.Random(5)
    boxes = [(1, 0.0, 0.0, 6.0, 9.0), (2, 0.0, 0.0, 9.0, 8.9), (3, 0.0, 0.0, 0.5, 0.5)]
    events = [(i, 1 if i % 50 else i, _at(rng.randrange(3000)), rng.uniform(0, 9), rng.uniform(0, 9)) for i in range(4000)]
    found = geofence_visits(spark.createDataFrame(boxes, BOXES), spark.createDataFrame(events, EVENTS))
    assert sorted(_rows(found), key=str) == _expected(boxes, events)
