"""Rectangle, interior and band searches, and order statistics, on small planar point sets."""

from __future__ import annotations

import pytest

from geocount.operators import filters, tiling
from geocount.schema import CHECKIN_SCHEMA

# Ten points; ids from 1 in this order.
SCATTER = [(1, 1), (4.5, 2), (3.5, 4), (1.5, 4.5), (2.5, 2), (3, 3), (5, 3.5), (0.5, 3), (4, 1), (1.5, 2.5)]
PARABOLA = [(1, 16), (3, 4), (5, 0), (7, 4), (9, 16)]


def _points(spark, pts):
    rows = [(i + 1, None, float(x), float(y), None) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, CHECKIN_SCHEMA)


def _boxes(spark, boxes):
    return spark.createDataFrame(
        [(i, "b", *map(lambda v: None if v is None else float(v), b)) for i, b in enumerate(boxes)],
        "box_id bigint, label string, min_lat double, min_lon double, max_lat double, max_lon double",
    )


def test_range_and_interior(spark):
    pts = _points(spark, SCATTER)
    boxes = _boxes(spark, [(0, 0, 100, 100), (2, 1.5, 4.5, 4)])
    got = {}
    for r in filters.range_query(boxes, pts).collect():
        got.setdefault(r.box_id, set()).add(r.user_id)
    assert len(got[0]) == 10
    assert got[1] == {2, 3, 5, 6}
    inner = {r.user_id for r in filters.interior_query(boxes, pts).where("box_id = 1").collect()}
    assert inner == {5, 6}


def test_parabola_box(spark):
    got = {r.user_id for r in filters.range_query(_boxes(spark, [(2, 0, 6, 5)]), _points(spark, PARABOLA)).collect()}
    assert got == {2, 3}


def test_edge_box_from_a_tied_split(spark):
    pts = _points(spark, [(0, 10), (0, 0)])
    got = {r.user_id for r in filters.range_query(_boxes(spark, [(-1, 9, 1, 11)]), pts).collect()}
    assert got == {1}


def test_bad_boxes_match_nothing(spark):
    pts = _points(spark, SCATTER)
    boxes = _boxes(spark, [(4, 0, 2, 5), (None, 0, 5, 5), (float("nan"), 0, 5, 5), (3, 3, 3, 3)])
    counts = {r.box_id: r.n_checkins for r in filters.search_box_counts(boxes, pts).collect()}
    assert counts == {0: 0, 1: 0, 2: 0, 3: 1}
    assert filters.interior_query(boxes, pts).count() == 0


def test_band_query(spark):
    pts = _points(spark, [(-1, 0), (0, 0), (1, 0), (9, 0), (10, 0), (11, 0)])
    boxes = _boxes(spark, [(0, -5, 10, 5), (5, 1, 4, 2)])
    got = {(r.box_id, r.axis): r.n_rows for r in filters.band_query(boxes, pts).collect()}
    assert got == {(0, "lat"): 4, (0, "lon"): 6, (1, "lat"): 0, (1, "lon"): 0}


@pytest.mark.parametrize(
    "values,pivot", [([1, 3, 5, 7, 9], 5), ([9, 7, 5, 3, 1], 5), ([1, 2, 3, 4], 3), ([4], 4), ([2, 2, 1, 2], 2)]
)
def test_upper_median(spark, values, pivot):
    pts = _points(spark, [(v, 0) for v in values])
    rows = tiling.median_split(pts, "lat").collect()
    assert {r.pivot for r in rows} == {pivot}
    assert sorted((r.lat, r.side) for r in rows) == sorted((float(v), (v > pivot) - (v < pivot)) for v in values)


def test_median_split_on_the_other_axis(spark):
    rows = tiling.median_split(_points(spark, PARABOLA), "lon").collect()
    sides = {r.user_id: r.side for r in rows}
    assert {r.pivot for r in rows} == {4.0}
    assert sides == {3: -1, 2: 0, 4: 0, 1: 1, 5: 1}


def test_medians_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2001).selectExpr("id AS user_id", "CAST(NULL AS timestamp) AS ts",
                                          "CAST((id * 7919) % 2001 AS double) AS lat", "0.0 AS lon",
                                          "CAST(NULL AS bigint) AS loc_id")
    for parts in (1, 5, 13):
        assert tiling.median_split(df.repartition(parts), "lat").select("pivot").first()[0] == 1000.0
