"""Great-circle distance, moves and catchment boxes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geocount.functions.geo import haversine_km, in_wrapped_lon, with_move, with_neighborhood_box

P = (53.589888, 10.003097)

# Boxes of side km around a point, corners to 1e-6 degrees.
BOXES = [
    (53.589888, 10.003097, 1, 53.5853912, 9.9955214, 53.5943834, 10.0106710),
    (0, 0, 5, -0.0224830, -0.0224830, 0.0224830, 0.0224830),
    (60, 0, 500, 57.6753894, -4.4897054, 61.8943542, 3.8769701),
    (0, 179.99, 5, -0.0224830, 179.9675170, 0.0224830, 180.0124830),
    (89.99, 0, 5, 89.9529103, -66.0214738, 89.9798555, -22.3429696),
]


def test_distance(spark):
    df = spark.createDataFrame([(*P, 53.378130, 7.199429)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert km == pytest.approx(186.983971, abs=1e-4)


def test_distance_across_the_meridian_and_at_the_pole(spark):
    df = spark.createDataFrame([(0.0, 179.99, 0.0, -179.99), (90.0, 0.0, 90.0, 120.0)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert d[0] == pytest.approx(2.2239, abs=1e-3)
    assert d[1] == pytest.approx(0.0, abs=1e-9)


def test_move_east_then_west_returns(spark):
    df = spark.createDataFrame([P], "lat double, lon double")
    df = with_move(df, "lat", "lon", 1.0, 90.0, "e_lat", "e_lon")
    df = with_move(df, "e_lat", "e_lon", 1.0, 270.0, "w_lat", "w_lon")
    r = df.first()
    assert abs(r.w_lat - P[0]) < 0.01 and abs(r.w_lon - P[1]) < 0.01


@pytest.mark.parametrize("lat,lon,km,a,b,c,d", BOXES)
def test_neighborhood_boxes(spark, lat, lon, km, a, b, c, d):
    df = spark.createDataFrame([(float(lat), float(lon), float(km))], "lat double, lon double, km double")
    r = with_neighborhood_box(df, F.col("km")).first()
    assert (r.min_lat, r.min_lon, r.max_lat, r.max_lon) == pytest.approx((a, b, c, d), abs=1e-6)


def test_box_contains_its_centre_away_from_poles(spark):
    df = spark.createDataFrame([P], "lat double, lon double")
    r = with_neighborhood_box(df, 1.0).first()
    assert r.min_lat < P[0] < r.max_lat and r.min_lon < P[1] < r.max_lon


def test_wrapped_longitude(spark):
    df = spark.createDataFrame(
        [(-179.99, 179.96, 180.01, True), (179.99, 179.96, 180.01, True), (0.0, 179.96, 180.01, False),
         (170.0, -190.0, -185.0, True), (10.0, 5.0, 20.0, True), (10.0, 20.0, 5.0, False)],
        "lon double, lo double, hi double, expect boolean",
    )
    for r in df.select(in_wrapped_lon("lon", "lo", "hi").alias("got"), "expect").collect():
        assert r.got == r.expect
