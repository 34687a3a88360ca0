"""Row selections: one user's rows, and rectangle and band searches.

Rectangle searches pair a small table of rectangles with the check-ins.  A
plain range condition would plan as a nested loop comparing every row with
every rectangle, so both sides get whole-degree cells instead: each rectangle
is exploded to the cells it covers, each check-in has one cell, and they meet
in a hash equi-join on the cell with the exact test as the join condition.
Cell numbers are clamped to just beyond the valid range, so out-of-range
coordinates are still compared as they are.  The exploded rectangle table is
broadcast when its row count is under a checked bound, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocount.functions.geo import is_number
from geocount.schema import CHECKIN_COLUMNS

# Largest exploded rectangle-cell table that is broadcast to every task.
BROADCAST_MAX_CELLS = 2_000_000


def find_user(checkins: DataFrame, user_id: int) -> DataFrame:
    """Every check-in of one user, as stored; the filter is pushed into the scan."""
    return checkins.where(F.col("user_id") == F.lit(int(user_id)))


def usable_boxes(boxes: DataFrame, strict: bool = False) -> DataFrame:
    """Rectangles that can match: no null or NaN corner, min <= max (min < max when ``strict``)."""
    ok = F.lit(True)
    for c in ("min_lat", "min_lon", "max_lat", "max_lon"):
        ok = ok & is_number(c)
    if strict:
        ok = ok & (F.col("min_lat") < F.col("max_lat")) & (F.col("min_lon") < F.col("max_lon"))
    else:
        ok = ok & (F.col("min_lat") <= F.col("max_lat")) & (F.col("min_lon") <= F.col("max_lon"))
    return boxes.where(ok)


def _degree_cell(x: Column, limit: float) -> Column:
    """Whole-degree cell number (floor), clamped to [-limit - 1, limit + 1]."""
    return F.least(F.greatest(F.floor(x), F.lit(-limit - 1.0)), F.lit(limit + 1.0)).cast("int")


def _cell_range(lo: Column, hi: Column, limit: float) -> Column:
    return F.sequence(_degree_cell(lo, limit), _degree_cell(hi, limit))


def _maybe_broadcast(df: DataFrame, bound: int = BROADCAST_MAX_CELLS) -> DataFrame:
    return F.broadcast(df) if df.count() <= bound else df


def _box_match(boxes: DataFrame, points: DataFrame, strict: bool) -> DataFrame:
    """Inner pairs (box, point) with the point inside the box (closed, or open when ``strict``)."""
    cells = (
        usable_boxes(boxes, strict)
        .select("box_id", "min_lat", "min_lon", "max_lat", "max_lon")
        .withColumn("__ci", F.explode(_cell_range(F.col("min_lat"), F.col("max_lat"), 90.0)))
        .withColumn("__cj", F.explode(_cell_range(F.col("min_lon"), F.col("max_lon"), 180.0)))
    )
    keyed = points.where(is_number("lat") & is_number("lon")).withColumns(
        {"__ci": _degree_cell(F.col("lat"), 90.0), "__cj": _degree_cell(F.col("lon"), 180.0)}
    )
    lat, lon = F.col("lat"), F.col("lon")
    if strict:
        inside = (
            (lat > F.col("min_lat")) & (lat < F.col("max_lat"))
            & (lon > F.col("min_lon")) & (lon < F.col("max_lon"))
        )
    else:
        inside = (
            (lat >= F.col("min_lat")) & (lat <= F.col("max_lat"))
            & (lon >= F.col("min_lon")) & (lon <= F.col("max_lon"))
        )
    cond = [keyed["__ci"] == cells["__ci"], keyed["__cj"] == cells["__cj"], inside]
    return keyed.join(_maybe_broadcast(cells), cond).drop("__ci", "__cj")


def points_in_boxes(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Points inside each rectangle, edges included, with all their columns and the rectangle's corners."""
    return _box_match(boxes, points, strict=False)


def range_query(boxes: DataFrame, checkins: DataFrame) -> DataFrame:
    """Check-ins inside each rectangle, edges included; longitude not wrapped."""
    return _box_match(boxes, checkins, strict=False).select("box_id", *CHECKIN_COLUMNS)


def interior_query(boxes: DataFrame, checkins: DataFrame) -> DataFrame:
    """Check-ins strictly inside each rectangle, edges excluded."""
    return _box_match(boxes, checkins, strict=True).select("box_id", *CHECKIN_COLUMNS)


def search_box_counts(boxes: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per rectangle: check-ins and distinct users ever inside it; 0 for boxes matching nothing."""
    hits = _box_match(boxes, checkins.select("user_id", "lat", "lon"), strict=False)
    counts = hits.groupBy("box_id").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )
    return boxes.select("box_id").join(counts, "box_id", "left").select(
        "box_id",
        F.coalesce("n_checkins", F.lit(0)).alias("n_checkins"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
    )


def box_occupancy(boxes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per rectangle: users whose snapshot position lies inside it (closed box)."""
    hits = _box_match(boxes, snapshot.select("user_id", "lat", "lon"), strict=False)
    counts = hits.groupBy("box_id").agg(F.count(F.lit(1)).alias("n_users"))
    return boxes.select("box_id").join(counts, "box_id", "left").select(
        "box_id", F.coalesce("n_users", F.lit(0)).alias("n_users")
    )


def band_query(boxes: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per rectangle, check-ins in its closed latitude band and in its closed longitude band.

    Each row is unpivoted to its two (axis, value) pairs inside the scan
    stage; bands are exploded to whole-degree slots of their axis and matched
    by a hash join on (axis, slot) with the exact test as join condition.
    """
    bands = boxes.select(
        "box_id",
        F.inline(
            F.array(
                F.struct(F.lit("lat").alias("axis"), F.col("min_lat").alias("lo"), F.col("max_lat").alias("hi")),
                F.struct(F.lit("lon").alias("axis"), F.col("min_lon").alias("lo"), F.col("max_lon").alias("hi")),
            )
        ),
    )
    good = bands.where(is_number("lo") & is_number("hi") & (F.col("lo") <= F.col("hi")))
    slots = good.withColumn("__s", F.explode(_cell_range(F.col("lo"), F.col("hi"), 180.0)))
    values = checkins.select(
        F.inline(
            F.array(
                F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("v")),
                F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("v")),
            )
        )
    ).where(is_number("v"))
    values = values.withColumn("__s", _degree_cell(F.col("v"), 180.0))
    cond = [
        values["axis"] == slots["axis"],
        values["__s"] == slots["__s"],
        (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")),
    ]
    hits = values.join(_maybe_broadcast(slots), cond)
    counts = hits.groupBy("box_id", slots["axis"].alias("axis")).agg(F.count(F.lit(1)).alias("n_rows"))
    return bands.select("box_id", "axis").join(counts, ["box_id", "axis"], "left").select(
        "box_id", "axis", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
