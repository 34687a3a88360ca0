"""Settlements: groups of check-in places linked by short steps.

Space is cut into cubes so small that all places in one are within a step of each
other, so a dense quarter is one node however many places it has.  Two cubes are
linked when any two of their places are close enough.  Mostly the boxes around
their places decide that: even the farthest corners are close, or the nearest
ones are not.  Only the pairs of cubes left open are cut finer, round by round,
until their parts decide.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocount.config import materialize
from geocount.functions.geo import on_unit_sphere, straight_distance
from geocount.operators.graph import connected_components
from geocount.operators.snapshot import valid_checkins

#: Bits of a cube's place on each axis.
AXIS_BITS = 20
#: A side is halved so often in each round, up to the last depth; parts are then smaller than a micrometre.
HALVINGS, LAST_DEPTH = 3, 18
_BOX = [f"{f}_{c}" for c in "xyz" for f in ("min", "max")]


def _packed(axes: list[Column], bits: int) -> Column:
    number = F.lit(0).cast("long")
    for axis in axes:
        number = number * 2**bits + axis
    return number


def _boxes(points: DataFrame, keys: list[str]) -> DataFrame:
    return points.groupBy(*keys).agg(*(getattr(F, name[:3])(name[4:]).alias(name) for name in _BOX))


def _as(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(*(F.col(c).alias(f"{side}_{c}") for c in boxes.columns))


def _decided(pairs: DataFrame, reach: float) -> DataFrame:
    """Pairs that may be linked: ``linked`` is true when all their places are close, null when that is open."""
    least, most = F.lit(0.0), F.lit(0.0)
    for c in "xyz":
        a_min, a_max, b_min, b_max = (F.col(f"{s}_{f}_{c}") for s in "ab" for f in ("min", "max"))
        gap = F.greatest(a_min - b_max, b_min - a_max, F.lit(0.0))
        span = F.greatest(a_max - b_min, b_max - a_min)
        least, most = least + gap * gap, most + span * span
    return pairs.where(least <= reach * reach).withColumn("linked", F.when(most <= reach * reach, True))


def _linked_cubes(points: DataFrame, reach: float, side: float) -> DataFrame:
    """``a`` and ``b`` for every two cubes with places at most ``reach`` apart."""
    cubes = materialize(_boxes(points, ["cube", "i", "j", "k"]))
    far = int(reach / side) + 1
    steps = [s for s in itertools.product(range(-far, far + 1), repeat=3) if s > (0, 0, 0)]
    steps = F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip(s, ("di", "dj", "dk")))) for s in steps))
    near = cubes.withColumn("step", F.explode(steps)).select(
        "*", *((F.col(c) + F.col(f"step.d{c}")).alias(f"n{c}") for c in "ijk")
    )
    # Most neighbours of a cube hold no ground: their middle is too far from the sphere.
    middle = sum(((F.col(f"n{c}") + 0.5) * side - 1.0) * ((F.col(f"n{c}") + 0.5) * side - 1.0) for c in "ijk")
    near = near.where(F.abs(F.sqrt(middle) - 1.0) <= side).withColumn("b_cube", _packed([F.col(f"n{c}") for c in "ijk"], AXIS_BITS))
    pairs = _as(near.select("cube", *_BOX, "b_cube"), "a").withColumnRenamed("a_b_cube", "b_cube").join(_as(cubes.drop("i", "j", "k"), "b"), "b_cube")
    pairs = materialize(_decided(pairs, reach).select("a_cube", "b_cube", F.lit(0).cast("long").alias("a_part"), F.lit(0).cast("long").alias("b_part"), "linked"))
    found, depth = pairs.where("linked").select("a_cube", "b_cube"), 0
    while (pairs := pairs.where("linked is null")).head(1):
        if depth == LAST_DEPTH:  # places closer to the limit than coordinates can tell
            return found.union(pairs.select("a_cube", "b_cube")).toDF("a", "b")
        part = lambda d: _packed([F.floor((F.col(c) + 1.0 - F.col(i) * side) / (side / 2**d)) for c, i in zip("xyz", "ijk")], LAST_DEPTH + 1)
        open_cubes = pairs.select(F.col("a_cube").alias("cube")).union(pairs.select("b_cube")).distinct()
        parts = points.join(open_cubes, "cube").withColumns({"whole": part(depth), "part": part(depth + HALVINGS)})
        parts = materialize(_boxes(parts, ["cube", "whole", "part"]))
        a = _as(parts, "a").withColumnRenamed("a_whole", "whole_a")
        b = _as(parts, "b").withColumnRenamed("b_whole", "whole_b")
        pairs = pairs.select("a_cube", "b_cube", F.col("a_part").alias("whole_a"), F.col("b_part").alias("whole_b"))
        pairs = pairs.join(a, ["a_cube", "whole_a"]).join(b, ["b_cube", "whole_b"])
        pairs = materialize(_decided(pairs, reach).select("a_cube", "b_cube", "a_part", "b_part", "linked"))
        linked = pairs.where("linked").select("a_cube", "b_cube").distinct()
        found = found.union(linked)
        pairs = pairs.join(linked, ["a_cube", "b_cube"], "left_anti")
        depth += HALVINGS
    return found.toDF("a", "b")


def location_clusters(checkins: DataFrame, km: float = 1.0) -> DataFrame:
    """Groups of exact coordinates that can be reached from each other in steps of at most ``km``.

    Uses valid check-ins of all times.  Returns, for each group, ``lat, lon`` of its
    southernmost (then westernmost) coordinate, ``n_points``, ``n_checkins`` and
    ``n_users``.  Steps may cross the 180 degree meridian and the poles.
    """
    reach = straight_distance(km)
    side = reach / 3**0.5 * (1 - 1e-9)
    if not 2 / side < 2**AXIS_BITS:
        raise ValueError(f"steps of {km} km are too short to be told apart")
    place = [(F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")]
    visits = valid_checkins(checkins).groupBy(*place, "user_id").agg(F.count("*").alias("n"))
    visits = visits.withColumns(on_unit_sphere("lat", "lon"))
    visits = visits.withColumns({i: F.floor((F.col(c) + 1.0) / side) for c, i in zip("xyz", "ijk")})
    visits = materialize(visits.withColumn("cube", _packed([F.col(c) for c in "ijk"], AXIS_BITS)))
    points = materialize(visits.groupBy("lat", "lon", "x", "y", "z", "i", "j", "k", "cube").agg(F.sum("n").alias("n")))

    groups = materialize(connected_components(_linked_cubes(points, reach, side)))
    group = F.coalesce("component", "cube").alias("group")
    in_group = lambda rows: rows.join(groups, rows["cube"] == groups["node"], "left").withColumn("group", group)
    places = in_group(points).groupBy("group").agg(
        F.min(F.struct("lat", "lon")).alias("first"), F.count("*").alias("n_points"), F.sum("n").alias("n_checkins")
    )
    users = in_group(visits.select("cube", "user_id").distinct()).select("group", "user_id").distinct()
    users = users.groupBy("group").agg(F.count("*").alias("n_users"))
    return places.join(users, "group").select("first.lat", "first.lon", "n_points", "n_checkins", "n_users")
