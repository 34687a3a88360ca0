"""The nearest other users of every user, however far away they are.

Occupied coordinates are packed into tiles of about ``TILE`` neighbouring points,
and tiles into a tree of boxes, as dense as the users are.  A point's own tile
already holds enough neighbours to bound the distance of its k-th one.  Each
point then goes down the tree, one join a level, into the boxes that may hold
somebody nearer, so users in a desert look at few tiles and users in a crowd
at small ones.  The tree is a table; nothing of it passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.config import materialize
from geocount.functions.geo import distance_from_box, haversine_km, nearby_code, on_unit_sphere
from geocount.sources.reports import number_rows

#: Points in a tile (the last one holds up to twice as many), and boxes below one box of the tree.
TILE = 64
#: Levels of the tree with up to so many boxes are broadcast.
BROADCAST_BOXES = 4096
#: Rounding of squared straight distances; candidates within it are compared exactly.
ROUNDING = 1e-13


def _apart(p: Column, q: Column) -> Column:
    """Squared straight distance of two points."""
    return (p["x"] - q["x"]) * (p["x"] - q["x"]) + (p["y"] - q["y"]) * (p["y"] - q["y"]) + (p["z"] - q["z"]) * (p["z"] - q["z"])


def _tiles(snapshot: DataFrame, k: int) -> tuple[DataFrame, int]:
    """``tile``, its ``points`` and its box, and the number of tiles.  Of a crowd on one point only the first k + 1 ids matter."""
    users = snapshot.select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"), "user_id")
    first = users.withColumn("n", F.row_number().over(Window.partitionBy("lat", "lon").orderBy("user_id"))).where(F.col("n") <= k + 1)
    points = first.groupBy("lat", "lon").agg(F.collect_list("user_id").alias("ids")).withColumns(on_unit_sphere("lat", "lon"))
    points = points.withColumn("code", nearby_code(*(F.col(c) for c in "xyz")))
    points = number_rows(points, [F.col("code"), F.col("lat"), F.col("lon")], "place", start=0, kind="long")
    n_tiles = max(points.count() // TILE, 1)
    tile = F.least(F.floor(F.col("place") / TILE), F.lit(n_tiles - 1)).alias("tile")
    bounds = [f(c).alias(f"{f.__name__}_{c}") for c in "xyz" for f in (F.min, F.max)]
    tiles = points.groupBy(tile).agg(F.collect_list(F.struct("lat", "lon", "x", "y", "z", "ids")).alias("points"), *bounds)
    return materialize(tiles), n_tiles


def _tree(tiles: DataFrame, n_tiles: int) -> list[DataFrame]:
    """Levels of boxes above the tiles, the single top box first: ``node`` and its ``children`` (id and box)."""
    axes = [f"{f}_{c}" for c in "xyz" for f in ("min", "max")]
    boxes, n, levels = tiles.select(F.col("tile").alias("id"), *axes), n_tiles, []
    while n > 1:
        children = F.collect_list(F.struct("id", *axes)).alias("children")
        level = boxes.groupBy(F.floor(F.col("id") / TILE).alias("node")).agg(
            children, *(getattr(F, a[:3])(a).alias(a) for a in axes)
        )
        n = -(-n // TILE)
        nodes = level.select("node", "children")
        levels.insert(0, F.broadcast(nodes) if n <= BROADCAST_BOXES else nodes)
        boxes = level.select(F.col("node").alias("id"), *axes)
    return levels


def nearest_users(snapshot: DataFrame, k: int) -> DataFrame:
    """For every user of a snapshot the ``k`` nearest other users (all, if there are fewer).

    Returns ``user_id, rank, other_user_id, distance_km``, the great-circle distance.
    Equally near users rank by id; those on the same coordinate are at distance 0.
    """
    tiles, n_tiles = _tiles(snapshot, k)
    own = lambda p: F.get(F.array_sort(F.transform("points", lambda q: _apart(p, q))), F.lit(k))
    bound = lambda p: F.coalesce(own(p), F.lit(4.0)) + ROUNDING  # no two points are farther apart than the diameter
    probes = tiles.select(F.explode(F.transform("points", lambda p: F.struct(
        *(p[c].alias(c) for c in ("lat", "lon", "x", "y", "z")), bound(p).alias("bound")))).alias("p"))
    near = probes.withColumn("node", F.lit(0).cast("long"))
    for level in _tree(tiles, n_tiles):
        within = F.filter("children", lambda c: distance_from_box(F.col("p"), c) <= F.col("p.bound"))
        near = near.join(level, "node").select("p", F.explode(F.transform(within, lambda c: c["id"])).alias("node"))

    met = near.join(tiles.select(F.col("tile").alias("node"), "points"), "node")
    close = F.filter("points", lambda q: _apart(F.col("p"), q) <= F.col("p.bound"))
    others = F.flatten(F.transform(close, lambda q: F.transform(q["ids"], lambda i: F.struct(
        haversine_km(F.col("p.lat"), F.col("p.lon"), q["lat"], q["lon"]).alias("km"), i.alias("id")))))
    best = lambda found: F.slice(F.array_sort(found), 1, k + 1)
    found = met.select("p.lat", "p.lon", best(others).alias("found")).groupBy("lat", "lon").agg(
        best(F.flatten(F.collect_list("found"))).alias("found")
    )
    users = snapshot.select("user_id", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).join(found, ["lat", "lon"])
    others = F.slice(F.filter("found", lambda o: o["id"] != F.col("user_id")), 1, k)
    return users.select("user_id", F.posexplode(others).alias("place", "other")).select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("other_user_id"), F.col("other.km").alias("distance_km")
    )
