"""Order statistics and balanced tiles.

The upper median of n values is the element at zero-based position
floor(n / 2) of their ascending order, so it is always an element (3 for 1, 2,
3, 4).  It is found exactly without gathering a group in one task: distinct
values are counted, range-partitioned by (group, value), each partition keeps
running counts, and a small table of per-partition totals (partitions x
groups rows) gives every partition its offset.  The partitioned table is
checkpointed first so that partition numbers stay fixed between the steps.

Balanced tiles split at per-tile upper medians on alternating axes.  Tile
membership depends only on a row's coordinates, so the rounds run on distinct
coordinates with their multiplicities, and the collected pivots (at most
2**depth) turn into a column expression evaluated on every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.config import checkpoint_dir, materialize
from geocount.functions.geo import is_valid_point

# Deepest tiling allowed: 2**MAX_DEPTH pivots per round are kept on the driver as parameters.
MAX_DEPTH = 16


def upper_medians(counts: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Exact upper median of ``value`` per group of ``keys``, values weighted by ``weight``.

    ``counts`` holds distinct (keys, value) rows with a positive weight.
    Returns ``keys..., pivot``.
    """
    keys = list(keys)
    checkpoint_dir(counts.sparkSession)
    ranged = (
        counts.select(*keys, value, weight)
        .repartitionByRange(*keys, value)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = ranged.withColumn(
        "__cum",
        F.sum(weight).over(
            Window.partitionBy("__part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    part_tot = ranged.groupBy("__part", *keys).agg(F.sum(weight).alias("__pt"))
    wk = Window.partitionBy(*keys).orderBy("__part")
    offsets = part_tot.select(
        "__part",
        *keys,
        F.coalesce(F.sum("__pt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.floor(F.sum("__pt").over(wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / 2).alias("__k"),
    )
    located = within.join(F.broadcast(offsets), ["__part", *keys])
    hit = (F.col("__off") + F.col("__cum") - F.col(weight) <= F.col("__k")) & (
        F.col("__k") < F.col("__off") + F.col("__cum")
    )
    return located.where(hit).select(*keys, F.col(value).alias("pivot"))


def side_of(value: str, pivot: str = "pivot"):
    return (
        F.when(F.col(value) < F.col(pivot), F.lit(-1))
        .when(F.col(value) == F.col(pivot), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def median_split(checkins: DataFrame, key: str = "lat") -> DataFrame:
    """Label rows lower (-1), equal (0) or higher (1) than the exact upper median of ``key``.

    Rows with a null or NaN key are dropped.
    """
    kept = checkins.where(F.col(key).isNotNull() & ~F.isnan(key))
    counts = kept.groupBy(key).agg(F.count(F.lit(1)).alias("__w"))
    pivot = upper_medians(counts, [], key, "__w").select("pivot").scalar()
    return kept.withColumn("pivot", pivot).withColumn("side", side_of(key))


def approx_median_split(checkins: DataFrame, key: str = "lat", accuracy: int = 100_000) -> DataFrame:
    """As :func:`median_split` with a one-pass approximate median; the pivot is still a data value."""
    kept = checkins.where(F.col(key).isNotNull() & ~F.isnan(key))
    pivot = kept.select(F.percentile_approx(key, 0.5, accuracy)).scalar()
    return kept.withColumn("pivot", pivot).withColumn("side", side_of(key))


def tile_expression(points: DataFrame, depth: int, pivots_fn) -> Column:
    """The tile of a row as a column expression of its (lat, lon), after ``depth`` median splits.

    Latitude is split first, then the axes alternate.  A round has at most
    2**round pivots, a bounded parameter table, so ``pivots_fn(points with
    tile, axis)`` is collected and folded into a map lookup; each round is one
    aggregation pass over ``points`` and no tile table is joined or stored.
    """
    if depth > MAX_DEPTH:
        raise ValueError(f"depth {depth} exceeds {MAX_DEPTH}")
    tile = F.lit(0)
    for r in range(depth):
        axis = "lat" if r % 2 == 0 else "lon"
        pivots = {row["tile"]: row["pivot"] for row in pivots_fn(points.withColumn("tile", tile), axis).collect()}
        if not pivots:
            break
        lookup = F.create_map(*[x for t, p in sorted(pivots.items()) for x in (F.lit(t), F.lit(p))])
        up = F.coalesce(F.col(axis) >= F.element_at(lookup, tile), F.lit(False))
        tile = (tile * 2 + F.when(up, 1).otherwise(0)).cast("int")
    return tile


def _valid(checkins: DataFrame) -> DataFrame:
    return checkins.where(F.col("ts").isNotNull() & is_valid_point("lat", "lon"))


def balanced_tiles(checkins: DataFrame, depth: int = 6) -> DataFrame:
    """Assign valid check-ins to 2**depth tiles by exact upper-median splits on alternating axes.

    Rounds run on the distinct coordinates with their multiplicities (saved
    once), since a row's tile depends only on its coordinates; the final tile
    is then computed on every row by the collected pivots, without a join.
    """
    valid = _valid(checkins)
    points = materialize(
        valid.groupBy((F.col("lat") + F.lit(0.0)).alias("lat"), (F.col("lon") + F.lit(0.0)).alias("lon")).agg(
            F.count(F.lit(1)).alias("__w")
        )
    )

    def exact(tiles: DataFrame, axis: str) -> DataFrame:
        counts = tiles.groupBy("tile", axis).agg(F.sum("__w").alias("__w"))
        return upper_medians(counts, ["tile"], axis, "__w")

    tile = tile_expression(points, depth, exact)
    return valid.select("user_id", "ts", "lat", "lon", "loc_id", tile.alias("tile"))


def approx_balanced_tiles(checkins: DataFrame, depth: int = 6, accuracy: int = 10_000) -> DataFrame:
    """As :func:`balanced_tiles` with per-tile approximate medians: one sketch pass per round."""
    valid = _valid(checkins)

    def approx(tiles: DataFrame, axis: str) -> DataFrame:
        return tiles.groupBy("tile").agg(F.percentile_approx(axis, 0.5, accuracy).alias("pivot"))

    tile = tile_expression(valid, depth, approx)
    return valid.select("user_id", "ts", "lat", "lon", "loc_id", tile.alias("tile"))


def tile_summary(tiled: DataFrame) -> DataFrame:
    """Population and bounding box of each non-empty tile."""
    return tiled.groupBy("tile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )
