"""Catchment statistics of probe sites over the whole check-in history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.functions.geo import haversine_km
from geocount.operators.snapshot import valid_checkins
from geocount.operators.spatial import KM, explode_region_cells, with_circle_bounds, with_point_cell

# Grid cell size for site searches, in km (about one degree of latitude).
SITE_CELL_KM = 111.0
# Largest exploded site-cell table that is broadcast to every task.
BROADCAST_MAX_CELLS = 2_000_000


def site_radius_visitors(sites: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per site: valid check-ins within its radius ``km`` and their distinct users.

    Sites without a coordinate, or with a size that is null or not above 0,
    get null counts.  Check-ins get one grid cell; each site's circle is
    exploded to the cells it touches, and the two meet in a hash join with the
    exact great-circle test as its condition.
    """
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("km") > 0)
    good = sites.where(ok).select("site_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "km")
    good = with_circle_bounds(good.withColumn(KM, F.lit(SITE_CELL_KM)), "s_lat", "s_lon", F.col("km"))
    cells = explode_region_cells(good, "r_min_lat", "r_min_lon", "r_max_lat", "r_max_lon").where(
        F.col("cell_i").isNotNull()
    ).select("site_id", "s_lat", "s_lon", "km", "cell_i", "cell_j")
    points = with_point_cell(
        valid_checkins(checkins).select("user_id", "lat", "lon").withColumn(KM, F.lit(SITE_CELL_KM)), "lat", "lon"
    ).drop(KM)
    if cells.count() <= BROADCAST_MAX_CELLS:
        cells = F.broadcast(cells)
    hits = points.join(cells, ["cell_i", "cell_j"]).where(
        haversine_km("s_lat", "s_lon", "lat", "lon") <= F.col("km")
    )
    counts = hits.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )
    flagged = sites.select("site_id", ok.alias("__ok")).join(counts, "site_id", "left")
    return flagged.select(
        "site_id",
        F.when(F.col("__ok"), F.coalesce("n_checkins", F.lit(0))).alias("n_checkins"),
        F.when(F.col("__ok"), F.coalesce("n_users", F.lit(0))).alias("n_users"),
    )
