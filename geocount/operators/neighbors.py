"""Neighbour analytics over a snapshot: who is near whom at a cutoff.

Every job here starts from the snapshot of valid check-ins (each user's latest
valid position at the cutoff), reduces it to distinct occupied coordinates
(a crowded venue is one probe, however many users stand on it), runs the grid
join of :mod:`geocount.operators.spatial`, aggregates right after the join and
joins the per-coordinate answers back to the users.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocount.config import materialize
from geocount.functions.timefmt import cutoff_literal
from geocount.operators.box_totals import neighbors_of_points
from geocount.operators.snapshot import as_utc, snapshot_as_of, snapshots_at
from geocount.operators.spatial import (
    box_counts,
    box_point_pairs,
    occupied_points,
    radius_counts,
    radius_point_pairs,
)

#: Pairs of users are listed for so many users of a coordinate at once, so that a crowd is dealt over tasks.
USERS_AT_ONCE = 1000


def position_snapshot(checkins: DataFrame, cutoff: str | dt.datetime, shared: bool = True) -> DataFrame:
    """Each user's latest valid check-in at or before the cutoff.

    With ``shared`` (the default) the snapshot is materialized once, since the
    neighbour jobs read it on both sides of a self-join and for the join back
    to users; the check-ins are then scanned a single time.
    """
    snap = snapshot_as_of(checkins, cutoff, valid_only=True).select("user_id", "ts", "lat", "lon", "loc_id")
    return materialize(snap) if shared else snap


def users_by_location(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Users of a snapshot grouped by the exact coordinate they occupy.

    ``user_ids`` is ascending without repeats; ``n_users`` its length.  The id
    lists are built with partial aggregation in every map task.
    """
    return snapshot.groupBy(*keys, "lat", "lon").agg(
        F.array_sort(F.collect_set("user_id")).alias("user_ids")
    ).withColumn("n_users", F.size("user_ids").cast("bigint"))


def _standing_users(snapshot: DataFrame) -> DataFrame:
    """Occupied coordinates with ``users``, a list of structs with the ``user_id`` of everyone there, in ascending order."""
    return snapshot.groupBy("lat", "lon").agg(F.array_sort(F.collect_list(F.struct("user_id"))).alias("users"))


def _per_user(snapshot: DataFrame, per_point: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Give every snapshot user the answer of the coordinate it stands on."""
    return snapshot.select(*keys, "user_id", "lat", "lon").join(
        per_point, [*keys, "lat", "lon"], "inner"
    ).select(*keys, "user_id", *cols)


def neighbor_counts_of(
    snapshot: DataFrame, km: float | Column, keys: Sequence[str] = (), wrap: bool = False
) -> DataFrame:
    """Per snapshot user: other occupied coordinates in the box of side ``km``, and users there.

    Returns ``keys..., user_id, n_neighbors, n_box_users``; zeros are kept.
    """
    points = occupied_points(snapshot, keys)
    if isinstance(km, Column):
        points = points.join(snapshot.select(*keys, km.alias("__kmv")).distinct(), list(keys))
        km = F.col("__kmv")
    per_point = box_counts(points, km, keys, wrap=wrap)
    return _per_user(snapshot, per_point, keys, ["n_neighbors", "n_box_users"])


def neighbor_counts(
    checkins: DataFrame, cutoff: str | dt.datetime, km: float, wrap: bool = False
) -> DataFrame:
    """The flagship: per user at the cutoff, other occupied coordinates in the box around them.

    Many users on one coordinate count once; users on the user's own
    coordinate count zero; zeros are kept.  With ``wrap`` longitudes are
    compared modulo 360 so neighbours across the 180 degree meridian count.
    """
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    return neighbor_counts_of(snap, km, wrap=wrap).select("user_id", "n_neighbors")


def neighbor_counts_by_venue(checkins: DataFrame, cutoff: str | dt.datetime, km: float) -> DataFrame:
    """Per venue id: the users checked in there at the cutoff, and the mean of their neighbour counts.

    Users without a venue id form no row but still count as neighbours of others.
    """
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    venues = snap.where("loc_id is not null").select("user_id", "loc_id")
    return neighbor_counts_of(snap, km).join(venues, "user_id").groupBy("loc_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("n_neighbors").alias("mean_neighbors")
    )


def neighbor_user_counts(checkins: DataFrame, cutoff: str | dt.datetime, km: float) -> DataFrame:
    """Per user at the cutoff, the other users in the box around them, co-located users included."""
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    return neighbor_counts_of(snap, km).select("user_id", F.col("n_box_users").alias("n_users"))


def box_join(checkins: DataFrame, cutoff: str | dt.datetime, km: float) -> DataFrame:
    """Each user's neighbouring occupied coordinates with the users on them.

    One row per user u and coordinate q != p(u) in the box around p(u); a user
    with none gets one row with null ``nb_*`` columns.
    """
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    pairs = box_point_pairs(_standing_users(snap), km, outer=False, users="users")
    near = pairs.select(
        F.inline("p_users"), F.col("q_lat").alias("nb_lat"), F.col("q_lon").alias("nb_lon"),
        F.array_compact("q_users.user_id").alias("nb_user_ids"),
    )
    alone = box_counts(occupied_points(snap), km).where("n_neighbors = 0")
    alone = snap.join(alone, ["lat", "lon"], "left_semi").select(
        "user_id", *(F.lit(None).cast(near.schema[c].dataType).alias(c) for c in ("nb_lat", "nb_lon", "nb_user_ids"))
    )
    return near.unionByName(alone)


def radius_join(checkins: DataFrame, cutoff: str | dt.datetime, km: float) -> DataFrame:
    """Ordered pairs of different snapshot users at most ``km`` apart on the sphere, with the distance."""
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    points = _standing_users(snap)
    starts = F.sequence(F.lit(1), F.size("users"), F.lit(USERS_AT_ONCE))
    parts = F.transform(starts, lambda i: F.slice("users", i, F.lit(USERS_AT_ONCE)))
    pairs = radius_point_pairs(points.withColumn("users", F.explode(parts)), km, outer=False, users="users")
    users = pairs.select(F.inline("p_users"), "q_users", "distance_km")
    both = users.select("user_id", F.explode("q_users.user_id").alias("other_user_id"), "distance_km")
    return both.where(F.col("user_id") != F.col("other_user_id"))


def radius_user_counts_of(snapshot: DataFrame, km: float, keys: Sequence[str] = ()) -> DataFrame:
    points = occupied_points(snapshot, keys)
    return _per_user(snapshot, radius_counts(points, km, keys), keys, ["n_radius_users"])


def radius_user_counts(checkins: DataFrame, cutoff: str | dt.datetime, km: float) -> DataFrame:
    """Per user at the cutoff, other users within ``km`` great-circle distance; zeros kept."""
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    return radius_user_counts_of(snap, km).select("user_id", F.col("n_radius_users").alias("n_users"))


def histogram_bin(n: Column, width: int) -> Column:
    """Left-closed bin start of a count: floor((n - 1) / w) * w + 1 (0 falls in the bin at 1 - w)."""
    return (F.floor((n - F.lit(1)) / F.lit(width)) * F.lit(width) + F.lit(1)).cast("bigint")


def neighbor_histogram_of(counts: DataFrame, width: int = 8) -> DataFrame:
    """Users per bin of neighbour count; empty bins are absent."""
    return counts.groupBy(histogram_bin(F.col("n_neighbors"), width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_users")
    )


def snapshot_bundle(
    checkins: DataFrame, cutoff: str | dt.datetime, km: float, width: int = 8
) -> DataFrame:
    """Neighbour, box-user and radius-user counts and histogram bin from one snapshot.

    The snapshot is computed once and shared by both joins (Catalyst reuses the
    exchange), so all four answers describe the same positions.
    """
    _check_km(km)
    snap = position_snapshot(checkins, cutoff)
    box = neighbor_counts_of(snap, km)
    radius = radius_user_counts_of(snap, km)
    return box.join(radius, "user_id").select(
        "user_id",
        "n_neighbors",
        "n_box_users",
        F.col("n_radius_users"),
        histogram_bin(F.col("n_neighbors"), width).alias("bin_start"),
    )


def neighbor_count_series(
    checkins: DataFrame, cutoffs: Sequence[str | dt.datetime], km: float
) -> DataFrame:
    """The flagship count at many cutoffs, summarised per cutoff, from one pass over the data.

    Returns ``cutoff, n_users, sum_neighbors, max_neighbors, n_zero``; a
    cutoff with an empty snapshot gives 0, 0, null, 0.
    """
    _check_km(km)
    points = materialize(occupied_points(snapshots_at(checkins, cutoffs), ["cutoff"]))
    counts = neighbors_of_points(points, km, ["cutoff"])
    summary = counts.groupBy("cutoff").agg(
        F.sum("n_users").alias("n_users"),
        F.sum(F.col("n_neighbors") * F.col("n_users")).alias("sum_neighbors"),
        F.max("n_neighbors").alias("max_neighbors"),
        F.sum(F.when(F.col("n_neighbors") == 0, F.col("n_users"))).alias("n_zero"),
    )
    spark = checkins.sparkSession
    all_cuts = spark.range(1).select(
        F.explode(F.array(*[cutoff_literal(c) for c in sorted({as_utc(c) for c in cutoffs})])).alias("cutoff")
    )
    return all_cuts.join(summary, "cutoff", "left").select(
        "cutoff",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("sum_neighbors", F.lit(0)).cast("bigint").alias("sum_neighbors"),
        F.col("max_neighbors").cast("bigint").alias("max_neighbors"),
        F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
    )


def _check_km(km: float) -> None:
    if not (km > 0) or km == float("inf"):
        raise ValueError(f"neighbourhood size must be a positive finite number of km, got {km!r}")
