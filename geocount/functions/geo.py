"""Great-circle geometry as Spark column expressions.

Formulas on a sphere of radius 6371.0 km, angles in radians, bearings
clockwise from north.  Everything stays inside Catalyst (no Python UDF), so
the expressions are code-generated and run on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by every distance and move.
EARTH_RADIUS_KM = 6371.0
# Kilometres per degree of latitude on that sphere; only used to size grid cells.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clamp_unit(x: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(-1.0), x))


def is_valid_point(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True for finite coordinates with |lat| <= 90 and |lon| <= 180, else False.

    Spark orders NaN above every number and comparisons with infinity fail the
    bounds, so the range test alone rejects NaN and infinite values.
    """
    lat, lon = _col(lat), _col(lon)
    return F.coalesce((F.abs(lat) <= 90.0) & (F.abs(lon) <= 180.0), F.lit(False))


def is_finite(x: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = _col(x)
    return F.coalesce(
        ~F.isnan(x) & (x != float("inf")) & (x != float("-inf")), F.lit(False)
    )


def is_number(x: Column | str) -> Column:
    """True for a non-null value that is not NaN (infinities included)."""
    x = _col(x)
    return F.coalesce(~F.isnan(x), F.lit(False))


def with_move(
    df: DataFrame,
    lat: str,
    lon: str,
    km: Column | float,
    bearing_deg: float,
    out_lat: str,
    out_lon: str,
) -> DataFrame:
    """Add the point reached from (lat, lon) by ``km`` on a bearing; no longitude wrap.

    d = km / R, phi2 = asin(sin phi1 cos d + cos phi1 sin d cos b),
    lam2 = lam1 + atan2(sin b sin d cos phi1, cos d - sin phi1 sin phi2).
    Each move is its own projection so chained moves do not nest into one
    exponentially large expression.
    """
    km = km if isinstance(km, Column) else F.lit(float(km))
    b = F.radians(F.lit(float(bearing_deg)))
    d = km / F.lit(EARTH_RADIUS_KM)
    phi1 = F.radians(F.col(lat))
    lam1 = F.radians(F.col(lon))
    tmp = f"__phi2_{out_lat}"
    df = df.withColumn(
        tmp, F.asin(_clamp_unit(F.sin(phi1) * F.cos(d) + F.cos(phi1) * F.sin(d) * F.cos(b)))
    )
    phi2 = F.col(tmp)
    lam2 = lam1 + F.atan2(F.sin(b) * F.sin(d) * F.cos(phi1), F.cos(d) - F.sin(phi1) * F.sin(phi2))
    return df.withColumns({out_lat: F.degrees(phi2), out_lon: F.degrees(lam2)}).drop(tmp)


def with_neighborhood_box(
    df: DataFrame,
    km: Column | float,
    lat: str = "lat",
    lon: str = "lon",
    prefix: str = "",
) -> DataFrame:
    """Add the catchment box of side ``km`` around (lat, lon).

    From the point go km/2 west, then km/2 south: the lower-left corner.  From
    that corner go km east, then km north: the upper-right corner.  The chain
    leaves the box slightly off-centre, and near a pole it may not contain its
    own centre; it is returned as computed.  Adds ``min_lat, min_lon, max_lat,
    max_lon`` (with ``prefix``).
    """
    km_col = km if isinstance(km, Column) else F.lit(float(km))
    half = km_col / F.lit(2.0)
    w_lat, w_lon = "__w_lat", "__w_lon"
    e_lat, e_lon = "__e_lat", "__e_lon"
    df = with_move(df, lat, lon, half, 270.0, w_lat, w_lon)
    df = with_move(df, w_lat, w_lon, half, 180.0, prefix + "min_lat", prefix + "min_lon")
    df = with_move(df, prefix + "min_lat", prefix + "min_lon", km_col, 90.0, e_lat, e_lon)
    df = with_move(df, e_lat, e_lon, km_col, 0.0, prefix + "max_lat", prefix + "max_lon")
    df = df.drop(w_lat, w_lon, e_lat, e_lon)
    return optimizer_barrier(df, [prefix + c for c in ("min_lat", "min_lon", "max_lat", "max_lon")])


def optimizer_barrier(df: DataFrame, columns: list[str]) -> DataFrame:
    """Re-emit ``columns`` through a one-element ``inline`` so later filters stay above them.

    Without it the optimizer pushes filters on derived columns (for example an
    inverted-box test) down through the projections and inlines the whole
    chain of moves into the filter, once per reference, which multiplies the
    trigonometry and can exceed the code generator's method size.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Great-circle distance in km; correct across the 180 degree meridian and at the poles."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2.0), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def in_closed_box(
    lat: Column | str,
    lon: Column | str,
    min_lat: Column | str,
    min_lon: Column | str,
    max_lat: Column | str,
    max_lon: Column | str,
) -> Column:
    """Closed-box test, edges included; longitude not wrapped."""
    lat, lon = _col(lat), _col(lon)
    return (
        (lat >= _col(min_lat))
        & (lat <= _col(max_lat))
        & (lon >= _col(min_lon))
        & (lon <= _col(max_lon))
    )


def in_wrapped_lon(lon: Column | str, min_lon: Column | str, max_lon: Column | str) -> Column:
    """True when lon + 360k lies in [min_lon, max_lon] for some integer k."""
    lon, lo, hi = _col(lon), _col(min_lon), _col(max_lon)
    shifted = lon + F.lit(360.0) * F.ceil((lo - lon) / F.lit(360.0))
    return (lo <= hi) & (shifted <= hi)


def truncated_cell(x: Column | str) -> Column:
    """Whole-degree cell, truncated toward zero (-97.75 gives -97, -0.4 gives 0)."""
    return _col(x).try_cast("int")


def on_unit_sphere(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """``x, y, z`` of a point on a sphere of radius 1.

    Straight distances between such points grow with great-circle distances and
    know neither poles nor a meridian where longitudes start again.
    """
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}


def straight_distance(km: float) -> float:
    """The straight distance on the unit sphere of points ``km`` apart on the ground."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def nearby_code(x: Column, y: Column, z: Column) -> Column:
    """One number for a point on the unit sphere, such that near points mostly get near numbers.

    It takes 21 bits of each coordinate in turns (a Z-order curve).
    """
    code = F.lit(0).cast("long")
    for turn, axis in enumerate((x, y, z)):
        bits = F.least(F.floor((axis + 1.0) * 2**20), F.lit(2**21 - 1)).cast("long")
        # Spread the bits so that two places lie free after each.
        for shift, mask in (
            (32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)
        ):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        code = code.bitwiseOR(F.shiftleft(bits, turn))
    return code


def distance_from_box(p: Column, box: Column, farthest: bool = False) -> Column:
    """Squared straight distance of a point (``x, y, z``) from the nearest, or farthest, place of a box (``min_x`` ... ``max_z``)."""
    out = F.lit(0.0)
    for axis in "xyz":
        below, above = box[f"min_{axis}"] - p[axis], p[axis] - box[f"max_{axis}"]
        gap = F.greatest(F.abs(below), F.abs(above)) if farthest else F.greatest(below, above, F.lit(0.0))
        out = out + gap * gap
    return out
