"""One clean check-in history from several sources, with lost coordinates restored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocount.functions.geo import is_valid_point
from geocount.schema import CHECKIN_COLUMNS


def venue_positions(checkins: DataFrame) -> DataFrame:
    """``loc_id, lat, lon``: the coordinate that most valid rows of a venue have (of equally many: the lowest)."""
    places = checkins.where(is_valid_point() & F.col("loc_id").isNotNull()).groupBy("loc_id", "lat", "lon").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", -F.col("lat"), -F.col("lon"), "lat", "lon")).alias("best")
    return places.groupBy("loc_id").agg(best).select("loc_id", "best.lat", "best.lon")


def restore_positions(checkins: DataFrame) -> DataFrame:
    """All rows and columns; rows without a valid coordinate take their venue's, or null ones if that has none.

    Only the rows without a coordinate are looked up; the others are never shuffled
    for it.
    """
    broken = checkins.where(~is_valid_point()).drop("lat", "lon").join(venue_positions(checkins), "loc_id", "left")
    return checkins.where(is_valid_point()).unionByName(broken)


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of several check-in tables with their ``source``, coordinates of 0.0 and -0.0 made equal."""
    rows = None
    for name, table in sources.items():
        part = table.select(*CHECKIN_COLUMNS, F.lit(name).alias("source")).withColumns({c: F.col(c) + 0.0 for c in ("lat", "lon")})
        rows = part if rows is None else rows.unionByName(part)
    return rows


def is_usable() -> Column:
    """Whether a restored row can stay in the history."""
    return F.col("ts").isNotNull() & is_valid_point()


def clean_history(restored: DataFrame) -> DataFrame:
    """Usable rows with equal ones merged, and ``n_rows``, how many each stands for."""
    return restored.where(is_usable()).groupBy(*CHECKIN_COLUMNS).agg(F.count("*").alias("n_rows"))
