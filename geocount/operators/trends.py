"""Trend views of the time and grid summaries: real-date series, shares, moving averages, hotspots."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.geo import is_finite, truncated_cell
from geocount.operators.stats import grid_counts, time_counts


def period_series(checkins: DataFrame) -> DataFrame:
    """Daily and monthly counts keyed by a real date; a month by its first day."""
    dated = checkins.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("__d"))
    keyed = dated.select(
        F.inline(
            F.array(
                F.struct(F.lit("day").alias("grain"), F.col("__d").alias("period_start")),
                F.struct(F.lit("month").alias("grain"), F.trunc("__d", "month").alias("period_start")),
            )
        )
    )
    return keyed.groupBy("grain", "period_start").agg(F.count(F.lit(1)).alias("n"))


def hour_share(checkins: DataFrame) -> DataFrame:
    """Each hour of day's share of all check-ins, as a whole percent rounded half to even.

    The total is a scalar subquery over the (at most 24) hour rows.
    """
    hours = time_counts(checkins).where(F.col("grain") == "hour").select(
        F.col("period").alias("hour"), "n"
    )
    total = hours.select(F.sum("n")).scalar()
    return hours.select(
        "hour", "n", F.bround(F.col("n") * 100.0 / total, 0).cast("int").alias("pct")
    )


def daily_moving_average(checkins: DataFrame) -> DataFrame:
    """Centred seven-row mean of the daily counts; null for the first and last three rows.

    Rows are days with data, in order; missing days are not filled.  The
    window runs over one row per day, bounded by the calendar.
    """
    daily = period_series(checkins).where(F.col("grain") == "day").select(
        F.col("period_start").alias("day"), "n"
    )
    w = Window.orderBy("day").rowsBetween(-3, 3)
    return daily.select(
        "day", "n", F.when(F.count("n").over(w) == 7, F.avg("n").over(w)).alias("avg7")
    )


def hotspots(checkins: DataFrame, min_pct: float = 0.1) -> DataFrame:
    """Whole-degree cells holding at least ``min_pct`` percent of all check-ins, with their share."""
    return hotspots_of(grid_counts(checkins), min_pct)


def hotspots_of(cells: DataFrame, min_pct: float = 0.1) -> DataFrame:
    """The cells of a grid count that hold at least ``min_pct`` percent of its total, with their share.

    The total is taken over all cells before filtering, as a scalar subquery
    over the cell table, so no step gathers the cells in one task.
    """
    with_total = cells.withColumn("__total", cells.select(F.sum("n")).scalar())
    # Exact decimal arithmetic: a cell at exactly the threshold share is kept.
    threshold = F.col("__total") * F.lit(Decimal(str(min_pct)))
    return with_total.where(F.col("n") * F.lit(100) >= threshold).select(
        "cell_lat", "cell_lon", "n", (F.col("n") * 100.0 / F.col("__total")).alias("pct")
    )


def hotspot_monthly_series(checkins: DataFrame, min_pct: float = 0.1) -> DataFrame:
    """Monthly counts for each hotspot cell; months without rows are absent."""
    spots = hotspots(checkins, min_pct).select("cell_lat", "cell_lon")
    monthly = checkins.where(
        F.col("ts").isNotNull() & is_finite("lat") & is_finite("lon")
    ).groupBy(
        truncated_cell("lat").alias("cell_lat"),
        truncated_cell("lon").alias("cell_lon"),
        F.date_format("ts", "yyyyMM").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # Each hotspot holds at least min_pct percent of all rows, so there are at
    # most 100 / min_pct of them (1000 by default): a bounded broadcast.
    return monthly.join(F.broadcast(spots), ["cell_lat", "cell_lon"]).select(
        "cell_lat", "cell_lon", "month", "n"
    )
