"""Each user's check-ins in order: what came before, visits, travel and journeys between cells.

One user may hold a large share of all rows, so no task may need a whole user.
Check-ins are range-partitioned by user and time, which cuts a long history into
several parts of bounded size.  Each part looks at its own rows, and a small table with
the last row of every part tells the next one how its first user's history went on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.config import materialize, parts_for
from geocount.functions.geo import haversine_km, truncated_cell
from geocount.operators.snapshot import valid_checkins

#: Order of a user's check-ins; of rows in one instant, those without a venue come first.
ORDER = ["user_id", "ts", "loc_id", "lat", "lon"]
#: Moves of at most so many kilometres are never called impossible.
SHORT_MOVE_KM = 5.0
FASTEST_KMH = 1000.0


def with_previous(checkins: DataFrame) -> DataFrame:
    """Valid check-ins with ``previous``, the user's check-in before (null for the first), and ``part``.

    ``part`` numbers the range of users and times that a row lies in.
    """
    rows = valid_checkins(checkins).select(*ORDER)
    n_parts = parts_for(rows)
    rows = materialize(rows.repartitionByRange(n_parts, *ORDER).withColumn("part", F.spark_partition_id()))
    row = F.struct(*ORDER)
    in_part = Window.partitionBy("part").orderBy(*ORDER)
    # One row for each part; partitions without rows have none, so "before" is the last part with any.
    ends = rows.groupBy("part").agg(F.max(row).alias("end"))
    ends = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("end_before"))
    rows = rows.repartition(n_parts, "part").withColumn("previous", F.lag(row).over(in_part)).join(F.broadcast(ends), "part")
    previous = F.coalesce("previous", "end_before")
    return rows.withColumn("previous", F.when(previous["user_id"] == F.col("user_id"), previous)).drop("end_before")


def _moved():
    return (F.col("lat") != F.col("previous.lat")) | (F.col("lon") != F.col("previous.lon"))


def dwell_sessions(checkins: DataFrame) -> DataFrame:
    """Visits: each user's longest runs of successive check-ins at one exact coordinate.

    Returns ``user_id, visit_no, lat, lon, first_ts, last_ts, n_checkins``; visits
    count from 1 for each user.  No gap in time ends a visit, and the venue id may
    change within it.
    """
    starts = F.coalesce(_moved(), F.lit(True)).cast("long")
    rows = with_previous(checkins).withColumn("starts", starts)
    so_far = Window.partitionBy("part", "user_id").orderBy("ts", "loc_id", "lat", "lon").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("visit", F.sum("starts").over(so_far))
    # Only a part's first user has rows in earlier parts, so what passes between parts is a row for each at most.
    in_part = rows.groupBy("user_id", "part").agg(
        F.max("visit").alias("visits"), F.max(F.when(F.col("visit") == 0, F.col("ts"))).alias("more_ts"), F.count_if(F.col("visit") == 0).alias("more")
    )
    earlier = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later_parts = materialize(in_part.withColumn("before", F.sum("visits").over(earlier)).where("before is not null"))
    # Rows before a part's first new visit go on with the last one of the parts before.
    more = later_parts.where("more > 0").groupBy("user_id", F.col("before").alias("visit_no")).agg(F.max("more_ts").alias("more_ts"), F.sum("more").alias("more"))

    visits = rows.where("visit > 0 and user_id is not null").groupBy("part", "user_id", "visit").agg(
        F.min("lat").alias("lat"), F.min("lon").alias("lon"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_checkins"),
    )
    numbered = visits.join(F.broadcast(later_parts.select("user_id", "part", "before")), ["user_id", "part"], "left")
    numbered = numbered.withColumn("visit_no", F.col("visit") + F.coalesce("before", F.lit(0)))
    return numbered.join(F.broadcast(more), ["user_id", "visit_no"], "left").select(
        "user_id", "visit_no", "lat", "lon", "first_ts", F.coalesce("more_ts", "last_ts").alias("last_ts"),
        (F.col("n_checkins") + F.coalesce("more", F.lit(0))).alias("n_checkins"),
    )


def travel_profile(checkins: DataFrame) -> DataFrame:
    """Per user: moves between successive check-ins, their total and greatest length, and how many were impossibly fast.

    Returns ``user_id, n_moves, total_km, max_km, n_impossible``.  A move leads to
    another exact coordinate.  It is impossible when it is longer than
    ``SHORT_MOVE_KM`` and faster than ``FASTEST_KMH``, or takes no time at all.
    """
    km = F.when(_moved(), haversine_km("previous.lat", "previous.lon", "lat", "lon"))
    moves = with_previous(checkins).withColumn("km", km)
    hours = (F.unix_micros("ts") - F.unix_micros("previous.ts")) / F.lit(3_600_000_000.0)
    impossible = (F.col("km") > SHORT_MOVE_KM) & (F.col("km") > hours * FASTEST_KMH)
    return moves.groupBy("user_id").agg(
        F.count("km").alias("n_moves"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.max("km"), F.lit(0.0)).alias("max_km"),
        F.count_if(impossible).alias("n_impossible"),
    )


def cell_flows(checkins: DataFrame) -> DataFrame:
    """Journeys between whole-degree cells: successive check-ins of a user in different ones.

    Returns ``from_lat, from_lon, to_lat, to_lon, n_journeys, n_users``, a row for
    each direction with a journey.
    """
    cells = {
        "from_lat": truncated_cell("previous.lat"), "from_lon": truncated_cell("previous.lon"),
        "to_lat": truncated_cell("lat"), "to_lon": truncated_cell("lon"),
    }
    journeys = with_previous(checkins).where("previous is not null").select("user_id", *(c.alias(n) for n, c in cells.items()))
    journeys = journeys.where("from_lat <> to_lat or from_lon <> to_lon")
    per_user = journeys.groupBy(*cells, "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy(*cells).agg(F.sum("n").alias("n_journeys"), F.count("*").alias("n_users"))
