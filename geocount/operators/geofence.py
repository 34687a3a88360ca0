"""Visits to rectangles: when each user entered and left each of them.

As in :mod:`geocount.operators.succession`, a user's events are cut into ranges
of time, so that no task needs the whole history of a busy user; a table with one
row for each range carries the order over its borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.config import materialize
from geocount.functions.geo import is_valid_point
from geocount.operators.filters import points_in_boxes

#: Order of a user's events.
ORDER = ["user_id", "ts", "event_id"]
BOX = ["box_id", "min_lat", "min_lon", "max_lat", "max_lon"]
VISITS_SCHEMA = (
    "box_id long, entry_event_id long, user_id long, entered_at timestamp, last_seen_at timestamp, "
    "left_at timestamp, n_events long"
)


def with_next(events: DataFrame) -> DataFrame:
    """Events with a user, an instant and a valid position, with ``next``, the user's following one (null for the last).

    ``part`` numbers the range of users and times that an event lies in.
    """
    valid = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & is_valid_point("lat", "lon"))
    rows = valid.select(*ORDER, "lat", "lon").repartitionByRange(*ORDER)
    rows = materialize(rows.withColumn("part", F.spark_partition_id()))
    row = F.struct(*ORDER, "lat", "lon")
    # One row for each part that has events.
    begins = rows.groupBy("part").agg(F.min(row).alias("begin"))
    begins = begins.select("part", F.lead("begin").over(Window.orderBy("part")).alias("begin_after"))
    rows = rows.withColumn("next", F.lead(row).over(Window.partitionBy("part").orderBy(*ORDER))).join(F.broadcast(begins), "part")
    following = F.coalesce("next", "begin_after")
    return rows.withColumn("next", F.when(following["user_id"] == F.col("user_id"), following)).drop("begin_after")


def geofence_visits(boxes: DataFrame, events: DataFrame) -> DataFrame:
    """Each user's longest runs of successive events inside each rectangle, edges included.

    ``events`` has one row for each ``event_id``.  Returns the columns of
    ``VISITS_SCHEMA``: a visit's first event, the instants of its first and last
    one, and ``left_at``, the instant of the user's next event, which lies outside
    (null if there is none).  No gap in time ends a visit.
    """
    hits = points_in_boxes(boxes.select(*BOX).distinct(), with_next(events))
    stays = F.col("next.lat").between(F.col("min_lat"), F.col("max_lat")) & F.col("next.lon").between(F.col("min_lon"), F.col("max_lon"))
    hits = hits.withColumn("ends", (~F.coalesce(stays, F.lit(False))).cast("long"))
    keys = ["user_id", *BOX]
    earlier = Window.partitionBy("part", *keys).orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    pieces = hits.withColumn("visit", F.coalesce(F.sum("ends").over(earlier), F.lit(0))).groupBy("part", *keys, "visit").agg(
        F.min(F.struct("ts", "event_id")).alias("entry"),
        F.max("ts").alias("last_seen_at"),
        F.max(F.when(F.col("ends") == 1, F.col("next.ts"))).alias("left_at"),
        F.count("*").alias("n_events"),
        F.sum("ends").alias("ends"),
    )
    # Visits that ended in earlier parts: a row for each part of a user, so few even for the busiest one.
    ended = pieces.groupBy("part", *keys).agg(F.sum("ends").alias("ended"))
    parts_before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ended = ended.select("part", *keys, F.coalesce(F.sum("ended").over(parts_before), F.lit(0)).alias("before"))
    visits = pieces.join(ended, ["part", *keys]).groupBy(*keys, (F.col("visit") + F.col("before")).alias("visit")).agg(
        F.min("entry").alias("entry"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.max("left_at").alias("left_at"),
        F.sum("n_events").alias("n_events"),
    )
    return visits.select(
        "box_id", F.col("entry.event_id").alias("entry_event_id"), "user_id", F.col("entry.ts").alias("entered_at"),
        "last_seen_at", "left_at", "n_events",
    )
