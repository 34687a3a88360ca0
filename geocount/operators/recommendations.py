"""Venues that users are likely to visit next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount import config
from geocount.config import materialize, parts_for
from geocount.functions.geo import is_valid_point, truncated_cell
from geocount.sources.reports import number_rows

#: Weight of a venue's popularity everywhere, against that in the areas a user goes to.
EVERYWHERE = 0.05


def venue_recommendations(checkins: DataFrame, k: int = 10) -> DataFrame:
    """For every user the ``k`` likeliest venues among those that others visited but they did not.

    A venue's score is the chance that the user goes to its area (whole-degree cell)
    next, judged by the venues they know there, times the venue's share of the
    area's visits by different users; its share of all visits counts a little too.
    Returns ``user_id, rank, loc_id, score``; users with fewer than ``k`` venues left
    get them all.

    In an area where a user knows ``v`` venues, the best one left is among the
    ``k + v`` most popular, so candidates grow with the visits and not with users
    times venues.
    """
    known = checkins.where(F.col("loc_id").isNotNull())
    visits = materialize(known.groupBy("user_id", "loc_id").agg(F.count("*").alias("n")))
    area = F.when(is_valid_point(), F.struct(truncated_cell("lat").alias("lat"), truncated_cell("lon").alias("lon")))
    areas = known.groupBy("loc_id", area.alias("area")).agg(F.count("*").alias("n"))
    areas = areas.groupBy("loc_id").agg(F.max_by("area", F.struct(F.col("area").isNotNull(), "n", "area")).alias("area"))
    venues = visits.groupBy("loc_id").agg(F.count("*").alias("visitors")).join(areas, "loc_id")
    venues = venues.withColumn("area", F.coalesce("area", F.struct(F.lit(999).alias("lat"), F.lit(999).alias("lon"))))  # nowhere

    total = visits.count()
    per_area = venues.groupBy("area").agg(F.sum("visitors").alias("in_area"))
    venues = materialize(venues.join(per_area, "area"))
    order = [F.desc("visitors"), "loc_id"]
    local = venues.withColumn("place", F.row_number().over(Window.partitionBy("area").orderBy(*order)))
    per_user = visits.groupBy("user_id").agg(F.count("*").alias("v"))
    # The whole order is only needed as far down as the busiest user's list goes.
    most = per_user.agg(F.max("v")).first()[0] or 0
    overall = number_rows(venues.select("loc_id", "visitors"), [F.desc("visitors"), F.col("loc_id")], "place").where(F.col("place") <= most + k)

    own = visits.join(venues.select("loc_id", "area"), "loc_id").groupBy("user_id", "area").agg(F.count("*").alias("v"))
    own = own.withColumn("share", F.col("v") / F.sum("v").over(Window.partitionBy("user_id")))
    places = lambda n: F.explode(F.sequence(F.lit(1), (n + k).cast("int"))).alias("place")
    n_parts = parts_for(visits)
    nearby = own.select("user_id", "area", "share", places(F.col("v"))).repartition(n_parts, "area", "place").join(local, ["area", "place"])
    anywhere = per_user.select("user_id", places(F.col("v"))).join(overall, "place")

    everywhere = EVERYWHERE * F.col("visitors") / total
    scored = nearby.select("user_id", "loc_id", (everywhere + F.col("share") * F.col("visitors") / F.col("in_area")).alias("score"))
    scored = scored.union(anywhere.select("user_id", "loc_id", everywhere)).withColumn("known", F.lit(None).cast("boolean"))
    scored = scored.union(visits.select("user_id", "loc_id", F.lit(None).cast("double"), F.lit(True)))

    # A user's venues are ranked in one task, those of the busiest users in several slices first.
    busy = per_user.where(F.col("v") > config.PART_ROWS).select("user_id", F.ceil(F.col("v") / config.PART_ROWS).alias("slices"))
    slice_ = F.pmod(F.xxhash64("loc_id"), F.coalesce("slices", F.lit(1)))
    scored = scored.join(F.broadcast(busy), "user_id", "left").select("user_id", slice_.alias("slice"), "loc_id", "score", "known")
    new = scored.repartition(n_parts, "user_id", "slice").groupBy("user_id", "slice", "loc_id").agg(F.max("score").alias("score"), F.max("known").alias("known"))
    best = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "loc_id"))
    first = new.where("known is null").withColumn("rank", best("user_id", "slice")).where(F.col("rank") <= k)
    ranked = first.repartition(n_parts, "user_id").withColumn("rank", best("user_id")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "loc_id", "score")
