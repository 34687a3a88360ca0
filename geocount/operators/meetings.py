"""Who met whom: different users at one coordinate within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.config import materialize
from geocount.operators.snapshot import valid_checkins

#: Users in one place and time span that one part of a crowd holds.
CROWD = 2_000
#: A table of at most so many rows is sent to every task rather than shuffled together with the check-ins.
FEW = 1_000_000
PLACE = ["lat", "lon", "span"]


def crowded_spans(rows: DataFrame) -> DataFrame:
    """Places and spans of time where somebody may have met, with the number of users in it and in the spans ``before`` and ``after``.

    ``rows`` has a row for each user at a ``lat, lon, span``.
    """
    place = Window.partitionBy("lat", "lon").orderBy("span")
    crowds = rows.groupBy("lat", "lon", "span").agg(F.count("*").alias("crowd"))
    beside = lambda step: F.coalesce(F.max("crowd").over(place.rangeBetween(step, step)), F.lit(0))
    return crowds.withColumns({"before": beside(-1), "after": beside(1)}).where("crowd > 1 or before > 0 or after > 0")


def co_location_pairs(checkins: DataFrame, seconds: int = 3600) -> DataFrame:
    """Pairs of users with check-ins at exactly one coordinate at most ``seconds`` apart.

    Returns ``user_id`` (the smaller), ``other_user_id``, ``n_meetings`` (pairs of
    check-ins), and ``first_ts`` and ``last_ts``, the earliest and latest check-in of
    any meeting.  Rows that repeat user, instant and coordinate count once.

    Time is cut into spans of ``seconds``; a user's instants in a span at a
    coordinate are one row.  Users in one span have all met there, whatever the
    instants, and only neighbouring spans are compared by instant.  A crowded place
    is split: each part of the crowd meets all of it in a task of its own.
    """
    span = F.floor(F.unix_micros("ts") / (seconds * 1_000_000)).alias("span")
    rows = valid_checkins(checkins).groupBy("lat", "lon", span, "user_id").agg(F.array_sort(F.collect_set("ts")).alias("at"))

    # Most check-ins have nobody else near in time and go no further.
    met = rows.join(crowded_spans(rows), ["lat", "lon", "span"])

    parts = lambda n: F.ceil(F.col(n) / CROWD)
    here = met.where("crowd > 1 or after > 0").select(
        "lat", "lon", "span", F.col("user_id").alias("a"), F.col("at").alias("a_at"), F.pmod(F.xxhash64("user_id"), parts("crowd")).alias("part")
    )
    # A user meets others of the same span and those of the next one.
    dealt = lambda span, n: F.transform(F.sequence(F.lit(0).cast("long"), parts(n) - 1), lambda i: F.struct(span.alias("span"), i.alias("part")))
    none = F.array().cast("array<struct<span:bigint,part:bigint>>")
    places = F.concat(
        F.when(F.col("crowd") > 1, dealt(F.col("span"), "crowd")).otherwise(none), F.when(F.col("before") > 0, dealt(F.col("span") - 1, "before")).otherwise(none)
    )
    others = met.select("lat", "lon", F.col("span").alias("b_span"), F.col("user_id").alias("b"), F.col("at").alias("b_at"), F.inline(places))
    same = F.col("span") == F.col("b_span")
    pairs = here.join(others, ["lat", "lon", "span", "part"]).where(F.when(same, F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b")))

    limit = F.make_dt_interval(secs=F.lit(seconds))
    first = F.when(same, F.least(F.col("a_at")[0], F.col("b_at")[0])).otherwise(
        F.get(F.filter("a_at", lambda t: t >= F.col("b_at")[0] - limit), F.lit(0))
    )
    last = F.when(same, F.greatest(F.array_max("a_at"), F.array_max("b_at"))).otherwise(
        F.array_max(F.filter("b_at", lambda t: t <= F.array_max("a_at") + limit))
    )
    in_reach = F.aggregate("a_at", F.lit(0).cast("long"), lambda n, t: n + F.size(F.filter("b_at", lambda u: u <= t + limit)))
    meetings = pairs.select(
        F.least("a", "b").alias("user_id"), F.greatest("a", "b").alias("other_user_id"),
        F.when(same, F.size("a_at").cast("long") * F.size("b_at")).otherwise(in_reach).alias("n"),
        first.alias("first"), last.alias("last"),
    ).where("n > 0")
    return meetings.groupBy("user_id", "other_user_id").agg(
        F.sum("n").alias("n_meetings"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts")
    )


def _handy(rows: DataFrame) -> DataFrame:
    """A materialized table to join with check-ins: sent to every task if it has few rows, so that the check-ins stay where they are."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def _met(rows: DataFrame, carriers: DataFrame, seconds: int) -> DataFrame:
    """The check-ins ``rows`` that have one of ``carriers`` at their coordinate at the same instant or up to ``seconds`` before.

    Both have ``lat, lon, ts`` and ``span``, which is ``seconds`` long.  So of all carriers at
    a place, only the first in a check-in's own span and the last in the span before it
    matter, and a crowd costs no pairs.
    """
    ends = carriers.groupBy(*PLACE).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    never = F.lit(None).cast("timestamp")
    own = F.struct("span", "first", never.alias("last"))
    following = F.struct((F.col("span") + 1).alias("span"), never.alias("first"), "last")
    reach = ends.select("lat", "lon", F.inline(F.array(own, following))).groupBy(*PLACE).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    met = (F.col("ts") >= F.col("first")) | (F.col("ts") <= F.col("last") + F.make_dt_interval(secs=F.lit(seconds)))
    return rows.join(_handy(materialize(reach)), PLACE).where(met).select("user_id", "ts")


def contact_tracing(checkins: DataFrame, user_id: int, since: Column, seconds: int = 3600) -> DataFrame:
    """Everyone that a chain of successive meetings leads to from one user and instant.

    Whoever is reached passes it on, with each later check-in, to others who check in
    at exactly the same coordinate at the same instant or up to ``seconds`` later.
    Returns ``user_id, reached_at`` (their own check-in at which it first reached them)
    and ``n_steps``, one more than the fewest of those who passed it on to them then; the
    first user is reached at ``since`` in 0 steps.

    A first series of rounds finds the instants: each looks at users just reached, or
    reached earlier than known before, and only at check-ins that didn't pass it on yet.
    A second one counts the steps from user to user, among check-ins near those instants.
    """
    span = F.floor(F.unix_micros("ts") / (seconds * 1_000_000)).alias("span")
    rows = valid_checkins(checkins).where(F.col("ts") >= since)
    rows = rows.select("user_id", "ts", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"), span)
    # Most check-ins have nobody else near in time: they reach nobody.
    rows = materialize(rows.join(crowded_spans(rows), PLACE, "left_semi"))
    start = checkins.sparkSession.range(1).select(F.lit(user_id).cast("long").alias("user_id"), since.alias("at"))

    reached = start = materialize(start)
    new = start.withColumn("before", F.lit(None).cast("timestamp"))
    while new.head(1):
        carriers = rows.join(_handy(new), "user_id").where("ts >= at and (before is null or ts < before)")
        found = _met(rows, carriers, seconds).groupBy("user_id").agg(F.min("ts").alias("now"))
        earlier = found.join(reached, "user_id", "left").where("at is null or now < at")
        new = materialize(earlier.select("user_id", F.col("now").alias("at"), F.col("at").alias("before")))
        reached = materialize(reached.join(_handy(new), "user_id", "left_anti").unionByName(new.drop("before")))

    carriers = rows.join(_handy(reached), "user_id").where("ts >= at")
    waiting = materialize(carriers.where("ts = at"))
    near = waiting.select("lat", "lon", F.explode(F.array("span", F.col("span") - 1)).alias("span")).distinct()
    carriers = materialize(carriers.join(_handy(materialize(near)), PLACE, "left_semi").drop("at"))
    last, steps = start, 0
    counted = start.withColumn("n_steps", F.lit(0))
    while last.head(1):
        steps += 1
        waiting = materialize(waiting.join(_handy(last), "user_id", "left_anti"))
        passed_on = _met(waiting, carriers.join(_handy(last.select("user_id")), "user_id"), seconds)
        last = materialize(passed_on.select("user_id", F.col("ts").alias("at")).distinct())
        counted = counted.unionByName(last.withColumn("n_steps", F.lit(steps)))
    return counted.select("user_id", F.col("at").alias("reached_at"), "n_steps")
