"""Check-ins in the local time of the users' home zones."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocount.config import parts_for

#: Names in zone folders that stand for no place or are not names of the database itself.
NO_ZONES = {"Factory", "localtime", "posixrules"}
#: Names that Java leaves out, with a zone of the same rules.
SAME_RULES = {"ROC": "Asia/Taipei"}


def known_zone(name: Column) -> Column:
    """The name without spaces at its ends if it is exactly a name of the IANA time zone database, else null."""
    name = F.trim(name)
    return F.when(name.isin(sorted(available_timezones() - NO_ZONES)), name)


def local_instant(instant: Column, zone: Column) -> Column:
    """What clocks of a zone show at an instant, as a timestamp read in UTC."""
    for name, same in SAME_RULES.items():
        zone = F.when(zone == name, same).otherwise(zone)
    return F.from_utc_timestamp(instant, zone)


def local_hour_profile(checkins: DataFrame, user_zones: DataFrame) -> DataFrame:
    """Check-ins and distinct users per home zone, weekday (1 for Monday) and hour of the local day.

    Users without a known zone count in UTC under a null zone.  An hour that clocks
    repeat in autumn is one hour.  Check-ins are counted by user and minute before
    they meet the zones, since clocks are set at whole minutes; earlier than 1973,
    when some were not, every instant counts by itself.
    """
    minute = F.when(F.col("ts") >= F.timestamp_seconds(F.lit(94_694_400)), F.date_trunc("minute", "ts")).otherwise(F.col("ts"))
    n_parts = parts_for(checkins)
    # Few users check in twice in a minute, so counting before the shuffle would only fill memory.
    instants = checkins.where("ts is not null").select("user_id", minute.alias("at")).repartition(n_parts, "user_id", "at")
    counts = instants.groupBy("user_id", "at").agg(F.count("*").alias("n")).repartition(n_parts, "user_id")
    zones = user_zones.select("user_id", known_zone(F.col("home_zone")).alias("zone")).where("zone is not null")
    local = F.coalesce(local_instant(F.col("at"), F.col("zone")), F.col("at"))
    hours = counts.join(zones, "user_id", "left").select("user_id", "zone", local.alias("local"), "n")
    per_user = hours.groupBy(
        "zone", (F.weekday("local") + 1).alias("weekday"), F.hour("local").alias("hour"), "user_id"
    ).agg(F.sum("n").alias("n"))
    return per_user.groupBy("zone", "weekday", "hour").agg(F.sum("n").alias("n_checkins"), F.count("*").alias("n_users"))
