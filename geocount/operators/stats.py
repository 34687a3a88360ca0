"""Summaries of the check-in table: global figures, time series, top users, grid cells.

All are single aggregation plans with map-side partial aggregation, so a user
or cell holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.geo import is_finite, is_valid_point, truncated_cell
from geocount.functions.timefmt import CALENDAR_FORMATS

# Report formats of the time grains: day, month, year and hour of day.
TIME_GRAINS = {"day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy", "hour": "HH"}


def stats_global(checkins: DataFrame) -> DataFrame:
    """Row count, distinct users, earliest and latest instant; empty input gives 0, 0, null, null."""
    return checkins.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def time_counts(checkins: DataFrame) -> DataFrame:
    """Counts per day, month, year and hour of day in one pass; rows with null ts are skipped.

    Each row is expanded to its four (grain, period) keys inside the scan
    stage and counted with partial aggregation.
    """
    keyed = checkins.where(F.col("ts").isNotNull()).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(g).alias("grain"), F.date_format("ts", fmt).alias("period"))
                    for g, fmt in TIME_GRAINS.items()
                ]
            )
        )
    )
    return keyed.groupBy("grain", "period").agg(F.count(F.lit(1)).alias("n"))


def top_users(checkins: DataFrame, k: int = 100) -> DataFrame:
    """The k users with most rows, descending, ties by ascending id; planned as a top-k, not a full sort."""
    per_user = checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_checkins"))
    top = per_user.orderBy(F.desc("n_checkins"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("n_checkins"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "n_checkins")


def grid_counts(checkins: DataFrame) -> DataFrame:
    """Counts per whole-degree cell, truncated toward zero; rows with null or non-finite coordinates skipped."""
    cells = checkins.where(is_finite("lat") & is_finite("lon")).select(
        truncated_cell("lat").alias("cell_lat"), truncated_cell("lon").alias("cell_lon")
    ).where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull())
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n"))


def calendar_features(checkins: DataFrame) -> DataFrame:
    """Add zero-padded UTC calendar texts of ts: year, month, year_month, date, time, hour, minute, second, stamp."""
    return checkins.withColumns(
        {name: F.date_format("ts", fmt) for name, fmt in CALENDAR_FORMATS.items()}
    )


def daily_active_users(checkins: DataFrame) -> DataFrame:
    """Per UTC day: check-ins and distinct users."""
    return checkins.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )


def user_summary(checkins: DataFrame) -> DataFrame:
    """Per user: rows, first and last instant, distinct exact places among valid check-ins.

    Distinct places are counted as distinct (user, lat, lon) keys first, so
    the per-user step only adds counts and stays balanced for heavy users.
    """
    valid = F.col("ts").isNotNull() & is_valid_point("lat", "lon")
    per_place = checkins.groupBy(
        "user_id",
        F.when(valid, F.col("lat") + F.lit(0.0)).alias("__plat"),
        F.when(valid, F.col("lon") + F.lit(0.0)).alias("__plon"),
        valid.alias("__valid"),
    ).agg(
        F.count(F.lit(1)).alias("__n"), F.min("ts").alias("__first"), F.max("ts").alias("__last")
    )
    return per_place.groupBy("user_id").agg(
        F.sum("__n").alias("n_checkins"),
        F.min("__first").alias("first_ts"),
        F.max("__last").alias("last_ts"),
        F.count(F.when(F.col("__valid"), 1)).alias("n_places"),
    )


def monthly_top_users(checkins: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the k users with most rows, ties by ascending id.

    Counts are aggregated per (month, user) first; the window then ranks one
    row per user and month and keeps the top k with a per-task group limit.
    """
    per = checkins.where(F.col("ts").isNotNull()).groupBy(
        F.date_format("ts", "yyyyMM").alias("month"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n_checkins"))
    w = Window.partitionBy("month").orderBy(F.desc("n_checkins"), F.asc("user_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", "rank", "user_id", "n_checkins"
    )


def summary_counts(checkins: DataFrame) -> DataFrame:
    """Every statistic of the statistics report from one scan and one shuffle.

    Each row is expanded inside the scan stage to the keys it counts under:
    ``all`` (every row), the four time grains (rows with a ts), its
    whole-degree cell (finite coordinates) and its user.  One aggregation with
    map-side partial counts then yields ``kind, s, a, b, n, min_ts, max_ts``:
    time keys in ``s``, cells in ``a, b``, users in ``a``.
    """
    finite = is_finite("lat") & is_finite("lon")
    has_ts = F.col("ts").isNotNull()
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")

    def key(kind, s, a, b, keep):
        return F.when(keep, F.struct(F.lit(kind).alias("kind"), s.alias("s"), a.alias("a"), b.alias("b")))

    keys = [
        key("all", null_s, null_l, null_l, F.lit(True)),
        *[key(g, F.date_format("ts", fmt), null_l, null_l, has_ts) for g, fmt in TIME_GRAINS.items()],
        key("cell", null_s, truncated_cell("lat").cast("bigint"), truncated_cell("lon").cast("bigint"), finite),
        key("user", null_s, F.col("user_id"), null_l, F.lit(True)),
    ]
    expanded = checkins.select("ts", F.explode(F.array(*keys)).alias("k")).where(F.col("k").isNotNull())
    expanded = expanded.where(
        (F.col("k.kind") != "cell") | (F.col("k.a").isNotNull() & F.col("k.b").isNotNull())
    )
    return expanded.groupBy("k.kind", "k.s", "k.a", "k.b").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )


def global_from_summary(summary: DataFrame) -> DataFrame:
    users = summary.where(F.col("kind") == "user").select(F.count(F.lit(1))).scalar()
    return summary.where(F.col("kind") == "all").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        users.alias("n_users"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def time_from_summary(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("kind").isin(*TIME_GRAINS)).select(
        F.col("kind").alias("grain"), F.col("s").alias("period"), "n"
    )


def top_from_summary(summary: DataFrame, k: int = 100) -> DataFrame:
    per_user = summary.where(F.col("kind") == "user").select(F.col("a").alias("user_id"), F.col("n").alias("n_checkins"))
    top = per_user.orderBy(F.desc("n_checkins"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("n_checkins"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "n_checkins")


def grid_from_summary(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("kind") == "cell").select(
        F.col("a").cast("int").alias("cell_lat"), F.col("b").cast("int").alias("cell_lon"), "n"
    )
