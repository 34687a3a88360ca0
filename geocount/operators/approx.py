"""One-pass approximate summaries for very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna sketch behind ``percentile_approx``; both are
mergeable aggregates, so Spark builds partial sketches in every map task and
merges them after the shuffle.  Quantile answers are always data values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.functions.geo import is_finite, truncated_cell

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketches (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_daily_users(checkins: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact check-ins and an estimated number of distinct users."""
    return checkins.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
    )


def approx_cell_users(checkins: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per whole-degree cell: exact check-ins and an estimated number of distinct users."""
    cells = checkins.where(is_finite("lat") & is_finite("lon")).select(
        truncated_cell("lat").alias("cell_lat"), truncated_cell("lon").alias("cell_lon"), "user_id"
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("user_id", rsd).alias("n_users_est")
    )


def approx_checkins_per_user_quantiles(
    checkins: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of the number of rows per user."""
    per_user = checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    est = per_user.agg(F.percentile_approx("c", list(qs), accuracy).alias("__v"))
    return est.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias("value"))
        )
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_feed_lag_quantiles(feed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC arrival day: deliveries and approximate 50/90/99 % delivery delays in seconds."""
    lag = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1e6)
    rows = feed.where(F.col("arrived_at").isNotNull()).select(
        F.to_date("arrived_at").alias("arrival_day"), lag.alias("lag")
    )
    agg = rows.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "arrival_day",
        "n_rows",
        F.col("__q")[0].alias("lag_p50"),
        F.col("__q")[1].alias("lag_p90"),
        F.col("__q")[2].alias("lag_p99"),
    )


def approx_heavy_users(checkins: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all rows, with their counts.

    One scan: per-user counts are built with map-side partial aggregation and
    the total is a scalar over those counts (Catalyst reuses the exchange), so
    the data is read once.  Users at or above 3/4 of the share are reported,
    which includes every user at the share and none below half of it; counts
    are exact.
    """
    per_user = checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_est"))
    total = per_user.select(F.sum("n_est")).scalar()
    return per_user.where(F.col("n_est") >= F.lit(0.75 * share) * total)
