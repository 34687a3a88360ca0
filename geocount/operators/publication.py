"""Counts that may be published, as no row stands for few people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.config import materialize
from geocount.functions.geo import truncated_cell
from geocount.operators.snapshot import valid_checkins

#: Squares of the finest level have sides of ``2 ** -FINEST`` degrees.
FINEST = 10


def anonymous_monthly_map(checkins: DataFrame, k: int = 10) -> DataFrame:
    """Monthly check-in counts in the finest squares that still hold at least ``k`` users.

    In each month, squares of the finest level with enough users are released with
    all their check-ins; what is left goes on to squares of twice the side, and so on
    up to whole degrees.  What then still has too few users is withheld.  Returns
    ``month`` (yyyyMM), ``level``, ``cell_lat``, ``cell_lon`` (coordinates times ``2 **
    level``, truncated toward zero), ``n_checkins`` and ``n_users``.

    Check-ins are first counted by square and user, so a busy user is one row in a
    square, and each level works on the rows that the finer ones left.
    """
    cell = {c: truncated_cell(F.col(n) * 2**FINEST) for c, n in (("cell_lat", "lat"), ("cell_lon", "lon"))}
    left = valid_checkins(checkins).groupBy(F.date_format("ts", "yyyyMM").alias("month"), *(v.alias(c) for c, v in cell.items()), "user_id")
    left = materialize(left.agg(F.count("*").alias("n")))
    square, released = ["month", "cell_lat", "cell_lon"], None
    for level in range(FINEST, -1, -1):
        counts = left.groupBy(*square).agg(F.sum("n").alias("n_checkins"), F.count("*").alias("n_users")).where(F.col("n_users") >= k)
        counts = materialize(counts)
        rows = counts.select("month", F.lit(level).alias("level"), "cell_lat", "cell_lon", "n_checkins", "n_users")
        released = rows if released is None else released.union(rows)
        if level:
            half = lambda c: (F.col(c) / 2).cast("int").alias(c)  # casts truncate toward zero
            left = left.join(counts, square, "left_anti").groupBy("month", half("cell_lat"), half("cell_lon"), "user_id")
            left = materialize(left.agg(F.sum("n").alias("n")))
    return released
