"""Where was every user at a cutoff: the latest check-in at or before it.

The latest row per user is a plain ``groupBy(user_id).agg(max(struct))``:
Spark pre-aggregates it in every map task, so a user holding a large share of
all rows (an automated account) costs one partial row per task instead of a
skewed shuffle partition.  The struct orders ties by ts, then loc_id, lat and
lon, each descending with nulls lowest and NaN highest (Spark's ordering).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.geo import is_valid_point
from geocount.functions.timefmt import cutoff_literal, parse_cutoff


def checkins_until(checkins: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Rows with non-null ts at or before the inclusive cutoff; a bare-column filter the scan can push down."""
    return checkins.where(F.col("ts") <= cutoff_literal(cutoff))


def valid_checkins(checkins: DataFrame) -> DataFrame:
    """Check-ins usable for positions: non-null ts, finite coordinates within range."""
    return checkins.where(F.col("ts").isNotNull() & is_valid_point("lat", "lon"))


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    best = F.max(F.struct("ts", "loc_id", "lat", "lon")).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in ("ts", "lat", "lon", "loc_id")]
    )


def snapshot_as_of(checkins: DataFrame, cutoff: str | dt.datetime, valid_only: bool = False) -> DataFrame:
    """Each user's latest check-in at or before ``cutoff``, however old.

    With ``valid_only`` only valid check-ins (see :func:`valid_checkins`) take
    part, as the neighbour jobs require.  Users with no row by the cutoff are
    absent.  Columns as stored.
    """
    df = checkins_until(checkins, cutoff)
    if valid_only:
        df = valid_checkins(df)
    return _latest(df, ["user_id"])


def _cutoff_array(cutoffs: Sequence[str | dt.datetime]):
    lits = sorted({as_utc(c) for c in cutoffs})
    return F.array(*[cutoff_literal(c) for c in lits])


def as_utc(c: str | dt.datetime) -> dt.datetime:
    """A cutoff as an aware UTC datetime (text is parsed; naive datetimes are taken as UTC)."""
    if isinstance(c, str):
        return parse_cutoff(c)
    return c if c.tzinfo else c.replace(tzinfo=dt.timezone.utc)


def snapshots_at(checkins: DataFrame, cutoffs: Sequence[str | dt.datetime]) -> DataFrame:
    """Valid-check-in snapshots at many cutoffs in one pass over the check-ins.

    ``cutoffs`` is a parameter list.  Each check-in is assigned to the first
    cutoff at or after it; the latest row per (user, bucket) is
    pre-aggregated; a running maximum over each user's buckets (at most one
    row per cutoff) gives the position at every cutoff, and each position is
    carried forward to the later cutoffs before the user's next bucket.
    Returns ``cutoff, user_id, ts, lat, lon, loc_id``.
    """
    cuts = _cutoff_array(cutoffs)
    valid = valid_checkins(checkins).where(F.col("ts") <= F.array_max(cuts))
    bucketed = valid.withColumn(
        "__bucket", F.element_at(F.filter(cuts, lambda c: c >= F.col("ts")), 1)
    )
    per_bucket = bucketed.groupBy("user_id", "__bucket").agg(
        F.max(F.struct("ts", "loc_id", "lat", "lon")).alias("__best")
    )
    w = Window.partitionBy("user_id").orderBy("__bucket")
    running = per_bucket.withColumns(
        {
            "__best": F.max("__best").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "__next": F.lead("__bucket").over(w),
        }
    )
    spans = running.withColumn(
        "cutoff",
        F.explode(
            F.filter(
                cuts,
                lambda c: (c >= F.col("__bucket"))
                & (F.col("__next").isNull() | (c < F.col("__next"))),
            )
        ),
    )
    return spans.select(
        "cutoff",
        "user_id",
        *[F.col(f"__best.{c}").alias(c) for c in ("ts", "lat", "lon", "loc_id")],
    )
