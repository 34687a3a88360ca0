"""Data-quality jobs: exact de-duplication and a defect summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.functions.geo import is_finite, is_valid_point
from geocount.schema import CHECKIN_COLUMNS


def dedup_checkins(checkins: DataFrame) -> DataFrame:
    """Each distinct row once, comparing all five columns (nulls equal, NaN equal).

    A hash aggregate with map-side partial de-duplication, so a row repeated
    millions of times is collapsed in every task before the shuffle.
    """
    return checkins.select(*CHECKIN_COLUMNS).distinct()


def validate_checkins(checkins: DataFrame) -> DataFrame:
    """One row counting the kinds of defects; repeats counted.

    Rows are first grouped to distinct rows with their copy counts (one
    shuffle, partial aggregation), then every defect count is a sum of copy
    counts, and the number of repeat copies falls out of the same table.
    """
    grouped = checkins.groupBy(*CHECKIN_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    lat, lon = F.col("lat"), F.col("lon")
    null_coord = lat.isNull() | lon.isNull()
    finite = is_finite(lat) & is_finite(lon)

    def n_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("__c"))), F.lit(0)).cast("bigint")

    total = F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint")
    return grouped.agg(
        total.alias("n_rows"),
        n_where(F.col("ts").isNull()).alias("n_null_ts"),
        n_where(null_coord).alias("n_null_coord"),
        n_where(~null_coord & ~finite).alias("n_non_finite"),
        n_where(finite & ((F.abs(lat) > 90.0) | (F.abs(lon) > 180.0))).alias("n_out_of_range"),
        n_where((lat == 0.0) & (lon == 0.0)).alias("n_zero_point"),
        n_where(F.col("loc_id").isNull()).alias("n_null_loc"),
        (total - F.count(F.lit(1))).alias("n_repeat_copies"),
        n_where(F.col("ts").isNotNull() & is_valid_point(lat, lon)).alias("n_valid"),
    )
