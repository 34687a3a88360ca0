"""Upsert the feed's new check-ins into the typed check-in table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocount.operators.feed import merge_feed
from geocount.plans.versioned import version_path, write_version


def merge_into_table(spark: SparkSession, checkins: DataFrame, feed: DataFrame, table_root: str) -> DataFrame:
    """Write base rows plus new feed events as the next version of the merged table; return it.

    The merge is deterministic, so a rerun after a stop writes the same rows
    again as a new version; the old version stays readable until then.
    """
    version = write_version(merge_feed(checkins, feed), table_root)
    return spark.read.parquet(version_path(table_root, version))
