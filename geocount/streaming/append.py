"""Append the feed's new check-ins to the check-in table, each event once, from the change stream.

The appended rows form a table keyed by event id: the current version of
every event whose five check-in values match no row of the base table.  A
micro-batch replaces the rows of the events it touched: their old rows go,
their new versions come in unless they match a base row.  Matching looks up
only the batch's new versions in the base table, through a semi-join with
the batch as the broadcast side when it is small enough, so the base table
is never shuffled.  The table is written as version ``batch_id + 1`` from
the version before it, so a replayed batch neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.sources.tables import table_files
from geocount.operators.feed import new_feed_checkins
from geocount.plans.versioned import read_before, read_latest, write_version
from geocount.schema import CHECKIN_COLUMNS, FEED_SCHEMA
from geocount.streaming.changes import changes_of, event_versions

TABLE_SCHEMA = "event_id long, user_id long, ts timestamp, lat double, lon double, loc_id long"


class IncrementalAppend:
    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str, base: DataFrame,
                 pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.base = base.select(*CHECKIN_COLUMNS)
        self.pattern = pattern
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def table_dir(self) -> str:
        return f"{self.state_dir}/appended"

    def _on_batch(self, versions: DataFrame, batch_id: int) -> None:
        spark = versions.sparkSession
        changes_of(versions).where(F.col("sign") != 0).write.mode("overwrite").parquet(f"{self.state_dir}/staging")
        ch = spark.read.parquet(f"{self.state_dir}/staging")
        touched = ch.select("event_id").distinct()
        new = ch.where(F.col("sign") == 1).select("event_id", *CHECKIN_COLUMNS)
        fresh = new_feed_checkins(new, self.base)
        kept = read_before(spark, self.table_dir, batch_id, TABLE_SCHEMA).join(touched, "event_id", "left_anti")
        write_version(kept.unionByName(fresh), self.table_dir, version=batch_id + 1)

    def run(self) -> None:
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        query = (
            event_versions(reader.parquet(table_files(self.source_dir, self.pattern)))
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def appended(self) -> DataFrame:
        table = read_latest(self.spark, self.table_dir)
        return self.spark.createDataFrame([], TABLE_SCHEMA) if table is None else table

    def result(self) -> DataFrame:
        """The base rows as stored plus every appended event once."""
        return self.base.unionByName(self.appended().select(*CHECKIN_COLUMNS))
