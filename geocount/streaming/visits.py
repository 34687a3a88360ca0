"""Visits to rectangles, kept up to date from the feed's signed change stream.

Each micro-batch adds its changes to a log partitioned by batch id.  A late,
repeated or corrected event may extend, split or join visits of its user
anywhere in the past, so the visits of the users that a batch touches are found
again from the log; those of all others are taken over.  The visits table is
written as version ``batch_id + 1`` from the version before it, and a replayed
batch overwrites its own part of the log, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.operators.geofence import BOX, VISITS_SCHEMA, geofence_visits
from geocount.plans.versioned import read_before, read_latest, write_version
from geocount.schema import FEED_SCHEMA
from geocount.sources.tables import table_files
from geocount.streaming.changes import changes_of, event_versions

EVENT = ["user_id", "event_id", "ts", "lat", "lon"]


class IncrementalVisits:
    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str, boxes: DataFrame,
                 pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.boxes = boxes.select(*BOX)
        self.pattern = pattern
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def table_dir(self) -> str:
        return f"{self.state_dir}/visits"

    @property
    def log_dir(self) -> str:
        return f"{self.state_dir}/changes"

    def _on_batch(self, versions: DataFrame, batch_id: int) -> None:
        spark = versions.sparkSession
        changes = changes_of(versions).where(F.col("sign") != 0).select(*EVENT, "sign")
        changes.write.mode("overwrite").parquet(f"{self.log_dir}/batch_id={batch_id}")
        log = spark.read.schema(changes.schema).parquet(self.log_dir)
        users = spark.read.schema(changes.schema).parquet(f"{self.log_dir}/batch_id={batch_id}").select("user_id").distinct()
        # What was added and not taken back is current.
        events = log.join(users, "user_id", "left_semi").groupBy(*EVENT).agg(F.sum("sign").alias("n")).where("n > 0")
        kept = read_before(spark, self.table_dir, batch_id, VISITS_SCHEMA).join(users, "user_id", "left_anti")
        found = geofence_visits(self.boxes, events)
        write_version(kept.select(*found.columns).unionByName(found), self.table_dir, version=batch_id + 1)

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

    def result(self) -> DataFrame:
        table = read_latest(self.spark, self.table_dir)
        return self.spark.createDataFrame([], VISITS_SCHEMA) if table is None else table
