"""Continuous ingestion of raw check-in lines into the typed table and the quarantine.

Each micro-batch is parsed once; accepted rows and rejected lines are written
to ``typed/batch_id=<id>`` and ``quarantine/batch_id=<id>``.  A replayed batch
overwrites its own partitions, and the streaming checkpoint records consumed
files, so every line lands exactly once across stops and restarts.  The work
per batch is proportional to the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from geocount.sources.tables import table_files
from geocount.schema import LINES_SCHEMA
from geocount.sources.lines import PARSED_COLUMNS, accepted_rows, parse_lines, rejected_rows


class LineIngest:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        pattern: str = "*.parquet",
        max_files_per_trigger: int | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.pattern = pattern
        self.max_files_per_trigger = max_files_per_trigger

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            accepted_rows(parsed).write.mode("overwrite").parquet(f"{self.state_dir}/typed/batch_id={batch_id}")
            rejected_rows(parsed).write.mode("overwrite").parquet(
                f"{self.state_dir}/quarantine/batch_id={batch_id}"
            )
        finally:
            parsed.unpersist()

    def run(self) -> None:
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        query = (
            reader.parquet(table_files(self.source_dir, self.pattern))
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def typed(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.state_dir}/typed").select(*PARSED_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], "line_id bigint, user_id bigint, ts timestamp, lat double, lon double, loc_id bigint")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_dir}/quarantine").drop("batch_id")
