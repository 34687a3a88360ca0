"""Live views of the check-in feed.

``IncrementalCounts`` keeps a counts table current from the signed change
stream of :mod:`geocount.streaming.changes`: each micro-batch adds its summed
changes to the previous version, so the work per batch is the batch plus the
small table.  ``FeedStream`` is the simple general form for any other view:
its ``foreachBatch`` sink writes the batch's deliveries to a durable log
partitioned by batch id (a replayed batch overwrites its own partition) and
refreshes the result from the whole log with a batch operator.

The batch definitions below (latest positions, time and grid counts, global
figures over the deduplicated feed) state what each live view must equal
once all deliveries are in; late events land in their own periods and cells,
and a redelivery that changes an event replaces its earlier version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.sources.tables import table_files
from geocount.config import materialize
from geocount.functions.geo import is_finite, is_valid_point, truncated_cell
from geocount.operators.feed import feed_latest_events, new_feed_checkins
from geocount.operators.neighbors import neighbor_counts_of
from geocount.plans.versioned import read_latest, version_path, write_version
from geocount.schema import CHECKIN_COLUMNS, FEED_SCHEMA
from geocount.streaming.changes import changes_of, event_versions

ResultFn = Callable[[DataFrame], DataFrame]


class FeedStream:
    """A restartable feed query: source folder and file pattern in, one result table out."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        result_fn: ResultFn,
        pattern: str = "*.parquet",
        max_files_per_trigger: int | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.result_fn = result_fn
        self.pattern = pattern
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def log_dir(self) -> str:
        return f"{self.state_dir}/log"

    @property
    def result_dir(self) -> str:
        return f"{self.state_dir}/result"

    def source(self) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(table_files(self.source_dir, self.pattern))

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.log_dir}/batch_id={batch_id}")
        deliveries = spark.read.schema(FEED_SCHEMA).parquet(self.log_dir)
        write_version(self.result_fn(deliveries), self.result_dir, version=batch_id + 1)

    def run(self) -> None:
        """Process everything available now, then stop; a later run resumes from the checkpoint."""
        query = (
            self.source()
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame | None:
        return read_latest(self.spark, self.result_dir)


class IncrementalCounts:
    """A feed query whose counts table is updated from signed changes, batch by batch.

    The source goes through :func:`geocount.streaming.changes.event_versions`
    (per event id, its deliveries in the state store); each micro-batch's
    signed changes are turned into ``(keys..., sign)`` rows by ``keys_fn``, summed,
    and added to the previous version of the counts table, which is written
    as version ``batch_id + 1``.  A replayed batch recomputes its version from
    the one before it, so replays never double counts, and the work per batch
    is the batch plus the (small) counts table.  ``on_update`` gets each new
    version and its number, to refresh what is derived from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        keys_fn: Callable[[DataFrame], DataFrame],
        keys: list[str],
        pattern: str = "*.parquet",
        max_files_per_trigger: int | None = None,
        on_update: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.keys_fn = keys_fn
        self.keys = keys
        self.pattern = pattern
        self.max_files_per_trigger = max_files_per_trigger
        self.on_update = on_update

    @property
    def result_dir(self) -> str:
        return f"{self.state_dir}/counts"

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        return spark.read.parquet(version_path(self.result_dir, batch_id))  # fails if it is missing

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        deltas = self.keys_fn(changes_of(changes)).groupBy(*self.keys).agg(F.sum("sign").alias("__d"))
        prev = self._previous(spark, batch_id)
        if prev is None:
            merged = deltas.select(*self.keys, F.col("__d").cast("bigint").alias("n"))
        else:
            merged = prev.join(deltas, self.keys, "full_outer").select(
                *self.keys, (F.coalesce("n", F.lit(0)) + F.coalesce("__d", F.lit(0))).cast("bigint").alias("n")
            )
        write_version(merged.where(F.col("n") != 0), self.result_dir, version=batch_id + 1)
        if self.on_update is not None:
            self.on_update(spark.read.parquet(version_path(self.result_dir, batch_id + 1)), batch_id + 1)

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

    def result(self) -> DataFrame | None:
        return read_latest(self.spark, self.result_dir)


def time_count_keys(changes: DataFrame) -> DataFrame:
    """(grain, period, sign) rows of changes: UTC day yyyyMMdd and hour of day HH of the event time."""
    return changes.where(F.col("ts").isNotNull()).select(
        F.inline(
            F.array(
                F.struct(F.lit("day").alias("grain"), F.date_format("ts", "yyyyMMdd").alias("period")),
                F.struct(F.lit("hour").alias("grain"), F.date_format("ts", "HH").alias("period")),
            )
        ),
        "sign",
    )


def grid_count_keys(changes: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, sign) rows of changes with finite coordinates, truncated toward zero."""
    cells = changes.where(is_finite("lat") & is_finite("lon")).select(
        truncated_cell("lat").alias("cell_lat"), truncated_cell("lon").alias("cell_lon"), "sign"
    )
    return cells.where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull())


def latest_positions(deliveries: DataFrame) -> DataFrame:
    """Per user, the valid event of the deduplicated feed with the greatest ts (ties: greatest event_id)."""
    events = feed_latest_events(deliveries).where(is_valid_point("lat", "lon"))
    best = F.max(F.struct("ts", "event_id", "lat", "lon", "loc_id")).alias("__b")
    return events.groupBy("user_id").agg(best).select(
        "user_id", *[F.col(f"__b.{c}").alias(c) for c in ("event_id", "ts", "lat", "lon", "loc_id")]
    )


def feed_time_counts(deliveries: DataFrame) -> DataFrame:
    """Events per UTC day (yyyyMMdd) and per hour of day (HH), each event once, by event time."""
    events = feed_latest_events(deliveries).where(F.col("ts").isNotNull())
    keyed = events.select(
        F.inline(
            F.array(
                F.struct(F.lit("day").alias("grain"), F.date_format("ts", "yyyyMMdd").alias("period")),
                F.struct(F.lit("hour").alias("grain"), F.date_format("ts", "HH").alias("period")),
            )
        )
    )
    return keyed.groupBy("grain", "period").agg(F.count(F.lit(1)).alias("n"))


def feed_grid_counts(deliveries: DataFrame) -> DataFrame:
    """Events per whole-degree cell (truncated toward zero), each event once."""
    events = feed_latest_events(deliveries).where(is_finite("lat") & is_finite("lon"))
    cells = events.select(truncated_cell("lat").alias("cell_lat"), truncated_cell("lon").alias("cell_lon"))
    return cells.where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()).groupBy(
        "cell_lat", "cell_lon"
    ).agg(F.count(F.lit(1)).alias("n"))


def feed_neighbor_counts(deliveries: DataFrame, km: float = 5.0) -> DataFrame:
    """Neighbour counts over the users' current positions (box of side ``km``, no wrap)."""
    positions = materialize(latest_positions(deliveries).select("user_id", "lat", "lon"))
    return neighbor_counts_of(positions, km).select("user_id", "n_neighbors")


def feed_global_stats(deliveries: DataFrame) -> DataFrame:
    """Deliveries, distinct events, distinct users and the event-time range of the deduplicated feed."""
    events = feed_latest_events(deliveries)
    per_event = deliveries.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("__d"), F.max("arrived_at").alias("__a")
    )
    totals = per_event.agg(
        F.coalesce(F.sum("__d"), F.lit(0)).cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_events"),
        F.max("__a").alias("max_arrived_at"),
    )
    ev = events.agg(
        F.count_distinct("user_id").alias("n_users"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )
    return totals.select(
        "n_deliveries", "n_events", ev.select("n_users").scalar().alias("n_users"),
        ev.select("min_ts").scalar().alias("min_ts"), ev.select("max_ts").scalar().alias("max_ts"),
        "max_arrived_at",
    )


def appended_events(base: DataFrame) -> ResultFn:
    """Result function: deduplicated events whose check-in values are new to ``base``."""

    def fn(deliveries: DataFrame) -> DataFrame:
        return new_feed_checkins(feed_latest_events(deliveries), base).select(*CHECKIN_COLUMNS)

    return fn
