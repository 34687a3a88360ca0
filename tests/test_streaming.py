"""Feed and line streams: final results equal the batch jobs, across a stop and a restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from geocount.sources.lines import read_checkin_lines
from geocount.sources.tables import read_table
from geocount.streaming import feed as live
from geocount.streaming.lines import LineIngest
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order; return their paths in order."""
    ranked = df.withColumn("__r", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/chunk-{i:03d}"
        ranked.where(F.col("__r") == i).drop("__r").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, chunk, source_dir, i):
    """Copy one chunk into the watched folder as a single file."""
    part = glob.glob(f"{chunk}/part-*.parquet")[0]
    shutil.copy(part, f"{source_dir}/delivery-{i:03d}.parquet")


@pytest.fixture(scope="module")
def feed(spark):
    return read_table(spark, f"{data_root()}/sf0.01", "checkin_feed")


@pytest.mark.parametrize(
    "fn",
    [live.latest_positions, live.feed_time_counts, live.feed_grid_counts, live.feed_global_stats,
     live.feed_neighbor_counts],
    ids=lambda f: f.__name__,
)
def test_feed_stream_survives_restart(spark, feed, fn):
    work = tempfile.mkdtemp(prefix="run-")
    source = f"{work}/source"
    os.makedirs(source)
    chunks = _split(feed, "arrived_at", 4, f"{work}/chunks")
    job = live.FeedStream(spark, source, f"{work}/state", fn, max_files_per_trigger=1)
    for i in (0, 1):
        _land(spark, chunks[i], source, i)
    job.run()
    # Stop, more deliveries arrive, restart with a fresh job object on the same state.
    for i in (2, 3):
        _land(spark, chunks[i], source, i)
    job = live.FeedStream(spark, source, f"{work}/state", fn, max_files_per_trigger=1)
    job.run()
    job.run()
    result = job.result()
    expected = fn(feed)
    assert_same_rows(result.collect(), expected.collect(), result.columns)
    log = spark.read.parquet(f"{work}/state/log")
    assert log.count() == feed.count()


def test_line_ingest_exactly_once(spark):
    lines = read_table(spark, f"{data_root()}/sf0.01", "checkin_lines")
    work = tempfile.mkdtemp(prefix="run-")
    source = f"{work}/source"
    os.makedirs(source)
    chunks = _split(lines, "line_id", 3, f"{work}/chunks")
    _land(spark, chunks[0], source, 0)
    LineIngest(spark, source, f"{work}/state", max_files_per_trigger=1).run()
    _land(spark, chunks[1], source, 1)
    _land(spark, chunks[2], source, 2)
    job = LineIngest(spark, source, f"{work}/state", max_files_per_trigger=1)
    job.run()
    job.run()
    got = job.typed()
    assert_same_rows(got.collect(), read_checkin_lines(lines).collect(), got.columns)
    assert job.quarantine().count() + got.count() == lines.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "keys_fn,keys,batch_fn",
    [
        (live.time_count_keys, ["grain", "period"], live.feed_time_counts),
        (live.grid_count_keys, ["cell_lat", "cell_lon"], live.feed_grid_counts),
    ],
    ids=["time", "grid"],
)
def test_incremental_counts_survive_restart(spark, folder, keys_fn, keys, batch_fn):
    root = data_root()
    path = f"{root}/{folder}" if os.path.isdir(f"{root}/{folder}") else f"{root}/../{folder}"
    feed = read_table(spark, path, "checkin_feed")
    work = tempfile.mkdtemp(prefix="run-")
    source = f"{work}/source"
    os.makedirs(source)
    chunks = _split(feed, "arrived_at", 5, f"{work}/chunks")
    for i in (0, 1):
        _land(spark, chunks[i], source, i)
    live.IncrementalCounts(spark, source, f"{work}/state", keys_fn, keys, max_files_per_trigger=1).run()
    for i in (2, 3, 4):
        _land(spark, chunks[i], source, i)
    job = live.IncrementalCounts(spark, source, f"{work}/state", keys_fn, keys, max_files_per_trigger=2)
    job.run()
    job.run()
    got = job.result()
    assert_same_rows(got.collect(), batch_fn(feed).collect(), got.columns)
