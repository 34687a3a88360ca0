"""Session settings and storage locations shared by the jobs.

All calendar arithmetic is in UTC, so every job pins the session time zone.
Saved tables, reports and streaming state go under one output root, read from
the session so that a cluster can point it at shared storage:

* ``geocount.output.dir`` when set, else
* ``<spark.sql.warehouse.dir>/geocount``.

Lineage cuts use ``spark.checkpoint.dir``; it is only set here when the
session leaves it unset (local runs and tests).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "geocount.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; formats and day boundaries depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Root folder for saved tables, reports and streaming state."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/geocount"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_tag(path: str) -> str:
    """Short stable tag of an input path, to keep outputs of different inputs apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    path = output_path(spark, "_checkpoints")
    sc.setCheckpointDir(path)
    return path


def local_path(path: str) -> str | None:
    """The local file-system path behind a path or ``file:`` URI, else None."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df):
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan (for
    example a snapshot feeding both sides of a self-join), which Spark would
    otherwise recompute from the source once per branch.  The reliable
    checkpoint survives lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """Round-robin a DataFrame over the cluster's cores when it arrives in fewer splits.

    For CPU-heavy per-row work (parsing raw text) on small inputs stored as one
    file; inputs that already come in at least that many splits are left as
    they are, so large inputs never pay the extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


#: Rows of a partition in steps that sort, number or group whole partitions.
PART_ROWS = 250_000


def parts_for(df) -> int:
    """So many partitions that each has about ``PART_ROWS`` rows of ``df``, and at least one for each core.

    Partitions of ``repartition`` with a number are not merged again, so what a task
    holds in memory stays the same however large the input is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // PART_ROWS))
