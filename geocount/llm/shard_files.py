"""Datasets in numbered shards, and moving them to new sizes with the fewest bytes.

A shard is an ordered run of rows, its files hold consecutive parts of the run,
and a small table lists the files in use.  To change sizes, a minimum-cost flow
says how many bytes go from which shard to which.  They leave as blocks from the
end of a shard, so only the last files of the shards that shrink are written
again; all other files stay as they are.

Folders below the dataset's path: ``rows-<n>/shard=<s>/file=<f>`` holds what the
n-th change wrote, ``files`` the versions of the list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocount.llm.cheapest_flow import cheapest_transfers
from geocount.llm.stored import stored
from geocount.plans.versioned import latest_version, read_latest, write_version

#: Bytes of rows that a file holds at most, about; smaller datasets have several files for each shard too.
FILE_BYTES = 128 << 20
FILES_PER_SHARD = 4


def _write_files(rows: DataFrame, folder: str, order: list[str | Column], n_files: int) -> DataFrame:
    """Write ``shard``, ``size``, ``row`` (and ``slot``, if known) in order, a file for each task and shard; return what was written."""
    order = ["shard", *order]
    sorted_rows = rows.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
    if "slot" not in rows.columns:
        sorted_rows = sorted_rows.withColumn("slot", F.monotonically_increasing_id())  # not gapless yet: files have a shift
    sorted_rows = sorted_rows.withColumn("file", F.spark_partition_id())
    sorted_rows.write.partitionBy("shard", "file").option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(sorted_rows.schema).parquet(folder)


def _list_files(written: DataFrame, change: int) -> DataFrame:
    return written.groupBy("shard", "file").agg(
        F.lit(change).alias("change"), F.min("slot").alias("first"), F.count("*").alias("n_rows"),
        F.sum("size").alias("bytes"), F.max("size").alias("largest"),
    )


def _n_files(total_bytes: int, shards: int) -> int:
    return max(total_bytes // FILE_BYTES + 1, shards * FILES_PER_SHARD)


def write_shards(docs: DataFrame, size: Column, path: str, shards: int, id_column: str = "doc_id") -> None:
    """Write a new dataset: rows go to shards by a hash of their id, the largest rows of a shard first.

    All columns of a row travel in one struct, so none clashes with the dataset's
    own.  Rows without an id share a shard until :func:`reshard` evens sizes out.
    """
    rows = docs.select(
        F.pmod(F.xxhash64(id_column), F.lit(shards)).cast("int").alias("shard"), size.cast("long").alias("size"),
        F.col(id_column).alias("id"), F.struct("*").alias("row"),
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    written = _write_files(rows, f"{path}/rows-0", [F.desc("size"), "id"], _n_files(total, shards))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = _list_files(written, 0).withColumn("start", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)))
    write_version(files.withColumn("shift", F.col("start") - F.col("first")).drop("first"), f"{path}/files")


def _rows_of(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """``shard``, ``slot``, ``size``, ``row`` and the file's columns for all rows in some files of the list."""
    found = None
    for change in sorted(r[0] for r in files.select("change").distinct().collect()):
        folder = spark.read.option("basePath", f"{path}/rows-{change}").parquet(f"{path}/rows-{change}")
        listed = F.broadcast(files.where(F.col("change") == change))  # a row for each file, as the scan itself plans with
        part = folder.join(listed, ["shard", "file"]).withColumn("slot", F.col("slot") + F.col("shift"))
        part = part.select("shard", "slot", "size", "row", "change", "file", "start", *(["before"] if "before" in files.columns else []))
        found = part if found is None else found.unionByName(part)
    return found


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a dataset: ``shard``, ``slot`` (the place in the shard, from 0 without gaps), ``size`` and ``row``."""
    files = read_latest(spark, f"{path}/files")
    rows = _rows_of(spark, path, files)
    if rows is None:
        return spark.createDataFrame([], "shard int, slot long, size long, row struct<>")
    return rows.select("shard", "slot", "size", "row")


def even_capacities(total: int, largest: list[int]) -> list[int]:
    """Capacities that add up to ``total`` and are equal, except that no shard gets less than its largest row."""
    fixed: set[int] = set()
    while True:
        open_shards = [s for s in range(len(largest)) if s not in fixed]
        share, more = divmod(total - sum(largest[s] for s in fixed), len(open_shards))
        too_large = {s for s in open_shards if largest[s] > share + 1}
        if not too_large:
            even = {s: share + (i < more) for i, s in enumerate(open_shards)}
            return [even.get(s, largest[s]) for s in range(len(largest))]
        fixed |= too_large


def _blocks(flow: np.ndarray) -> list[tuple[int, int, int]]:
    """(old shard, first byte, new shard) of the runs that each old shard is cut into; what stays comes first."""
    blocks = []
    for old, row in enumerate(flow.tolist()):
        start = 0
        for new in sorted(np.flatnonzero(row).tolist(), key=lambda new: (new != old, new)):
            blocks.append((old, start, new))
            start += row[new]
    return blocks


def reshard(spark: SparkSession, path: str, shards: int, costs: np.ndarray | None = None) -> int:
    """Even out a dataset over ``shards`` shards, moving the fewest bytes (or the cheapest, by ``costs``); return the bytes written again.

    Sizes end up equal but for a row at each cut: a row that lies across a limit stays
    on its first side.  In a new dataset the rows that move are the smallest ones.
    """
    files = read_latest(spark, f"{path}/files")
    change = latest_version(spark, f"{path}/files")
    old = {r["shard"]: r for r in files.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.max("largest").alias("largest")).collect()}
    if not old:
        return 0
    n_old = max(old) + 1
    sizes = [old[s]["bytes"] if s in old else 0 for s in range(n_old)]
    largest = [old[s]["largest"] if s in old else 0 for s in range(shards)]
    flow = cheapest_transfers(sizes, even_capacities(sum(sizes), largest), costs)
    plan = spark.createDataFrame(_blocks(flow), "shard int, first_byte long, target int")
    plan = F.broadcast(plan.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("first_byte", "target"))).alias("blocks")))

    in_shard = Window.partitionBy("shard").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("bytes").over(in_shard), F.lit(0))).join(plan, "shard")
    end = F.col("before") + F.col("bytes")
    stays = (F.col("blocks")[0]["target"] == F.col("shard")) & ((F.size("blocks") == 1) | (end <= F.get("blocks", F.lit(1))["first_byte"]))
    files = stored(files.withColumn("stays", stays), "files")
    affected = files.where("not stays").drop("blocks", "stays")
    if not affected.head(1):
        return 0

    in_file = Window.partitionBy("change", "shard", "file").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    rows = _rows_of(spark, path, affected)
    first_byte = F.col("before") + F.coalesce(F.sum("size").over(in_file), F.lit(0))
    block = F.element_at(F.filter("blocks", lambda b: b["first_byte"] <= F.col("first_byte")), -1)
    moves = rows.withColumn("first_byte", first_byte).join(plan, "shard").select("shard", "slot", "size", block["target"].alias("target"))
    moves = stored(moves, "moves")

    # Rows that come to a shard follow those that stay, by the shard they come from.
    counts = moves.where("shard <> target").groupBy("shard", "target").agg(F.min("slot").alias("first"), F.count("*").alias("n")).collect()
    ends = {r["shard"]: r["n"] for r in files.groupBy("shard").agg(F.sum("n_rows").alias("n")).collect()}
    for r in counts:
        ends[r["shard"]] -= r["n"]
    shifts = []
    for r in sorted(counts, key=lambda r: (r["target"], r["shard"])):
        at = ends.get(r["target"], 0)
        shifts.append((r["shard"], r["target"], at - r["first"]))
        ends[r["target"]] = at + r["n"]
    shifts = F.broadcast(spark.createDataFrame(shifts, "shard int, target int, shift long"))
    moves = moves.join(shifts, ["shard", "target"], "left").select(
        "shard", "slot", "target", (F.col("slot") + F.coalesce("shift", F.lit(0))).alias("new_slot")
    )
    moved = rows.select("shard", "slot", "size", "row").join(moves, ["shard", "slot"]).select(
        F.col("target").alias("shard"), F.col("new_slot").alias("slot"), "size", "row"
    )
    rewritten = affected.agg(F.sum("bytes")).first()[0]
    written = _write_files(moved, f"{path}/rows-{change}", ["slot"], _n_files(rewritten, shards))
    new_files = _list_files(written, change).withColumnRenamed("first", "start").withColumn("shift", F.lit(0).cast("long"))
    write_version(files.where("stays").drop("blocks", "stays", "before").unionByName(new_files), f"{path}/files")
    return rewritten
